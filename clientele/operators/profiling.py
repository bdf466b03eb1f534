"""Table profiles: types, nulls, quantiles, bins, level counts and correlations.

Every profile handles all requested columns in one aggregation (or one
unpivot and aggregation) and returns a small long table, so the number of
Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from clientele.operators.quantiles import quantile_table


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _stack(pairs: list[tuple[str, object]], names=("column", "stats")):
    return F.explode(F.array(*[F.struct(F.lit(n).alias(names[0]), v.alias(names[1]))
                               for n, v in pairs]))


def table_profile(df: DataFrame, probs: Sequence[float] = (0.0, 0.05, 0.5, 0.95, 0.99, 1.0),
                  names: Sequence[str] = ("q0", "q05", "q50", "q95", "q99", "q100")) -> DataFrame:
    """Per column in table order: type, rows, nulls and quantiles of numeric columns."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("type"),
                        F.col(f"_n{i}").alias("nulls"))
               for i, f in enumerate(fields)]
    long = row.select("_rows", F.explode(F.array(*entries)).alias("e")).select("_rows", "e.*")
    return long.join(quantile_table(df, numeric_columns(df), probs), "column", "left").orderBy("pos").select(
        "column", "type", F.col("_rows").alias("rows"), "nulls", *[F.col("q")[j].alias(n) for j, n in enumerate(names)])


def describe(df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quantiles and max of each column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"),
                 F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                 F.max(x).alias(f"_hi{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"),
                        F.col(f"_c{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
                        F.when(F.col(f"_c{i}") >= 2, F.col(f"_s{i}")).alias("std"),
                        F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    long = row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long.join(quantile_table(df, cols, probs), "column", "left").orderBy("pos").select(
        "column", "count", "mean", "std", "min", *[F.col("q")[j].alias(n) for j, n in enumerate(names)], "max")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts; the maximum falls in the last bin, empty bins count 0."""
    spark = df.sparkSession
    bounds = df.agg(*[F.min(F.col(c).cast("double")).alias(f"_lo{i}") for i, c in enumerate(cols)],
                    *[F.max(F.col(c).cast("double")).alias(f"_hi{i}") for i, c in enumerate(cols)])
    stats = bounds.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_lo{i}").alias("lo"), F.col(f"_hi{i}").alias("hi"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    long = df.select(_stack([(c, F.col(c).cast("double")) for c in cols], ("column", "x")).alias("v")) \
        .select("v.column", "v.x").filter(F.col("x").isNotNull())
    binned = long.join(F.broadcast(stats), "column").select(
        "column",
        F.when(F.col("width") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins))
        ).cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.crossJoin(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of each pair over rows where both are present.

    Null when fewer than two such rows or either side is constant there.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            k = len(pairs)
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            aggs += [F.count_if(both).alias(f"_n{k}"),
                     F.var_pop(F.when(both, x)).alias(f"_vx{k}"),
                     F.var_pop(F.when(both, y)).alias(f"_vy{k}"),
                     F.try_divide(F.covar_pop(F.when(both, x), F.when(both, y)),
                                  F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y))).alias(f"_r{k}")]
            pairs.append((a, b))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.when((F.col(f"_n{k}") >= 2) & (F.col(f"_vx{k}") > 0) & (F.col(f"_vy{k}") > 0),
                               F.col(f"_r{k}")).alias("corr"))
               for k, (a, b) in enumerate(pairs)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def level_long(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(column, level) rows for every non-null cell of ``cols``, values as text."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                                for c in cols])).alias("cell")
    return df.select(*extra, cells).select(*extra, "cell.column", "cell.level") \
        .filter(F.col("level").isNotNull())


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and percentage of rows per level; null cells stay in the denominator."""
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = level_long(df, cols).groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"))
    return counts.crossJoin(F.broadcast(total)).select(
        "column", "level", "count", (F.lit(100.0) * F.col("count") / F.col("_rows")).alias("ratio"))


def target_rate_by_level(df: DataFrame, cols: Sequence[str], positive) -> DataFrame:
    """Rows and share of positive target rows per (column, level)."""
    long = level_long(df.withColumn("_pos", positive.cast("int")), cols, extra=["_pos"])
    return long.groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("count"), F.avg("_pos").alias("rate"))


def target_means(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Mean of each column per target value (non-null values only)."""
    long = df.select(target, _stack([(c, F.col(c).cast("double")) for c in cols], ("column", "x")).alias("v"))
    return long.select(target, "v.column", "v.x").groupBy(target, "column").agg(F.avg("x").alias("mean"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column via one unpivot, dedupe and count.

    The (column, value) pairs are deduplicated map-side before the shuffle,
    which is cheaper than one distinct aggregate per column.
    """
    long = level_long(df, cols)
    return long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))


def missing_table(df: DataFrame) -> DataFrame:
    """Columns with nulls: count and percentage (2 decimals, halves to even)."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    e = row.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_miss")) for i, c in enumerate(cols)
    ])).alias("e"))
    return e.filter(F.col("e.n_miss") > 0).select(
        "e.column", "e.n_miss", F.bround(F.lit(100.0) * F.col("e.n_miss") / F.col("_rows"), 2).alias("ratio"))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def column_roles(df: DataFrame, cat_threshold: int = 10, cardinal_threshold: int = 20) -> DataFrame:
    """Text with more than ``cardinal_threshold`` levels is high-cardinality
    ('cat_but_car'), other text is 'cat', non-text with fewer than
    ``cat_threshold`` levels is 'cat', everything else is 'num'."""
    spark = df.sparkSession
    kinds = spark.createDataFrame(
        [(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields],
        "column string, is_text boolean")
    counts = distinct_counts(df, df.columns)
    joined = kinds.join(counts, "column", "left").withColumn(
        "distinct", F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint"))
    role = (F.when(F.col("is_text") & (F.col("distinct") > cardinal_threshold), "cat_but_car")
            .when(F.col("is_text"), "cat")
            .when(F.col("distinct") < cat_threshold, "cat")
            .otherwise("num"))
    return joined.select("column", role.alias("role"), "distinct")
