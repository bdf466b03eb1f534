"""Cleaning: zeros that mean missing, imputation and outlier fences.

Learned values (column minimums, medians, modes, fences) are computed in one
aggregation per step and held on the driver as a few numbers per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.quantiles import column_quantiles


def zero_min_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns whose minimum over the table is exactly 0."""
    row = df.agg(*[F.min(c).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] is not None and row[c] == 0]


def zeros_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in cols})


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    q = column_quantiles(df, cols, [0.5])
    return {c: q[c][0] for c in cols}


def fill_values(df: DataFrame, values: dict[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) if v is not None else F.col(c)
                           for c, v in values.items()})


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fill_values(df, fit_medians(df, cols))


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value per column; ties go to the smallest value."""
    row = df.agg(*[F.mode(c, deterministic=True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fill_values(df, fit_modes(df, cols))


def outlier_fences(df: DataFrame, cols: Sequence[str], q1: float = 0.05, q3: float = 0.95,
                   whisker: float = 1.5) -> dict[str, tuple[float, float]]:
    """(low, up) = (L - w(H - L), H + w(H - L)) from the q1 and q3 quantiles."""
    q = column_quantiles(df, cols, [q1, q3])
    fences = {}
    for c in cols:
        lo, hi = q[c]
        if lo is None:
            fences[c] = (None, None)
        else:
            spread = hi - lo
            fences[c] = (lo - whisker * spread, hi + whisker * spread)
    return fences


def cap(df: DataFrame, fences: dict[str, tuple[float | None, float | None]],
        lower: bool = True, upper: bool = True) -> DataFrame:
    """Clip values at the fences; nulls stay null."""
    out = {}
    for c, (lo, hi) in fences.items():
        x = F.col(c)
        expr = x
        if upper and hi is not None:
            expr = F.when(x > F.lit(hi), F.lit(hi)).otherwise(expr)
        if lower and lo is not None:
            expr = F.when(x < F.lit(lo), F.lit(lo)).otherwise(expr)
        out[c] = expr
    return df.withColumns(out)


def outlier_counts(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    """Values strictly outside the fences, per column, in one pass."""
    cols = list(fences)
    row = df.agg(*[F.count_if((F.col(c) < F.lit(fences[c][0])) | (F.col(c) > F.lit(fences[c][1])))
                   .alias(f"_o{i}") for i, c in enumerate(cols)])
    spark = df.sparkSession
    bounds = spark.createDataFrame([(i, c, float(fences[c][0]), float(fences[c][1]))
                                    for i, c in enumerate(cols)],
                                   "pos int, column string, low double, up double")
    counts = row.select(F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f"_o{i}").alias("outliers"))
                                            for i in range(len(cols))])).alias("e")).select("e.*")
    return bounds.join(counts, "pos").select(
        "column", "low", "up", "outliers", (F.col("outliers") > 0).alias("has_outliers"))
