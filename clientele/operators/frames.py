"""Frame-level helpers: rule-based column choice and names, keyed samples,
positional slices and tagged unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from clientele.operators.ranking import global_row_number


def select_by(df: DataFrame, fragment: str | None = None, dtype: type[DataType] | None = None) -> DataFrame:
    """Columns whose name contains ``fragment`` (case-insensitive) and/or whose type is ``dtype``."""
    keep = [f.name for f in df.schema.fields
            if (fragment is None or fragment.lower() in f.name.lower())
            and (dtype is None or isinstance(f.dataType, dtype))]
    return df.select(*keep)


def suffix_unless(df: DataFrame, fragment: str, suffix: str) -> DataFrame:
    """Upper-case every name and add ``suffix`` unless the name contains ``fragment``."""
    return df.toDF(*[c.upper() if fragment in c else c.upper() + suffix for c in df.columns])


def sample_n(df: DataFrame, n: int, key: str, seed: str = "0") -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of ``key`` (a top-k, no full sort)."""
    return df.orderBy(F.md5(F.concat(F.col(key).cast("string"), F.lit(seed))), F.col(key)).limit(n)


def slice_rows(df: DataFrame, start: int, stop: int, order: Sequence) -> DataFrame:
    """Rows ``start`` (inclusive) to ``stop`` (exclusive), zero-based, in ``order``."""
    ranked = global_row_number(df, list(order), "_pos")
    return ranked.filter((F.col("_pos") > start) & (F.col("_pos") <= stop)).drop("_pos")


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack frames by column name (missing columns null), tagging each row with its frame's name."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def latest(df: DataFrame, by: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """Per group, the values of the row with the greatest ``ts`` (ties by the values themselves)."""
    best = F.max(F.struct(F.col(ts), *[F.col(c) for c in cols])).alias("_best")
    return df.groupBy(*by).agg(best).select(*by, F.col(f"_best.{ts}").alias(ts),
                                            *[F.col(f"_best.{c}").alias(c) for c in cols])
