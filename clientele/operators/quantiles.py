"""Exact, linearly interpolated quantiles and quantile bins.

A quantile at p of n values stands at position (n - 1) p, between two
neighbours whose weighted mean it is.  Values are counted, put in order over
all tasks with running totals, and read off at the ranks that are needed, so
neither a column nor a group has to fit into one task.  NaN counts as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.operators.ranking import running_totals


def group_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], name: str = "q") -> DataFrame:
    """Exact per-group quantiles without holding a group's values in one task.

    Rows are reduced to (group, value) counts, running totals in (group, value)
    order give each value's rank range inside its group, and each needed rank
    is matched to its range by an equi-join on the group plus a range filter.
    Null and NaN values are left out, and so are groups with a null key.
    Returns one row per group with ``name`` = array of quantiles in ``probs`` order.
    """
    by = list(by)
    counts = (df.select(*by, F.col(value).cast("double").alias("_v"))
              .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
              .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n")))
    cum = running_totals(counts, [*[F.col(b) for b in by], F.col("_v")], ["_n"])
    starts = cum.groupBy(*by).agg(F.min(F.col("_n_cum") - F.col("_n")).alias("_start"),
                                  F.sum("_n").alias("_total"))
    local = cum.join(starts, by).select(*by, "_v", (F.col("_n_cum") - F.col("_start")).alias("_hi_rank"),
                                        (F.col("_n_cum") - F.col("_start") - F.col("_n")).alias("_lo_rank"))
    h = [(F.col("_total") - 1) * F.lit(float(p)) for p in probs]
    targets = starts.select(*by, F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.floor(x).cast("long").alias("lo"), F.ceil(x).cast("long").alias("hi"),
                 (x - F.floor(x)).alias("frac")) for i, x in enumerate(h)])).alias("t")).select(*by, "t.*")
    picks = F.explode(F.array(F.struct(F.lit("lo").alias("side"), F.col("lo").alias("r")),
                              F.struct(F.lit("hi").alias("side"), F.col("hi").alias("r"))))
    wanted = targets.select(*by, "i", "frac", picks.alias("w")).select(*by, "i", "frac", "w.side", "w.r")
    hits = wanted.join(local, by).filter((F.col("_lo_rank") <= F.col("r")) & (F.col("r") < F.col("_hi_rank")))
    per_prob = hits.groupBy(*by, "i").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("lo_v"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("hi_v"))
    per_prob = per_prob.withColumn("qv", F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v")))
    return per_prob.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "qv"))), lambda e: e["qv"]).alias(name))


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float], name: str = "q") -> DataFrame:
    """(column, ``name``) with the quantiles of each of ``cols`` that has values, all from one pass."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    return group_quantiles(df.select(F.inline(cells)), ["column"], "value", probs, name)


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Quantiles of several columns on the driver: len(cols) * len(probs) numbers whatever the table size."""
    found = {row["column"]: list(row["q"]) for row in quantile_table(df, cols, probs).collect()}
    return {c: found.get(c, [None] * len(probs)) for c in cols}


def quantile_edges(df: DataFrame, col: str, k: int) -> list[float]:
    """Inner edges at i/k, i = 1..k-1; repeated edges are an error."""
    edges = column_quantiles(df, [col], [i / k for i in range(1, k)])[col]
    if any(e is None for e in edges):
        raise ValueError(f"column {col} has no values to bin")
    for lo, hi in zip(edges, edges[1:]):
        if not lo < hi:
            raise ValueError(f"quantile bins of {col} have repeated edges {edges}; "
                             "rank the values first")
    return edges


def bin_by_edges(col: str | Column, edges: Sequence[float]) -> Column:
    """1 + the number of edges strictly below the value."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.lit(1)
    for e in edges:
        total = total + F.when(c > F.lit(float(e)), 1).otherwise(0)
    return total.cast("int")


def qcut(df: DataFrame, col: str, k: int, name: str) -> DataFrame:
    """Quantile bins 1..k of ``col``; ties stay together."""
    return df.withColumn(name, bin_by_edges(col, quantile_edges(df, col, k)))


def ranked_qcut(rank: str | Column, n: str | Column | int, k: int) -> Column:
    """Quantile bin of a rank 1..n: max(1, ceil((rank - 1) k / (n - 1))), 1 when n = 1."""
    r = F.col(rank) if isinstance(rank, str) else rank
    total = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    scaled = F.ceil((r - 1) * F.lit(k) / (total - 1))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), scaled)).cast("int")
