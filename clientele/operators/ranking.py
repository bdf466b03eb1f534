"""Ranks over whole tables without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task.  ``global_row_number`` instead sorts with Spark's range-partitioned
sort, records each row's partition and position, freezes that in reliable
storage, and adds the running size of the earlier partitions (a table with one
row per partition, broadcast).  Ranks within groups reuse it: the rank inside
a group is the global rank over ``(group, order)`` minus the group's first
rank, so a group holding a third of all rows is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.session import reliable_checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def global_row_number(df: DataFrame, order_by: Sequence[Column | str],
                      name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n in the order of ``order_by`` (which should be unique)."""
    ordered = df.orderBy(*order_by).withColumn("_gr_id", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    part = F.shiftright(F.col("_gr_id"), _POSITION_BITS)
    sizes = ordered.groupBy(part.alias("_gr_part")).agg(F.count(F.lit(1)).alias("_gr_size"))
    # One row per partition: bounded by the partition count, never by the data.
    before = Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_gr_part",
                           F.coalesce(F.sum("_gr_size").over(before), F.lit(0)).alias("_gr_offset"))
    position = F.col("_gr_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (ordered.join(F.broadcast(offsets), part == F.col("_gr_part"))
            .withColumn(name, F.col("_gr_offset") + position + F.lit(1))
            .drop("_gr_id", "_gr_part", "_gr_offset"))


def row_number_within(df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str],
                      name: str = "position") -> DataFrame:
    """``name`` = 1.. within each group of ``by``, ordered by ``order_by``.

    Skew-safe: built on the global rank, so no group has to fit in one task.
    """
    ranked = global_row_number(df, [*by, *order_by], "_rw_global")
    starts = ranked.groupBy(*by).agg(F.min("_rw_global").alias("_rw_start"))
    return (ranked.join(starts, list(by))
            .withColumn(name, F.col("_rw_global") - F.col("_rw_start") + F.lit(1))
            .drop("_rw_global", "_rw_start"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str],
                    k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    Spark plans ``row_number() <= k`` as a per-partition group limit before the
    shuffle, so each task only keeps k rows per group it sees.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return (df.withColumn(name, F.row_number().over(w))
            .filter(F.col(name) <= k)
            .withColumn(name, F.col(name).cast("int")))


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table, numbered 1..k (a top-k report)."""
    limited = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return limited.withColumn(name, F.row_number().over(w).cast("int"))


def running_totals(df: DataFrame, order_by: Sequence[Column | str], weights: Sequence[str],
                   suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``weights`` in the order of ``order_by``.

    The table is range-sorted across tasks; each task's totals (one row per
    partition) give the offsets, and a window restricted to one partition
    adds the sums inside it.
    """
    ordered = df.orderBy(*order_by).withColumn("_rt_id", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered).withColumn(
        "_rt_part", F.shiftright(F.col("_rt_id"), _POSITION_BITS))
    sizes = ordered.groupBy("_rt_part").agg(*[F.sum(w).alias(f"_rt_tot_{w}") for w in weights])
    before = Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_rt_part", *[
        F.coalesce(F.sum(f"_rt_tot_{w}").over(before), F.lit(0)).alias(f"_rt_off_{w}") for w in weights])
    inside = Window.partitionBy("_rt_part").orderBy("_rt_id").rowsBetween(Window.unboundedPreceding, 0)
    out = ordered.join(F.broadcast(offsets), "_rt_part")
    out = out.withColumns({f"{w}{suffix}": F.col(f"_rt_off_{w}") + F.sum(w).over(inside) for w in weights})
    return out.drop("_rt_id", "_rt_part", *[f"_rt_off_{w}" for w in weights])


def midranks(df: DataFrame, by: Sequence[str], value: str, weight: str = "n") -> DataFrame:
    """Average ranks of tied values within groups, from a (by, value, weight) count table.

    ``df`` holds one row per distinct (group, value) with the number of rows
    ``weight``; the result adds ``midrank`` (1-based, ties averaged) and the
    group size ``group_n``.  Works on the distinct values, so repeated values
    cost nothing extra, and the running sum is skew-safe.
    """
    cum = running_totals(df, [*[F.col(b) for b in by], F.col(value)], [weight])
    starts = cum.groupBy(*by).agg((F.min(F.col(f"{weight}_cum") - F.col(weight))).alias("_mr_start"),
                                  F.sum(weight).alias("group_n"))
    out = cum.join(starts, list(by))
    last = F.col(f"{weight}_cum") - F.col("_mr_start")
    first = last - F.col(weight) + 1
    return out.withColumn("midrank", (first + last) / 2.0).drop(f"{weight}_cum", "_mr_start")
