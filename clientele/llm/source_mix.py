"""Mixing sources to target weights, to the word.

Each source gets a share of the mix by weight, but never more than a fixed
multiple of what it holds; what it cannot use goes to the others.  The mix is
counted in blocks of one word, so that the smallest source gets its share beside
the largest.  Blocks go to sources, and then to the shards of a source, by the
Sainte-Laguë rule: the next block to whoever has the highest quotient of target
and odd divisor.  Within a shard the documents stand in a seeded order, and the
first blocks of that order are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.store import keep
from clientele.llm.wording import words_of
from clientele.operators.ranking import global_row_number, row_number_within
from clientele.sources.tables import load_table

WEIGHTS = (5, 2, 1)
MIX_PERCENT = 150
MAX_PASSES = 2
DOCS_PER_SHARD = 2_000


def _with_sums(df: DataFrame, within: Sequence[str], **sums: Column) -> DataFrame:
    """``df`` with aggregates of each row's group, which are summed before they are shuffled."""
    found = df.groupBy(*within).agg(*[value.alias(name) for name, value in sums.items()])
    if within:
        return df.join(found, list(within))
    row = found.first()
    return df.withColumns({name: F.lit(row[name]).cast(kind) for name, kind in found.dtypes})


def apportion(parties: DataFrame, votes: str, seats: str, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``parties`` with ``blocks``: their whole numbers of the ``seats`` of their group.

    Highest quotients votes/1, votes/3, votes/5 ... win.  Rounding each
    party's exact share misses the number of seats by half a seat per party at
    most, which bounds how far the shares can be scaled; only quotients inside
    that band are ranked, about four per party however many seats there are.
    Ranks come from one sorted table, so no group has to fit in a task.  The
    columns ``within`` hold no nulls.
    """
    share = F.when(F.col("_votes") > 0, F.col(votes) * F.col(seats) / F.col("_votes")).otherwise(0.0)
    slack = F.col("_parties") / (2 * F.greatest(F.col(seats), F.lit(1)))
    sure = F.greatest(F.lit(0), F.floor(F.col("_share") * (1 - F.col("_slack")) - 0.5)).cast("long")
    most = F.floor(F.col("_share") * (1 + F.col("_slack")) + 1.5).cast("long")
    banded = _with_sums(parties, within, _votes=F.sum(votes), _parties=F.count("*")) \
        .withColumns({"_share": share, "_slack": slack}).withColumns({"_sure": sure, "_most": most})
    quotients = _with_sums(banded, within, _given=F.sum("_sure")) \
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most", F.col("_sure") + 1))))
    best_first = [(F.col(votes) / (2 * F.col("_seat") - 1)).desc(), *(F.col(c).asc_nulls_last() for c in order)]
    ranked = row_number_within(quotients, within, best_first, "_rank") if within else global_row_number(quotients, best_first, "_rank")
    won = F.count(F.when((F.col("_rank") <= F.col(seats) - F.col("_given")) & (F.col(votes) > 0), 1))
    return ranked.groupBy(*parties.columns, "_sure").agg(won.alias("_won")) \
        .select(*parties.columns, (F.col("_sure") + F.col("_won")).alias("blocks"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_no, source_size, source_docs and target: the words that the mix should take from it.

    Sources are numbered in code-point order, null last, and weigh 5, 2, 1 and
    so on.  All share the mix by weight; those whose share is above their limit
    get the limit, and the others share what is left, until no share is too
    large.  Each such pass sums one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("source_no") - 1) % len(WEIGHTS) + 1).cast("int"))
    weighed = keep(global_row_number(sources, [F.col("source").asc_nulls_last()], "source_no")
                   .withColumns({"_weight": weight, "_limit": F.col("source_size") * MAX_PASSES}), "sources")
    words = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("_limit") <= F.lit(level) * F.col("_weight")
        now = weighed.agg(F.count(F.when(above, 1)).alias("full"), F.sum(F.when(above, F.col("_limit"))).alias("given"),
                          F.sum(F.when(~above, F.col("_weight"))).alias("weights")).first()
        if now["full"] == full or not now["weights"]:
            break
        full, level = now["full"], (words * MIX_PERCENT / 100 - (now["given"] or 0)) / now["weights"]
    target = F.least(F.col("_limit").cast("double"), F.lit(level) * F.col("_weight"))
    return weighed.select("source", "source_no", "source_size", "source_docs", target.alias("target"))


def _quotas(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """source_no, shard, shard_size and quota: the words to take from each shard."""
    mix = F.lit(round(targets.agg(F.sum("target")).first()[0] or 0)).cast("long")
    by_source = apportion(targets.select("source_no", "target", mix.alias("mix")), "target", "mix", [], ["source_no"])
    shards = sizes.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"))
    held = keep(shards.join(by_source.select("source_no", F.col("blocks").alias("source_blocks")), "source_no"), "shards")
    return apportion(held, "shard_size", "source_blocks", ["source_no"], ["shard"]).select(
        "source_no", "shard", "shard_size", F.least(F.col("blocks"), F.col("shard_size") * MAX_PASSES).alias("quota"))


def _before(seed: int) -> Column:
    order = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "text_hash")
    return F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and ``taken`` words.

    ``taken`` counts repeats: a document read once and a half gives one and a
    half times its words, and at most twice.  Null and empty texts have size 0
    and give nothing; a null source is a source of its own, last in order.
    Equal rows share out what is taken of them in an arbitrary but fixed way.
    An empty table gives an empty result.
    """
    text_hash = F.xxhash64("text")
    measured = keep(docs.select("doc_id", "source", text_hash.alias("text_hash"),
                                F.size(words_of(F.col("text"))).cast("long").alias("size")), "word-counts")
    targets = keep(source_targets(measured), "source-targets")
    wanted = targets.select(F.col("source").alias("_from"), "source_no", "source_size", "target",
                            F.ceil(F.col("source_docs") / DOCS_PER_SHARD).alias("shards"))
    sharded = measured.join(wanted, measured["source"].eqNullSafe(wanted["_from"])) \
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.col("shards"))).drop("_from", "shards")
    joined = sharded.withColumn("before", _before(seed)).join(_quotas(sharded, targets), ["source_no", "shard"])
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - passes * F.col("shard_size") - F.col("before")))
    return joined.select("doc_id", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document for a mix of all sources."""
    return mix_sources(load_table(spark, tables_dir, "documents"))
