"""A training corpus from crawled documents: reject, deduplicate, decontaminate, redact, mix.

Each stage takes (spark, docs, tables folder) and works on what the stage
before it kept.  All but the last return documents with their own columns; the
last says how many words of each document the mix takes.

Texts that are null, empty or white space fail the quality rules.  Very long texts
are read whole.  An empty table stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.llm.leaks import drop_leaks
from clientele.llm.near_copies import drop_near_copies
from clientele.llm.personal_data import redact
from clientele.llm.quality_rules import drop_rejected
from clientele.llm.source_mix import mix_sources
from clientele.llm.store import keep
from clientele.sources.tables import load_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does; null hosts are judged together."""
    return drop_rejected(docs)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest number of each group of near copies; rows without number stay."""
    return drop_near_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without items of the benchmark, judged by text, so equal texts go or stay together."""
    return drop_leaks(docs, load_table(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; none is dropped, and a null text stays null."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Words to take from each document for a mix of all sources."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_copies),
    ("benchmark leaks", keep_unleaked),
    ("personal data", hide_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
