"""Quality rules of documents, and verdicts on the hosts that they come from.

Every text is measured (words, symbols, repeated lines and passages) and
checked against rules: too few words, too many repeated passages, or more than
one symbol to four words.  A host, here the document's source, is judged by how
many of its documents fail: its failure rate is drawn towards that of all
hosts by a beta prior fitted to them, so that a host with three documents is
not condemned by two bad ones.  The documents of a condemned host go with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.store import keep
from clientele.llm.wording import WORD, bind, words_of
from clientele.sources.tables import load_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 25
WINDOW = 5
SYMBOLS = "#*$%&|<>"


def _symbols(text: Column) -> Column:
    whole = F.coalesce(text, F.lit(""))
    return sum((F.length(whole) - F.length(F.replace(whole, F.lit(c), F.lit(""))) for c in SYMBOLS), F.lit(0))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))
    return bind(lines, lambda known: F.size(known) - F.size(F.array_distinct(known)))


def _covered(starts: Column) -> Column:
    """Words under the windows that begin at the sorted ``starts``."""
    gaps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_words(words: Column) -> Column:
    """Words inside the five-word windows that a text holds more than once.

    Sorting the windows of one text puts equal ones side by side; most texts
    have none, which the distinct count tells at once.
    """
    def starts(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda one, i: F.coalesce(F.get(ordered, i + 1)["hash"] == one["hash"], F.lit(False))
                         | F.coalesce(F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"] == one["hash"], F.lit(False)) & (i > 0))
        return F.sort_array(F.transform(twins, lambda one: one["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(ordered, starts), _covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(bind(windows, count))


def _breaks_base(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _breaks_symbols(n_words: Column, n_symbols: Column) -> Column:
    return 100 * n_symbols > MAX_SYMBOL_PERCENT * n_words


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id, source and the measures of every text; a null text has no words."""
    measures = bind(words_of(F.col("text")), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    rows = docs.select("doc_id", "source", measures.alias("m"), _symbols(F.col("text")).alias("n_symbols"),
                       _repeated_lines(F.col("text")).alias("n_dup_lines"))
    names = ("n_words", "word_chars", "n_repeat_words")
    measured = rows.select("doc_id", "source", *(F.col(f"m.{name}").cast("long").alias(name) for name in names),
                           *(F.col(name).cast("long").alias(name) for name in ("n_symbols", "n_dup_lines")))
    base = _breaks_base(F.col("n_words"), F.col("n_repeat_words"))
    return measured.withColumn("base_failed", base) \
        .withColumn("failed", base | _breaks_symbols(F.col("n_words"), F.col("n_symbols")))


def judge_hosts(measured: DataFrame, max_failure_rate: float = 0.8) -> DataFrame:
    """Host, its documents, its shrunken failure rate and whether it is rejected.

    The beta prior has the mean of all documents and the spread of the hosts'
    failure rates (method of moments), less the spread that chance alone gives
    hosts of their sizes.  Where nothing is left, as with a single host or hosts
    of one document each, every host gets the mean.
    """
    hosts = measured.groupBy("source").agg(F.count("*").alias("host_docs"),
                                           F.sum(F.col("failed").cast("long")).alias("host_failed"))
    spread = hosts.agg((F.sum("host_failed") / F.sum("host_docs")).alias("mean"),
                       F.var_pop(F.col("host_failed") / F.col("host_docs")).alias("var"), F.avg(1 / F.col("host_docs")).alias("chance"))
    most = F.col("mean") * (1 - F.col("mean"))
    alike = F.try_divide(F.col("var") - most * F.col("chance"), most * (1 - F.col("chance")))
    strength = F.greatest(F.lit(1.0), F.try_divide(F.lit(1.0), alike) - 1)
    shrunk = F.when(alike > 1e-9, (F.col("host_failed") + F.col("mean") * strength) / (F.col("host_docs") + strength)) \
        .otherwise(F.col("mean"))
    return hosts.crossJoin(F.broadcast(spread)).select(
        "source", "host_docs", shrunk.alias("host_failure_rate"), (shrunk > max_failure_rate).alias("host_rejected"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: measures, ``base_failed``, its host's rate and ``kept``.

    Null and empty texts have zero measures and fail.  A null source is a host
    of its own.  Repeated rows are judged one by one.  Only doc_id, text and
    source are read, so further columns may have any name.
    """
    measured = keep(measure_texts(docs), "text-measures")
    hosts = judge_hosts(measured).withColumnRenamed("source", "host")
    joined = measured.join(hosts, measured["source"].eqNullSafe(hosts["host"]), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
                         "host_failure_rate")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(load_table(spark, tables_dir, "documents"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, without the rows whose own text or whose host is rejected."""
    failed = bind(words_of(docs["text"]), lambda words: _breaks_base(F.size(words), _repeated_words(words))
                  | _breaks_symbols(F.size(words), _symbols(docs["text"])))
    hosts = judge_hosts(keep(docs.select("source", failed.alias("failed")), "host-failures"))
    rejected = hosts.where("host_rejected").select(F.col("source").alias("host"))
    good = docs.where(~failed)
    return good.join(rejected, good["source"].eqNullSafe(rejected["host"]), "left_anti")
