"""Removal of every byte that lies in a 200-byte string found more than once.

Each 200-byte window is filed under an anchor: the lowest hash of the 24-byte
grams inside it.  Equal windows have equal anchors, and neighbouring windows
mostly share one, so a text has about one anchor per ninety bytes.  Only
anchors that occur more than once are followed up: the windows filed there are
compared byte by byte.

Next to a passage that very many texts hold, one anchor can have a different
surrounding in each of them.  The windows of such common anchors never meet in
one task: their 128-bit hashes are counted, and those that occur once stay.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.grouping import runs
from clientele.llm.hashing import chunks, mix
from clientele.llm.store import keep
from clientele.sources.tables import load_table

LENGTH = 200
GRAM = 24
MOST_PLACES = 2_000
_REACH = LENGTH - GRAM + 1
_CODES = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = [np.uint64(int(f) | 1) for f in np.random.default_rng(9).integers(1, 1 << 63, 9)]
_CHECKS = np.random.default_rng(10).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchored_windows(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows under equal grams: the gram's hash, the first and last window, and how many places the gram has.

    A text that repeats itself at short intervals is one run, not one per interval.
    """
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    grams = {1: _CODES[np.frombuffer(text, np.uint8)]}
    for i, half in enumerate((1, 2, 4, 8)):
        grams[2 * half] = grams[half][:-half] * _FACTORS[i] + grams[half][half:]
    hashes = mix(grams[16][:-8] * _FACTORS[4] + grams[8][16:])
    # The place in the low bits makes the leftmost of equal grams the lowest.
    places = np.uint64((1 << max(24, len(text).bit_length())) - 1)
    ranked = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.append(ranked, np.full(-len(ranked) % _REACH, ~np.uint64(0))).reshape(-1, _REACH)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(text) - LENGTH + 1
    anchor = np.minimum(behind[:count], ahead[_REACH - 1:_REACH - 1 + count]) & places
    under = hashes[anchor.astype(np.int64)]
    first = np.r_[0, np.flatnonzero(under[1:] != under[:-1]) + 1]
    places = np.add.reduceat(np.r_[True, anchor[1:] != anchor[:-1]].astype(np.int64), first)
    return under[first].view(np.int64), first, np.r_[first[1:], count] - 1, places


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        keys, found = [], []
        for row, text in enumerate(batch.column("text")):
            found.append(np.stack(anchored_windows(text.as_buffer().to_pybytes() if text.is_valid else b"")))
            keys.append(np.full(found[-1].shape[1], row))
        anchor, first, last, places = np.concatenate(found, 1)
        yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(np.concatenate(keys))), pa.array(anchor), pa.array(first), pa.array(last),
                                          pa.array(places)], ["key", "anchor", "first", "last", "places"])


def _contexts(marked: DataFrame, common: bool) -> DataFrame:
    """key, anchor, first window and bytes of every run of windows under common or under other anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, anchors, firsts, contexts = [], [], [], []
            for key, text, marks in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("marks").to_pylist()):
                whole = text.as_buffer().to_pybytes()
                for mark in marks:
                    if mark["common"] == common:
                        keys.append(key)
                        anchors.append(mark["anchor"])
                        firsts.append(mark["first"])
                        contexts.append(whole[mark["first"]:mark["last"] + LENGTH])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(anchors, pa.int64()), pa.array(firsts, pa.int64()),
                                              pa.array(contexts, pa.binary())], ["key", "anchor", "first", "context"])

    return marked.mapInArrow(run, "key binary, anchor long, first long, context binary")


def repeated_runs(contexts: Counter) -> dict[bytes, list[tuple[int, int]]]:
    """For each context, the byte runs covered by windows that occur more than once among all of them."""
    if len(contexts) == 1:
        (only, times), = contexts.items()
        if times > 1:
            return {only: [(0, len(only))]}
    windows: Counter = Counter()
    for context, times in contexts.items():
        for i in range(len(context) - LENGTH + 1):
            windows[context[i:i + LENGTH]] += times
    found: dict[bytes, list[tuple[int, int]]] = {}
    for context in contexts:
        spans: list[tuple[int, int]] = []
        for i in range(len(context) - LENGTH + 1):
            if windows[context[i:i + LENGTH]] > 1:
                spans[-1:] = [(spans[-1][0], i + LENGTH)] if spans and spans[-1][1] >= i else [*spans[-1:], (i, i + LENGTH)]
        found[context] = spans
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, "anchor"):
        contexts = group["context"].to_pylist()
        repeated = repeated_runs(Counter(contexts))
        rows = [(key, first + a, first + b) for key, first, context in zip(group["key"].to_pylist(), group["first"].to_pylist(), contexts)
                for a, b in repeated[context]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64()))],
                                             ["key", "start", "stop"])


def window_hashes(text: bytes, codes: np.ndarray) -> np.ndarray:
    """A hash of every 200-byte window, built from halves of 128, 64 and 8 bytes."""
    grams = {1: codes[np.frombuffer(text, np.uint8)]}
    for i in range(7):
        half = 1 << i
        grams[2 * half] = grams[half][:-half] * _FACTORS[i] + grams[half][half:]
    count = len(text) - LENGTH + 1
    front = grams[128][:count] * _FACTORS[7] + grams[64][128:128 + count]
    return mix(front * _FACTORS[8] + grams[8][192:192 + count])


def _common_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of distinct contexts, each once per batch with the number of times it occurs there and one of its places."""
    for batch in chunks(batches, "context"):
        contexts = [c.as_buffer().to_pybytes() for c in batch.column("context")]
        window, check = (np.concatenate([window_hashes(c, codes) for c in contexts]) for codes in (_CODES, _CHECKS))
        counts = np.array([len(c) - LENGTH + 1 for c in contexts])
        row = np.repeat(np.arange(len(contexts)), counts)
        place = np.arange(len(row)) + (np.asarray(batch.column("first")) - np.cumsum(counts) + counts)[row]
        order = np.lexsort((check, window))
        window, check, row, place = window[order], check[order], row[order], place[order]
        first = np.flatnonzero(np.r_[True, (window[1:] != window[:-1]) | (check[1:] != check[:-1])])
        times = np.add.reduceat(np.asarray(batch.column("times"))[row], first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(window[first].view(np.int64)), pa.array(check[first].view(np.int64)), pa.array(times),
             batch.column("key").take(pa.array(row[first])), pa.array(place[first])], ["window", "check", "times", "key", "place"])


def _common_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte runs under common anchors that are left when the windows found once are taken out."""
    for batch in batches:
        found = []
        for key, marks, single in zip(*(batch.column(c).to_pylist() for c in ("key", "marks", "single"))):
            single = np.sort(np.array(single or [], np.int64))
            for mark in marks:
                if mark["common"]:
                    inside = single[np.searchsorted(single, mark["first"]):np.searchsorted(single, mark["last"], "right")]
                    edges = np.r_[mark["first"] - 1, inside, mark["last"] + 1]
                    found += [(key, int(a) + 1, int(b) - 1 + LENGTH) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64()))],
                                         ["key", "start", "stop"])


def _common_spans(marked: DataFrame) -> DataFrame:
    """key, start and stop of repeated bytes under common anchors; no task gathers the windows of one anchor."""
    common = marked.where(F.exists("marks", lambda m: m["common"]))
    contexts = _contexts(common, True).groupBy("anchor", "context").agg(F.count("*").alias("times"), F.min("key").alias("key"), F.min("first").alias("first"))
    single = contexts.mapInArrow(_common_windows, "window long, check long, times long, key binary, place long") \
        .groupBy("window", "check").agg(F.sum("times").alias("times"), F.min("key").alias("key"), F.min("place").alias("place")) \
        .where("times = 1").groupBy("key").agg(F.collect_list("place").alias("single"))
    return common.select("key", "marks").dropDuplicates(["key"]).join(single, "key", "left") \
        .mapInArrow(_common_runs, "key binary, start long, stop long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            whole, kept, at, removed, count = text.as_buffer().to_pybytes(), hashlib.sha256(), 0, 0, 0
            for span in sorted(spans, key=lambda s: (s["start"], s["stop"])):
                if span["start"] > at or count == 0:
                    kept.update(whole[at:span["start"]])
                    at, count = span["start"], count + 1
                removed += max(0, span["stop"] - at)
                at = max(at, span["stop"])
            kept.update(whole[at:])
            out.append((removed, count, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array([o[i] for o in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string())))],
                                         ["key", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, most_places: int = MOST_PLACES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document's UTF-8 bytes.

    Strings are judged on the input: overlapping repeats all go, also both
    copies of a repeat, and repeats inside one document.  Texts under 200
    bytes, empty and null ones (no bytes) stay as they are.  Equal texts get equal
    results, so repeated rows and doc_ids do no harm; other columns are not read.
    Anchors with more than ``most_places`` places are resolved by counting instead of
    comparing, with the same result.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key")
    texts = docs.select("text", key).where(F.octet_length("text") >= LENGTH)
    windows = texts.mapInArrow(_anchors, "key binary, anchor long, first long, last long, places long")
    repeated = windows.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1") \
        .select("anchor", (F.col("places") > most_places).alias("common"))
    marks = windows.join(repeated, "anchor").groupBy("key").agg(F.collect_set(F.struct("anchor", "first", "last", "common")).alias("marks"))
    marked = keep(texts.join(marks.hint("shuffle_hash"), "key").select("key", "text", "marks"), "marked-texts")
    spans = _contexts(marked, False).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "key binary, start long, stop long") \
        .union(_common_spans(marked)).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    cut = marked.select("key", "text").dropDuplicates(["key"]).join(spans, "key").select("key", "text", "spans") \
        .mapInArrow(_cut, "key binary, n_removed long, n_spans long, kept_sha256 string")
    whole = docs.select(F.col("doc_id").cast("long"), key, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("whole"))
    return whole.join(cut, "key", "left").select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                                                 F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
                                                 F.coalesce("kept_sha256", "whole").alias("kept_sha256"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated 200-byte strings."""
    return remove_repeats(load_table(spark, tables_dir, "documents"))
