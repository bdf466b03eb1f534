"""Benchmark items inside documents, found even when a few words were changed.

A random walk reads the words of a passage and steps on or stays after each,
by a coin that depends on the word and the step (the CGK embedding).  Passages
a few edits apart soon walk in step again, so their outputs differ in few
places.  Some steps of a walk, sampled at random, make a key; equal keys at any
word of a document and at a few words of an item make a candidate, and several
independent walks make it unlikely to miss one.  The edit distance between the
item and the document's own words then decides.

Items come in blocks of bounded size, and each block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.hashing import chunks, mix, text_bytes, word_hashes
from clientele.sources.tables import load_table

WALKS = 6
SAMPLED = 5
LONGEST_WALK = 16
MAX_EDIT_PERCENT = 20
# Shorter items are common turns of phrase.
LEAST_ITEM_WORDS = 5
ITEMS_PER_BLOCK = 20_000
_BITS = 16


class _Walk:
    """One random walk over a window of ``length`` words at most, and the item keys it gives."""

    def __init__(self, length: int, number: int, items: dict[int, np.ndarray]):
        pick = np.random.default_rng([length, number])
        self.steps = np.sort(np.r_[0, 1 + pick.permutation(length - 1)[:SAMPLED - 1]])
        self.coins = pick.integers(1, 1 << 63, int(self.steps[-1]) + 1, dtype=np.uint64) | np.uint64(1)
        words = [np.r_[item, np.zeros(LONGEST_WALK, np.uint64)] for item in items.values()]
        begins = [np.arange(0, len(item) - length + 1, max(1, length // 4)) for item in items.values()]
        offsets = np.r_[0, np.cumsum([len(w) for w in words])]
        starts = np.concatenate([b + o for b, o in zip(begins, offsets)])
        owner = np.repeat(np.array(list(items)), [len(b) for b in begins])
        self.filters: list[np.ndarray] = []
        _, keys = self.keys(np.concatenate(words), starts, learn=True)
        order = np.argsort(keys, kind="stable")
        self.sorted, self.owner, self.offset = keys[order], owner[order], np.concatenate(begins)[order]

    def keys(self, words: np.ndarray, starts: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Starts whose sampled words all occur at that step in some item, and their keys."""
        at, keys = starts, np.zeros(len(starts), np.uint64)
        sampled = 0
        for step, coin in enumerate(self.coins):
            seen = words[at]
            if step == self.steps[sampled]:
                short = (seen >> np.uint64(64 - _BITS)).astype(np.int64)
                if learn:
                    known = np.zeros(1 << _BITS, bool)
                    known[short] = True
                    self.filters.append(known)
                else:
                    good = np.flatnonzero(self.filters[sampled][short])
                    starts, at, keys, seen = starts[good], at[good], keys[good], seen[good]
                keys = mix(keys * np.uint64(31) + seen)
                sampled += 1
            at = at + ((seen * coin) >> np.uint64(63)).astype(np.int64)
        return starts, keys

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rows of (where the item would begin, item number)."""
        starts, keys = self.keys(words, starts)
        low, high = np.searchsorted(self.sorted, keys), np.searchsorted(self.sorted, keys, "right")
        many = high - low
        place = np.repeat(low - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
        return np.stack([np.repeat(starts, many) - self.offset[place], self.owner[place]], 1)


def best_match(item: np.ndarray, window: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any part of ``window``, and where that part begins and ends."""
    ramp = np.arange(len(window) + 1)
    cost, origin = np.zeros(len(window) + 1, np.int64), ramp.copy()
    for i, word in enumerate(item, 1):
        through = np.r_[i, cost[:-1] + (window != word)]
        down = cost + 1
        step = np.minimum(through, down)
        source = np.where(through <= down, np.r_[0, origin[:-1]], origin)
        # A run of inserted words: carry the cheapest earlier cell along, one edit a word.
        packed = np.minimum.accumulate(((step - ramp + len(window) + 1) << 32) + ramp)
        carried = packed & 0xFFFFFFFF
        cost, origin = (packed >> 32) - len(window) - 1 + ramp, source[carried]
    end = int(cost.argmin())
    return int(cost[end]), int(origin[end]), end


def _plausible(words: np.ndarray, found: np.ndarray, items: dict[int, np.ndarray]) -> np.ndarray:
    """The candidates whose window holds as many words of the item as few enough edits leave."""
    found = found[np.argsort(found[:, 1], kind="stable")]
    bounds = np.r_[0, np.flatnonzero(np.diff(found[:, 1])) + 1, len(found)]
    good = np.zeros(len(found), bool)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if first < last:
            item = items[int(found[first, 1])]
            slack = len(item) * MAX_EDIT_PERCENT // 100
            reach = found[first:last, :1] + np.arange(-slack, len(item) + slack)
            window = words[np.clip(reach, 0, len(words) - 1)]
            good[first:last] = np.isin(window, item).sum(1) >= len(item) - slack
    return found[good]


def _search(batches: Iterator[pa.RecordBatch], items: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    by_length: dict[int, dict[int, np.ndarray]] = {}
    for number, item in items.items():
        by_length.setdefault(min(LONGEST_WALK, 1 << (len(item).bit_length() - 1)), {})[number] = item
    walks = [_Walk(length, number, some) for length, some in by_length.items() for number in range(WALKS if length > 1 else 1)]
    for batch in chunks(batches):
        hashes, rows, _, _ = word_hashes(*text_bytes(batch.column("text")))
        padded = np.r_[hashes, np.zeros(LONGEST_WALK + 1, np.uint64)]
        bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        places = np.arange(len(hashes))
        found = np.unique(np.concatenate([walk.candidates(padded, places) for walk in walks] or [np.zeros((0, 2), np.int64)]), axis=0)
        found = _plausible(padded, found, items)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for start, number in found.tolist():
            item = items[number]
            slack = len(item) * MAX_EDIT_PERCENT // 100
            middle = min(max(start + len(item) // 2, 0), len(hashes) - 1)
            for row in {int(rows[min(max(start, 0), len(hashes) - 1)]), int(rows[middle])}:
                if best.get((row, number), (1,))[0] == 0:
                    continue
                first = max(int(bounds[row]), start - slack)
                window = hashes[first:min(int(bounds[row + 1]), start + len(item) + slack)]
                if len(window) < len(item) - slack:
                    continue
                edits, begin, end = best_match(item, window)
                if edits <= slack and (edits, first) < best.get((row, number), (slack + 1, 0))[:2]:
                    best[row, number] = (edits, first + begin - int(bounds[row]), end - begin)
        keys = sorted(best)
        ids = batch.column("doc_id").take(pa.array([k[0] for k in keys], pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, *(pa.array(v, pa.int64()) for v in (
            [k[1] for k in keys], *([best[k][i] for k in keys] for i in (1, 2, 0))))],
            ["doc_id", "item_id", "first_word", "n_words", "edits"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item inside it.

    doc_id, item_id, the first word and the number of words of the closest
    passage, and its word edits: at most a fifth of the item's words.  Case is
    ignored.  Documents and items without words match nothing; equal items and
    rows with equal doc_id are each reported, and an item of one word is found
    wherever that word stands.  Other columns are not read.
    """
    count = benchmark.count()
    blocks = max(1, -(-count // ITEMS_PER_BLOCK))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long"
    found = None
    for block in range(blocks):
        part = benchmark.where(F.col("item_id").isNotNull() & (F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)) \
            .select("item_id", "text").dropDuplicates().toPandas()
        hashes, rows, _, _ = word_hashes(*text_bytes(pa.array(part["text"], pa.string())))
        bounds = np.searchsorted(rows, np.arange(len(part) + 1))
        items = {int(number): hashes[a:b] for number, a, b in zip(part["item_id"], bounds[:-1], bounds[1:]) if b > a}
        hits = texts.mapInArrow(lambda batches, items=items: _search(batches, items), schema)
        found = hits if found is None else found.union(hits)
    return found


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in every document."""
    return find_leaks(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_ITEM_WORDS) -> DataFrame:
    """``docs``, all columns, without the documents that hold a benchmark item.

    Documents are judged by their texts, so rows without doc_id or with a repeated
    one are treated like others, and rows with a null or empty text stay.  Items of
    fewer than ``least_words`` words, which ordinary texts hold by chance, drop none.
    """
    long_enough = benchmark.where(F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))) >= least_words)
    text = F.xxhash64("text")
    leaked = find_leaks(docs.select(text.alias("doc_id"), "text"), long_enough).select(F.col("doc_id").alias("leaked_text")).distinct()
    return docs.join(leaked, text == leaked["leaked_text"], "left_anti")
