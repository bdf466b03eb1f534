"""Nearest vectors by inner product, with distances measured only as far as needed.

Vectors are scaled by the greatest norm and given one more entry that makes them
unit vectors; the nearest to a query by distance is then the one with the largest
inner product.  A random rotation spreads every distance evenly over all entries.
Within each inverted list that a query probes, distances grow one block of columns
after another, and a candidate is left as soon as its part so far makes a distance
within reach implausible.  What remains is scored exactly on the original vectors.

How many lists to probe is measured: for a few hundred vectors the true nearest of
all rows are found, and the lists that hold the asked share of them counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.store import keep
from clientele.llm.vectors import is_finite, longest, matrix
from clientele.sources.tables import load_table

SAMPLE = 16_384         # vectors that the lists are learned from
MOST_LISTS = 1024
TRIALS = 256            # vectors whose true neighbours say how many lists to probe
SHARE_FOUND = 0.97      # of those neighbours lie in probed lists
CELL_ENTRIES = 1 << 23  # of vectors searched by one task at a time
COLUMNS = 16            # in a block
DOUBT = 2.1             # deviations beyond which a candidate is left
_BATCH = 512


class Index:
    """What every task knows: scale, rotation, lists, and vectors that bound the reach of a query."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, norm: float, total: int, k: int):
        self.norm, self.k, self.width, self.ids, self.vectors = norm, k, sample.shape[1], ids, sample
        draw = np.random.default_rng(11)
        self.turn = np.linalg.qr(draw.normal(size=(self.width + 1, self.width + 1)))[0].astype(np.float32)
        self.sample = self.place(sample)
        self.trials = self.aim(sample[::max(1, len(sample) // TRIALS)])
        lists = int(min(MOST_LISTS, max(1, total ** 0.5), max(1, len(sample) / 16)))
        self.centres = self.sample[draw.choice(len(sample), lists, replace=False)].copy()
        for _ in range(10):
            held = self.list_of(self.sample)
            sizes = np.bincount(held, minlength=lists)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, held, self.sample)
            self.centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        self.probes = lists

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors whose distance to a query falls as their inner product with it grows."""
        scaled = vectors / self.norm
        last = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))
        return np.column_stack([scaled, last]).astype(np.float32) @ self.turn

    def aim(self, queries: np.ndarray) -> np.ndarray:
        size = np.abs(queries).max(axis=1, keepdims=True)
        unit = queries / size / np.linalg.norm(queries / size, axis=1, keepdims=True)
        return np.column_stack([unit, np.zeros(len(unit))]).astype(np.float32) @ self.turn

    def list_of(self, placed: np.ndarray) -> np.ndarray:
        return distances(placed, self.centres).argmin(axis=1)

    def order(self, aimed: np.ndarray) -> np.ndarray:
        """Place of every list in the order in which each query visits them."""
        return distances(aimed, self.centres).argsort(axis=1, kind="stable").argsort(axis=1)

    def first_guess(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """k + 1 vectors of the sample for each query, with their scores, and the squared distance that holds them."""
        near = distances(self.aim(queries), self.sample)
        count = min(self.k + 1, near.shape[1])
        rows = np.argpartition(near, count - 1, axis=1)[:, :count]
        reach = np.take_along_axis(near, rows, 1).max(axis=1) if count > self.k else np.full(len(near), np.inf, np.float32)
        return self.ids[rows], (queries[:, None] * self.vectors[rows]).sum(axis=2), reach


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared, of every row of ``a`` to every row of ``b``."""
    return np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T), 0)


def within_reach(queries: np.ndarray, rows: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) whose distance isn't found to exceed the query's reach."""
    total = rows.shape[1]
    part = np.zeros((len(queries), len(rows)), np.float32)
    for first in range(0, total, COLUMNS):
        seen = min(first + COLUMNS, total)
        part += distances(queries[:, first:seen], rows[:, first:seen])
        doubt = 1 if seen == total else (1 + DOUBT / seen ** 0.5) ** 2
        near = part <= (reach * np.float32(doubt * seen / total) + np.float32(1e-5))[:, None]
        if seen == total or 4 * np.count_nonzero(near) < near.size:
            break
    q, r = np.nonzero(near)
    part = part[q, r]
    # With most candidates gone, the others go on one by one.
    for first in range(seen, total, COLUMNS):
        seen = min(first + COLUMNS, total)
        part = part + ((queries[q, first:seen] - rows[r, first:seen]) ** 2).sum(axis=1)
        doubt = 1 if seen == total else (1 + DOUBT / seen ** 0.5) ** 2
        near = part <= reach[q] * np.float32(doubt * seen / total) + np.float32(1e-5)
        q, r, part = q[near], r[near], part[near]
    return q, r


def best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each query; ties go to the smaller row, a repeated row counts once."""
    order = np.lexsort((row, -score, query))
    _, once = np.unique(np.stack([query[order], row[order]]), axis=1, return_index=True)
    order = order[np.sort(once)]
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


class Cell:
    """The vectors of one task, sorted by list."""

    def __init__(self, index: Index, ids: np.ndarray, vectors: np.ndarray):
        placed = index.place(vectors)
        lists = index.list_of(placed)
        order = np.argsort(lists, kind="stable")
        self.index, self.ids, self.vectors, self.placed = index, ids[order], vectors[order], placed[order]
        self.bounds = np.searchsorted(lists[order], np.arange(len(index.centres) + 1))

    def search(self, queries: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vec_id, score): the k + 1 nearest of each query in this cell, as far as they are within reach."""
        index, aimed = self.index, self.index.aim(queries)
        visited = index.order(aimed) < index.probes
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for j in range(len(index.centres)):
            who = np.flatnonzero(visited[:, j])
            for first in range(self.bounds[j], self.bounds[j + 1], 8192):
                last = min(first + 8192, self.bounds[j + 1])
                q, r = within_reach(aimed[who], self.placed[first:last], reach[who])
                q, r = who[q], r + first
                score = np.concatenate([(queries[q[i:i + 65536]] * self.vectors[r[i:i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)] or [np.zeros(0)])
                found = tuple(np.concatenate(p) for p in zip(found, (q, self.ids[r], score)))
                if len(found[0]) > 500_000:
                    found = tuple(p[best(*found, index.k + 1)] for p in found)
        return tuple(p[best(*found, index.k + 1)] for p in found)


def _scan(index) -> object:
    """Search the vectors of each cell, which come first, for the queries that follow them."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, cell = None, [], None
        for batch in batches:
            cells, asked = np.asarray(batch.column("cell")), np.asarray(batch.column("asked"))
            edges = np.flatnonzero((cells[1:] != cells[:-1]) | (asked[1:] != asked[:-1])) + 1
            for first, last in zip([0, *edges], [*edges, len(cells)]):
                if first == last:
                    continue
                if cells[first] != number:
                    number, held, cell = cells[first], [], None
                ids = np.asarray(batch.column("vec_id"))[first:last]
                vectors = matrix(batch.column("embedding").slice(first, last - first), index.value.width)
                reach = np.asarray(batch.column("reach"))[first:last]
                if not asked[first]:
                    held.append((ids, vectors))
                    continue
                if cell is None and held:
                    cell = Cell(index.value, np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
                    held = []
                for i in range(0, len(ids) if cell else 0, _BATCH):
                    q, r, score = cell.search(vectors[i:i + _BATCH], reach[i:i + _BATCH])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[i:i + _BATCH][q]), pa.array(r), pa.array(score)], ["asker", "vec_id", "score"])
    return search


def _guess(index) -> object:
    """Add to each query its reach and the sampled vectors within it."""
    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _BATCH):
                part = batch.slice(first, _BATCH)
                ids, scores, reach = index.value.first_guess(matrix(part.column("embedding"), index.value.width))
                ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * ids.shape[1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(reach), pa.ListArray.from_arrays(ends, pa.array(ids.ravel())),
                                                  pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))], [*part.schema.names, "reach", "ids", "scores"])
    return guess


def _probes(candidates: DataFrame, index: Index, shared) -> int:
    """Lists to visit so that the asked share of true neighbours lies in them."""
    trials, order = index.trials, index.order(index.trials)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        know = shared.value
        near, place = np.full((len(trials), know.k + 1), np.inf, np.float32), np.zeros((len(trials), know.k + 1), np.int64)
        for batch in batches:
            placed = know.place(matrix(batch.column("embedding"), know.width))
            near = np.concatenate([near, distances(trials, placed)], axis=1)
            place = np.concatenate([place, order[:, know.list_of(placed)]], axis=1)
            top = np.argpartition(near, know.k, axis=1)[:, :know.k + 1]
            near, place = np.take_along_axis(near, top, 1), np.take_along_axis(place, top, 1)
        t, _ = np.nonzero(np.isfinite(near))
        some = np.isfinite(near)
        yield pa.RecordBatch.from_arrays([pa.array(t), pa.array(near[some]), pa.array(place[some])], ["trial", "distance", "place"])

    found = candidates.mapInArrow(measure, "trial long, distance float, place long")
    first = Window.partitionBy("trial").orderBy("distance", "place")
    nearest = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= index.k + 1)
    counts = nearest.groupBy("place").count().orderBy("place").collect()
    share = np.cumsum([r["count"] for r in counts]) / sum(r["count"] for r in counts)
    return counts[int(np.searchsorted(share, SHARE_FOUND))].place + 1


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20, cell_rows: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of ``table`` with the largest inner product for each query.

    Both tables have vec_id and embedding.  Rows whose vector is null, zero or
    holds null or infinite entries or NaN, and rows without vec_id, take no part;
    a shorter vector ends in zeros.  No query finds its own vec_id.  Ties go to the
    smaller vec_id.  A vec_id that occurs more than once counts once, with its best
    vector as a candidate and its smallest as a query.  Fewer than ``k`` candidates
    are all returned; an empty table gives no rows.

    Queries go to every cell of ``cell_rows`` vectors (by default as many as have
    ``CELL_ENTRIES`` entries), each searched by one task.
    Of equal vectors only the k + 1 with the smallest ids can be among the nearest,
    so only they are searched, and equal queries are searched once.
    """
    spark = table.sparkSession
    usable = F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    vectors = table.where(usable).select(F.col("vec_id").cast("long"), "embedding")
    first = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    vectors = keep(vectors.withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= k + 1).drop("place"), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    total, most = vectors.agg(F.count(F.lit(1)), F.max(norm)).first()
    if total == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = queries.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    asked = keep(asked.withColumn("hash", F.xxhash64("embedding")), "queries")
    width = max(longest(vectors, "embedding"), longest(asked, "embedding"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 32)) < int(SAMPLE / total * (1 << 32)) + 1
    sample = (vectors.where(drawn) if total > SAMPLE else vectors).orderBy("vec_id", "embedding").toArrow()
    index = Index(np.asarray(sample.column("vec_id")), matrix(sample.column("embedding").combine_chunks(), width), most, total, k)
    index.probes = _probes(vectors, index, spark.sparkContext.broadcast(index))
    shared = spark.sparkContext.broadcast(index)

    cell_rows = cell_rows or max(1, CELL_ENTRIES // width)
    cells = -(-total // min(cell_rows, max(4096, total // 16)))
    one_each = asked.groupBy("hash", "embedding").agg(F.min("vec_id").alias("asker"))
    element = table.schema["embedding"].dataType.simpleString()
    guessed = keep(one_each.mapInArrow(_guess(shared), f"hash long, embedding {element}, asker long, reach float, ids array<long>, scores array<double>"), "guesses")
    everywhere = guessed.select(F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"), F.lit(True).alias("asked"),
                                F.col("asker").alias("vec_id"), "embedding", "reach")
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int").alias("cell"), F.lit(False).alias("asked"), "vec_id", "embedding",
                           F.lit(0.0).cast("float").alias("reach"))
    found = dealt.unionByName(everywhere).repartition(cells, "cell").sortWithinPartitions("cell", "asked") \
        .mapInArrow(_scan(shared), "asker long, vec_id long, score double")
    first = guessed.select("asker", F.explode(F.arrays_zip("ids", "scores")).alias("one")).select("asker", "one.ids", "one.scores")
    found = found.union(first).groupBy("asker", "vec_id").agg(F.max("score").alias("score"))
    askers = asked.withColumnRenamed("vec_id", "query_id").join(guessed, ["hash", "embedding"]).select("query_id", "asker")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return askers.join(found, "asker").where(F.col("vec_id") != F.col("query_id")) \
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = load_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(table, table.where(F.col("vec_id") % 20 == 0))
