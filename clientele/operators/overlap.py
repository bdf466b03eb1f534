"""Users who rated the same movies, and what they rated, without a row for every common rating.

Joining users through their common movies makes a row for each pair of raters of
each movie, which grows with the square of the users.  Here both sides are cut into
blocks of rows, a task gets one block of each, and common ratings are added up in
its arrays.  Only the pairs or scores asked for leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.session import checkpoint_once

COLUMNS = ("owner", "item", "value")
KINDS = {"owner": np.int64, "item": np.int64, "value": np.float64, "times": np.float64}
BLOCK_ROWS = 500_000
WIDE_BLOCK_ROWS = 4_000_000
ROWS_OUT = 100_000
TARGETS_PER_PART = 16


def _stored(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row with the number of entries and every column as compressed bytes."""
    size = len(next(iter(columns.values())))
    cut = [pa.array([pa.compress(np.ascontiguousarray(c), "zstd", asbytes=True)], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array([size]), *cut], ["size", *columns])


def _opened(row: dict, names: Sequence[str]) -> dict[str, np.ndarray]:
    """The columns that ``_stored`` compressed."""
    return {c: np.frombuffer(pa.decompress(row[c], row["size"] * 8, "zstd"), KINDS[c]) for c in names}


def _schema(names: Sequence[str]) -> str:
    return ", ".join(["size long", *[f"{c} binary" for c in names]])


def packed(rows: DataFrame, key: str, blocks: int, added: bool = False) -> DataFrame:
    """One row per block: its owners, items and values as compressed arrays, sorted by owner and item.

    ``rows`` has these three columns, and rows with equal ``key`` share a block.  With ``added``
    the rows of equal owner and item become one, with the sum of their values and in ``times`` their number.
    """
    names = (*COLUMNS, "times") if added else COLUMNS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[batch.column(c).to_numpy(zero_copy_only=False) for c in COLUMNS] for batch in batches if batch.num_rows]
        if held:
            owner, item, value = (np.concatenate(c) for c in zip(*held))
            held.clear()
            order = np.lexsort((item, owner))
            block = {"owner": owner[order], "item": item[order], "value": value[order].astype(np.float64)}
            yield _stored(dict(zip(names, _added_up(block))) if added else block)

    cut = rows.select(F.col("owner").cast("long"), F.col("item").cast("long"), F.col("value").cast("double"),
                      F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"))
    return checkpoint_once(cut.repartitionById(blocks, "block").mapInArrow(pack, _schema(names)))


def crossed(left: DataFrame, right: DataFrame, work: Callable[[dict, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``work`` on every pair of a left and a right block, both as made by ``packed``.

    ``work`` gets both blocks as arrays by column name, sorted by owner and item.
    Every row is shuffled and stored once, however many blocks its own
    one meets: tasks read the stored blocks.
    """
    names = {name: [c for c in table.columns if c != "size"] for name, table in (("left", left), ("right", right))}

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct("size", *names[name]).alias(name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                yield from work(*[_opened(pair[name], names[name]) for name in ("left", "right")])

    return side(left, "left").hint("shuffle_replicate_nl").crossJoin(side(right, "right")).mapInArrow(run, schema)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted ``keys`` and where each begins, with the end of the last."""
    values, starts = np.unique(keys, return_index=True)
    return values, np.append(starts, len(keys))


def _slices(keys: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the rows of each key among the groups; equal where there are none."""
    at = np.searchsorted(values, keys)
    found = np.append(values, 0)[at] == keys
    found &= at < len(values)
    return np.where(found, starts[at], 0), np.where(found, starts[np.minimum(at + 1, len(starts) - 1)], 0)


def _added_up(rows: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, item, sum of values and number of rows for every owner and item of a sorted block."""
    owner, item = rows["owner"], rows["item"]
    starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (item[1:] != item[:-1])))
    return owner[starts], item[starts], np.add.reduceat(rows["value"], starts), np.diff(np.append(starts, len(owner))).astype(np.float64)


def _batches(parts: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of some ``ROWS_OUT`` rows from tuples of equally long arrays."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= ROWS_OUT:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
            held, rows = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)


def _correlations(place: np.ndarray, x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """Pearson correlation of x and y at each place; NaN with fewer than two known pairs or a constant side."""
    known = ~(np.isnan(x) | np.isnan(y))
    if not known.all():
        place, x, y = place[known], x[known], y[known]
    # Measured from one of its own values, a constant side has a spread of exactly zero.
    from_x, from_y = np.zeros(size), np.zeros(size)
    from_x[place], from_y[place] = x, y
    x, y = x - from_x[place], y - from_y[place]
    n, sx, sy, xx, yy, xy = (np.bincount(place, w, size) for w in (None, x, y, x * x, y * y, x * y))
    spread_x, spread_y = n * xx - sx * sx, n * yy - sy * sy
    varied = (n >= 2) & (spread_x > 1e-12 * n * xx) & (spread_y > 1e-12 * n * yy)
    return np.where(varied, (n * xy - sx * sy) / np.sqrt(np.where(varied, spread_x, 1)) / np.sqrt(np.where(varied, spread_y, 1)), np.nan)


def _matches(share: float, min_corr: float | None) -> Callable[[dict, dict], Iterator[tuple]]:
    """How to find, target by target, the users of a block who rated more than ``share`` of the target's movies."""
    def found(targets: dict, users: dict) -> Iterator[tuple]:
        ids, user = np.unique(users["owner"], return_inverse=True)
        by_movie = np.argsort(users["item"], kind="stable")
        user, value = user[by_movie], users["value"][by_movie]
        begin, end = _slices(targets["item"], *_groups(users["item"][by_movie]))
        owners, starts = _groups(targets["owner"])
        for target, a, b in zip(owners, starts[:-1], starts[1:]):
            rows = [slice(i, j) for i, j in zip(begin[a:b].tolist(), end[a:b].tolist())]
            raters = np.concatenate([user[r] for r in rows])
            shared = np.bincount(raters, minlength=len(ids))
            near = (shared > share * (b - a)) & (ids != target)
            chosen = np.flatnonzero(near)
            if len(chosen) == 0:
                continue
            common = np.flatnonzero(near[raters])
            number = np.cumsum(near) - 1
            theirs = np.concatenate([value[r] for r in rows])[common]
            ours = np.repeat(targets["value"][a:b], end[a:b] - begin[a:b])[common]
            corr = _correlations(number[raters[common]], ours, theirs, len(chosen))
            if min_corr is not None:
                alike = corr >= min_corr
                chosen, corr = chosen[alike], corr[alike]
            yield np.full(len(chosen), target), ids[chosen], shared[chosen], np.full(len(chosen), b - a), corr
    return found


def _rating_blocks(matrix: DataFrame, target_rows: DataFrame, block_rows: int) -> list[DataFrame]:
    """Blocks of the targets' rows and of all rows; those of one user share a block."""
    named = [F.col("userId").alias("owner"), F.col("movieId").alias("item"), F.col("rating").alias("value")]
    return [packed(rows.select(*named), "owner", 1 + rows.count() // most) for rows, most in ((target_rows, 2 * block_rows), (matrix, block_rows))]


def overlaps(matrix: DataFrame, target_rows: DataFrame, share: float, min_corr: float | None = None,
             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(target_user, userId, shared, target_movies, corr) of all others who rated more than ``share`` of a target's movies.

    Both tables hold userId, movieId and rating, each user and movie once.  With
    ``min_corr`` only pairs that correlate at least so much are returned.
    """
    found = _matches(share, min_corr)

    def work(targets: dict, users: dict) -> Iterator[pa.RecordBatch]:
        yield from _batches(found(targets, users), ["target_user", "userId", "shared", "target_movies", "corr"])

    pairs = crossed(*_rating_blocks(matrix, target_rows, block_rows), work,
                    "target_user long, userId long, shared long, target_movies long, corr double")
    return pairs.withColumn("corr", F.nanvl("corr", F.lit(None).cast("double")))


def packed_overlaps(matrix: DataFrame, target_rows: DataFrame, share: float, min_corr: float,
                    block_rows: int = BLOCK_ROWS, pairs_held: int = WIDE_BLOCK_ROWS) -> DataFrame:
    """The pairs of ``overlaps`` in blocks for ``weighted_means``: target, user and correlation, each target in one block.

    There are as many pairs as targets times users, but for a factor.  They
    leave the tasks that find them compressed, which takes a few bytes a pair, and never become rows.
    """
    found = _matches(share, min_corr)
    parts = 1 + target_rows.select("userId").distinct().count() // TARGETS_PER_PART

    def cut(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        owner, item, value = (np.concatenate(c) for c in zip(*held))
        part = (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
        order = np.argsort(part, kind="stable")
        numbers, starts = _groups(part[order])
        for number, a, b in zip(numbers, starts[:-1], starts[1:]):
            block = _stored({"owner": owner[order[a:b]], "item": item[order[a:b]], "value": value[order[a:b]]})
            yield block.append_column("part", pa.array([number]))

    def work(targets: dict, users: dict) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for target, user, _, _, corr in found(targets, users):
            held.append((target, user, corr))
            size += len(target)
            if size >= pairs_held:
                yield from cut(held)
                held, size = [], 0
        if size:
            yield from cut(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [_opened(row, COLUMNS) for batch in batches for row in batch.to_pylist()]
        if pieces:
            owner, item, value = (np.concatenate([piece[c] for piece in pieces]) for c in COLUMNS)
            pieces.clear()
            order = np.lexsort((item, owner))
            yield _stored({"owner": owner[order], "item": item[order], "value": value[order]})

    pieces = checkpoint_once(crossed(*_rating_blocks(matrix, target_rows, block_rows), work, f"{_schema(COLUMNS)}, part long"))
    blocks = 1 + (pieces.agg(F.sum("size")).first()[0] or 0) // pairs_held
    return checkpoint_once(pieces.repartitionById(blocks, (F.col("part") % blocks).cast("int")).drop("part").mapInArrow(merge, _schema(COLUMNS)))


def weighted_means(near: DataFrame, ratings: DataFrame, min_score: float, k: int, block_rows: int = WIDE_BLOCK_ROWS) -> DataFrame:
    """(target_user, movieId, score): candidates for each target's ``k`` best movies with a score above ``min_score``.

    A score is the mean of corr x rating over all rating rows of the target's
    neighbours in ``near``: rows (target_user, userId, corr) or the blocks of ``packed_overlaps``.
    A task sees all ratings of its movies and returns the ``k`` best of them, ties by movieId, for each of its targets.
    What a user gave one movie at different times is added up once, not for every target.
    """
    def work(pairs: dict, rated: dict) -> Iterator[pa.RecordBatch]:
        movies, movie = np.unique(rated["item"], return_inverse=True)
        value, times = rated["value"], rated["times"]
        begin, end = _slices(pairs["item"], *_groups(rated["owner"]))
        owners, starts = _groups(pairs["owner"])

        def found() -> Iterator[tuple]:
            for target, a, b in zip(owners, starts[:-1], starts[1:]):
                count = end[a:b] - begin[a:b]
                stop = np.cumsum(count)
                if stop[-1] == 0:
                    continue
                # Places of all rating rows of all neighbours, one after the other.
                rows = np.repeat(begin[a:b] - stop + count, count) + np.arange(stop[-1])
                seen = movie[rows]
                given = np.bincount(seen, times[rows], len(movies))
                score = np.bincount(seen, np.repeat(pairs["value"][a:b], count) * value[rows], len(movies)) / np.maximum(given, 1)
                good = np.flatnonzero(score > min_score)
                best = good[np.lexsort((good, -np.round(score[good], 9)))[:k]]
                if len(best):
                    yield np.full(len(best), target), movies[best], score[best]

        yield from _batches(found(), ["target_user", "movieId", "score"])

    rows = ratings.where("rating is not null").select(F.col("userId").alias("owner"), F.col("movieId").alias("item"), F.col("rating").alias("value"))
    if "size" not in near.columns:
        pairs = near.select(F.col("target_user").alias("owner"), F.col("userId").alias("item"), F.col("corr").alias("value"))
        near = packed(pairs, "owner", 1 + pairs.count() // block_rows)
    return crossed(near, packed(rows, "item", 1 + rows.count() // block_rows, added=True), work, "target_user long, movieId long, score double")
