"""Sums over common raters for every pair of items, without joining the ratings to themselves.

Items are numbered and cut into blocks.  A task holds the sums of one pair of blocks
in fixed arrays and reads the ratings of those blocks user by user, so the pairs
that a busy user makes are added up where they arise and never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
ROWS_PER_TASK = 2_000_000
PAIRS_AT_ONCE = 2_000_000
SUMS = ("n", "x", "y", "xx", "yy", "xy")


def pair_sums(ratings: DataFrame, items: int, block: int = BLOCK, rows_per_task: int = ROWS_PER_TASK, at_once: int = PAIRS_AT_ONCE,
              firsts: int | None = None) -> DataFrame:
    """(first, second, n, x, y, xx, yy, xy) of all item pairs with common users, first < second.

    ``ratings`` has user, item (0 to ``items`` - 1) and value, each user and item
    once.  n counts common users; x and y sum the values of the first and the second
    item over them, xx, yy and xy their products.  Each row is read once per block of
    items, so ``items`` should be bounded.  With ``firsts`` only pairs whose first item
    is below it are made.
    """
    firsts = items if firsts is None else firsts
    blocks = max(1, -(-items // block))
    cells = [(a, b) for a in range(max(1, -(-firsts // block))) for b in range(a, blocks)]
    of_block = [[i for i, cell in enumerate(cells) if a in cell] for a in range(blocks)]
    salts = 1 + ratings.count() * 2 // max(blocks, 1) // rows_per_task
    own = F.array(*[F.array(*[F.lit(i) for i in own]) for own in of_block])
    dealt = ratings.select("user", F.col("item").cast("int"), F.col("value").cast("double"),
                           F.explode(own[(F.col("item") / block).cast("int")]).alias("cell")) \
        .withColumn("part", (F.col("cell") * salts + F.pmod(F.xxhash64("user"), F.lit(salts))).cast("int"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sums, held = None, np.zeros((len(SUMS), block * block)), []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cell = cells[batch.column("cell")[0].as_py()]
            held.append([np.asarray(batch.column(c)) for c in ("user", "item", "value")])
            user, item, value = (np.concatenate(c) for c in zip(*held))
            last = int(np.searchsorted(user, user[-1]))
            _add(sums, user[:last], item[:last], value[:last], cell, block, at_once, firsts)
            held = [[user[last:], item[last:], value[last:]]]
        if cell is None:
            return
        _add(sums, *held[0], cell, block, at_once, firsts)
        some = np.flatnonzero(sums[0])
        for i in range(0, len(some), 100_000):
            place = some[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array((place // block + cell[0] * block).astype(np.int32)), pa.array((place % block + cell[1] * block).astype(np.int32)),
                                              pa.array(sums[0, place].astype(np.int64)), *[pa.array(s[place]) for s in sums[1:]]], ["first", "second", *SUMS])

    found = dealt.repartitionById(len(cells) * salts, "part").sortWithinPartitions("user", "item") \
        .mapInArrow(add, "first int, second int, n long, x double, y double, xx double, yy double, xy double")
    return found if salts == 1 else found.groupBy("first", "second").agg(*[F.sum(c).alias(c) for c in SUMS])


def _add(sums: np.ndarray, user: np.ndarray, item: np.ndarray, value: np.ndarray, cell: tuple[int, int], block: int, at_once: int,
         firsts: int) -> None:
    """Add all pairs of each user's rows, which follow each other in the order of items."""
    ends = np.searchsorted(user, user, "right")
    later = np.where(item < firsts, ends - np.arange(len(user)) - 1, 0)
    total, first = np.cumsum(later), 0
    while first < len(user):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + at_once, "right")))
        count = later[first:last]
        one = np.repeat(np.arange(first, last), count)
        other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
        inside = (item[one] // block == cell[0]) & (item[other] // block == cell[1])
        one, other = one[inside], other[inside]
        place = item[one] % block * block + item[other] % block
        x, y = value[one], value[other]
        for row, weights in zip(sums, (None, x, y, x * x, y * y, x * y)):
            row += np.bincount(place, weights, block * block)
        first = last


def correlation() -> Column:
    """Pearson correlation from the sums of a pair; null where a side is constant but for rounding."""
    n, x, y, xx, yy, xy = (F.col(c) for c in SUMS)
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    return F.when((spread_x > 1e-12 * n * xx) & (spread_y > 1e-12 * n * yy), (n * xy - x * y) / F.sqrt(spread_x) / F.sqrt(spread_y))
