"""Gradient-boosted trees over binned features.

Features are binned once: numbers at quantiles, texts by level, and missing or
unseen values apart.  A row is then a few bytes, so a shard of ``SHARD_ROWS`` rows
fits in one task, which boosts it round by round from sums of gradients per node,
feature and bin.  Larger tables are dealt into several shards by row key, and the
model is the mean of the shards' models.  Boosting in step across tasks would take
one Spark job per tree level, thousands for one fit.  Shards and models (folds,
presets) are fitted in parallel and independently, so a lost executor costs only the
shards that it held.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 250_000
NUMBER_BINS = 63
TEXT_BINS = 254


@dataclass(frozen=True)
class Boosting:
    """How to boost.  ``loss`` is squared, logistic or exponential (with labels 0 and 1).

    With held-out rows the best round is the one with the least loss on them, or with
    the largest ROC AUC if ``by_auc``; ``patience`` rounds without a better one end the fit.
    """
    rounds: int = 500
    rate: float = 0.05
    depth: int = 6
    loss: str = "squared"
    by_auc: bool = False
    patience: int | None = None
    row_share: float = 1.0
    column_share: float = 1.0
    smoothing: float = 1.0
    least_weight: float = 1.0
    seed: int = 46


@dataclass(frozen=True)
class Bins:
    """Edges of number columns and levels of text columns; code 0 is missing or unseen."""
    edges: dict[str, list[float]]
    levels: dict[str, list[str]]

    def codes(self, batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((batch.num_rows, len(self.edges) + len(self.levels)), np.uint8)
        for i, (name, edges) in enumerate(self.edges.items()):
            values = np.asarray(batch.column(name), np.float64)
            out[:, i] = np.where(np.isnan(values), 0, np.searchsorted(edges, values) + 1)
        for i, (name, levels) in enumerate(self.levels.items(), start=len(self.edges)):
            found = pc.index_in(batch.column(name), pa.array(levels, pa.string()))
            out[:, i] = np.asarray(pc.fill_null(found, -1)) + 1
        return out


@dataclass(frozen=True)
class Trees:
    """Trees of one shard, in order; every tree is complete, so a node that isn't split sends all rows left."""
    base: float
    feature: np.ndarray     # round, node
    left: np.ndarray        # round, node, bin: whether the bin goes left
    value: np.ndarray       # round, leaf; the rate is included
    errors: np.ndarray      # round

    def margins(self, codes: np.ndarray, rounds: int) -> np.ndarray:
        out = np.full(len(codes), self.base)
        for feature, left, value in zip(self.feature[:rounds], self.left[:rounds], self.value[:rounds]):
            out += value[_leaf(codes, feature, left)]
        return out


@dataclass(frozen=True)
class BoostedModel:
    """The mean of the shards' models up to the best round."""
    bins: Bins
    settings: Boosting
    shards: list[Trees]
    rounds: int

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        """Predicted values, or probabilities of class 1."""
        codes = self.bins.codes(batch)
        margin = np.mean([s.margins(codes, self.rounds) for s in self.shards], axis=0)
        if self.settings.loss == "squared":
            return margin
        return 1 / (1 + np.exp(-(margin if self.settings.loss == "logistic" else 2 * margin)))


def _leaf(codes: np.ndarray, feature: np.ndarray, left: np.ndarray) -> np.ndarray:
    rows, node, first = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
    while first < len(feature):
        at = first + node
        right = ~left[at, codes[rows, feature[at]]]
        first, node = 2 * first + 1, 2 * node + right
    return node


def fit_bins(rows: DataFrame, numbers: Sequence[str], texts: Sequence[str], by: str = "model") -> dict[int, Bins]:
    """Quantile edges and most common levels for each value of ``by``."""
    share = [i / NUMBER_BINS for i in range(1, NUMBER_BINS)]
    counted = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in numbers]
    cuts = rows.groupBy(by).agg(*[F.percentile_approx(c, share).alias(n) for n, c in zip(numbers, counted)]).collect()
    levels: dict[tuple[int, str], list[str]] = {}
    if texts:
        cells = rows.select(by, F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("level")) for c in texts])).alias("cell"))
        order = Window.partitionBy(by, "name").orderBy(F.col("count").desc(), "level")
        common = cells.select(by, "cell.*").where("level is not null").groupBy(by, "name", "level").count() \
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXT_BINS)
        for r in common.orderBy(by, "name", "level").collect():
            levels.setdefault((r[by], r["name"]), []).append(r.level)
    return {r[by]: Bins({n: sorted(set(r[n] or [])) for n in numbers}, {c: levels.get((r[by], c), []) for c in texts}) for r in cuts}


def fit(rows: DataFrame, numbers: Sequence[str], texts: Sequence[str], target: Column, key: Column,
        settings: Mapping[int, Boosting], held: Column | None = None, bins: dict[int, Bins] | None = None) -> dict[int, BoostedModel]:
    """One model for each value of the column ``model``, which says which rows train it.

    Rows with ``held`` true only choose the round.  ``key`` orders rows and draws
    samples, so that a fit doesn't depend on how rows are stored; equal keys give
    equal draws.  Rows without a target take no part.  A model needs one row at least.
    """
    held = F.coalesce(held, F.lit(False)) if held is not None else F.lit(False)
    rows = rows.where(target.isNotNull()).select(F.col("model").cast("int"), *[F.col(c).cast("double") for c in numbers],
                                                 *[F.col(c).cast("string") for c in texts], target.cast("double").alias("_target"),
                                                 held.alias("_held"), F.xxhash64(key).alias("_draw"))
    bins = bins or fit_bins(rows.where(~F.col("_held")), numbers, texts)
    sizes = {r.model: r["count"] for r in rows.groupBy("model").count().collect()}
    first, parts = {}, 0
    for m in sorted(sizes):
        first[m] = parts
        parts += -(-sizes[m] // SHARD_ROWS)
    starts = F.create_map(*[F.lit(x) for m in first for x in (m, first[m])])
    counts = F.create_map(*[F.lit(x) for m in first for x in (m, -(-sizes[m] // SHARD_ROWS))])
    rows = rows.withColumn("_shard", (starts[F.col("model")] + F.pmod("_draw", counts[F.col("model")])).cast("int"))
    columns = len(numbers) + len(texts)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = np.asarray(batch.column("model"))
            codes = np.zeros((batch.num_rows, columns), np.uint8)
            for m in np.unique(models):
                mine = np.flatnonzero(models == m)
                codes[mine] = bins[m].codes(batch.take(pa.array(mine)))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * columns
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("model", "_shard", "_draw", "_target", "_held")], packed],
                                             ["model", "shard", "draw", "target", "held", "codes"])

    def boost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if shard is None:
            return
        shard = shard.sort_by([("draw", "ascending"), ("target", "ascending"), ("codes", "ascending")]).combine_chunks()
        codes = np.frombuffer(b"".join(shard.column("codes").to_pylist()), np.uint8).reshape(-1, columns)
        m = shard.column("model")[0].as_py()
        trees = boost_shard(codes, np.arange(columns) >= len(numbers), *[np.asarray(shard.column(c)) for c in ("target", "held", "draw")], settings[m])
        for r in range(max(len(trees.errors), 1)):
            some = slice(r, r + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([m], pa.int32()), pa.array([shard.column("shard")[0].as_py()], pa.int32()), pa.array([r], pa.int32()), pa.array([trees.base]),
                pa.array([trees.feature[some].astype(np.int16).tobytes()]), pa.array([np.packbits(trees.left[some]).tobytes()]),
                pa.array([trees.value[some].tobytes()]), pa.array(trees.errors[some].tolist() or [None], pa.float64())],
                ["model", "shard", "round", "base", "feature", "goes_left", "value", "error"])

    coded = rows.mapInArrow(code, "model int, shard int, draw long, target double, held boolean, codes binary")
    grown = coded.repartitionById(max(parts, 1), "shard").mapInArrow(
        boost, "model int, shard int, round int, base double, feature binary, goes_left binary, value binary, error double").collect()
    return {m: _assemble(sorted((r for r in grown if r.model == m), key=lambda r: (r.shard, r["round"])), settings[m], bins[m]) for m in sizes}


def _assemble(rows: list, settings: Boosting, bins: Bins) -> BoostedModel:
    shards = []
    for shard in sorted({r.shard for r in rows}):
        own = [r for r in rows if r.shard == shard and r.error is not None]
        nodes = 2 ** settings.depth - 1
        base = next(r.base for r in rows if r.shard == shard)
        shards.append(Trees(base, np.frombuffer(b"".join(r.feature for r in own), np.int16).reshape(len(own), nodes),
                            np.array([np.unpackbits(np.frombuffer(r.goes_left, np.uint8))[:nodes * 256] for r in own], bool).reshape(len(own), nodes, 256),
                            np.frombuffer(b"".join(r.value for r in own)).reshape(len(own), nodes + 1), np.array([r.error for r in own])))
    common = min(len(s.errors) for s in shards)
    errors = np.nanmean([s.errors[:common] for s in shards], axis=0) if not all(np.isnan(s.errors).all() for s in shards) else None
    return BoostedModel(bins, settings, shards, common if errors is None or not common else int(np.nanargmin(errors)) + 1)


def boost_shard(codes: np.ndarray, is_text: np.ndarray, target: np.ndarray, held: np.ndarray, draw: np.ndarray, s: Boosting) -> Trees:
    """Boost the rows of one shard; ``errors`` are NaN without held-out rows."""
    train = ~held if not held.all() else held
    width, columns = int(codes.max(initial=0)) + 1, codes.shape[1]
    by_column = np.ascontiguousarray(codes[train].T)
    mean = float(target[train].mean())
    base = mean if s.loss == "squared" else float(np.log((mean + 1e-6) / (1 - mean + 1e-6))) if s.loss == "logistic" else 0.0
    margin, best, waited, grown, errors = np.full(len(codes), base), np.inf, 0, [], []
    for r in range(s.rounds):
        slope, weight = _gradients(target[train], margin[train], s.loss)
        if s.row_share < 1:
            mixed = (draw[train].view(np.uint64) ^ np.uint64((s.seed * 1_000_003 + r) * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            drawn = (mixed >> np.uint64(11)) < s.row_share * 2.0 ** 53
            slope, weight = slope * drawn, weight * drawn
        chosen = np.arange(columns)
        if s.column_share < 1:
            chosen = np.sort(np.random.default_rng([s.seed, r]).choice(columns, max(1, round(s.column_share * columns)), replace=False))
        feature, left, value = _grow(by_column, chosen, is_text, slope, weight, width, s)
        value *= s.rate
        margin += value[_leaf(codes, feature, left)]
        grown.append((feature, left, value))
        errors.append(_error(target[held], margin[held], s) if held.any() else np.nan)
        if errors[-1] < best:
            best, waited = errors[-1], 0
        else:
            waited += 1
        if held.any() and s.patience is not None and waited >= s.patience:
            break
    nodes = 2 ** s.depth - 1
    return Trees(base, np.array([g[0] for g in grown], np.int64).reshape(-1, nodes), np.array([g[1] for g in grown], bool).reshape(-1, nodes, 256),
                 np.array([g[2] for g in grown]).reshape(-1, nodes + 1), np.array(errors))


def _gradients(target: np.ndarray, margin: np.ndarray, loss: str) -> tuple[np.ndarray, np.ndarray]:
    if loss == "squared":
        return margin - target, np.ones(len(target))
    if loss == "logistic":
        p = 1 / (1 + np.exp(-margin))
        return p - target, np.maximum(p * (1 - p), 1e-12)
    side = 2 * target - 1
    weight = np.exp(-side * margin)
    weight *= len(weight) / weight.sum()
    return -side * weight, weight


def _error(target: np.ndarray, margin: np.ndarray, s: Boosting) -> float:
    if s.by_auc:
        values, place, count = np.unique(margin, return_inverse=True, return_counts=True)
        rank = np.cumsum(count) - (count - 1) / 2
        ones = target.sum()
        both = ones * (len(target) - ones)
        return float("nan") if both == 0 else -float((rank[place][target == 1].sum() - ones * (ones + 1) / 2) / both)
    if s.loss == "squared":
        return float(((margin - target) ** 2).mean())
    return float(np.logaddexp(0, -(2 * target - 1) * margin).mean())


def _sums(columns: np.ndarray, node: np.ndarray, slope: np.ndarray, weight: np.ndarray, nodes: int, width: int) -> np.ndarray:
    """Slopes and weights summed per node, column and bin."""
    sums, start = np.empty((2, nodes, len(columns), width)), node * width
    for i, codes in enumerate(columns):
        place = start + codes
        sums[0, :, i] = np.bincount(place, slope, nodes * width).reshape(nodes, width)
        sums[1, :, i] = np.bincount(place, weight, nodes * width).reshape(nodes, width)
    return sums


def _grow(columns: np.ndarray, chosen: np.ndarray, is_text: np.ndarray, slope: np.ndarray, weight: np.ndarray,
          width: int, s: Boosting) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree: for every node the feature and bins with the largest gain."""
    feature, left = np.zeros(2 ** s.depth - 1, np.int64), np.ones((2 ** s.depth - 1, 256), bool)
    if s.row_share < 1:
        drawn = np.flatnonzero(weight)
        columns, slope, weight = columns[:, drawn], slope[drawn], weight[drawn]
    seen = columns[chosen]
    rows, node = np.arange(columns.shape[1]), np.zeros(columns.shape[1], np.int64)
    for level in range(s.depth):
        nodes, first = 2 ** level, 2 ** level - 1
        g, h = _sums(seen, node, slope, weight, nodes, width)
        # Numbers keep the order of their bins; levels are ordered by their mean slope in the node.
        order = np.broadcast_to(np.arange(width), g.shape).copy()
        texts = is_text[chosen]
        order[:, texts] = np.argsort(g[:, texts] / (h[:, texts] + 10), axis=2, kind="stable")
        below_g, below_h = (np.cumsum(np.take_along_axis(x, order, 2), axis=2) for x in (g, h))
        all_g, all_h = below_g[:, :1, -1:], below_h[:, :1, -1:]
        above_h = all_h - below_h
        gain = sum(part ** 2 / (held + s.smoothing + 1e-12) * sign for part, held, sign in
                   ((below_g, below_h, 1), (all_g - below_g, above_h, 1), (all_g, all_h, -1)))
        gain[(below_h < s.least_weight) | (above_h < s.least_weight)] = 0
        best = gain.reshape(nodes, -1).argmax(axis=1)
        column, cut = np.divmod(best, width)
        split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
        feature[first:first + nodes] = chosen[column]
        place = np.empty((nodes, width), np.int64)
        np.put_along_axis(place, order[np.arange(nodes), column], np.arange(width)[None].repeat(nodes, 0), axis=1)
        left[first:first + nodes, :width] = (place <= cut[:, None]) | ~split[:, None]
        node = 2 * node + ~left[first + node, columns[feature[first + node], rows]]
    sums = np.bincount(node, slope, 2 ** s.depth), np.bincount(node, weight, 2 ** s.depth)
    return feature, left, -sums[0] / (sums[1] + s.smoothing + 1e-12)


def predict(rows: DataFrame, models: Mapping[int, BoostedModel], keep: Sequence[str], name: str = "prediction") -> DataFrame:
    """Columns ``keep`` and each row's prediction by the model that its column ``model`` names."""
    some = next(iter(models.values())).bins
    shared = rows.sparkSession.sparkContext.broadcast(dict(models))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    kept = [F.col(c).alias(f"_keep_{i}") for i, c in enumerate(keep)]
    frame = rows.select(F.col("model").cast("int"), *[F.col(c).cast("double") for c in some.edges], *[F.col(c).cast("string") for c in some.levels], *kept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, out = np.asarray(batch.column("model")), np.zeros(batch.num_rows)
            for m in np.unique(which):
                mine = np.flatnonzero(which == m)
                out[mine] = shared.value[m].predict(batch.take(pa.array(mine)))
            yield pa.RecordBatch.from_arrays([*[batch.column(f"_keep_{i}") for i in range(len(keep))], pa.array(out)], [*keep, name])
    return frame.mapInArrow(score, ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"`{name}` double"]))


def single(rows: DataFrame) -> DataFrame:
    """Rows that all belong to one model."""
    return rows.withColumn("model", F.lit(0))


def with_rounds(settings: Boosting, rounds: int) -> Boosting:
    return replace(settings, rounds=rounds, patience=None)
