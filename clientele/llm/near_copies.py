"""Near copies of documents by set sketches of five-word shingles.

A sketch keeps, for each of 120 registers, the smallest value that any shingle
draws there, on an exponential scale.  Registers agree about as often as the
sets overlap.  Documents that agree in a band of a few registers are candidates,
the fewer the lower the similarity that is asked for; the whole sketches of a candidate pair then give the likeliest overlap, and the
full shingle sets decide.

Documents with equal sets are one node.  Nodes that share bands form a
neighbourhood.  Inside it all pairs are weighed, block against block, but only
as many links as connect the nodes leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.components import connected
from clientele.llm.grouping import runs
from clientele.llm.hashing import chunks, mix, shingles, text_bytes, word_hashes
from clientele.llm.store import keep
from clientele.sources.tables import load_table

REGISTERS = 120
BLOCK_NODES = 256
BLOCK_SHINGLES = 1_000_000
BASE = 1.001
RATE = 20.0
SIMILARITY_PERCENT = 85
CORPUS_SIMILARITY_PERCENT = 80
MISSED = 1e-6


def least_set(percent: int) -> int:
    """Size below which sets only reach the similarity when they are equal."""
    return -(-percent // (100 - percent))


def least_estimate(percent: int) -> float:
    """Five standard errors of the estimate below the similarity."""
    return percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5


def band_length(percent: int) -> int:
    """Registers per band: as many as leave a pair of just that similarity without a common band once in a million times."""
    missed = lambda n: (1 - (percent / 100) ** n) ** (REGISTERS // n)
    return max((n for n in range(1, REGISTERS + 1) if REGISTERS % n == 0 and missed(n) <= MISSED), default=1)


def set_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers per set of hashes.

    Each element draws points at exponential distances and drops each into a
    random register; the smallest point of a register is then exponential and
    independent of the others.  Points past the value that all registers of a
    set of that size will have reached are never drawn.
    """
    sizes = np.array([len(s) for s in sets])
    lowest = np.full(len(sets) * REGISTERS, np.inf)
    elements = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), sizes)
    limits = ((np.log(REGISTERS) + 8) / sizes)[rows]
    times = np.zeros(len(elements))
    while len(elements):
        elements = mix(elements + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((elements >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        times = times - np.log(uniform) / REGISTERS
        alive = times <= limits
        elements, rows, times, limits = elements[alive], rows[alive], times[alive], limits[alive]
        register = ((elements & np.uint64(0x7FF)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(lowest, rows * REGISTERS + register, times)
    levels = np.floor(1 - np.log(lowest / RATE) / np.log(BASE))
    return np.clip(levels, 0, 65535).astype("<u2").reshape(-1, REGISTERS)


def estimate_overlap(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of pairs, given their registers and set sizes.

    A register is higher on the left with a probability that follows from the
    sizes and the similarity; the counts of higher, lower and equal registers
    are weighed over a grid of similarities.
    """
    higher, lower = (left > right).sum(1), (left < right).sum(1)
    u = left_size / (left_size + right_size)
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)[:, None]
    step = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = step(u[:, None] - v[:, None] * grid), step(v[:, None] - u[:, None] * grid)
    fit = higher[:, None] * np.log(up) + lower[:, None] * np.log(down) \
        + (REGISTERS - higher - lower)[:, None] * np.log(np.clip(1 - up - down, 1e-12, 1))
    return grid[np.arange(len(grid)), fit.argmax(1)]


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    hashes, rows, _, _ = word_hashes(*text_bytes(batch.column("text")))
    bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    return [np.unique(shingles(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]


def _names(sets: list[np.ndarray]) -> list[bytes | None]:
    """Sixteen bytes that tell sets apart, whatever order their elements came in; none for an empty set."""
    return [None if len(s) == 0 else np.array([s.sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes() for s in sets]


def sketch_documents(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, the name of its shingle set and, for sets that can have near copies, its registers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = _sets(batch)
            large = [i for i, s in enumerate(sets) if len(s) >= least_set(percent)]
            registers: list[bytes | None] = [None] * len(sets)
            if large:
                for i, row in zip(large, set_sketches([sets[i] for i in large])):
                    registers[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(_names(sets), pa.binary()),
                 pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "node", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, node binary, registers binary")


def _shingle_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with their sorted shingles, read from one document of each node."""
    extra = [c for c in members.columns if c != "doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = _sets(batch)
            yield pa.RecordBatch.from_arrays([pa.array(_names(sets), pa.binary()), *(batch.column(c) for c in extra),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["found", *extra, "shingles"])

    asked = members.withColumnRenamed("doc_id", "asked_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    read = texts.join(asked.hint("shuffle_hash"), texts["doc_id"].eqNullSafe(asked["asked_id"])).select("text", *extra)
    types = ", ".join(f"{name} {kind}" for name, kind in members.dtypes if name != "doc_id")
    return read.mapInArrow(run, f"found binary, {types}, shingles binary").where(F.col("found") == F.col("node")).drop("found") \
        .dropDuplicates(["node"])


def _similar(nodes: pa.Table, percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect what is connected among ``nodes``: fewer than there are nodes.

    Sketches rule out pairs that are surely too far apart, full sets decide on
    the others.  Where two blocks meet, pairs inside one block are left to the
    group in which that block meets itself.
    """
    names, sizes = nodes["node"].to_pylist(), np.asarray(nodes["n_shingles"])
    registers = np.frombuffer(b"".join(nodes["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
    sets = [np.frombuffer(s, np.uint64) for s in nodes["shingles"].to_pylist()]
    block, alone = np.asarray(nodes["block"]), nodes["left"][0] == nodes["right"][0]
    group, links = np.arange(len(names)), []
    for a in range(len(names) - 1):
        rest = np.arange(a + 1, len(names))
        rest = rest[(group[rest] != group[a]) & (alone | (block[rest] != block[a]))]
        rest = rest[100 * np.minimum(sizes[rest], sizes[a]) >= percent * np.maximum(sizes[rest], sizes[a])]
        if len(rest) == 0:
            continue
        near = estimate_overlap(registers[a][None], registers[rest], np.float64(sizes[a]), sizes[rest].astype(float)) >= least_estimate(percent)
        for b in rest[near]:
            if group[a] != group[b]:
                found = np.searchsorted(sets[a], sets[b])
                common = int((sets[a][np.minimum(found, len(sets[a]) - 1)] == sets[b]).sum())
                if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                    links.append((names[a], names[b]))
                    group[group == group[b]] = group[a]
    return links


def _banded(nodes: DataFrame, percent: int) -> DataFrame:
    """node and band: one row per band, the band's name being a hash of its registers."""
    length = band_length(percent)
    band = lambda b: F.xxhash64(b, F.substr("registers", b * 2 * length + 1, F.lit(2 * length)))
    return nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // length - 1)), band)).alias("band"))


def _neighbourhoods(nodes: DataFrame, percent: int) -> DataFrame:
    """node and neighbourhood: nodes that share a band, directly or through others, are in one."""
    bands = keep(_banded(nodes, percent), "bands")
    first = bands.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    return connected(bands.join(first, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))) \
        .withColumnRenamed("component", "neighbourhood")


def _links(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar nodes.

    A neighbourhood is cut into blocks of bounded size, and every two blocks
    meet in one group, so that no task holds a whole neighbourhood.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "meeting"):
            links = _similar(group, percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.binary()) for i in (0, 1)], ["a", "b"])

    near = keep(_neighbourhoods(nodes, percent), "neighbourhoods")
    members = nodes.join(near, "node")
    blocks = members.groupBy("neighbourhood").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    sets = keep(_shingle_sets(docs, members.join(blocks, "neighbourhood")), "shingle-sets")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}) \
        .withColumn("meeting", F.xxhash64("neighbourhood", "left", "right"))
    return placed.select("meeting", "node", "n_shingles", "registers", "shingles", "block", "left", "right") \
        .repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a binary, b binary")


def near_copy_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and ``kept``.

    Documents are linked when their sets of lower-cased five-word shingles
    overlap by at least ``percent`` (1 to 99); a text of fewer words is one shingle.  The
    component is the smallest doc_id that links lead to, and that document is
    kept.  Null and empty texts, and texts of white space, link with nothing.
    Equal texts share a component however short they are; rows that repeat a
    doc_id are judged by their own text.  Only doc_id and text are read.
    """
    sketches = keep(sketch_documents(docs, percent), "sketches")
    nodes = keep(sketches.where("registers is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles")), "nodes")
    components = connected(_links(docs, nodes, percent))
    ids = sketches.groupBy("node").agg(F.min("doc_id").alias("least"))
    least = ids.join(components, "node").groupBy("component").agg(F.min("least").alias("component_id"))
    named = components.join(least, "component").select("node", "component_id")
    labels = ids.join(named, "node", "left").select("node", F.coalesce("component_id", "least").alias("component_id"))
    rows = sketches.drop("registers").join(labels, "node", "left")
    alone = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", alone.alias("component_id"), (F.col("doc_id") == alone).alias("kept"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document."""
    return near_copy_groups(load_table(spark, tables_dir, "documents"))


def drop_near_copies(docs: DataFrame, percent: int = CORPUS_SIMILARITY_PERCENT) -> DataFrame:
    """``docs``, all columns, with one document of each near-copy group.

    Rows that repeat a kept doc_id stay with it, and rows without doc_id, which
    nothing can name, always stay.
    """
    copies = near_copy_groups(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
