"""Language of a text by its nearest centroid.

A text is a vector of its byte trigrams, weighted by how rare each is, at unit
length.  Every language has several centroids, found by clustering its texts,
because prose, lists and short notes differ within one language.  The closest
centroid by cosine names the language; a text further from it than nearly all
texts that the language was learned from is marked as not recognised.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.hashing import chunks, text_bytes
from clientele.llm.store import keep
from clientele.sources.tables import load_table

DIMENSIONS = 4096
CENTROIDS = 4
TEXTS_PER_LANGUAGE = 400
ROWS_AT_ONCE = 512
UNKNOWN = "und"

_draw = np.random.default_rng(3)
_TABLES = _draw.integers(0, DIMENSIONS, (3, 256)).astype(np.int32)
_FOLDED = np.array([c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)], np.uint8)
_BLANK = int(_TABLES[0, 32] ^ _TABLES[1, 32] ^ _TABLES[2, 32])


class LanguageModel(NamedTuple):
    """Rarity of each trigram bucket, and per centroid its language, vector and least similarity."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row of trigram counts per text; anything but letters counts as a space."""
    data, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    spread = np.full(len(data) + 2 * len(texts) + 2, 32, np.uint8)
    spread[np.arange(len(data)) + 2 * rows + 2] = _FOLDED[data]
    grams = _TABLES[0][spread[:-2]] ^ _TABLES[1][spread[1:-1]] ^ _TABLES[2][spread[2:]]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets) + 2)
    counts = np.bincount(owner * DIMENSIONS + grams[:len(owner)], minlength=len(texts) * DIMENSIONS)
    counts = counts.reshape(len(texts), DIMENSIONS).astype(np.float32)
    counts[:, _BLANK] = 0
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, count: int = CENTROIDS) -> np.ndarray:
    """Centroids of unit vectors by cosine: begun at texts far from each other, moved until no text changes place."""
    chosen = [int((vectors @ vectors.mean(0)).argmax())]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centroids, place = vectors[chosen], None
    while True:
        nearest = (vectors @ centroids.T).argmax(1)
        if place is not None and (nearest == place).all():
            return centroids
        place = nearest
        centroids = _unit(np.stack([vectors[place == i].mean(0) if (place == i).any() else centroids[i] for i in range(len(centroids))]))


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``labelled`` (text, lang), at most ``texts_per_language`` whole texts of each language.

    The sample is the texts of lowest hash.  None when no row has both values.
    """
    usable = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("place"))
    shares = usable.groupBy("lang").agg(F.count("*").alias("all"))
    # One row per language is broadcast; a hash cut-off then keeps about twice what is needed where the texts are read.
    near = usable.join(F.broadcast(shares), "lang") \
        .where((F.pmod("place", F.lit(1 << 30)) / (1 << 30)) * F.col("all") <= 2 * texts_per_language)

    def first(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["place"])[:texts_per_language][["lang", "text"]]

    sample = keep(near.select("lang", "text", "place").groupBy("lang").applyInPandas(first, "lang string, text string"), "language-sample")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, count = np.zeros(DIMENSIONS), 0
        for batch in chunks(batches):
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                seen += (trigram_counts(batch.column("text").slice(i, ROWS_AT_ONCE)) > 0).sum(0)
            count += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()], pa.binary()), pa.array([count], pa.int64())], ["seen", "count"])

    parts = sample.select("text").mapInArrow(frequencies, "seen binary, count long").collect()
    seen, count = sum(np.frombuffer(p["seen"]) for p in parts), sum(p["count"] for p in parts)
    if not count:
        return None
    rarity = np.log((1 + count) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(np.concatenate([trigram_counts(pa.array(rows["text"][i:i + ROWS_AT_ONCE], pa.string()))
                                        for i in range(0, len(rows), ROWS_AT_ONCE)]) * rarity)
        centroids = _cluster(vectors)
        alike = vectors @ centroids.T
        least = [float(np.quantile(alike[alike.argmax(1) == i, i], 0.01)) if (alike.argmax(1) == i).any() else 0.0
                 for i in range(len(centroids))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centroids], "least": least})

    learned = sorted(sample.groupBy("lang").applyInPandas(learn, "lang string, centroid binary, least double").collect())
    return LanguageModel(rarity, [r["lang"] for r in learned], np.stack([np.frombuffer(r["centroid"], np.float32) for r in learned]),
                         np.array([r["least"] for r in learned]))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score (cosine to the nearest centroid) and whether the text is ``recognised``.

    Texts without a letter, and null ones, are ``und`` with score 0, as is
    every text when nothing was learned.  Only doc_id and text are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for i in range(0, chunk.num_rows, ROWS_AT_ONCE):
                batch = chunk.slice(i, ROWS_AT_ONCE)
                alike = _unit(trigram_counts(batch.column("text")) * model.rarity) @ model.centroids.T
                best = alike.argmax(1)
                score = np.clip(alike[np.arange(len(best)), best].astype(float), 0, 1)
                letters = np.asarray(batch.column("letters").to_pylist(), bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([model.languages[b] if has else UNKNOWN for b, has in zip(best, letters)]),
                     pa.array(np.where(letters, score, 0.0)), pa.array(letters & (score >= model.least[best]))],
                    ["doc_id", "lang_pred", "score", "recognised"])

    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("recognised"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col("doc_id").cast("long"), "text", letters) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double, recognised boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "recognised")
