"""Support vectors with a Gaussian kernel, as a linear machine on random Fourier features."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def fourier_features(rows: DataFrame, dimensions: int, gamma: float, count: int = 200, seed: int = 46) -> DataFrame:
    """Replace ``features`` by cosines whose inner products come close to exp(-gamma * squared distance)."""
    draw = np.random.default_rng(seed)
    turns, starts = draw.normal(scale=(2 * gamma) ** 0.5, size=(dimensions, count)), draw.uniform(0, 2 * np.pi, count)

    @F.pandas_udf(ArrayType(DoubleType()))
    def lift(x: pd.Series) -> pd.Series:
        return pd.Series(list((2 / count) ** 0.5 * np.cos(np.stack(x.to_numpy()) @ turns + starts))) if len(x) else x
    return rows.withColumn("features", array_to_vector(lift(vector_to_array("features"))))


def svm_scores(train: DataFrame, test: DataFrame, key: str, gamma: float | None = None, penalty: float = 0.001, rounds: int = 30) -> DataFrame:
    """``test`` with ``score``, the probability of label 1, and ``prediction``.

    Both tables have standardized ``features`` and ``label``; ``gamma`` is one over
    their number by default.  A quarter of the training rows, chosen by key, turns
    distances from the margin into probabilities and takes no part in the fit.
    """
    dimensions = len(train.select(vector_to_array("features").alias("x")).first().x)
    gamma = gamma or 1 / dimensions
    lifted = fourier_features(train, dimensions, gamma).withColumn("_part", F.pmod(F.xxhash64(F.lit("margin"), key), F.lit(4))).cache()
    machine = LinearSVC(labelCol="label", regParam=penalty, maxIter=rounds, tol=1e-3, rawPredictionCol="_raw", predictionCol="_side").fit(lifted.where("_part != 0"))

    def distance(rows: DataFrame) -> DataFrame:
        placed = machine.transform(rows)
        return placed.withColumn("_margin", F.array(vector_to_array("_raw")[1])).withColumn("_margin", array_to_vector("_margin"))
    curve = LogisticRegression(labelCol="label", featuresCol="_margin", probabilityCol="_chance", rawPredictionCol="_logit").fit(distance(lifted.where("_part = 0")))
    lifted.unpersist()
    scored = curve.transform(distance(fourier_features(test, dimensions, gamma)))
    return scored.withColumn("score", vector_to_array("_chance")[1]).drop("_raw", "_side", "_margin", "_logit", "_chance")
