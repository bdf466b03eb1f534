"""Model metrics computed as aggregations: confusion counts, exact ROC AUC,
per-class reports, regression errors and corrected p-values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.ranking import global_row_number, midranks


def _safe(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def binary_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """tp, fp, tn, fn with accuracy, precision, recall and F1 (zero denominators give 0)."""
    y, p = F.col(label), F.col(pred)
    counts = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                    F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "tp", "fp", "tn", "fn",
        _safe(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _safe(tp, tp + fp).alias("precision"),
        _safe(tp, tp + fn).alias("recall"),
        _safe(2 * tp, 2 * tp + fp + fn).alias("f1"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    Scores are first reduced to (value, positives, negatives) counts, then
    a skew-safe running total gives each value's midrank.
    """
    counts = (df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(score).cast("double").alias("v"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos"))
              .withColumn("g", F.lit(0)))
    ranked = midranks(counts, ["g"], "v", "n")
    agg = ranked.agg(F.sum("pos").alias("positives"), (F.sum("n") - F.sum("pos")).alias("negatives"),
                     F.sum(F.col("pos") * F.col("midrank")).alias("rank_sum"))
    pos, neg = F.col("positives"), F.col("negatives")
    auc = (F.col("rank_sum") - pos * (pos + 1) / 2.0) / (pos * neg)
    return agg.select(F.coalesce(pos, F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce(neg, F.lit(0)).cast("bigint").alias("negatives"),
                      F.when((pos > 0) & (neg > 0), auc).alias("auc"))


def grouped_binary_metrics(df: DataFrame, by: Sequence[str], label: str, pred: str, score: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and exact ROC AUC per group, for all groups in the same passes.

    The area is null in groups with one class.
    """
    y, p = F.col(label), F.col(pred)
    tp = F.count_if((y == 1) & (p == 1))
    plain = df.groupBy(*by).agg(F.avg((y == p).cast("int")).alias("accuracy"), _safe(tp, F.count_if(p == 1)).alias("precision"),
                                _safe(tp, F.count_if(y == 1)).alias("recall"),
                                _safe(2 * tp, F.count_if(p == 1) + F.count_if(y == 1)).alias("f1"))
    counts = df.groupBy(*by, F.col(score).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"), F.count_if(y == 1).alias("_pos"))
    pos, n = F.sum("_pos"), F.sum("_c")
    area = midranks(counts, by, "_v", "_c").groupBy(*by).agg(
        F.try_divide(F.sum(F.col("_pos") * F.col("midrank")) - pos * (pos + 1) / 2.0, pos * (n - pos)).alias("roc_auc"))
    return plain.join(area, list(by))


def class_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro, weighted and accuracy rows."""
    spark = df.sparkSession
    pairs = df.groupBy(F.col(label).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    true_n = pairs.groupBy(F.col("t").alias("class")).agg(F.sum("n").alias("support"))
    pred_n = pairs.groupBy(F.col("p").alias("class")).agg(F.sum("n").alias("predicted"))
    hits = pairs.filter(F.col("t") == F.col("p")).select(F.col("t").alias("class"), F.col("n").alias("tp"))
    per = (true_n.join(pred_n, "class", "full").join(hits, "class", "left")
           .fillna(0, ["support", "predicted", "tp"]))
    per = per.select("class",
                     _safe(F.col("tp"), F.col("predicted")).alias("precision"),
                     _safe(F.col("tp"), F.col("support")).alias("recall"),
                     _safe(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
                     F.col("support").cast("bigint").alias("support"), "tp")
    tot = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("hits"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    t = F.col("total")
    acc = _safe(F.col("hits"), t)
    summary = tot.select(F.explode(F.array(
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), t.cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), _safe(F.col("wp"), t).alias("precision"),
                 _safe(F.col("wr"), t).alias("recall"), _safe(F.col("wf"), t).alias("f1"),
                 t.cast("bigint").alias("support")),
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), t.cast("bigint").alias("support")),
    )).alias("e")).select("e.*")
    del spark
    return per.drop("tp").unionByName(summary)


def regression_metrics(df: DataFrame, actual: str, pred: str) -> DataFrame:
    """n, R-squared, MSE, RMSE and MAE in one aggregation."""
    y, p = F.col(actual).cast("double"), F.col(pred).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
                 F.sum(F.abs(y - p)).alias("sae"), F.var_pop(y).alias("vy"))
    n = F.col("n")
    mse = F.col("sse") / n
    return agg.select(n.cast("bigint").alias("n"),
                      (F.lit(1.0) - F.col("sse") / (F.col("vy") * n)).alias("r2"),
                      mse.alias("mse"), F.sqrt(mse).alias("rmse"), (F.col("sae") / n).alias("mae"))


def false_discovery(df: DataFrame, p: str, key: Sequence[str], name: str = "q_value", block: int = 100_000) -> DataFrame:
    """Add Benjamini-Hochberg q-values of the p-values ``p``, corrected over the whole table.

    A q-value is the smallest of n * p / rank over this and all larger
    p-values.  That minimum is taken inside blocks of consecutive ranks and
    carried over through one row per block, so no task sees the whole table.
    """
    ranked = global_row_number(df, [p, *key], "_rank").withColumn("_block", F.floor((F.col("_rank") - 1) / block))
    total = ranked.agg(F.count(F.lit(1)).alias("_n"))
    raw = ranked.crossJoin(F.broadcast(total)).withColumn("_raw", F.col("_n") * F.col(p) / F.col("_rank"))
    # Spark goes through the whole rest of a window for every row if a frame reaches to its end, so ranks are read backwards.
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = raw.groupBy("_block").agg(F.min("_raw").alias("_least")).select("_block", F.min("_least").over(later).alias("_beyond"))
    onward = Window.partitionBy("_block").orderBy(F.desc("_rank")).rowsBetween(Window.unboundedPreceding, 0)
    # Rounding must not push a q-value below its p-value.
    q = F.greatest(F.col(p), F.least(F.lit(1.0), F.min("_raw").over(onward), F.col("_beyond")))
    return raw.join(beyond, "_block").withColumn(name, q).drop("_rank", "_block", "_n", "_raw", "_beyond")
