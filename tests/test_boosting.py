import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from clientele.operators import boosting, kernels
from clientele.operators.boosting import Boosting
from clientele.operators.metrics import regression_metrics, roc_auc
from clientele.plans import boosted
from clientele.sources.tables import load_table


def shapes(spark, n=2000):
    """Made-up rows: a curve over x, shifted by a kind, with gaps in both."""
    x = F.when(F.col("id") % 11 != 0, F.pmod(F.col("id") * 37, F.lit(1000)) / 100)
    kind = F.when(F.col("id") % 13 != 0, F.concat(F.lit("k"), (F.col("id") % 5).cast("string")))
    y = F.sin(F.coalesce(x, F.lit(20.0))) + F.coalesce((F.ascii(F.substring(kind, 2, 1)) % 3), F.lit(7))
    return boosting.single(spark.range(n).select("id", x.alias("x"), kind.alias("kind"))).withColumn("y", y)


def rmse(rows, models, target="y"):
    return boosting.predict(rows, models, [target]).agg(F.sqrt(F.avg((F.col(target) - F.col("prediction")) ** 2))).first()[0]


@pytest.mark.parametrize("shard_rows", [10_000, 400])
def test_boosting_learns_curves_levels_and_gaps(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(boosting, "SHARD_ROWS", shard_rows)
    rows = shapes(spark)
    found = boosting.fit(rows.where("id % 4 != 0"), ["x"], ["kind"], F.col("y"), F.col("id"), {0: Boosting(rounds=150, rate=0.2, depth=4)})
    assert len(found[0].shards) == (1 if shard_rows == 10_000 else 4)
    assert rmse(rows.where("id % 4 = 0"), found) < 0.25
    unseen = boosting.single(spark.createDataFrame([(1.0, "never seen"), (None, None)], "x double, kind string"))
    assert boosting.predict(unseen, found, ["x"]).count() == 2


def test_a_fit_does_not_depend_on_how_rows_are_stored(spark):
    rows = shapes(spark, 500)
    settings = {0: Boosting(rounds=30, row_share=0.7, column_share=0.5)}
    one, other = (boosting.fit(r, ["x"], ["kind"], F.col("y"), F.col("id"), settings)[0].shards[0]
                  for r in (rows.repartition(7), rows.orderBy(F.col("id").desc()).coalesce(1)))
    assert (one.value == other.value).all() and (one.feature == other.feature).all()


def test_held_out_rows_choose_the_round_and_end_the_fit(spark):
    noisy = shapes(spark, 600).withColumn("y", F.col("y") + F.randn(3) * 2).cache()
    held = F.col("id") % 3 == 0
    found = boosting.fit(noisy, ["x"], ["kind"], F.col("y"), F.col("id"), {0: Boosting(rounds=400, rate=0.3, patience=20)}, held)[0]
    errors = found.shards[0].errors
    assert found.rounds == errors.argmin() + 1 and len(errors) == found.rounds + 20
    codes = found.bins.codes(noisy.where(held).select("x", "kind").toArrow().combine_chunks().to_batches()[0])
    y = np.array([r.y for r in noisy.where(held).select("y").collect()])
    assert errors[found.rounds - 1] == pytest.approx(((found.shards[0].margins(codes, found.rounds) - y) ** 2).mean())


def test_first_split_is_the_best_of_all_cuts():
    draw = np.random.default_rng(1)
    codes, target = draw.integers(0, 8, size=(300, 3)).astype(np.uint8), draw.normal(size=300)
    target += (codes[:, 1] > 4) * 1.5
    s = Boosting(rounds=1, rate=1.0, depth=1, smoothing=0.0)
    trees = boosting.boost_shard(codes, np.zeros(3, bool), target, np.zeros(300, bool), np.arange(300), s)
    cuts = {(f, c): sum(((target[m] - target[m].mean()) ** 2).sum() for m in (codes[:, f] <= c, codes[:, f] > c)) for f in range(3) for c in range(7)}
    feature, cut = min(cuts, key=cuts.get)
    assert trees.feature[0, 0] == feature and trees.left[0, 0, :8].tolist() == [b <= cut for b in range(8)]
    assert trees.value[0] + trees.base == pytest.approx([target[codes[:, feature] <= cut].mean(), target[codes[:, feature] > cut].mean()])


def test_kernel_machine_separates_rings(spark):
    angle, outer = F.col("id") * 0.7, F.col("id") % 2
    ring = spark.range(600).select("id", outer.cast("double").alias("label"), array_to_vector(F.array(F.cos(angle) * (1 + 2 * outer), F.sin(angle) * (1 + 2 * outer))).alias("features"))
    scored = kernels.svm_scores(ring.where("id % 5 != 0"), ring.where("id % 5 = 0"), "id").collect()
    assert all(r.prediction == r.label and 0 <= r.score <= 1 for r in scored) and len(scored) == 120


def test_a_fold_is_priced_without_its_own_prices(spark, tables, tmp_path):
    sales = load_table(spark, tables, "house_sales")
    quick = Boosting(rounds=40, row_share=0.8, column_share=0.8)
    priced = boosted.cross_validated_prices(sales, settings=quick).cache()
    first = {r.Id: r.predicted_price for r in priced.where("fold = 2").collect()}
    raised = sales.join(priced.select("Id", "fold"), "Id").withColumn("SalePrice", F.when(F.col("fold") == 2, F.col("SalePrice") * 9).otherwise(F.col("SalePrice"))) \
        .withColumn("Neighborhood", F.when(F.col("Id") == min(first), "only here").otherwise(F.col("Neighborhood"))).drop("fold")
    second = {r.Id: r.predicted_price for r in boosted.cross_validated_prices(raised, settings=quick).where("fold = 2").collect()}
    assert {i: p for i, p in first.items() if i != min(first)} == {i: p for i, p in second.items() if i != min(first)}
    errors = boosted.fold_errors(priced).collect()
    assert len(errors) == 6 and [e.n for e in errors if e.fold is None] == [priced.count()]


def test_churn_scores_and_report(spark, data_root, tmp_path):
    out = boosted.boosted_churn_model(spark, f"{data_root}/sf0.1", output=str(tmp_path / "churn"))
    assert roc_auc(out, "churn", "churn_probability").first().auc >= 0.75
    assert out.where("(churn_probability > 0.35) != (predicted = 1) or churn_probability not between 0 and 1").count() == 0
    assert spark.read.parquet(str(tmp_path / "churn")).count() == out.count()
    assert {r["class"] for r in spark.read.parquet(str(tmp_path / "churn_report")).collect()} == {"0", "1", "macro avg", "weighted avg", "accuracy"}


def test_slopes_are_summed_column_by_column():
    """One array over all rows and columns would take many times the memory of the codes."""
    draw = np.random.default_rng(5)
    codes, node, slope = draw.integers(0, 9, size=(4, 500)).astype(np.uint8), draw.integers(0, 3, size=500), draw.normal(size=500)
    g, h = boosting._sums(codes, node, slope, np.ones(500), 3, 9)
    for n, column, code in np.ndindex(3, 4, 9):
        rows = (node == n) & (codes[column] == code)
        assert h[n, column, code] == rows.sum() and g[n, column, code] == pytest.approx(slope[rows].sum())
