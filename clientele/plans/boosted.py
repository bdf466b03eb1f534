"""Boosted-tree jobs: prices of listed houses, prices of sold houses by cross-validation, and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import boosting
from clientele.operators.boosting import Boosting
from clientele.operators.metrics import class_report, regression_metrics, roc_auc
from clientele.operators.splits import holdout, kfold, stratified_holdout
from clientele.plans.houses import GRADE_COLUMNS, GRADE_ORDER
from clientele.plans.models import HOUSE_NUMERIC, HOUSE_TEXT
from clientele.plans.subscribers import load_subscribers, parsed_charges
from clientele.sources.houses import stack_houses
from clientele.sources.tables import load_table, write_table

PRICES = Boosting(rounds=3000, rate=0.03, depth=6, patience=100)
FOLD_PRICES = Boosting(rounds=500, rate=0.05, depth=6, row_share=0.8, column_share=0.8)
CHURN = Boosting(rounds=500, rate=0.05, depth=6, loss="logistic", by_auc=True, row_share=0.8, column_share=0.5, smoothing=10.0, least_weight=20.0)
HOUSE_NUMBERS = (*HOUSE_NUMERIC, *GRADE_COLUMNS)
NOT_CHURN_FEATURES = ("customerID", "Churn")


def graded(houses: DataFrame) -> DataFrame:
    """Grades as numbers in their order; a missing or unknown grade is null, which trees tell apart."""
    places = F.create_map(*[F.lit(x) for i, g in enumerate(GRADE_ORDER, start=1) for x in (g, i)])
    return houses.withColumns({c: F.try_element_at(places, F.col(c)) for c in GRADE_COLUMNS})


def _write(output: str | None, result: DataFrame, report: DataFrame, name: str) -> None:
    if output:
        write_table(result, output)
        write_table(report, f"{output.rstrip('/')}_{name}")


def boosted_prices(sales: DataFrame, listings: DataFrame, settings: Boosting = PRICES) -> tuple[DataFrame, DataFrame]:
    """(Id, predicted_price) of all listings, and errors on held-out sales at the best round.

    A fifth of the sales chooses the number of rounds; the final model is then
    fitted on all sales with that number.
    """
    stacked = graded(stack_houses(sales, listings))
    train = boosting.single(stacked.where("labelled")).withColumn("log_price", F.log1p("SalePrice"))
    train = train.join(holdout(sales.select("Id"), "Id", 0.2), "Id").cache()
    held = F.col("split") == "test"

    def fit(chosen, held_out=None):
        return boosting.fit(train, HOUSE_NUMBERS, HOUSE_TEXT, F.col("log_price"), F.col("Id"), {0: chosen}, held_out)
    first = fit(settings, held)
    guessed = boosting.predict(train.where(held), first, ["SalePrice"]).withColumn("predicted_price", F.expm1("prediction"))
    report = regression_metrics(guessed, "SalePrice", "predicted_price").withColumn("rounds", F.lit(first[0].rounds))
    final = fit(boosting.with_rounds(settings, first[0].rounds))
    prices = boosting.predict(boosting.single(stacked.where(~F.col("labelled"))), final, ["Id"])
    # Rounding aside, a log price is never below that of the cheapest sale.
    return prices.select("Id", F.greatest(F.expm1("prediction"), F.lit(0.01)).alias("predicted_price")), report


def boosted_price_model(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Prices of all listings; with ``output`` they are written there, and held-out errors beside them."""
    prices, report = boosted_prices(load_table(spark, tables_dir, "house_sales"), load_table(spark, tables_dir, "house_listings"))
    _write(output, prices, report, "errors")
    return prices


def cross_validated_prices(sales: DataFrame, folds: int = 5, settings: Boosting = FOLD_PRICES) -> DataFrame:
    """(Id, fold, SalePrice, predicted_price): every sale priced by a model of the other folds.

    Bins of numbers and levels of texts come from those folds too.  All folds are fitted at once.
    """
    sales = graded(sales.join(kfold(sales.select("Id"), ["Id"], folds), "Id")).cache()
    others = sales.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))).where(F.col("model") != F.col("fold"))
    models = boosting.fit(others, HOUSE_NUMBERS, HOUSE_TEXT, F.col("SalePrice"), F.col("Id"), {f: settings for f in range(folds)})
    # With fewer sales than folds, a lone sale has no other to learn from.
    known = sales.withColumn("model", F.col("fold")).where(F.col("model").isin(list(models)))
    return boosting.predict(known, models, ["Id", "fold", "SalePrice"], "predicted_price")


def fold_errors(priced: DataFrame) -> DataFrame:
    """R-squared and RMSE of every fold, and their plain means as a row without fold."""
    gap = F.col("SalePrice") - F.col("predicted_price")
    each = priced.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), (1 - F.try_divide(F.avg(gap * gap), F.var_pop("SalePrice"))).alias("r2"),
                                      F.sqrt(F.avg(gap * gap)).alias("rmse"))
    return each.unionByName(each.agg(F.lit(None).cast("int").alias("fold"), F.sum("n").alias("n"), F.avg("r2").alias("r2"), F.avg("rmse").alias("rmse")))


def house_price_cross_validation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Sold houses with prices by models that never saw their fold; ``output`` also gets the errors per fold."""
    priced = cross_validated_prices(load_table(spark, tables_dir, "house_sales"))
    _write(output, priced, fold_errors(priced), "errors")
    return priced


def churn_scores(subscribers: DataFrame, threshold: float = 0.35, settings: Boosting = CHURN) -> DataFrame:
    """Held-out subscribers with a churn probability by trees on the columns as read.

    The round is the best by ROC AUC on a hash-chosen fifth of the training rows.
    A level that only scored rows have counts as missing.
    """
    split = stratified_holdout(subscribers.select("customerID", "Churn"), "customerID", "Churn", 0.2).drop("Churn")
    rows = boosting.single(subscribers.withColumn("TotalCharges", parsed_charges()).join(split, "customerID")) \
        .withColumn("churn_flag", (F.col("Churn") == "Yes").cast("int")).cache()
    features = [f for f in subscribers.schema if f.name not in NOT_CHURN_FEATURES]
    texts = [f.name for f in features if f.dataType.simpleString() == "string" and f.name != "TotalCharges"]
    numbers = [f.name for f in features if f.name not in texts]
    chooses = F.pmod(F.xxhash64(F.lit("rounds"), F.col("customerID")), F.lit(5)) == 0
    models = boosting.fit(rows.where("split = 'train'"), numbers, texts, F.col("churn_flag"), F.col("customerID"), {0: settings}, chooses)
    scored = boosting.predict(rows.where("split = 'test'"), models, ["customerID", "churn_flag"], "churn_probability")
    return scored.select("customerID", F.col("churn_flag").alias("churn"), "churn_probability",
                         (F.col("churn_probability") > threshold).cast("int").alias("predicted"))


def churn_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class and on average, with the ROC AUC in every row."""
    return class_report(scored.withColumns({c: F.col(c).cast("string") for c in ("churn", "predicted")}), "churn", "predicted") \
        .crossJoin(F.broadcast(roc_auc(scored, "churn", "churn_probability").select(F.col("auc").alias("roc_auc"))))


def boosted_churn_model(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Churn probabilities of held-out subscribers; ``output`` also gets the report per class."""
    scored = churn_scores(load_subscribers(spark, tables_dir))
    if output:
        _write(output, scored, churn_report(scored), "report")
    return scored
