"""Customer lifetime value: outlier caps, model inputs, BG/NBD and Gamma-Gamma.

Pipeline: cap order counts and spend at an upper fence, summarize each repeat
shopper as (frequency, recency, age, mean order value), fit the purchase and
spend models with distributed likelihood sums, then forecast purchases,
expected order value and a discounted six-month value, and split customers
into value tiers.  Per-customer model formulas run in Arrow-batched UDFs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from clientele.functions import lifetime_math as lm
from clientele.operators import cleaning
from clientele.operators.fitting import fit_penalized, standard_errors
from clientele.operators.quantiles import bin_by_edges, quantile_edges
from clientele.plans.rfm import load_shoppers, rfm_segmentation, unique_shoppers, with_anchor
from clientele.sources.tables import write_table

CAP_COLUMNS = ("order_num_total_ever_online", "order_num_total_ever_offline",
               "customer_value_total_ever_offline", "customer_value_total_ever_online")
# Fixed model parameters used by the forecasting jobs (time in weeks).
BGNBD_FIXED = {"r": 0.8, "alpha": 6.0, "a": 0.7, "b": 2.5}
GAMMA_GAMMA_FIXED = {"p": 6.0, "q": 4.0, "v": 15.0}
WEEKS_PER_MONTH = 4.345
TIER_LABELS = ("D", "C", "B", "A")
BGNBD_PENALTY = 0.001
GAMMA_GAMMA_PENALTY = 0.01


def capped_shoppers(shoppers: DataFrame) -> DataFrame:
    """Upper caps at q99 + 1.5 (q99 - q01), rounded half to even; no lower cap."""
    df = unique_shoppers(shoppers).cache()
    fences = cleaning.outlier_fences(df, CAP_COLUMNS, 0.01, 0.99)
    rounded = {c: (None, float(round(hi))) for c, (lo, hi) in fences.items()}
    return cleaning.cap(df, rounded, lower=False)


def clv_outlier_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capped_shoppers(load_shoppers(spark, tables_dir)).select("master_id", *CAP_COLUMNS)


def model_inputs(shoppers: DataFrame) -> DataFrame:
    """Repeat shoppers' frequency, recency and age in weeks, and mean order value."""
    df = capped_shoppers(shoppers).withColumns({
        "first_dt": F.to_date("first_order_date", "yyyy-MM-dd"),
        "last_order_date_dt": F.to_date("last_order_date", "yyyy-MM-dd"),
        "orders": F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline"),
        "value": F.col("customer_value_total_ever_online") + F.col("customer_value_total_ever_offline"),
    })
    df = with_anchor(df).filter(F.col("orders") > 1)
    return df.select(
        "master_id",
        (F.col("orders") - 1).alias("frequency"),
        (F.datediff("last_order_date_dt", "first_dt") / 7.0).alias("recency_weekly"),
        (F.datediff("as_of", "first_dt") / 7.0).alias("T_weekly"),
        (F.col("value") / F.col("orders")).alias("monetary_avg"))


def clv_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_inputs(load_shoppers(spark, tables_dir))


def _purchases_udf(params: dict[str, float], horizons: list[float]):
    r, alpha, a, b = (params[k] for k in ("r", "alpha", "a", "b"))

    @F.pandas_udf(ArrayType(DoubleType()))
    def forecast(x: pd.Series, t_x: pd.Series, big_t: pd.Series) -> pd.Series:
        cols = [lm.expected_purchases(t, x.to_numpy(), t_x.to_numpy(), big_t.to_numpy(), r, alpha, a, b)
                for t in horizons]
        return pd.Series(list(np.stack(cols, axis=1)))

    return forecast


def with_expected_purchases(inputs: DataFrame, params: dict[str, float], horizons: list[float],
                            name: str = "_e") -> DataFrame:
    return inputs.withColumn(name, _purchases_udf(params, horizons)("frequency", "recency_weekly", "T_weekly"))


def expected_purchases(spark: SparkSession, tables_dir: str, params: dict[str, float] | None = None) -> DataFrame:
    df = with_expected_purchases(clv_inputs(spark, tables_dir), params or BGNBD_FIXED, [1.0, 12.0, 24.0])
    return df.select("master_id", F.col("_e")[0].alias("exp_purchases_1w"),
                     F.col("_e")[1].alias("exp_purchases_12w"), F.col("_e")[2].alias("exp_purchases_24w"))


def order_value(params: dict[str, float]):
    p, q, v = (params[k] for k in ("p", "q", "v"))
    x, m = F.col("frequency"), F.col("monetary_avg")
    return F.lit(p) * (F.lit(v) + x * m) / (F.lit(p) * x + F.lit(q - 1))


def expected_order_value(spark: SparkSession, tables_dir: str, params: dict[str, float] | None = None) -> DataFrame:
    return clv_inputs(spark, tables_dir).select(
        "master_id", order_value(params or GAMMA_GAMMA_FIXED).alias("expected_order_value"))


def with_lifetime_value(inputs: DataFrame, bgnbd: dict[str, float], gamma_gamma: dict[str, float],
                        months: int = 6, discount: float = 0.01) -> DataFrame:
    horizons = [WEEKS_PER_MONTH * i for i in range(1, months + 1)]
    df = with_expected_purchases(inputs, bgnbd, horizons, "_cum")
    df = df.withColumn("expected_order_value", order_value(gamma_gamma))
    increments = []
    for i in range(months):
        prev = F.lit(0.0) if i == 0 else F.col("_cum")[i - 1]
        increments.append((F.col("_cum")[i] - prev) / F.lit((1 + discount) ** (i + 1)))
    return df.withColumn("clv", F.col("expected_order_value") * sum(increments)).drop("_cum")


def lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_lifetime_value(clv_inputs(spark, tables_dir), BGNBD_FIXED, GAMMA_GAMMA_FIXED)
    return df.select("master_id", "expected_order_value", "clv")


def with_tiers(df: DataFrame, col: str = "clv", name: str = "tier") -> DataFrame:
    df = df.cache()
    edges = quantile_edges(df, col, 4)
    labels = F.element_at(F.array(*[F.lit(t) for t in TIER_LABELS]), bin_by_edges(col, edges))
    return df.withColumn(name, labels)


def value_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    tiered = with_tiers(lifetime_value(spark, tables_dir))
    return tiered.groupBy("tier").agg(F.count(F.lit(1)).alias("customers"), F.avg("clv").alias("clv_mean"),
                                      F.sum("clv").alias("clv_sum"))


def frequency_calibration(spark: SparkSession, tables_dir: str, params: dict[str, float] | None = None,
                          max_count: int = 7) -> DataFrame:
    """Observed and expected customers per repeat-purchase count (last row: max_count or more)."""
    params = params or BGNBD_FIXED
    r, alpha, a, b = (params[k] for k in ("r", "alpha", "a", "b"))
    inputs = clv_inputs(spark, tables_dir).cache()

    @F.pandas_udf(ArrayType(DoubleType()))
    def probabilities(big_t: pd.Series) -> pd.Series:
        return pd.Series(list(lm.purchase_count_probabilities(big_t.to_numpy(), r, alpha, a, b, max_count)))

    # Customers of equal age share their probabilities, so they are computed once per distinct age.
    ages = inputs.groupBy("T_weekly").agg(F.count(F.lit(1)).alias("n"))
    expected = (ages.withColumn("p", probabilities("T_weekly"))
                .select("n", F.posexplode("p").alias("repeat_purchases", "prob"))
                .groupBy("repeat_purchases").agg(F.sum(F.col("n") * F.col("prob")).alias("expected")))
    observed = inputs.groupBy(F.least(F.col("frequency"), F.lit(float(max_count))).cast("int")
                              .alias("repeat_purchases")).agg(F.count(F.lit(1)).alias("observed"))
    counts = spark.range(0, max_count + 1).select(F.col("id").cast("int").alias("repeat_purchases"))
    return (counts.join(observed, "repeat_purchases", "left").join(expected, "repeat_purchases", "left")
            .select("repeat_purchases", F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
                    F.coalesce("expected", F.lit(0.0)).alias("expected")))


def fit_bgnbd(inputs: DataFrame, penalty: float = BGNBD_PENALTY):
    """Fit (r, alpha, a, b); times are scaled by the largest T and alpha is scaled back."""
    max_t = inputs.agg(F.max("T_weekly")).first()[0]
    grouped = (inputs.groupBy(F.col("frequency").alias("x"), (F.col("recency_weekly") / max_t).alias("t_x"),
                              (F.col("T_weekly") / max_t).alias("T"))
               .agg(F.count(F.lit(1)).cast("double").alias("w")).cache())
    fit = fit_penalized(grouped, ["x", "t_x", "T"], "w", lm.bgnbd_loglik, ("r", "alpha", "a", "b"),
                        [1.0, 1.0, 1.0, 1.0], penalty)
    grouped.unpersist()
    return fit, max_t


def bgnbd_parameters(fit, max_t: float) -> dict[str, float]:
    params = fit.as_dict()
    params["alpha"] *= max_t
    return params


def fit_gamma_gamma(inputs: DataFrame, penalty: float = GAMMA_GAMMA_PENALTY):
    grouped = (inputs.filter(F.col("frequency") > 0)
               .groupBy(F.col("frequency").alias("x"), F.col("monetary_avg").alias("m"))
               .agg(F.count(F.lit(1)).cast("double").alias("w")).cache())
    fit = fit_penalized(grouped, ["x", "m"], "w", lm.gamma_gamma_loglik, ("p", "q", "v"), [1.0, 1.0, 1.0], penalty)
    grouped.unpersist()
    return fit


def _parameter_table(spark: SparkSession, params: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(params.items()), "parameter string, value double")


def bgnbd_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit, max_t = fit_bgnbd(clv_inputs(spark, tables_dir))
    return _parameter_table(spark, bgnbd_parameters(fit, max_t))


def bgnbd_parameter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients with standard errors and 95% Wald bounds (alpha in weeks)."""
    fit, max_t = fit_bgnbd(clv_inputs(spark, tables_dir))
    se = standard_errors(fit)
    scale = np.array([1.0, max_t, 1.0, 1.0])
    coef, se = fit.params * scale, se * scale
    rows = [(n, float(c), float(s), float(c - 1.959963984540054 * s), float(c + 1.959963984540054 * s),
             fit.converged) for n, c, s in zip(fit.names, coef, se)]
    return spark.createDataFrame(rows, "parameter string, coef double, se double, lower_95 double, "
                                       "upper_95 double, converged boolean")


def gamma_gamma_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parameter_table(spark, fit_gamma_gamma(clv_inputs(spark, tables_dir)).as_dict())


def clv_prediction(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Fit both models on all repeat shoppers, then forecast, value and tier each one."""
    inputs = clv_inputs(spark, tables_dir).cache()
    fit, max_t = fit_bgnbd(inputs)
    bg = bgnbd_parameters(fit, max_t)
    gg = fit_gamma_gamma(inputs).as_dict()
    df = with_expected_purchases(inputs, bg, [12.0, 24.0])
    df = with_lifetime_value(df, bg, gg)
    df = with_tiers(df)
    result = df.select("master_id", "frequency", "recency_weekly", "T_weekly", "monetary_avg",
                       F.col("_e")[0].alias("exp_purchases_12w"), F.col("_e")[1].alias("exp_purchases_24w"),
                       "expected_order_value", "clv", "tier")
    if output:
        write_table(result, output)
    return result


def segment_values(segments: DataFrame, values: DataFrame) -> DataFrame:
    """Customers, spend and future value per RFM segment and value tier ('none' without a forecast)."""
    valued = segments.select("master_id", "segment", "monetary").join(values.select("master_id", "clv", "tier"), "master_id", "left")
    cells = (valued.groupBy("segment", F.coalesce("tier", F.lit("none")).alias("tier"))
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("spend"),
                  F.coalesce(F.sum("clv"), F.lit(0.0)).alias("clv")))
    total = values.agg(F.sum("clv").alias("_total"))
    return cells.crossJoin(F.broadcast(total)).select("*", F.try_divide("clv", "_total").alias("clv_share")).drop("_total")


def segment_value_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the future value sits: RFM segments crossed with lifetime-value tiers."""
    return segment_values(rfm_segmentation(spark, tables_dir), clv_prediction(spark, tables_dir))
