"""Two-arm experiment analysis for every workbook and metric at once.

The clean observations are unpivoted to (workbook, arm, metric, value) rows,
so every statistic is a grouped aggregation over all experiments together.
Ranks for the Shapiro-Wilk and Mann-Whitney tests come from skew-safe
running totals rather than one window per group; only the final p-values are
evaluated in Python, on one aggregated row per test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions import special
from clientele.operators.quantiles import group_quantiles
from clientele.operators.metrics import false_discovery
from clientele.operators.ranking import midranks, row_number_within
from clientele.sources.tables import load_table
from clientele.sources.trials import METRICS, validate_trials

ALPHA = 0.05
GROUP = ["workbook", "metric"]
ARM_GROUP = ["workbook", "arm", "metric"]


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(workbook, arm, metric, value) rows, null cells left out per metric."""
    clean, _ = validate_trials(load_table(spark, tables_dir, "ad_trials"))
    long = clean.unpivot(["workbook", "arm", "row_no"], list(METRICS), "metric", "value")
    return long.filter(F.col("value").isNotNull()).select("workbook", "arm", "metric", "value")


def arm_summary(obs: DataFrame) -> DataFrame:
    agg = obs.groupBy(*ARM_GROUP).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = group_quantiles(obs, ARM_GROUP, "value", [0.25, 0.5, 0.75], "_q")
    return agg.join(quartiles, ARM_GROUP, "left").select(
        *ARM_GROUP, "count", "mean", F.when(F.col("count") > 1, F.col("_sd")).alias("std"), "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def ab_arm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arm_summary(observations(spark, tables_dir))


def arm_moments(obs: DataFrame) -> DataFrame:
    """One row per (workbook, metric) with count, mean and sample variance of each arm."""
    per_arm = obs.groupBy(*GROUP).agg(
        *[F.count(F.when(F.col("arm") == a, 1)).alias(f"n_{a}") for a in ("control", "test")],
        *[F.avg(F.when(F.col("arm") == a, F.col("value"))).alias(f"m_{a}") for a in ("control", "test")],
        *[F.var_samp(F.when(F.col("arm") == a, F.col("value"))).alias(f"v_{a}") for a in ("control", "test")])
    return per_arm


def pooled_t(moments: DataFrame) -> DataFrame:
    n1, n2, m1, m2, v1, v2 = (F.col(c) for c in ("n_control", "n_test", "m_control", "m_test", "v_control", "v_test"))
    df = (n1 + n2 - 2).cast("double")
    s2 = F.try_divide((n1 - 1) * v1 + (n2 - 1) * v2, df)
    ok = (n1 >= 2) & (n2 >= 2) & (s2 > 0)
    t = F.when(ok, (m1 - m2) / F.sqrt(s2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    out = moments.select(*GROUP, n1.alias("n_control"), n2.alias("n_test"), t.alias("t"),
                         F.when(ok, df).alias("df"))
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(), special.t_p_value("t", "df")))


def welch_t(moments: DataFrame) -> DataFrame:
    n1, n2, m1, m2, v1, v2 = (F.col(c) for c in ("n_control", "n_test", "m_control", "m_test", "v_control", "v_test"))
    e1, e2 = F.try_divide(v1, n1), F.try_divide(v2, n2)
    ok = (n1 >= 2) & (n2 >= 2) & ((e1 + e2) > 0)
    t = F.when(ok, (m1 - m2) / F.sqrt(e1 + e2))
    df = F.when(ok, F.try_divide((e1 + e2) * (e1 + e2), e1 * e1 / (n1 - 1) + e2 * e2 / (n2 - 1)))
    out = moments.select(*GROUP, n1.alias("n_control"), n2.alias("n_test"), t.alias("t"), df.alias("df"))
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(), special.t_p_value("t", "df")))


def ab_pooled_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled_t(arm_moments(observations(spark, tables_dir)))


def ab_welch_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return welch_t(arm_moments(observations(spark, tables_dir)))


def levene(obs: DataFrame) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) statistic and its F-distribution p-value."""
    medians = group_quantiles(obs, ARM_GROUP, "value", [0.5], "_q").select(*ARM_GROUP, F.col("_q")[0].alias("_med"))
    z = obs.join(medians, ARM_GROUP).withColumn("z", F.abs(F.col("value") - F.col("_med")))
    arms = z.groupBy(*ARM_GROUP).agg(F.count(F.lit(1)).alias("n"), F.avg("z").alias("zbar"),
                                     (F.var_pop("z") * F.count(F.lit(1))).alias("within"),
                                     F.min("z").alias("zmin"), F.max("z").alias("zmax"))
    tot = arms.groupBy(*GROUP).agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"), F.min("n").alias("n_min"),
        (F.sum(F.col("n") * F.col("zbar")) / F.sum("n")).alias("zall"),
        F.sum("within").alias("within"), F.min("zmin").alias("zmin"), F.max("zmax").alias("zmax"),
        F.collect_list(F.struct("n", "zbar")).alias("arms"))
    between = F.aggregate("arms", F.lit(0.0),
                          lambda acc, a: acc + a["n"] * (a["zbar"] - F.col("zall")) * (a["zbar"] - F.col("zall")))
    ok = (F.col("k") == 2) & (F.col("n_min") >= 2) & (F.col("zmax") > F.col("zmin"))
    d1, d2 = F.col("k") - 1, F.col("N") - F.col("k")
    w = F.when(ok, F.when(F.col("within") == 0, F.lit(float("inf")))
               .otherwise(d2 * between / (d1 * F.col("within"))))
    out = tot.select(*GROUP, w.alias("W"), d1.alias("d1"), d2.alias("d2"))
    return out.select(*GROUP, "W", F.when(F.col("W").isNotNull(), special.f_p_value("W", "d1", "d2"))
                      .alias("p_value"))


def ab_levene(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levene(observations(spark, tables_dir))


def mann_whitney(obs: DataFrame) -> DataFrame:
    """Normal approximation with tie and continuity corrections."""
    counts = obs.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("n"),
                                              F.count(F.when(F.col("arm") == "control", 1)).alias("n1"))
    ranked = midranks(counts, GROUP, "value", "n")
    agg = ranked.groupBy(*GROUP).agg(
        F.sum(F.col("n1") * F.col("midrank")).alias("R1"), F.sum("n1").alias("n1"),
        (F.sum("n") - F.sum("n1")).alias("n2"),
        F.sum(F.col("n") * F.col("n") * F.col("n") - F.col("n")).alias("ties"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    u = F.col("R1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12 * (big_n + 1 - F.try_divide(F.col("ties"), big_n * (big_n - 1)))
    ok = (n1 > 0) & (n2 > 0) & (var > 0)
    z = (F.abs(u - n1 * n2 / 2) - 0.5) / F.sqrt(var)
    out = agg.select(*GROUP, F.when(ok, u).alias("U"), F.when(ok, z).alias("z"))
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), special.normal_two_sided_p("z")))


def ab_mann_whitney(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mann_whitney(observations(spark, tables_dir))


def shapiro(obs: DataFrame) -> DataFrame:
    """Shapiro-Wilk W (Royston's coefficients) and p-value per arm and metric."""
    ordered = row_number_within(obs, ARM_GROUP, [F.col("value")], "i")
    sizes = obs.groupBy(*ARM_GROUP).agg(F.count(F.lit(1)).alias("n"))
    weighted = ordered.join(sizes, ARM_GROUP).withColumn(
        "a", F.when(F.col("n") >= 3, special.shapiro_weights("i", "n")))
    agg = weighted.groupBy(*ARM_GROUP).agg(
        F.first("n").alias("n"), F.sum(F.col("a") * F.col("value")).alias("_ax"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("_ss"))
    w = F.when((F.col("n") >= 3) & (F.col("_ss") > 0),
               F.least(F.lit(1.0), F.col("_ax") * F.col("_ax") / F.col("_ss")))
    out = agg.select(*ARM_GROUP, F.col("n").cast("bigint").alias("n"), w.alias("W"))
    return out.withColumn("p_value", F.when(F.col("W").isNotNull(), special.shapiro_p_value("W", "n")))


def ab_shapiro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shapiro(observations(spark, tables_dir))


def test_report(obs: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Pick Mann-Whitney, Welch or pooled t from the assumption checks and report it."""
    obs = obs.cache()
    moments = arm_moments(obs)
    normal = shapiro(obs).groupBy(*GROUP).agg(
        F.max(F.when(F.col("arm") == "control", F.col("p_value"))).alias("normal_p_control"),
        F.max(F.when(F.col("arm") == "test", F.col("p_value"))).alias("normal_p_test"))
    lev = levene(obs).select(*GROUP, F.col("p_value").alias("levene_p"))
    pooled = pooled_t(moments).select(*GROUP, F.col("t").alias("t_pooled"), F.col("p_value").alias("p_pooled"))
    welch = welch_t(moments).select(*GROUP, F.col("t").alias("t_welch"), F.col("p_value").alias("p_welch"))
    mw = mann_whitney(obs).select(*GROUP, F.col("U").alias("u_mw"), F.col("p_value").alias("p_mw"))
    joined = (moments.join(normal, GROUP, "left").join(lev, GROUP, "left").join(pooled, GROUP, "left")
              .join(welch, GROUP, "left").join(mw, GROUP, "left"))
    npc, npt, lp = F.col("normal_p_control"), F.col("normal_p_test"), F.col("levene_p")
    test = (F.when(npc.isNull() | npt.isNull(), F.lit(None))
            .when((npc < alpha) | (npt < alpha), "mann_whitney")
            .when(lp.isNull(), F.lit(None))
            .when(lp < alpha, "welch").otherwise("pooled_t"))
    joined = joined.withColumn("test", test)
    stat = (F.when(F.col("test") == "mann_whitney", F.col("u_mw"))
            .when(F.col("test") == "welch", F.col("t_welch")).when(F.col("test") == "pooled_t", F.col("t_pooled")))
    pval = (F.when(F.col("test") == "mann_whitney", F.col("p_mw"))
            .when(F.col("test") == "welch", F.col("p_welch")).when(F.col("test") == "pooled_t", F.col("p_pooled")))
    joined = joined.withColumns({"statistic": stat, "p_value": pval})
    ok = F.col("p_value").isNotNull()
    return joined.select(
        *GROUP, F.col("n_control").cast("bigint").alias("n_control"), F.col("n_test").cast("bigint").alias("n_test"),
        F.col("m_control").alias("mean_control"), F.col("m_test").alias("mean_test"),
        "normal_p_control", "normal_p_test", "levene_p",
        F.when(ok, F.col("test")).alias("test"), F.when(ok, F.col("statistic")).alias("statistic"),
        "p_value", F.when(ok, F.col("p_value") < alpha).alias("significant"))


def ab_test_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    result = test_report(observations(spark, tables_dir))
    if output:
        from clientele.sources.tables import write_table
        write_table(result, output)
    return result


def ab_false_discovery(spark: SparkSession, tables_dir: str, rate: float = ALPHA) -> DataFrame:
    """Which differences hold up when all experiments are read together.

    Of the rows marked as a discovery, at most ``rate`` are expected to be chance.
    """
    tested = test_report(observations(spark, tables_dir)).filter(F.col("p_value").isNotNull())
    corrected = false_discovery(tested.select(*GROUP, "test", "p_value", "significant"), "p_value", GROUP)
    return corrected.select(*GROUP, "test", "p_value", "q_value", "significant", (F.col("q_value") < rate).alias("discovery"))
