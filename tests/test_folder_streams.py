"""Streams and text rules on tables in the form and with the values that large feeds have."""

import os

import pytest

from clientele.functions.columns import bracket_list, number_or, trimmed
from clientele.operators.quantiles import column_quantiles
from clientele.plans import recommend
from clientele.sources.trials import validate_trials
from clientele.streaming import jobs


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The smallest tables, each as a folder of several part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("ratings", "reviews", "shoppers", "rec_requests", "movies"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [jobs.rating_stream_latest, jobs.monthly_movie_rating_counts, jobs.review_stream_scores,
                                 jobs.weekly_review_counts, jobs.request_recommendation_stream])
def test_streams_read_folders_like_files(spark, data_root, folder_tables, job):
    rounded = lambda rows: sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in rows)
    plain = job(spark, os.path.join(data_root, "sf0.001")).collect()
    assert plain and rounded(plain) == rounded(job(spark, folder_tables).collect())


def test_shopper_stream_reads_folders(spark, data_root, folder_tables):
    plain = jobs.shopper_snapshot_upsert(spark, os.path.join(data_root, "sf0.001")).select("master_id", "last_order_date")
    folder = jobs.shopper_snapshot_upsert(spark, folder_tables).select("master_id", "last_order_date")
    assert sorted(plain.collect()) == sorted(folder.collect())


def test_request_stream_resumes_without_repeating(spark, data_root, folder_tables, tmp_path):
    schema = spark.read.parquet(f"{folder_tables}/rec_requests.parquet").schema
    run = lambda: jobs.run_request_recommendation_stream(
        spark, folder_tables, folder_tables, str(tmp_path / "log"), str(tmp_path / "checkpoint"), schema, max_files=1).count()
    assert run() == run() > 0


def test_outer_white_space_and_numbers(spark):
    # Values made up for the test.
    rows = spark.createDataFrame([("\t12.5\n",), ("12d",), ("NaN",), (" ",), (None,), ("-3e2",), ("Infinity",)], "v string")
    assert [r[0] for r in rows.select(number_or("v", 0.0)).collect()] == [12.5, 0.0, 0.0, 0.0, 0.0, -300.0, 0.0]
    lists = spark.createDataFrame([("[ERKEK\n,\tKADIN ]\n",)], "v string")
    assert lists.select(bracket_list("v")).first()[0] == ["ERKEK", "KADIN"]
    assert lists.select(trimmed("v")).first()[0] == "[ERKEK\n,\tKADIN ]"


def test_sheet_names_may_end_in_newlines(spark):
    raw = spark.createDataFrame([("a.xlsx", "Control Group\n", 1, 1.0, 1.0, 1.0, 1.0)],
                                "workbook string, sheet string, row_no int, Impression double, Click double, Purchase double, Earning double")
    clean, quarantine = validate_trials(raw)
    assert clean.first()["arm"] == "control" and quarantine.isEmpty()


def test_nan_counts_as_missing_in_every_quantile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (float("nan"),), (None,)], "x double")
    assert column_quantiles(df, ["x"], [0.5]) == {"x": [2.0]}


def test_hot_movie_does_not_pair_everyone(spark):
    """User 0 shares rare movies with user 1 only; all 50 users rated movie 0."""
    rows = [(u, 0, 3.0 + u % 3) for u in range(50)] + [(u, m, float(m - u)) for u in (0, 1) for m in (2, 3, 4)]
    matrix = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    pairs = recommend.pair_stats(matrix, spark.createDataFrame([(0,)], "target_user long")).collect()
    assert [(p.userId, p.shared, p.target_movies) for p in pairs] == [(1, 4, 4)]
