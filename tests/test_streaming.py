import os

import pytest

from clientele.plans.oracles import oracle_sql
from clientele.sources.tables import table_path
from clientele.streaming import jobs
from tests.oracle import assert_matches, duckdb_result

STREAM_JOBS = {
    "rating_stream_latest": (jobs.rating_stream_latest, ["userId", "movieId"]),
    "monthly_movie_rating_counts": (jobs.monthly_movie_rating_counts, ["movieId", "month_start"]),
    "review_stream_scores": (jobs.review_stream_scores, ["asin"]),
    "weekly_review_counts": (jobs.weekly_review_counts, ["asin", "week_start"]),
    "shopper_snapshot_upsert": (jobs.shopper_snapshot_upsert, ["master_id"]),
    "request_recommendation_stream": (jobs.request_recommendation_stream, ["request_id", "source", "rank"]),
}


def _split(spark, tables, name, folder, parts):
    """Write the table as several files, in order, so the stream sees separate arrivals."""
    from pyspark.sql import functions as F
    df = spark.read.parquet(table_path(tables, name))
    n = df.count()
    size = (n + parts - 1) // parts
    indexed = df.select("*", F.col("_metadata.row_index").alias("_i"))
    paths = []
    for i in range(parts):
        out = os.path.join(folder, f"part{i}")
        (indexed.filter((F.col("_i") >= i * size) & (F.col("_i") < (i + 1) * size)).drop("_i")
         .coalesce(1).write.parquet(out))
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        os.rename(os.path.join(out, part), path)
        paths.append(path)
    return df.schema, paths


@pytest.mark.parametrize("name,feed,runner,key", [
    ("rating_stream_latest", "ratings", jobs.run_rating_stream_latest, ["userId", "movieId"]),
    ("monthly_movie_rating_counts", "ratings", jobs.run_monthly_movie_rating_counts, ["movieId", "month_start"]),
    ("review_stream_scores", "reviews", jobs.run_review_stream_scores, ["asin"]),
    ("weekly_review_counts", "reviews", jobs.run_weekly_review_counts, ["asin", "week_start"]),
])
def test_restart_neither_loses_nor_repeats(spark, tables, tmp_path, name, feed, runner, key):
    staging = tmp_path / "staging"
    source = tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    schema, paths = _split(spark, tables, feed, str(staging), 4)
    target, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    # First run sees half the files, then stops; the second run resumes after new files land.
    for p in paths[:2]:
        os.rename(p, source / os.path.basename(p))
    runner(spark, str(source), target, checkpoint, schema, max_files=1)
    for p in paths[2:]:
        os.rename(p, source / os.path.basename(p))
    runner(spark, str(source), target, checkpoint, schema, max_files=1)
    result = runner(spark, str(source), target, checkpoint, schema, max_files=1)
    assert_matches(result, tables, oracle_sql(name), key=key)


def test_shopper_upsert_keeps_latest_and_last_arrival(spark, tmp_path):
    import pandas as pd
    cols = jobs.SHOPPER_COLUMNS
    # Made-up shopper rows: b's older row arrives last, c's tie is broken by arrival.
    base = dict(order_channel="Mobile", last_order_channel="Offline", first_order_date="2020-01-01",
                last_order_date_online="2021-01-01", last_order_date_offline="2020-06-01",
                order_num_total_ever_online=1.0, order_num_total_ever_offline=1.0,
                customer_value_total_ever_offline=1.0, customer_value_total_ever_online=1.0,
                interested_in_categories_12="[]")
    first = [dict(base, master_id="a", last_order_date="2021-01-01"),
             dict(base, master_id="b", last_order_date="2021-03-01", order_channel="Desktop"),
             dict(base, master_id="c", last_order_date="2021-02-01", order_channel="Desktop")]
    second = [dict(base, master_id="b", last_order_date="2021-01-01", order_channel="Ios App"),
              dict(base, master_id="c", last_order_date="2021-02-01", order_channel="Android App")]
    source = tmp_path / "src"
    source.mkdir()
    pd.DataFrame(first)[list(cols)].to_parquet(source / "shoppers-000.parquet", index=False)
    schema = spark.read.parquet(str(source / "shoppers-000.parquet")).schema
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    jobs.run_shopper_snapshot_upsert(spark, str(source), target, ck, schema)
    os.utime(source / "shoppers-000.parquet", (1, 1))
    pd.DataFrame(second)[list(cols)].to_parquet(source / "shoppers-001.parquet", index=False)
    out = {r.master_id: r for r in jobs.run_shopper_snapshot_upsert(spark, str(source), target, ck, schema).collect()}
    assert out["b"].order_channel == "Desktop"
    assert out["c"].order_channel == "Android App"
    assert len(out) == 3


def test_requests_repeat_users_get_same_rows(spark, tables):
    got = jobs.request_recommendation_stream(spark, tables).toPandas()
    req = duckdb_result(tables, "SELECT request_id, userId FROM rec_requests")
    per_user = got.merge(req, on="request_id").groupby("userId")
    for _, g in per_user:
        sets = {tuple(sorted(map(tuple, h[["source", "rank", "movieId"]].values))) for _, h in g.groupby("request_id")}
        assert len(sets) == 1
