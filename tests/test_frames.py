from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clientele.functions import collections as col
from clientele.operators import frames


def test_array_and_map_operations(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5], ["a", "b"], [1, 2, 3], {"x": 1})],
                               "a array<int>, b array<string>, c array<int>, m map<string,int>")
    r = df.select(col.split_parity("a").alias("p"), col.remove_at("a", 1).alias("r"),
                  col.zip_to_shortest(["a", "b"]).alias("z"), col.map_put("m", "y", 2).alias("mp"),
                  col.map_put("m", "x", 9).alias("mx"), col.map_remove("m", "x").alias("mr"),
                  col.common_or_missing("a", "c").alias("cm"), col.common_or_missing("c", "a").alias("cn")).first()
    assert r.p.even == [2, 4] and r.p.odd == [1, 3, 5]
    assert r.r == [1, 3, 4, 5]
    assert [(z.a, z.b) for z in r.z] == [(1, "a"), (2, "b")]
    assert r.mp == {"x": 1, "y": 2} and r.mx == {"x": 9} and r.mr == {}
    assert sorted(r.cm) == [1, 2, 3]
    assert sorted(r.cn) == [4, 5]


def test_frame_rules(spark):
    # Made-up crash statistics rows for the renaming rules.
    df = spark.createDataFrame([(1.0, 2.0, "AL", 3)], "total double, no_previous double, abbrev string, size int")
    assert frames.select_by(df, dtype=NumericType).columns == ["total", "no_previous", "size"]
    assert frames.select_by(df, fragment="PREV").columns == ["no_previous"]
    assert frames.suffix_unless(df, "no", "_FLAG").columns == ["TOTAL_FLAG", "NO_PREVIOUS", "ABBREV_FLAG", "SIZE_FLAG"]


def test_sample_slice_union_latest(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("v", F.col("id") % 7)
    a = {r.id for r in frames.sample_n(df, 10, "id", "s").collect()}
    b = {r.id for r in frames.sample_n(df.repartition(3), 10, "id", "s").collect()}
    assert len(a) == 10 and a == b
    rows = [r.id for r in frames.slice_rows(df, 2, 7, [F.col("id").desc()]).collect()]
    assert sorted(rows, reverse=True) == [97, 96, 95, 94, 93]
    u = frames.union_tagged({"x": df.select("id"), "y": df.select("v")})
    assert u.count() == 200 and set(u.columns) == {"id", "v", "source"}
    ev = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 5, "c"), (2, 5, "d")], "k int, ts int, val string")
    got = {r.k: r.val for r in frames.latest(ev, ["k"], "ts", ["val"]).collect()}
    assert got == {1: "b", 2: "d"}
