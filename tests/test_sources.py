from pyspark.sql import functions as F

from rsvpflow import schemas as S
from rsvpflow.sources.logs import land_ordered_log, read_log, tail_log


def test_landed_log_files_are_bounded_and_ordered(spark, tmp_path):
    df = spark.range(0, 95).select(F.col("id").alias("seq"), F.lit("x").alias("value"))
    path = land_ordered_log(df.repartition(3), str(tmp_path / "log"), 20)
    files = spark.read.parquet(path).select("seq", F.input_file_name().alias("f"))
    ranges = files.groupBy("f").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                    F.count("*").alias("n")).collect()
    assert len(ranges) == 5 and sum(r.n for r in ranges) == 95
    assert all(r.n <= 20 for r in ranges)
    spans = sorted((r.lo, r.hi) for r in ranges)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_tail_filter_reaches_the_scan(spark, tmp_path):
    df = spark.range(0, 10).select(F.col("id").alias("seq"), F.lit("m").alias("value"))
    df.write.parquet(str(tmp_path / "raw"))
    tail = tail_log(read_log(spark, str(tmp_path / "raw"), S.RAW_LOG), 6)
    assert sorted(r.seq for r in tail.collect()) == [7, 8, 9]
    plan = tail._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(seq,6)" in plan


def test_a_viewer_starting_now_sees_only_newer_rows(spark, tmp_path):
    from rsvpflow.sources.logs import latest_mark
    raw = str(tmp_path / "raw")
    spark.range(0, 5).select(F.col("id").alias("seq"), F.lit("old").alias("value")).write.parquet(raw)
    mark = latest_mark(read_log(spark, raw, S.RAW_LOG))
    spark.range(5, 8).select(F.col("id").alias("seq"), F.lit("new").alias("value")) \
        .write.mode("append").parquet(raw)
    assert {r.value for r in tail_log(read_log(spark, raw, S.RAW_LOG), mark).collect()} == {"new"}
    assert latest_mark(read_log(spark, str(tmp_path / "raw"), S.RAW_LOG).where("seq < 0")) == -1


def test_rows_without_a_position_are_landed_too(spark, tmp_path):
    rows = [(None, "a"), (3, "b"), (None, "c"), (7, "d"), (9, "e")]
    df = spark.createDataFrame(rows, "seq long, value string")
    path = land_ordered_log(df, str(tmp_path / "log"), 2)
    assert sorted(r.value for r in spark.read.parquet(path).collect()) == ["a", "b", "c", "d", "e"]
    only_nulls = spark.createDataFrame([(None, "x")], "seq long, value string")
    path = land_ordered_log(only_nulls, str(tmp_path / "nulls"), 2)
    assert [r.value for r in spark.read.parquet(path).collect()] == ["x"]


def test_landed_files_are_bounded_across_gaps(spark, tmp_path):
    from pyspark.sql import functions as F

    from rsvpflow.sources.logs import land_ordered_log
    rows = spark.range(1000).union(spark.range(10 ** 9, 10 ** 9 + 1)).withColumnRenamed("id", "seq")
    path = land_ordered_log(rows, str(tmp_path / "log"), 100)
    sizes = spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in sizes) == 1001 and max(r["count"] for r in sizes) <= 101
