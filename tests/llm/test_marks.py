from pyspark.sql import functions as F

from rsvpflow.llm.marks import mark_rows


def test_wanted_rows_are_marked_and_few_others(spark):
    rows = spark.range(20_000)
    marked = mark_rows(rows, F.xxhash64("id"), rows.where("id % 10 = 3").select(F.xxhash64("id")))
    found = {r.id for r in marked.where("marked").collect()}
    assert marked.count() == 20_000
    assert found >= set(range(3, 20_000, 10)) and len(found) < 2_050


def test_no_row_is_marked_if_none_is_wanted(spark):
    rows = spark.range(5)
    assert mark_rows(rows, F.xxhash64("id"), rows.where("id < 0")).where("marked").count() == 0
