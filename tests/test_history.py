from rsvpflow.operators import history, serving
from rsvpflow.schemas import STORED_EVENT

ROW = ("e1", "us", "T", "g", "G", 1.0, 2.0, "A")


def _history(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in STORED_EVENT.fields))


def test_latest_batch_wins_and_copies_count_once(spark):
    rows = [(1, *ROW, 1, 0), (1, *ROW, 1, 0), (3, *ROW, 4, 1), (2, "e2", *ROW[1:], 2, 2)]
    df = _history(spark, rows)
    latest = {r.event_id: (r.batch_id, r.yes) for r in history.history_to_current(df).collect()}
    assert latest == {"e1": (3, 4), "e2": (2, 2)}
    as_of = {r.event_id: (r.batch_id, r.yes) for r in history.history_as_of(df, 2).collect()}
    assert as_of == {"e1": (1, 1), "e2": (2, 2)}
    assert history.history_as_of(df, 0).count() == 0
    assert history.history_dedup_batches(df).count() == 3


def test_lookup_is_exact(spark):
    current = spark.createDataFrame([(*ROW, 3, 1), ("E1", *ROW[1:], 9, 0)], STORED_EVENT)
    assert [r.yes for r in serving.event_lookup(current, "e1").collect()] == [3]
    assert serving.event_lookup(current, "e1 ").count() == 0
    assert serving.event_lookup(current, "nope").count() == 0
    assert [r.event_id for r in serving.event_lookup(current).collect()] == ["E1"]
