from pyspark.sql import functions as F

from rsvpflow.operators.upsert import concat_inserts, insert_parts, joined_parts, merge_parts, upsert_concat
from tests.builders import rsvp, rsvps


def test_newest_first_and_null_for_good(spark):
    rows = [rsvp(0, event_id="x"), rsvp(1, event_id="y"), rsvp(2, event_id="z"),
            rsvp(3, event_id="x", member_id="m2"), rsvp(4, event_id=None, member_id="m2"),
            rsvp(5, event_id="w", member_id="m2"), rsvp(6, member_id=None),
            rsvp(7, event_id="q", country=None)]
    got = {(r.customer_id, r.name): r.str for r in upsert_concat(rsvps(spark, rows)).collect()}
    assert got == {("m1", "us"): "z;y;x", ("m2", "us"): None}


def test_batches_merge_like_rows_in_any_order(spark):
    rows = [rsvp(i, event_id=f"v{i}", member_id=f"m{i % 2}") for i in range(6)]
    df = rsvps(spark, rows)
    whole = upsert_concat(df)
    inserts = concat_inserts(df)
    batches = None
    for low, high in [(2, 5), (5, 6), (0, 2)]:
        part = insert_parts(inserts.where((F.col("seq") >= low) & (F.col("seq") < high)))
        batches = part if batches is None else batches.unionByName(part)
    merged = joined_parts(merge_parts(batches))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
