import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rsvpflow.operators import changelog as cl
from rsvpflow.schemas import STORED_EVENT

# Made-up changelog messages; the cases below break them on purpose.
GOOD = {"event_id": "e1", "group_city": "Town", "group_country": "us", "group_id": "g1",
        "group_name": "G", "group_lon": 1.25, "group_lat": -2.5, "event_name": "Jazz",
        "yes": 3, "no": 1}


def _log(spark, values):
    return spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)],
                                 "seq long, batch_id long, value string")


def _msg(**change):
    body = {**GOOD, **change}
    return json.dumps({k: v for k, v in body.items() if v is not ...})


@pytest.mark.parametrize("value, reason", [
    (_msg(), None),
    (_msg(no="4"), None),
    (_msg(yes=12.0), None),
    (_msg(group_lon=5), None),
    (_msg(extra="ignored"), None),
    (_msg(yes=...), "missing field yes"),
    (_msg(group_lat=None), "missing field group_lat"),
    (_msg(event_id=None), "missing field event_id"),
    (_msg(group_id=30000), "wrong type of group_id"),
    (_msg(yes=3_000_000_000), "yes out of 32-bit range"),
    (_msg(no=-2_147_483_649), "no out of 32-bit range"),
    (_msg(yes=2.5), "yes is not a whole number"),
    (_msg(no="four"), "wrong type of no"),
    (_msg(no=" 4"), "wrong type of no"),
    (_msg()[:40], "not JSON"),
    ("[]", "not a JSON object"),
    ("null", "not a JSON object"),
    ("", "not JSON"),
])
def test_event_update_checks(spark, value, reason):
    got = cl.decode_event_updates(_log(spark, [value])).first()
    assert got.reason == reason
    if reason is None:
        assert got.event_id == "e1" and isinstance(got.yes, int)


def test_topic_update_checks(spark):
    values = ['{"country": "de", "topic_name": "Jazz", "count": 7}',
              '{"country": "de", "topic_name": "Jazz", "count": "8"}',
              '{"country": "de", "count": 7}',
              '{"country": "de", "topic_name": "Jazz", "count": 12.5}',
              '{"country": "de", "topic_name": "Jazz", "count": 2500000000}',
              '{"country": "de", "topic_name": "Net']
    got = [r.reason for r in cl.decode_topic_updates(_log(spark, values)).orderBy("seq").collect()]
    assert got == [None, None, "missing field topic_name", "count is not a whole number",
                   "count out of 32-bit range", "not JSON"]


def test_rejects_collapse_copies(spark):
    df = spark.createDataFrame([(4, 1, "ping"), (4, 1, "ping"), (5, 1, _msg())],
                               "seq long, batch_id long, value string")
    got = cl.rejects(cl.decode_event_updates(df)).collect()
    assert [(r.seq, r.reason) for r in got] == [(4, "not JSON")]


def test_upsert_replaces_counts_and_keeps_first_descriptive_values(spark):
    base = spark.createDataFrame([("e1", "us", "Old Town", "g1", "G", 1.0, 2.0, "Old", 1, 1),
                                  ("e9", "fr", None, None, None, None, None, None, None, 0)],
                                 STORED_EVENT)
    log = _log(spark, [_msg(yes=5, event_name="New"), _msg(yes=6, no=2, event_name="Newer"),
                       _msg(event_id="e2", yes=1, event_name="First"),
                       _msg(event_id="e2", yes=2, event_name="Second")])
    out = {r.event_id: r for r in cl.fold_event_updates(cl.decode_event_updates(log), base).collect()}
    assert (out["e1"].group_city, out["e1"].event_name, out["e1"].yes, out["e1"].no) == \
        ("Old Town", "Old", 6, 2)
    assert (out["e2"].event_name, out["e2"].yes) == ("First", 2)
    assert out["e9"].yes is None and out["e9"].no == 0


def test_replaying_the_changelog_changes_nothing(spark):
    log = _log(spark, [_msg(yes=5), _msg(yes=7)])
    once = cl.fold_event_updates(cl.decode_event_updates(log))
    twice = cl.fold_event_updates(cl.decode_event_updates(log.unionByName(log)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_strict_consumer_applies_only_messages_before_the_first_reject(spark):
    log = _log(spark, [_msg(yes=5), _msg(event_id="e2"), "ping", _msg(yes=9), "[]"])
    decoded = cl.decode_event_updates(log)
    first_bad = cl.first_reject_seq(decoded)
    applied = cl.fold_event_updates(decoded, before=first_bad).collect()
    assert sorted((r.event_id, r.yes) for r in applied) == [("e1", 5), ("e2", 3)]
    assert spark.range(1).select(first_bad.alias("s")).first().s == 2


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["e1", "e2", "e3"]), st.integers(0, 50)),
                min_size=1, max_size=12),
       st.lists(st.integers(1, 11), max_size=4))
def test_any_split_into_batches_gives_the_same_table(spark, updates, cuts):
    values = [_msg(event_id=e, yes=y) for e, y in updates]
    whole = cl.fold_event_updates(cl.decode_event_updates(_log(spark, values)))
    log = _log(spark, values)
    edges = sorted({0, len(values), *[c for c in cuts if c < len(values)]})
    table = None
    for low, high in zip(edges, edges[1:]):
        part = log.where((log.seq >= low) & (log.seq < high))
        table = cl.fold_event_updates(cl.decode_event_updates(part), table)
    expected = {}
    for e, y in updates:
        expected[e] = y
    got = {r.event_id: r.yes for r in table.collect()}
    assert got == expected == {r.event_id: r.yes for r in whole.collect()}


def test_encoded_tally_round_trips(spark):
    df = spark.createDataFrame([("e1", "Town", None, "g", "G", 1.5, None, "E", 3, 0)],
                               "event_id string, group_city string, group_country string, "
                               "group_id string, group_name string, group_lon double, "
                               "group_lat double, event_name string, yes bigint, no bigint")
    value = json.loads(cl.encode_event_changelog(df).first().value)
    assert list(value) == ["event_id", "group_city", "group_id", "group_name", "group_lon",
                           "event_name", "yes", "no"]
    assert value["group_lon"] == 1.5 and value["yes"] == 3


def test_distinct_bad_messages_sharing_a_position_are_all_quarantined(spark):
    df = spark.createDataFrame([(3, 3, "ping"), (3, 3, "[]"), (3, 3, "ping"), (4, 4, _msg())],
                               "seq long, batch_id long, value string")
    got = sorted((r.seq, r.value) for r in cl.rejects(cl.decode_event_updates(df)).collect())
    assert got == [(3, "[]"), (3, "ping")]


def test_text_after_the_object_is_rejected(spark):
    # Made-up messages; only the first is one JSON object.
    good = '{"country": "us", "topic_name": "Jazz", "count": 3}'
    values = [good, good + " junk", good + good, good + "," + good]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "seq long, batch_id long, value string")
    got = {r.seq: r.reason for r in cl.decode_topic_updates(df).collect()}
    assert got == {0: None, 1: "not JSON", 2: "not JSON", 3: "not JSON"}
