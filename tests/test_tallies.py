import json

from pyspark.sql import functions as F

from rsvpflow.operators.tallies import event_tallies, topic_counts
from rsvpflow.sources.frames import parse_rsvps
from tests.builders import rsvp, rsvps


def _counts(df):
    return {(r.country, r.topic_name): r["count"] for r in df.collect()}


def test_three_copies_of_a_no_with_two_topics(spark):
    rows = [rsvp(i, response="no", topics=["Jazz", "Blues"], rsvp_id=5) for i in range(3)]
    df = rsvps(spark, rows)
    assert _counts(topic_counts(df)) == {("us", "Jazz"): 3, ("us", "Blues"): 3}
    tally = event_tallies(df).collect()
    assert len(tally) == 1 and (tally[0].yes, tally[0].no) == (0, 3)


def test_four_groups_count_by_display_name_not_urlkey(spark):
    rows = [rsvp(0, topics=["A", "B"]), rsvp(1, topics=["A", "B"]), rsvp(2, topics=["C", "D"]),
            rsvp(3, country="ca", topics=["E"])]
    assert _counts(topic_counts(rsvps(spark, rows))) == {
        ("us", "A"): 2, ("us", "B"): 2, ("us", "C"): 1, ("us", "D"): 1, ("ca", "E"): 1}


def test_topic_edge_cases(spark):
    rows = [rsvp(0, topics=None), rsvp(1, topics=[]), rsvp(2, topics=["Twice", "Twice"]),
            rsvp(3, topics=[None]), rsvp(4, group=False), rsvp(5, topics=["Jazz ", "jazz"])]
    assert _counts(topic_counts(rsvps(spark, rows))) == {
        ("us", "Twice"): 2, ("us", None): 0, ("us", "Jazz "): 1, ("us", "jazz"): 1}


def test_every_answer_counts_and_others_add_nothing(spark):
    rows = [rsvp(0, response="yes", member_id="m9"), rsvp(1, response="no", member_id="m9"),
            rsvp(2, event_id="e2", response=None), rsvp(3, event_id="e2", response="YES"),
            rsvp(4, event_id="e2", response="waitlist")]
    got = {r.event_id: (r.yes, r.no) for r in event_tallies(rsvps(spark, rows)).collect()}
    assert got == {"e1": (1, 1), "e2": (0, 0)}


def test_attributes_come_together_from_the_lowest_seq(spark):
    rows = [rsvp(7, event_name="Renamed", city="Later"), rsvp(3, event_name=None, city="First"),
            rsvp(5, event_name="Middle", city=None), rsvp(9, event_id=None, group=False)]
    got = {r.event_id: r for r in event_tallies(rsvps(spark, rows)).collect()}
    assert (got["e1"].event_name, got["e1"].group_city) == (None, "First")
    assert got["e1"].yes == 3
    assert got[None].group_city is None and got[None].yes == 1


def test_tally_schema(spark):
    out = event_tallies(rsvps(spark, [rsvp(0)]))
    assert [f.simpleString() for f in out.schema.fields] == [
        "event_id:string", "group_city:string", "group_country:string", "group_id:string",
        "group_name:string", "group_lon:double", "group_lat:double", "event_name:string",
        "yes:bigint", "no:bigint"]


def test_six_json_lines_give_five_events(spark):
    # Made-up wire records; ids are JSON numbers and slashes are escaped.
    def line(event_id, country, response, venue=True, topics=("Jazz",)):
        rec = {"rsvp_id": 1, "mtime": 5, "response": response,
               "member": {"member_id": 42, "member_name": "Pat Doe"},
               "event": {"event_id": event_id, "event_name": "E", "event_url": "https:\\/\\/x"},
               "group": {"group_id": 77, "group_country": country, "group_name": "G \"Q\"",
                         "group_topics": [{"urlkey": t.lower(), "topic_name": t} for t in topics]}}
        if venue:
            rec["venue"] = {"venue_id": 3, "venue_name": "V", "lon": 1, "lat": 2.5}
        return json.dumps(rec)
    lines = [line("abc", "us", "no"), line("b", "us", "yes", venue=False), line("123", "us", "yes"),
             line("d", "us", "yes"), line("e", "ca", "no"), line("abc", "us", "no")]
    log = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    parsed = parse_rsvps(log)
    assert parsed.where(F.col("group.group_id") == "77").count() == 6
    got = {r.event_id: (r.yes, r.no) for r in event_tallies(parsed).collect()}
    assert got == {"abc": (0, 2), "b": (1, 0), "123": (1, 0), "d": (1, 0), "e": (0, 1)}


def test_malformed_frames_form_the_null_key(spark):
    # Made-up frames, truncated or not JSON on purpose.
    log = spark.createDataFrame([(0, '{"event": {"event_id": "x"'), (1, "ping"), (2, "")],
                                "seq long, value string")
    got = event_tallies(parse_rsvps(log)).collect()
    assert [(r.event_id, r.yes, r.no) for r in got] == [(None, 0, 0)]
