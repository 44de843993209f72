import json
from rsvpflow.sources.frames import frame_parse_rejects, parse_rsvps, text_frames
from rsvpflow.sources.tables import read_table

# Made-up frames; some are deliberately broken to test the quarantine.
FRAMES = [
    (0, "text", '{"rsvp_id": 1, "mtime": 5, "venue": {"lon": 1, "lat": 2.5}, "extra": true}'),
    (1, "text", '{"rsvp_id": 1, "mtime": "5"}'),
    (2, "text", '{"rsvp_id": 1.5}'),
    (3, "text", '{"venue": "somewhere"}'),
    (4, "text", '{"group": {"group_topics": {"urlkey": "a"}}}'),
    (5, "text", '{"group": {"group_topics": [1]}}'),
    (6, "text", '{"member": {"member_id": 42, "member_name": ["x"]}}'),
    (7, "text", '{"rsvp_id": 1'),
    (8, "text", "ping"),
    (9, "text", "[]"),
    (10, "text", "null"),
    (11, "text", ""),
    (12, "text", "{}"),
    (13, "binary", "7b7d"),
    (14, "text_streamed", "{"),
    (15, "text", '{"rsvp_id": null, "venue": null, "group": {"group_lat": 3}}'),
]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(FRAMES, "seq long, kind string, payload string")
    got = {r.seq: r.reason for r in frame_parse_rejects(df).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 7, 8, 9, 10, 11}
    assert got[7] == got[8] == got[11] == "not complete JSON"
    assert got[9] == got[10] == "not a JSON object"
    assert got[1] == "field with unfitting type"


def test_only_one_complete_object_passes(spark):
    # Made-up frames with something after the object, or numbers that are none.
    payloads = ['{"rsvp_id":1} junk', '{"rsvp_id":1} {"rsvp_id":2}', '{"rsvp_id":1},{"rsvp_id":2}', '{"rsvp_id":1}]',
                '{"venue":{"lon":"NaN"}}', '{"venue":{"lat":"Infinity"}}', ' {"rsvp_id":1} \n']
    df = spark.createDataFrame([(i, "text", p) for i, p in enumerate(payloads)], "seq long, kind string, payload string")
    got = {r.seq: r.reason for r in frame_parse_rejects(df).collect()}
    assert got == {0: "not complete JSON", 1: "not complete JSON", 2: "not complete JSON", 3: "not complete JSON",
                   4: "field with unfitting type", 5: "field with unfitting type"}


def test_repeated_unknown_fields_are_no_reason(spark):
    # A made-up frame that gives a field twice.
    df = spark.createDataFrame([(0, "text", '{"rsvp_id":1,"x":1,"x":2}')], "seq long, kind string, payload string")
    assert frame_parse_rejects(df).count() == 0


def test_messages_that_do_not_parse_become_rows_of_nulls(spark):
    df = spark.createDataFrame([(0, None), (1, "ping"), (2, '{"rsvp_id":1}')], "seq long, value string")
    assert [(r.seq, r.rsvp_id, r.event) for r in parse_rsvps(df).orderBy("seq").collect()] == [
        (0, None, None), (1, None, None), (2, 1, None)]


def test_only_whole_objects_are_parsed(spark):
    # Made-up messages, some deliberately broken; each with the id that counts.
    messages = [('{"rsvp_id":1} junk', None), ('{"rsvp_id":1},{"rsvp_id":2}', None), ('{"rsvp_id":1}]', None), ('{"rsvp_id":1', None),
                ('{"rsvp_id":1},{"_end":1}', None), ('[{"rsvp_id":1}]', None), ("[]", None), ("", None), ("7", None), ("{}", None),
                (' {"rsvp_id":1} \n', 1), ('{"mtime":"x","rsvp_id":1}', 1), ('{"x":"%s [","rsvp_id":1}', 1)]
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(messages)], "seq long, value string")
    assert [r.rsvp_id for r in parse_rsvps(df).orderBy("seq").collect()] == [wanted for _, wanted in messages]


def test_landed_frames_are_parsed_as_a_plain_parser_does(spark, data_dir):
    def rsvp_id(payload):
        try:
            found = json.loads(payload)
        except ValueError:
            return None
        return found.get("rsvp_id") if isinstance(found, dict) else None

    log = text_frames(read_table(spark, f"{data_dir}/sf0.01", "rsvp_frames"))
    parsed = {r.seq: r.rsvp_id for r in parse_rsvps(log).collect()}
    assert parsed == {r.seq: rsvp_id(r.value) for r in log.collect()}


def test_text_frames_pass_verbatim(spark):
    df = spark.createDataFrame(FRAMES, "seq long, kind string, payload string")
    got = text_frames(df).collect()
    assert len(got) == 14 and got[8].value == "ping" and got[11].value == ""
