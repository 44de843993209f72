"""Record and table schemas of the RSVP feed and its derived tables."""

from pyspark.sql import types as T

S, L, D, F = T.StringType(), T.LongType(), T.DoubleType(), T.FloatType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOPIC = _struct(("urlkey", S), ("topic_name", S))
VENUE = _struct(("venue_name", S), ("venue_id", S), ("lon", D), ("lat", D))
MEMBER = _struct(("member_name", S), ("member_id", S), ("photo", S))
EVENT = _struct(("event_id", S), ("event_name", S), ("event_url", S), ("time", L))
GROUP = _struct(
    ("group_id", S), ("group_urlname", S), ("group_name", S), ("group_city", S),
    ("group_lat", D), ("group_lon", D), ("group_state", S), ("group_country", S),
    ("group_topics", T.ArrayType(TOPIC, True)),
)

# One RSVP as it travels on the wire: a JSON object.  Venue, member and group
# ids are JSON numbers there; parsing them as strings keeps their digits.
RSVP_WIRE = _struct(
    ("rsvp_id", L), ("mtime", L), ("response", S), ("guests", L), ("visibility", S),
    ("venue", VENUE), ("member", MEMBER), ("event", EVENT), ("group", GROUP),
)

# A landed RSVP: the wire record plus its arrival position.
RSVP = T.StructType([T.StructField("seq", L, True)] + RSVP_WIRE.fields)
RSVP_COLUMNS = RSVP.fieldNames()

# Raw feed frames and the unkeyed raw log they are appended to.
FRAMES = _struct(("seq", L), ("kind", S), ("payload", S))
RAW_LOG = _struct(("seq", L), ("value", S))
# Records of a raw log with several partitions.
LOG_RECORDS = _struct(("partition", L), ("offset", L), ("timestamp", L), ("value", S))

# A changelog message as stored: position, producing micro-batch, JSON text.
CHANGELOG = _struct(("seq", L), ("batch_id", L), ("value", S))

# The group and event attributes an event tally carries, in output order.
EVENT_ATTRIBUTES = ["group_city", "group_country", "group_id", "group_name",
                    "group_lon", "group_lat", "event_name"]
EVENT_TALLY_COLUMNS = ["event_id", *EVENT_ATTRIBUTES, "yes", "no"]
EVENT_TALLY = _struct(
    ("event_id", S), ("group_city", S), ("group_country", S), ("group_id", S),
    ("group_name", S), ("group_lon", D), ("group_lat", D), ("event_name", S),
    ("yes", L), ("no", L),
)
TOPIC_COUNT = _struct(("country", S), ("topic_name", S), ("count", L))

# Stored (current and history) tables: 32-bit counts, single-precision
# coordinates, and country before city.
STORED_EVENT_COLUMNS = ["event_id", "group_country", "group_city", "group_id", "group_name",
                        "group_lon", "group_lat", "event_name", "yes", "no"]
STORED_EVENT_DESCRIPTIVE = STORED_EVENT_COLUMNS[1:8]
STORED_EVENT = _struct(
    ("event_id", S), ("group_country", S), ("group_city", S), ("group_id", S),
    ("group_name", S), ("group_lon", F), ("group_lat", F), ("event_name", S),
    ("yes", I), ("no", I),
)
STORED_TOPIC = _struct(("country", S), ("topic_name", S), ("count", I))

# A record's place in a log; one without partitions has only offsets.
POSITION = _struct(("timestamp", T.TimestampType()), ("partition", I), ("offset", L))
# Changelog messages as the changelog sink stores them (seq is the batch id; position
# is that of the record which an event's attributes come from).
EVENT_MESSAGES = _struct(("event_id", S), ("value", S), ("position", POSITION), ("seq", L), ("batch_id", L))
TOPIC_MESSAGES = _struct(("country", S), ("topic_name", S), ("value", S), ("seq", L),
                         ("batch_id", L))
# Staged upserts: folded rows with the first and last applied positions.
EVENT_UPDATES = T.StructType(STORED_EVENT.fields + [T.StructField("first_seq", L),
                                                    T.StructField("last_seq", L),
                                                    T.StructField("first_position", POSITION)])
TOPIC_UPDATES = T.StructType(STORED_TOPIC.fields + [T.StructField("last_seq", L)])
# The concatenating upsert: inserted strings (s) with their positions (o) per key.
CONCAT_PARTS = _struct(("customer_id", S), ("name", S), ("parts", T.ArrayType(_struct(("o", L), ("s", S)))))
# A published top list of events.
TOP_EVENTS = T.StructType([T.StructField("rank", I)] + EVENT_TALLY.fields)
# What the live list and map keep of an RSVP.
FEED_RECORD = _struct(("rsvp_id", L), ("seq", L), ("response", S), ("member_name", S),
                      ("photo", S), ("event_name", S), ("lon", D), ("lat", D))
