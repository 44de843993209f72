"""All-time aggregates: yes/no tallies per event and topic mentions per country.

Both count messages, not people: a redelivered copy counts again and a
member who answers yes and later no adds one to each.  Both use partial
(map-side) aggregation, so a hot event or country is reduced inside each
task before the single shuffle on the grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow.functions.flags import response_flags
from rsvpflow.schemas import EVENT_ATTRIBUTES, POSITION

_GROUP_ATTRIBUTES = EVENT_ATTRIBUTES[:6]

# RSVP fields each aggregate reads (to limit parsing to them).
EVENT_TALLY_FIELDS = ("response", "event.event_id", "event.event_name", *[f"group.{c}" for c in _GROUP_ATTRIBUTES])
TOPIC_COUNT_FIELDS = ("group.group_country", "group.group_topics")


def event_fields(rsvps: DataFrame) -> DataFrame:
    """Flatten the event id, the group attributes, the event name and the answer."""
    return rsvps.select(
        "seq",
        F.col("event.event_id").alias("event_id"),
        *[F.col(f"group.{c}").alias(c) for c in _GROUP_ATTRIBUTES],
        F.col("event.event_name").alias("event_name"),
        "response",
    )


def event_tallies(rsvps: DataFrame, order: str = "seq",
                  attributes: Sequence[str] = EVENT_ATTRIBUTES, with_position: bool = False) -> DataFrame:
    """Per event id (null included): sums of the yes and no flags, and the
    group attributes and event name taken together from the event's first
    row by ``order``, nulls kept.  ``attributes`` limits what is carried;
    ``with_position`` adds that row's place in the log.
    """
    flagged = response_flags(event_fields(rsvps))
    # The smallest (position, attributes) struct is the first row's: positions
    # are unique, so attributes never decide.  Cheaper than min_by; rows
    # without a position are skipped.
    keyed = F.when(F.col(order).isNotNull(), F.struct(F.col(order).alias("_o"), *attributes))
    tallies = flagged.groupBy("event_id").agg(
        F.min(keyed).alias("first"), F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    columns = ["event_id", *[F.col(f"first.{c}").alias(c) for c in attributes], "yes", "no"]
    if with_position:
        place = F.col("first._o")
        if not isinstance(rsvps.schema[order].dataType, T.StructType):
            place = F.when(place.isNotNull(), F.struct(F.lit(None), F.lit(None), place))
        columns.append(place.cast(POSITION).alias("position"))
    return tallies.select(*columns)


def topic_mentions(rsvps: DataFrame) -> DataFrame:
    """One ``(country, topic_name)`` row per element of a group's topic list.

    Null or empty lists and null groups give nothing; a name listed twice
    gives two rows.  Topics are identified by their display name exactly.
    """
    return rsvps.select(
        F.col("group.group_country").alias("country"),
        F.explode(F.col("group.group_topics.topic_name")).alias("topic_name"),
    )


def topic_counts(rsvps: DataFrame) -> DataFrame:
    """Mentions per country and exact topic name, whatever the answer.

    A null name forms its own group with count 0, since only names count.
    """
    return topic_mentions(rsvps).groupBy("country", "topic_name") \
        .agg(F.count("topic_name").alias("count"))


# Reference SQL (DuckDB) for the event tallies over a table ``rsvps``.
EVENT_TALLIES_SQL = """
WITH t AS (
  SELECT r.event.event_id AS event_id,
         arg_min({'group_city': r."group".group_city, 'group_country': r."group".group_country,
                  'group_id': r."group".group_id, 'group_name': r."group".group_name,
                  'group_lon': r."group".group_lon, 'group_lat': r."group".group_lat,
                  'event_name': r.event.event_name}, r.seq) AS a,
         CAST(sum(CASE WHEN r.response = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS yes,
         CAST(sum(CASE WHEN r.response = 'no' THEN 1 ELSE 0 END) AS BIGINT) AS no
  FROM rsvps r GROUP BY 1)
SELECT event_id, a.group_city AS group_city, a.group_country AS group_country,
       a.group_id AS group_id, a.group_name AS group_name, a.group_lon AS group_lon,
       a.group_lat AS group_lat, a.event_name AS event_name, yes, no
FROM t
"""

# Reference SQL (DuckDB) for topic mentions per country over ``rsvps``.
TOPIC_COUNTS_SQL = """
SELECT country, topic_name, count(topic_name) AS count FROM (
  SELECT r."group".group_country AS country,
         unnest(list_transform(r."group".group_topics, lambda x: x.topic_name)) AS topic_name
  FROM rsvps r)
GROUP BY country, topic_name
"""

# Reference SQL (DuckDB): the ten events with most yes answers.
TOP_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY yes DESC, event_id NULLS LAST) AS INTEGER) AS rank, *
FROM ({EVENT_TALLIES_SQL}) ORDER BY yes DESC, event_id NULLS LAST LIMIT 10
"""

# Reference SQL (DuckDB): the ten most mentioned topics of 'gb'.
TOP_TOPICS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, topic_name NULLS LAST) AS INTEGER) AS rank,
       country, topic_name, count
FROM ({TOPIC_COUNTS_SQL}) WHERE country = 'gb'
ORDER BY count DESC, topic_name NULLS LAST LIMIT 10
"""

# Reference SQL (DuckDB): the ten events with most yes answers per country.
TOP_EVENTS_PER_COUNTRY_SQL = f"""
SELECT group_country, rank, event_id, yes, no FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY group_country ORDER BY yes DESC, event_id)
         AS INTEGER) AS rank
  FROM ({EVENT_TALLIES_SQL}) WHERE group_country IS NOT NULL AND event_id IS NOT NULL)
WHERE rank <= 10
"""
