"""What the API and the map serve, read from the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.json_codec import encode_json
from rsvpflow.operators.rankings import (events_by_yes_order, number_rows, top_k, top_k_per_group,
                                         topics_by_count_order)
from rsvpflow.schemas import STORED_EVENT_COLUMNS

TOP = 10

# Served event shape: API names for the stored columns; the city is not served.
SERVED_EVENT = [("eventId", "event_id"), ("eventName", "event_name"), ("groupId", "group_id"),
                ("groupName", "group_name"), ("groupCountry", "group_country"),
                ("groupLon", "group_lon"), ("groupLat", "group_lat"),
                ("yesResponse", "yes"), ("noResponse", "no")]
# Served topic shape.
SERVED_TOPIC = [("country", "country"), ("topicName", "topic_name"), ("count", "count")]


def topics_for_country(topics: DataFrame, country: str) -> DataFrame:
    """Rows of one country, compared exactly (case-sensitive, no trimming)."""
    return topics.where(F.col("country") == F.lit(country))


def top_current_events(current: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` events with most yes answers; rows with a null yes are left out."""
    return top_k(current.where(F.col("yes").isNotNull()), events_by_yes_order(), k)


def serve_trending_events(current: DataFrame, k: int = TOP) -> DataFrame:
    """Top events in the served event shape, with their rank."""
    top = top_current_events(current, k)
    return top.select("rank", *[F.col(src).alias(dst) for dst, src in SERVED_EVENT])


def serve_trending_topics(topics: DataFrame, country: str, k: int = TOP) -> DataFrame:
    """Top topics of one country in the served topic shape, with their rank."""
    top = top_k(topics_for_country(topics, country), topics_by_count_order(), k)
    return top.select("rank", *[F.col(src).alias(dst) for dst, src in SERVED_TOPIC])


def served_events_json(current: DataFrame, k: int = TOP) -> DataFrame:
    """The events answer: one JSON object per top event, nulls written as null."""
    served = serve_trending_events(current, k)
    return served.select("rank", encode_json(*[d for d, _ in SERVED_EVENT], keep_nulls=True)
                         .alias("value"))


def served_topics_json(topics: DataFrame, country: str, k: int = TOP) -> DataFrame:
    """The trending-topics answer for one country as JSON objects."""
    served = serve_trending_topics(topics, country, k)
    return served.select("rank", encode_json(*[d for d, _ in SERVED_TOPIC], keep_nulls=True)
                         .alias("value"))


def events_by_yes(current: DataFrame) -> DataFrame:
    """Every current event row, numbered by yes answers (null yes last)."""
    return number_rows(current.select(*STORED_EVENT_COLUMNS), events_by_yes_order())


def topics_by_count(topics: DataFrame, country: str) -> DataFrame:
    """Every topic of one country, numbered by count, highest first."""
    return number_rows(topics_for_country(topics, country).select("country", "topic_name", "count"),
                       topics_by_count_order())


def most_popular_event_id(current: DataFrame):
    """The id of the event with most yes answers, as a scalar subquery column."""
    return current.where(F.col("yes").isNotNull()).orderBy(*events_by_yes_order()).limit(1) \
        .select("event_id").scalar()


def event_lookup(current: DataFrame, event_id: str | None = None) -> DataFrame:
    """One event's current row by exact id; the most popular event by default."""
    wanted = F.lit(event_id) if event_id is not None else most_popular_event_id(current)
    return current.where(F.col("event_id") == wanted).select(*STORED_EVENT_COLUMNS)


def event_markers(current: DataFrame, k: int = TOP) -> DataFrame:
    """Map markers for the top events: group coordinates and 'name(yes)'."""
    top = top_current_events(current, k)
    label = F.concat(F.coalesce(F.col("event_name"), F.lit("")), F.lit("("),
                     F.col("yes").cast("string"), F.lit(")"))
    return top.select("rank", "event_id", "group_country", "group_lat", "group_lon",
                      label.alias("label"))


def top_topics_all_countries(topics: DataFrame, k: int = TOP) -> DataFrame:
    """The top ``k`` topics of every country at once."""
    ranked = top_k_per_group(topics, ["country"], topics_by_count_order(), k)
    return ranked.select("country", "rank", "topic_name", "count")


def top_event_topics(current: DataFrame, topics: DataFrame, k: int = TOP) -> DataFrame:
    """For each top event, the top topics of its group's country.

    The top events are at most ``k`` rows, so they are broadcast: first to
    keep only their countries' topics, then to pair each event with its
    country's ranked list.
    """
    events = top_current_events(current, k).select(
        F.col("rank").alias("event_rank"), "event_id", F.col("group_country").alias("country"))
    countries = events.select("country").where(F.col("country").isNotNull()).distinct()
    wanted = topics.join(F.broadcast(countries), "country", "left_semi")
    ranked = top_k_per_group(wanted, ["country"], topics_by_count_order(), k, rank="topic_rank")
    paired = ranked.join(F.broadcast(events), "country")
    return paired.select("event_rank", "event_id", "country", "topic_rank", "topic_name", "count")


# Reference SQL (DuckDB): the served top ten events over ``event_current``.
SERVE_TRENDING_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY yes DESC, event_id) AS INTEGER) AS rank,
       event_id AS eventId, event_name AS eventName, group_id AS groupId, group_name AS groupName,
       group_country AS groupCountry, group_lon AS groupLon, group_lat AS groupLat,
       yes AS yesResponse, no AS noResponse
FROM event_current WHERE yes IS NOT NULL
ORDER BY yes DESC, event_id LIMIT 10
"""

# Reference SQL (DuckDB): the top ten topics of every country.
TOP_TOPICS_ALL_COUNTRIES_SQL = """
SELECT country, rank, topic_name, count FROM (
  SELECT country, CAST(row_number() OVER (PARTITION BY country
         ORDER BY count DESC, topic_name) AS INTEGER) AS rank, topic_name, count
  FROM topic_current) WHERE rank <= 10
"""

# Reference SQL (DuckDB): all current events numbered by yes answers.
EVENTS_BY_YES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY yes DESC NULLS LAST, event_id) AS INTEGER) AS position,
       event_id, group_country, group_city, group_id, group_name, group_lon, group_lat,
       event_name, yes, no
FROM event_current
"""

# Reference SQL (DuckDB): the served top ten topics of 'us'.
SERVE_TRENDING_TOPICS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, topic_name) AS INTEGER) AS rank,
       country, topic_name AS topicName, count
FROM topic_current WHERE country = 'us' ORDER BY count DESC, topic_name LIMIT 10
"""

# Reference SQL (DuckDB): every topic of 'us' numbered by count.
TOPICS_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, topic_name) AS INTEGER) AS position,
       country, topic_name, count
FROM topic_current WHERE country = 'us'
"""

# Reference SQL (DuckDB): the current row of the most popular event.
EVENT_LOOKUP_SQL = """
SELECT * FROM event_current WHERE event_id = (
  SELECT event_id FROM event_current WHERE yes IS NOT NULL ORDER BY yes DESC, event_id LIMIT 1)
"""

# Reference SQL (DuckDB): map markers of the top ten events.
EVENT_MARKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY yes DESC, event_id) AS INTEGER) AS rank, event_id,
       group_country, group_lat, group_lon,
       coalesce(event_name, '') || '(' || CAST(yes AS VARCHAR) || ')' AS label
FROM event_current WHERE yes IS NOT NULL ORDER BY yes DESC, event_id LIMIT 10
"""

# Reference SQL (DuckDB): the top topics of each top event's country.
TOP_EVENT_TOPICS_SQL = """
WITH e AS (
  SELECT CAST(row_number() OVER (ORDER BY yes DESC, event_id) AS INTEGER) AS event_rank,
         event_id, group_country AS country
  FROM event_current WHERE yes IS NOT NULL ORDER BY yes DESC, event_id LIMIT 10),
t AS (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY count DESC, topic_name)
         AS INTEGER) AS topic_rank, topic_name, count
  FROM topic_current)
SELECT e.event_rank, e.event_id, e.country, t.topic_rank, t.topic_name, t.count
FROM e JOIN t ON e.country = t.country WHERE t.topic_rank <= 10
"""
