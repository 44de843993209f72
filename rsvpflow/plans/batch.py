"""Batch jobs over the landed tables of a folder.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame; parameters
that the API or the UI passes (a country, an id, a batch) are keyword
arguments with the defaults the screens use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators import changelog as cl
from rsvpflow.operators import heavy_hitters, history, live, serving, upsert
from rsvpflow.operators.rankings import (events_by_yes_order, top_k, top_k_per_group,
                                         topics_by_count_order)
from rsvpflow.operators.tallies import EVENT_TALLY_FIELDS, event_tallies, topic_counts
from rsvpflow.sources.frames import frame_parse_rejects, parse_rsvps, text_frames
from rsvpflow.sources.tables import read_table
from rsvpflow.schemas import STORED_EVENT_COLUMNS
from rsvpflow.functions.text import name_initials


def _rsvps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rsvps")


def _frames_rsvps(spark: SparkSession, folder: str, fields=None) -> DataFrame:
    return parse_rsvps(text_frames(read_table(spark, folder, "rsvp_frames")), fields=fields)


# --- aggregates over landed RSVPs -------------------------------------------

def event_tallies_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-time yes/no tallies per event with first-seen attributes."""
    return event_tallies(_rsvps(spark, folder))


def topic_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-time topic mentions per country and exact name."""
    return topic_counts(_rsvps(spark, folder))


def top_events_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten events with most yes answers worldwide."""
    return top_k(event_tallies(_rsvps(spark, folder)), events_by_yes_order(), k)


def top_topics_job(spark: SparkSession, folder: str, country: str = "gb", k: int = 10) -> DataFrame:
    """The ten most mentioned topics of one country.

    The country filter runs before the explode and reaches the parquet scan.
    """
    rsvps = _rsvps(spark, folder).where(F.col("group.group_country") == F.lit(country))
    counts = topic_counts(rsvps)
    return top_k(counts, topics_by_count_order(), k).select("rank", "country", "topic_name", "count")


def top_events_per_country_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every country, the ten events with most yes answers."""
    tallies = event_tallies(_rsvps(spark, folder), attributes=["group_country"]) \
        .where(F.col("group_country").isNotNull() & F.col("event_id").isNotNull())
    ranked = top_k_per_group(tallies, ["group_country"], events_by_yes_order(), k)
    return ranked.select("group_country", "rank", "event_id", "yes", "no")


def frames_to_top_events_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Parse raw text frames, tally per event and rank the top ten."""
    rsvps = _frames_rsvps(spark, folder, EVENT_TALLY_FIELDS)
    return top_k(event_tallies(rsvps), events_by_yes_order(), k)


def encode_event_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each event tally as one JSON changelog message, null fields left out."""
    return cl.encode_event_changelog(event_tallies(_rsvps(spark, folder)))


def encode_topic_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic count as one JSON changelog message, null fields left out."""
    return cl.encode_topic_changelog(topic_counts(_rsvps(spark, folder)))


def approx_top_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events holding at least 1% of all yes answers, with estimated counts."""
    return heavy_hitters.approx_top_events(_rsvps(spark, folder))


def approx_topic_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Country and topic pairs holding at least 0.1% of all mentions, estimated."""
    return heavy_hitters.approx_topic_counts(_rsvps(spark, folder))


def upsert_concat_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and country, the event ids of their RSVPs joined newest first."""
    return upsert.upsert_concat(_rsvps(spark, folder))


def name_initials_job(spark: SparkSession, folder: str) -> DataFrame:
    """Initials for every distinct member name (a null name is one row)."""
    names = _rsvps(spark, folder).select(F.col("member.member_name").alias("member_name")).distinct()
    return names.select("member_name", name_initials("member_name").alias("initials"))


def distinct_valid_rsvps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid RSVPs, first valid record of each rsvp_id."""
    return live.distinct_valid_rsvps(_rsvps(spark, folder))


def recent_rsvps_job(spark: SparkSession, folder: str, limit: int = live.LIMIT,
                     drop: int = live.DROP) -> DataFrame:
    """The live buffer: newest valid distinct RSVPs, shedding rows past the limit."""
    return live.recent_rsvps(_rsvps(spark, folder), limit, drop)


def raw_log_to_rsvps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole text frames parsed into RSVP rows with their arrival ``seq``."""
    return _frames_rsvps(spark, folder)


def frame_parse_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of text frames that are not JSON objects or carry mistyped fields."""
    return frame_parse_rejects(read_table(spark, folder, "rsvp_frames"))


# --- the published changelogs ----------------------------------------------

def _event_changelog(spark, folder):
    return cl.decode_event_updates(read_table(spark, folder, "event_changelog"))


def _topic_changelog(spark, folder):
    return cl.decode_topic_updates(read_table(spark, folder, "topic_changelog"))


def event_changelog_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of event changelog messages that cannot be decoded."""
    return cl.rejects(_event_changelog(spark, folder))


def topic_changelog_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of topic changelog messages that cannot be decoded."""
    return cl.rejects(_topic_changelog(spark, folder))


def event_changelog_compact_job(spark: SparkSession, folder: str) -> DataFrame:
    """The event changelog compacted to one row per event with its last seq."""
    folded = cl.fold_event_updates(_event_changelog(spark, folder))
    return folded.select(*STORED_EVENT_COLUMNS, "last_seq")


def topic_changelog_compact_job(spark: SparkSession, folder: str) -> DataFrame:
    """The topic changelog compacted to one row per key with its last seq."""
    return cl.fold_topic_updates(_topic_changelog(spark, folder))


def event_changelog_upsert_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The current event table after the whole changelog, as one batch fold."""
    base = read_table(spark, folder, "event_current")
    folded = cl.fold_event_updates(_event_changelog(spark, folder), base)
    return folded.select(*STORED_EVENT_COLUMNS)


def topic_changelog_upsert_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The current topic table after the whole changelog, as one batch fold."""
    base = read_table(spark, folder, "topic_current")
    folded = cl.fold_topic_updates(_topic_changelog(spark, folder), base)
    return folded.select("country", "topic_name", "count")


# --- history and current tables --------------------------------------------

def _history(spark, folder):
    return read_table(spark, folder, "event_history")


def history_events_by_yes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row, copies kept, numbered by yes answers."""
    return history.history_by_yes(_history(spark, folder))


def history_to_current_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current event table rebuilt from the history: each event's latest batch."""
    return history.history_to_current(_history(spark, folder))


def history_dedup_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The event history without the rows retried batches appended twice."""
    return history.history_dedup_batches(_history(spark, folder))


def history_events_as_of_job(spark: SparkSession, folder: str, batch_id: int = 10) -> DataFrame:
    """The event table as it stood after a given batch."""
    return history.history_as_of(_history(spark, folder), batch_id)


def _current(spark, folder):
    return read_table(spark, folder, "event_current")


def _topics(spark, folder):
    return read_table(spark, folder, "topic_current")


def events_by_yes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every current event row, numbered by yes answers."""
    return serving.events_by_yes(_current(spark, folder))


def topics_by_count_job(spark: SparkSession, folder: str, country: str = "us") -> DataFrame:
    """Every topic of one country, numbered by count."""
    return serving.topics_by_count(_topics(spark, folder), country)


def event_lookup_job(spark: SparkSession, folder: str, event_id: str | None = None) -> DataFrame:
    """One event's current row; the most popular event by default."""
    return serving.event_lookup(_current(spark, folder), event_id)


def serve_trending_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten top events in the served event shape."""
    return serving.serve_trending_events(_current(spark, folder))


def serve_trending_topics_job(spark: SparkSession, folder: str, country: str = "us") -> DataFrame:
    """The ten top topics of one country in the served topic shape."""
    return serving.serve_trending_topics(_topics(spark, folder), country)


def served_events_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten top events as JSON answers."""
    return serving.served_events_json(_current(spark, folder))


def served_topics_json_job(spark: SparkSession, folder: str, country: str = "us") -> DataFrame:
    """One country's ten top topics as JSON answers."""
    return serving.served_topics_json(_topics(spark, folder), country)


def event_markers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map markers for the ten top events."""
    return serving.event_markers(_current(spark, folder))


def top_event_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each top event, the top topics of its group's country."""
    return serving.top_event_topics(_current(spark, folder), _topics(spark, folder))


def top_topics_all_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten top topics of every country."""
    return serving.top_topics_all_countries(_topics(spark, folder))


def serve_events_after_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The served top ten events read from the current table that applying
    the event changelog to ``event_current`` produces."""
    return serving.serve_trending_events(event_changelog_upsert_batch(spark, folder))


def serve_topics_after_upsert_job(spark: SparkSession, folder: str,
                                  country: str = "us") -> DataFrame:
    """One country's served top ten topics after applying the topic changelog."""
    return serving.serve_trending_topics(topic_changelog_upsert_batch(spark, folder), country)
