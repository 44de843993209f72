"""Streaming jobs over the landed tables of a folder.

Jobs whose result does not depend on the order of arrival stream the files of
a landed table as they are, a bounded amount per micro-batch.  The others read
the table by position (``sources/replay.py``).  Each job writes its sinks under a fresh folder of the
shared checkpoint root and returns the final state of its sink as a DataFrame.  In production the
same jobs read the live raw log or changelog instead of a replay.
"""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow import schemas as S
from rsvpflow.operators import changelog as cl
from rsvpflow.operators.history import latest_per_key
from rsvpflow.operators.live import (DISTINCT_COLUMNS, FEED_COLUMNS, LIVE_FEED_FIELDS, feed_rows,
                                     valid_rsvps)
from rsvpflow.operators.rankings import events_by_yes_order
from rsvpflow.operators.tallies import (EVENT_TALLY_FIELDS, TOPIC_COUNT_FIELDS, event_tallies,
                                        topic_counts)
from rsvpflow.operators.upsert import concat_inserts
from rsvpflow.session import new_work_dir
from rsvpflow.sources.frames import parse_rsvps, read_json_lines
from rsvpflow.sources.logs import positioned, read_log, read_log_stream, tail_log
from rsvpflow.sources.replay import ordered_stream
from rsvpflow.sources.tables import read_table, stream_table
from rsvpflow.streaming import jobs, sinks, stateful
from rsvpflow.streaming.compaction import Compactor
from rsvpflow.streaming.remembered import start_remembered
from rsvpflow.streaming.stores import latest_batch, read_store

# Stored folds (current tables, the concatenating upsert) are compacted into
# a base snapshot every this many micro-batches.
COMPACT_EVERY = 8

_LONG = T.LongType()
EVENT_MESSAGES, TOPIC_MESSAGES = S.EVENT_MESSAGES, S.TOPIC_MESSAGES
EVENT_UPDATES, TOPIC_UPDATES, TOP_EVENTS = S.EVENT_UPDATES, S.TOPIC_UPDATES, S.TOP_EVENTS


class Workspace:
    """Folders of one job run under the shared checkpoint root."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _in_order(spark: SparkSession, folder: str, table: str, schema: T.StructType, rows_per_batch: int) -> DataFrame:
    return ordered_stream(spark, f"{folder.rstrip('/')}/{table}.parquet", schema, rows_per_batch)


def _stepwise(rows_per_batch: int) -> dict:
    """The trigger for an ordered stream: one micro-batch for all there is, or one after another."""
    return {"processingTime": "0 seconds"} if rows_per_batch else jobs.AVAILABLE_NOW


def _raw_log(spark: SparkSession, folder: str, ws: Workspace, files_per_batch: int) -> str:
    frames = stream_table(spark, folder, "rsvp_frames", S.FRAMES, files_per_batch)
    jobs.run(jobs.raw_log_job(frames, ws.path("raw_log"), ws.checkpoint("raw_log")))
    return ws.path("raw_log")


# --- the raw log -------------------------------------------------------------

def feed_to_raw_log(spark: SparkSession, folder: str,
                    files_per_batch: int = 0) -> DataFrame:
    """Append every whole text frame, verbatim and in arrival order, to the raw log."""
    ws = Workspace(spark, "raw-log")
    return read_log(spark, _raw_log(spark, folder, ws, files_per_batch), S.RAW_LOG)


def live_tail(spark: SparkSession, folder: str, mark: int = 0,
              files_per_batch: int = 0) -> DataFrame:
    """A viewer's tail of the raw log: every text message newer than ``mark``."""
    ws = Workspace(spark, "live-tail")
    log = _raw_log(spark, folder, ws, files_per_batch)
    tail = tail_log(read_log_stream(spark, log, S.RAW_LOG, files_per_batch), mark)
    jobs.run(jobs.start_append(tail, ws.checkpoint("viewer"), ws.path("viewer")))
    return read_log(spark, ws.path("viewer"), S.RAW_LOG)


def json_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text frames written as JSON lines, read back with an inferred schema."""
    ws = Workspace(spark, "json-lines")
    frames = read_table(spark, folder, "rsvp_frames")
    frames.where(F.col("kind") == "text").select("payload").write.text(ws.path("lines"))
    return read_json_lines(spark, ws.path("lines"))


def live_rsvp_feed(spark: SparkSession, folder: str, mark: int = -1,
                   files_per_batch: int = 0) -> DataFrame:
    """The live list and map: tail the raw log, keep valid first records per
    id, and maintain the newest-first buffer across micro-batches."""
    ws = Workspace(spark, "live-feed")
    log = _raw_log(spark, folder, ws, files_per_batch)
    tail = tail_log(read_log_stream(spark, log, S.RAW_LOG, files_per_batch), mark)
    rsvps = parse_rsvps(tail, fields=LIVE_FEED_FIELDS)
    firsts = jobs.first_records(valid_rsvps(rsvps), FEED_COLUMNS)
    schema = S.FEED_RECORD
    sink = stateful.buffer_sink(ws.path("buffer"), schema)
    jobs.run(jobs.start_update(firsts, ws.checkpoint("buffer"), sink))
    buffer_schema = T.StructType([T.StructField("rank", T.IntegerType())] + schema.fields)
    return feed_rows(latest_batch(spark, ws.path("buffer/buffer"), buffer_schema))


# --- aggregates with history and changelog sinks -----------------------------

def _event_sinks(ws: Workspace):
    return sinks.fan_out(sinks.history_sink(ws.path("event_history")),
                         sinks.changelog_sink(ws.path("event_changelog"), ["event_id"],
                                              cl.encode_event_changelog))


def _topic_sinks(ws: Workspace):
    return sinks.fan_out(sinks.history_sink(ws.path("topic_history")),
                         sinks.changelog_sink(ws.path("topic_changelog"), ["country", "topic_name"],
                                              cl.encode_topic_changelog))


def _final_events(spark, ws):
    history = read_store(spark, ws.path("event_history"), S.EVENT_TALLY)
    return latest_per_key(history, ["event_id"]).select(*S.EVENT_TALLY_COLUMNS)


def _final_topics(spark, ws):
    history = read_store(spark, ws.path("topic_history"), S.TOPIC_COUNT)
    latest = latest_per_key(history, ["country", "topic_name"])
    return latest.select("country", "topic_name", "count")


def event_tally_stream_job(spark: SparkSession, folder: str,
                           files_per_batch: int = 0) -> DataFrame:
    """Raw log -> all-time event tallies -> history table and changelog."""
    ws = Workspace(spark, "event-tallies")
    log = _raw_log(spark, folder, ws, files_per_batch)
    rsvps = parse_rsvps(read_log_stream(spark, log, S.RAW_LOG, files_per_batch), fields=EVENT_TALLY_FIELDS)
    jobs.run(jobs.start_update(event_tallies(rsvps), ws.checkpoint("events"), _event_sinks(ws)))
    return _final_events(spark, ws)


def topic_count_stream_job(spark: SparkSession, folder: str,
                           files_per_batch: int = 0) -> DataFrame:
    """Raw log -> all-time topic counts -> history table and changelog."""
    ws = Workspace(spark, "topic-counts")
    log = _raw_log(spark, folder, ws, files_per_batch)
    rsvps = parse_rsvps(read_log_stream(spark, log, S.RAW_LOG, files_per_batch), fields=TOPIC_COUNT_FIELDS)
    jobs.run(jobs.start_update(topic_counts(rsvps), ws.checkpoint("topics"), _topic_sinks(ws)))
    return _final_topics(spark, ws)


def aggregate_fan_out_job(spark: SparkSession, folder: str, files_per_batch: int = 0) -> DataFrame:
    """Both aggregates into both sinks at once, from one parse of the raw log; returns the final event totals."""
    from rsvpflow.plans.service import Service
    ws = Workspace(spark, "fan-out")
    service = Service(spark, ws.root, files_per_batch)
    jobs.run(service.ingest(stream_table(spark, folder, "rsvp_frames", S.FRAMES, files_per_batch)))
    jobs.run(service.parse())
    jobs.run_until_any_ends(spark, service.aggregate(), stop_all_on_end=False)
    return _final_events(spark, ws)


def stream_event_tallies(spark: SparkSession, folder: str,
                         files_per_batch: int = 0) -> DataFrame:
    """Event tallies kept up to date over the RSVP stream; changed keys go to a history sink."""
    ws = Workspace(spark, "stream-tallies")
    tallies = event_tallies(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    jobs.run(jobs.start_update(tallies, ws.checkpoint("events"),
                               sinks.history_sink(ws.path("event_history"))))
    return _final_events(spark, ws)


def stream_topic_counts(spark: SparkSession, folder: str,
                        files_per_batch: int = 0) -> DataFrame:
    """Topic counts kept up to date over the RSVP stream; changed keys go to a history sink."""
    ws = Workspace(spark, "stream-topics")
    counts = topic_counts(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    jobs.run(jobs.start_update(counts, ws.checkpoint("topics"),
                               sinks.history_sink(ws.path("topic_history"))))
    return _final_topics(spark, ws)


def stream_event_history(spark: SparkSession, folder: str,
                         files_per_batch: int = 0) -> DataFrame:
    """Per event, its history row of the greatest batch id."""
    ws = Workspace(spark, "stream-event-history")
    tallies = event_tallies(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    jobs.run(jobs.start_update(tallies, ws.checkpoint("events"),
                               sinks.history_sink(ws.path("event_history"))))
    history = read_store(spark, ws.path("event_history"), S.EVENT_TALLY)
    return latest_per_key(history, ["event_id"]).select("batch_id", *S.EVENT_TALLY_COLUMNS)


def stream_topic_history(spark: SparkSession, folder: str,
                         files_per_batch: int = 0) -> DataFrame:
    """Per topic key, its history row of the greatest batch id."""
    ws = Workspace(spark, "stream-topic-history")
    counts = topic_counts(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    jobs.run(jobs.start_update(counts, ws.checkpoint("topics"),
                               sinks.history_sink(ws.path("topic_history"))))
    history = read_store(spark, ws.path("topic_history"), S.TOPIC_COUNT)
    return latest_per_key(history, ["country", "topic_name"]) \
        .select("batch_id", "country", "topic_name", "count")


def stream_event_changelog(spark: SparkSession, folder: str,
                           files_per_batch: int = 0) -> DataFrame:
    """Per event, its last published changelog message."""
    ws = Workspace(spark, "stream-event-changelog")
    tallies = event_tallies(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    sink = sinks.changelog_sink(ws.path("event_changelog"), ["event_id"], cl.encode_event_changelog)
    jobs.run(jobs.start_update(tallies, ws.checkpoint("events"), sink))
    messages = read_store(spark, ws.path("event_changelog"), EVENT_MESSAGES)
    return messages.groupBy("event_id").agg(F.max_by("value", "seq").alias("value"))


def stream_topic_changelog(spark: SparkSession, folder: str,
                           files_per_batch: int = 0) -> DataFrame:
    """Per topic key, its last published changelog message."""
    ws = Workspace(spark, "stream-topic-changelog")
    counts = topic_counts(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    sink = sinks.changelog_sink(ws.path("topic_changelog"), ["country", "topic_name"],
                                cl.encode_topic_changelog)
    jobs.run(jobs.start_update(counts, ws.checkpoint("topics"), sink))
    messages = read_store(spark, ws.path("topic_changelog"), TOPIC_MESSAGES)
    return messages.groupBy("country", "topic_name").agg(F.max_by("value", "seq").alias("value"))


def stream_top_events(spark: SparkSession, folder: str, k: int = 10,
                      files_per_batch: int = 0) -> DataFrame:
    """The top ten events, republished after every micro-batch."""
    ws = Workspace(spark, "stream-top-events")
    tallies = event_tallies(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    sink = stateful.top_k_sink(ws.path("top_events"), TOP_EVENTS, "event_id",
                               events_by_yes_order, k)
    jobs.run(jobs.start_update(tallies, ws.checkpoint("events"), sink))
    return latest_batch(spark, ws.path("top_events"), TOP_EVENTS).select(*TOP_EVENTS.fieldNames())


# --- the live feed over the RSVP stream ---------------------------------------

def stream_dedup_rsvps(spark: SparkSession, folder: str, delay: str = "4 days",
                       rows_per_batch: int = 0) -> DataFrame:
    """Valid RSVPs without repeated ids, with state bounded by a watermark."""
    ws = Workspace(spark, "stream-dedup")
    deduped = jobs.dedup_rsvps(_in_order(spark, folder, "rsvps", S.RSVP, rows_per_batch), delay)
    rows = deduped.select(*[F.col(v).alias(k) for k, v in DISTINCT_COLUMNS.items()])
    jobs.run(jobs.start_append(rows, ws.checkpoint("dedup"), ws.path("distinct"), _stepwise(rows_per_batch)),
             stop=bool(rows_per_batch))
    return spark.read.parquet(ws.path("distinct"))


def stream_remembered_rsvps(spark: SparkSession, folder: str, keep_hours: float = 96, files_per_batch: int = 0) -> DataFrame:
    """Every valid RSVP id once, however late its first record comes; an id is forgotten keep_hours after its last copy."""
    ws = Workspace(spark, "stream-remembered")
    rsvps = stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch)
    jobs.run(start_remembered(rsvps, ws.checkpoint("distinct"), ws.path("distinct"), keep_hours))
    return spark.read.parquet(ws.path("distinct")).select(*DISTINCT_COLUMNS)


def stream_recent_rsvps(spark: SparkSession, folder: str, files_per_batch: int = 0) -> DataFrame:
    """The live buffer maintained batch by batch over the RSVP stream."""
    ws = Workspace(spark, "stream-recent")
    valid = valid_rsvps(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    firsts = jobs.first_records(valid, {"rsvp_id": "rsvp_id", "seq": "seq"})
    schema = T.StructType([T.StructField("rsvp_id", _LONG), T.StructField("seq", _LONG)])
    jobs.run(jobs.start_update(firsts, ws.checkpoint("buffer"),
                               stateful.buffer_sink(ws.path("buffer"), schema)))
    buffer_schema = T.StructType([T.StructField("rank", T.IntegerType())] + schema.fields)
    buffer = latest_batch(spark, ws.path("buffer/buffer"), buffer_schema)
    return buffer.select("rank", "seq", "rsvp_id")


def stream_upsert_concat(spark: SparkSession, folder: str, files_per_batch: int = 0) -> DataFrame:
    """The concatenating upsert applied batch by batch into a stored table."""
    ws = Workspace(spark, "stream-concat")
    inserts = concat_inserts(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    sink = stateful.concat_sink(ws.path("concat"), COMPACT_EVERY)
    jobs.run(jobs.start_batches(inserts, ws.checkpoint("concat"), sink))
    return stateful.concat_table(spark, ws.path("concat"))


# --- changelogs into current tables ------------------------------------------

def _event_upsert(spark, ws, messages, base, strict=False, rows_per_batch=0):
    compactor = Compactor(ws.path("current_events"), EVENT_UPDATES, ["event_id"], cl.fold_event_updates, base, COMPACT_EVERY)
    sink = stateful.changelog_upsert_sink(ws.path("current_events"), cl.decode_event_updates,
                                          cl.fold_event_updates, strict, compactor)
    query = jobs.start_batches(messages, ws.checkpoint("current_events"), sink, _stepwise(rows_per_batch))
    stopped_at = _run_strict(query, bool(rows_per_batch)) if strict else jobs.run(query)
    current = stateful.current_table(spark, ws.path("current_events"), EVENT_UPDATES,
                                     cl.fold_event_updates, base, S.STORED_EVENT_COLUMNS)
    return current, stopped_at


def _topic_upsert(spark, ws, messages, base, strict=False, rows_per_batch=0):
    compactor = Compactor(ws.path("current_topics"), TOPIC_UPDATES, ["country", "topic_name"], cl.fold_topic_updates, base, COMPACT_EVERY)
    sink = stateful.changelog_upsert_sink(ws.path("current_topics"), cl.decode_topic_updates,
                                          cl.fold_topic_updates, strict, compactor)
    query = jobs.start_batches(messages, ws.checkpoint("current_topics"), sink, _stepwise(rows_per_batch))
    stopped_at = _run_strict(query, bool(rows_per_batch)) if strict else jobs.run(query)
    current = stateful.current_table(spark, ws.path("current_topics"), TOPIC_UPDATES,
                                     cl.fold_topic_updates, base,
                                     ["country", "topic_name", "count"])
    return current, stopped_at


def _run_strict(query, stop):
    """Run an in-order consumer; return the seq it stopped at, if any."""
    try:
        jobs.run(query, stop=stop)
    except StreamingQueryException as err:
        text = str(err)
        marker = "rejected changelog message at seq "
        if marker not in text:
            raise
        return int(text.split(marker, 1)[1].split()[0].strip(".,'\")"))
    return None


def event_changelog_to_current(spark: SparkSession, folder: str,
                               files_per_batch: int = 0) -> DataFrame:
    """Read the event changelog from its start, quarantine bad messages and
    upsert totals into the current event table."""
    ws = Workspace(spark, "event-upsert")
    messages = stream_table(spark, folder, "event_changelog", S.CHANGELOG, files_per_batch)
    return _event_upsert(spark, ws, messages, read_table(spark, folder, "event_current"))[0]


def topic_changelog_to_current(spark: SparkSession, folder: str,
                               files_per_batch: int = 0) -> DataFrame:
    """Read the topic changelog from its start, quarantine bad messages and upsert counts."""
    ws = Workspace(spark, "topic-upsert")
    messages = stream_table(spark, folder, "topic_changelog", S.CHANGELOG, files_per_batch)
    return _topic_upsert(spark, ws, messages, read_table(spark, folder, "topic_current"))[0]


def event_changelog_to_current_strict(spark: SparkSession, folder: str,
                                      rows_per_batch: int = 0) -> DataFrame:
    """The in-order event upsert that stops at the first undecodable message;
    returns the table as committed before it (the stop is logged)."""
    ws = Workspace(spark, "event-upsert-strict")
    messages = _in_order(spark, folder, "event_changelog", S.CHANGELOG, rows_per_batch)
    current, stopped_at = _event_upsert(spark, ws, messages,
                                        read_table(spark, folder, "event_current"), strict=True,
                                        rows_per_batch=rows_per_batch)
    _log_stop(spark, "event", stopped_at)
    return current


def topic_changelog_to_current_strict(spark: SparkSession, folder: str,
                                      rows_per_batch: int = 0) -> DataFrame:
    """The in-order topic upsert that stops at the first undecodable message."""
    ws = Workspace(spark, "topic-upsert-strict")
    messages = _in_order(spark, folder, "topic_changelog", S.CHANGELOG, rows_per_batch)
    current, stopped_at = _topic_upsert(spark, ws, messages,
                                        read_table(spark, folder, "topic_current"), strict=True,
                                        rows_per_batch=rows_per_batch)
    _log_stop(spark, "topic", stopped_at)
    return current


def _log_stop(spark, table, seq):
    if seq is not None:
        logging.getLogger("rsvpflow").warning(
            "%s upsert stopped at rejected changelog message seq %s", table, seq)


def rsvps_to_current_events(spark: SparkSession, folder: str,
                            rows_per_batch: int = 0) -> DataFrame:
    """The whole chain: tallies published as a changelog, decoded, quarantined
    and upserted into a fresh current event table.

    In order, so that an event whose first record lacks an attribute is never let in by a later one.
    """
    ws = Workspace(spark, "event-chain")
    tallies = event_tallies(_in_order(spark, folder, "rsvps", S.RSVP, rows_per_batch), with_position=True)
    publish = sinks.changelog_sink(ws.path("event_changelog"), ["event_id"],
                                   cl.encode_event_changelog)
    jobs.run(jobs.start_update(tallies, ws.checkpoint("publish"), publish, _stepwise(rows_per_batch)),
             stop=bool(rows_per_batch))
    messages = read_log_stream(spark, ws.path("event_changelog/*"), EVENT_MESSAGES, 0)
    return _event_upsert(spark, ws, messages, None)[0]


def rsvps_to_current_topics(spark: SparkSession, folder: str,
                            files_per_batch: int = 0) -> DataFrame:
    """The whole topic chain: counts published, decoded and upserted into a fresh table."""
    ws = Workspace(spark, "topic-chain")
    counts = topic_counts(stream_table(spark, folder, "rsvps", S.RSVP, files_per_batch))
    publish = sinks.changelog_sink(ws.path("topic_changelog"), ["country", "topic_name"],
                                   cl.encode_topic_changelog)
    jobs.run(jobs.start_update(counts, ws.checkpoint("publish"), publish))
    messages = read_log_stream(spark, ws.path("topic_changelog/*"), TOPIC_MESSAGES, 0)
    return _topic_upsert(spark, ws, messages, None)[0]


def service_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole service once over the landed feed frames and return the
    current event table it materialized."""
    from rsvpflow.plans.service import Service
    ws = Workspace(spark, "service")
    service = Service(spark, ws.path("service"))
    service.run(_in_order(spark, folder, "rsvp_frames", S.FRAMES, 0))
    return service.current_events()


def _partitioned_service(spark: SparkSession, folder: str, ws: Workspace):
    """The service over the log with several partitions, its aggregates caught up."""
    from rsvpflow.plans.service import Service
    service = Service(spark, ws.root, log=positioned(stream_table(spark, folder, "log_records", S.LOG_RECORDS)))
    jobs.run(service.parse())
    jobs.run(*service.aggregate())
    return service


def partitioned_log_service(spark: SparkSession, folder: str) -> DataFrame:
    """Both aggregates, with history and changelogs, over a raw log with several
    partitions; returns the final event tallies, whatever order the partitions came in."""
    ws = Workspace(spark, "partitioned-log")
    _partitioned_service(spark, folder, ws)
    return _final_events(spark, ws)


def partitioned_live_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The live list and map over a raw log with several partitions, beside both aggregates.

    All three read one parsed log.  The newest RSVPs are those latest in log order: by time, then partition, then offset.
    """
    ws = Workspace(spark, "partitioned-feed")
    service = _partitioned_service(spark, folder, ws)
    jobs.run(service.live())
    return service.live_feed()
