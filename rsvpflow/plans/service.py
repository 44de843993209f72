"""The whole RSVP service as one set of streaming queries.

feed frames -> raw log -> parsed log, a columnar table in which each message
is parsed once for all its readers -> event tallies and topic counts -> history tables
and changelogs -> current tables; and parsed log -> live buffer.  Every query
has its own checkpoint under ``root``, so the service resumes where it
stopped.  With a processing-time ``trigger`` all queries run together and
the service ends when any query ends; without one it catches up once,
stage by stage, and stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rsvpflow import schemas as S
from rsvpflow.schemas import (EVENT_MESSAGES, EVENT_UPDATES, FEED_RECORD, TOPIC_MESSAGES,
                              TOPIC_UPDATES)
from rsvpflow.operators import changelog as cl
from rsvpflow.operators.live import FEED_COLUMNS, LIVE_FEED_FIELDS, feed_rows, valid_rsvps
from rsvpflow.operators.tallies import EVENT_TALLY_FIELDS, TOPIC_COUNT_FIELDS, event_tallies, topic_counts
from rsvpflow.sources.frames import parse_rsvps
from rsvpflow.sources.logs import newer, read_log_stream, spread
from rsvpflow.streaming import jobs, sinks, stateful
from rsvpflow.streaming.compaction import Compactor
from rsvpflow.streaming.stores import latest_batch

@dataclass
class Service:
    """Where the service keeps its logs, tables and checkpoints.

    It parses its own raw log, or ``log``, a stream of ``(seq, value)`` such as
    ``positioned`` makes of a log with several partitions.
    """

    spark: SparkSession
    root: str
    files_per_batch: int = 0
    compact_every: int = 8
    log: DataFrame | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    # --- stages ---------------------------------------------------------------

    def ingest(self, frames: DataFrame, trigger=None):
        """Feed frames -> the raw log (whole text frames, verbatim)."""
        return jobs.raw_log_job(frames, self.path("raw_log"), self.checkpoint("raw_log"), trigger)

    def parse(self, trigger=None):
        """Raw log -> the parsed log, with the columns that any of its readers needs."""
        return jobs.start_append(self._parsed(), self.checkpoint("rsvps"), self.path("rsvps"), trigger)

    def _parsed(self) -> DataFrame:
        log = self.log
        if log is None:
            log = read_log_stream(self.spark, self.path("raw_log"), S.RAW_LOG, self.files_per_batch)
        return parse_rsvps(spread(log), fields=[*EVENT_TALLY_FIELDS, *TOPIC_COUNT_FIELDS, *LIVE_FEED_FIELDS])

    def _rsvps(self) -> DataFrame:
        return read_log_stream(self.spark, self.path("rsvps"), self._parsed().schema, self.files_per_batch)

    def feed_record(self) -> T.StructType:
        """What the live buffer keeps of an RSVP; its position is as in the log."""
        position = self._parsed().schema["seq"]
        return T.StructType([position if f.name == "seq" else f for f in FEED_RECORD.fields])

    def aggregate(self, trigger=None):
        """Parsed log -> both all-time aggregates -> history tables and changelogs."""
        rsvps = self._rsvps()
        events = sinks.fan_out(
            sinks.history_sink(self.path("event_history")),
            sinks.changelog_sink(self.path("event_changelog"), ["event_id"],
                                 cl.encode_event_changelog))
        topics = sinks.fan_out(
            sinks.history_sink(self.path("topic_history")),
            sinks.changelog_sink(self.path("topic_changelog"), ["country", "topic_name"],
                                 cl.encode_topic_changelog))
        return [jobs.start_update(event_tallies(rsvps, with_position=True), self.checkpoint("events"), events, trigger),
                jobs.start_update(topic_counts(rsvps), self.checkpoint("topics"), topics, trigger)]

    def materialize(self, trigger=None, strict: bool = False):
        """Changelogs -> keyed current tables (quarantining bad messages)."""
        started = []
        for name, schema, decode, fold, updates, keys in (
                ("event", EVENT_MESSAGES, cl.decode_event_updates, cl.fold_event_updates,
                 EVENT_UPDATES, ["event_id"]),
                ("topic", TOPIC_MESSAGES, cl.decode_topic_updates, cl.fold_topic_updates,
                 TOPIC_UPDATES, ["country", "topic_name"])):
            messages = read_log_stream(self.spark, self.path(f"{name}_changelog/*"), schema, 0)
            store = self.path(f"current_{name}s")
            sink = stateful.changelog_upsert_sink(
                store, decode, fold, strict, Compactor(store, updates, keys, fold, None, self.compact_every))
            started.append(jobs.start_batches(messages, self.checkpoint(f"current_{name}s"),
                                              sink, trigger))
        return started

    def live(self, mark: int | dict[int, int] | None = None, viewer: str = "live", trigger=None):
        """Parsed log -> valid first records per id -> the newest-first live buffer of a viewer.

        With a ``mark`` from ``latest_mark``, a viewer who joins later gets only newer records.
        """
        rsvps = self._rsvps() if mark is None else newer(self._rsvps(), mark)
        firsts = jobs.first_records(valid_rsvps(rsvps), FEED_COLUMNS)
        return jobs.start_update(firsts, self.checkpoint(viewer),
                                 stateful.buffer_sink(self.path(viewer), self.feed_record()), trigger)

    # --- running ------------------------------------------------------------------

    def run(self, frames: DataFrame, trigger: dict | None = None) -> None:
        """Run the service on a stream of feed frames."""
        if trigger is None:
            jobs.run(self.ingest(frames))
            jobs.run(self.parse())
            jobs.run(*self.aggregate())
            jobs.run(*self.materialize(), self.live())
            return
        queries = [self.ingest(frames, trigger), self.parse(trigger), *self.aggregate(trigger),
                   *self.materialize(trigger), self.live(trigger=trigger)]
        jobs.run_until_any_ends(self.spark, queries, stop_all_on_end=True)

    # --- reading ------------------------------------------------------------------

    def current_events(self) -> DataFrame:
        return stateful.current_table(self.spark, self.path("current_events"), EVENT_UPDATES,
                                      cl.fold_event_updates, None, S.STORED_EVENT_COLUMNS)

    def current_topics(self) -> DataFrame:
        return stateful.current_table(self.spark, self.path("current_topics"), TOPIC_UPDATES,
                                      cl.fold_topic_updates, None, ["country", "topic_name", "count"])

    def live_feed(self, viewer: str = "live") -> DataFrame:
        schema = T.StructType([T.StructField("rank", T.IntegerType())] + self.feed_record().fields)
        return feed_rows(latest_batch(self.spark, self.path(f"{viewer}/buffer"), schema))
