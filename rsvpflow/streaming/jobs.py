"""Long-running jobs: the raw log, the aggregates with their sinks, the live feed.

Every job is a streaming query with its own checkpoint, which restores
offsets and aggregate state after a stop.  ``trigger`` defaults to
``availableNow`` (process what is there, then stop); pass
``{"processingTime": "10 seconds"}`` to keep a job running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.live import valid_rsvps
from rsvpflow.sources.frames import text_frames
from rsvpflow.streaming.sinks import Sink

AVAILABLE_NOW = {"availableNow": True}


def start_update(aggregate: DataFrame, checkpoint: str, sink: Sink,
                 trigger: dict | None = None) -> StreamingQuery:
    """Run an aggregate in update mode, handing each batch's changed keys to ``sink``.

    No watermark: totals are all-time, and late rows always count.
    """
    return (aggregate.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def start_append(rows: DataFrame, checkpoint: str, path: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a parquet folder exactly once (file sink with its log)."""
    return (rows.writeStream.outputMode("append").format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def start_batches(rows: DataFrame, checkpoint: str, sink: Sink,
                  trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch of new rows to ``sink``."""
    return (rows.writeStream.outputMode("append").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def raw_log_job(frames: DataFrame, log_path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Append every whole text frame, verbatim and unkeyed, to the raw log."""
    return start_append(text_frames(frames), checkpoint, log_path, trigger)


def dedup_rsvps(rsvps: DataFrame, delay: str = "4 days") -> DataFrame:
    """Valid RSVPs with repeated ids dropped, state bounded by a watermark on mtime.

    Copies that arrive more than ``delay`` (in event time) after the first
    record of their id are no longer recognised; late records behind the
    watermark are dropped.
    """
    timed = valid_rsvps(rsvps).withColumn("event_time", F.timestamp_millis("mtime"))
    return timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["rsvp_id"])


def first_records(valid: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Streaming state per rsvp_id: its first valid record, and whether the id is new.

    All rows of a micro-batch share one timestamp, so an id is new when its
    earliest and latest ones are equal, in whatever order its files come.
    """
    others = {k: v for k, v in columns.items() if k not in ("rsvp_id", "seq")}
    aggs = [F.min("seq").alias("seq"), (F.min("_at") == F.max("_at")).alias("is_new")]
    if others:
        record = F.struct(*[F.col(v).alias(k) for k, v in others.items()])
        aggs.append(F.min_by(record, F.col("seq")).alias("_r"))
    agg = valid.withColumn("_at", F.current_timestamp()).groupBy("rsvp_id").agg(*aggs)
    return agg.select("rsvp_id", "seq", *[F.col(f"_r.{k}").alias(k) for k in others], "is_new")


def run(*queries: StreamingQuery, stop: bool = False) -> None:
    """Wait for queries that end on their own (``availableNow``); with ``stop``, end others once they have caught up."""
    for q in queries:
        if stop:
            q.processAllAvailable()
            q.stop()
        else:
            q.awaitTermination()


def run_until_any_ends(spark: SparkSession, queries: Sequence[StreamingQuery],
                       stop_all_on_end: bool = True) -> None:
    """Run queries together and end the job when any of them ends.

    A failed query stops the others and its error is raised.  With
    ``stop_all_on_end=False`` (for ``availableNow`` runs) queries that
    finish cleanly let the others run to their own end.
    """
    try:
        while True:
            # Reset before looking, so a query ending after the look still
            # wakes the wait below.
            spark.streams.resetTerminated()
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            running = [q for q in queries if q.isActive]
            if not running or (stop_all_on_end and len(running) < len(queries)):
                break
            spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
