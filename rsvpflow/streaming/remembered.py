"""Distinct RSVPs of a stream, with remembered ids that expire by the clock.

A watermark drops records that come late, and with them ids that were never seen.
Here each id is remembered for a set time after its last copy came in, so late
first records pass, and only the ids of that time are kept.

The ids lie in a store next to the checkpoint, which each micro-batch joins as a whole:
no id is looked up on its own.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery

from rsvpflow.operators.live import DISTINCT_COLUMNS, valid_rsvps
from rsvpflow.streaming import jobs
from rsvpflow.streaming.sinks import Sink
from rsvpflow.streaming.stores import batch_folder, batch_ids, read_batches, remove_folders, write_batch

HOUR_MS = 3_600_000
#: An id, when its last copy came in, and until when it is remembered (milliseconds).
SEEN = T.StructType([T.StructField(name, T.LongType()) for name in ("rsvp_id", "at", "until")])


def remembered_ids(spark: SparkSession, store: str, batch_id: int, now: int) -> DataFrame:
    """The ids that the micro-batches before ``batch_id`` remember at the time ``now``, once each."""
    snapshots = [i for i in batch_ids(spark, f"{store}/base") if i < batch_id]
    since = snapshots[-1] if snapshots else -1
    later = [i for i in batch_ids(spark, f"{store}/seen") if since < i < batch_id]
    seen = read_batches(spark, f"{store}/seen", SEEN, later).unionByName(
        read_batches(spark, f"{store}/base", SEEN, snapshots[-1:]))
    latest = seen.groupBy("rsvp_id").agg(F.max("at").alias("at"), F.max_by("until", "at").alias("until"))
    return latest.where(F.col("until") > now)


def remembering_sink(path: str, store: str, keep_ms: int, compact_every: int = 8) -> Sink:
    """Write to ``path`` each id's record of the lowest seq in the micro-batch that brings the id, and no other.

    A retried batch replaces its own rows and ids.  Every ``compact_every`` batches the ids still
    remembered are written as a snapshot; what this run wrote before the last snapshot but one is removed.
    """
    written: list[tuple[int, str]] = []
    begun: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, now = batch.sparkSession, time.time_ns() // 1_000_000
        others = [c for c in batch.columns if c not in ("rsvp_id", "seq")]
        record = F.struct(F.col("seq").isNull().alias("unplaced"), "seq", *others)
        firsts = batch.groupBy("rsvp_id").agg(F.min(record).alias("r")).select(
            *[c if c == "rsvp_id" else F.col(f"r.{c}").alias(c) for c in batch.columns]).persist()
        try:
            new = firsts.join(remembered_ids(spark, store, batch_id, now), "rsvp_id", "left_anti")
            new.select(*batch.columns).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            touched = firsts.select("rsvp_id", F.lit(now).alias("at"), F.lit(now + keep_ms).alias("until"))
            write_batch(touched, f"{store}/seen", batch_id)
        finally:
            firsts.unpersist()
        begun.append(batch_id)
        own = [(batch_id, batch_folder(f"{store}/seen", batch_id))]
        if (batch_id + 1) % compact_every == 0:
            before = [i for i in batch_ids(spark, f"{store}/base") if i < batch_id][-1:]
            write_batch(remembered_ids(spark, store, batch_id + 1, now), f"{store}/base", batch_id)
            own.append((batch_id, batch_folder(f"{store}/base", batch_id)))
            kept = [batch_folder(f"{store}/base", i) for i in before]
            old = [item for item in written if before and item[0] <= before[0] and item[1] not in kept]
            remove_folders(spark, [folder for _, folder in old])
            written[:] = [item for item in written if item not in old]
        if batch_id > begun[0]:  # an earlier run may have begun the first one
            written.extend(own)
    return write


def start_remembered(rsvps: DataFrame, checkpoint: str, path: str, keep_hours: float = 96,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append the valid RSVPs whose id did not come in the last keep_hours, one for each id, to a folder.

    They have the columns of DISTINCT_COLUMNS; ``batch_id`` tells the micro-batch that brought them.
    """
    rows = valid_rsvps(rsvps).select(*[F.col(v).alias(k) for k, v in DISTINCT_COLUMNS.items()])
    sink = remembering_sink(path, f"{checkpoint}/remembered", int(keep_hours * HOUR_MS))
    return jobs.start_batches(rows, checkpoint, sink, trigger)
