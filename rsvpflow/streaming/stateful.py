"""Per-batch state carried in stores: a refreshed top-k, the live buffer,
the concatenating upsert and changelog upserts into current tables.

Each writer reads only the previous batch's small snapshot (or nothing)
and the current batch, so its cost follows the batch, not the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow.operators import changelog as cl
from rsvpflow.operators.live import DROP, LIMIT, buffer_size, first_per_id
from rsvpflow.operators.rankings import top_k
from rsvpflow.operators.upsert import insert_parts, joined_parts, merge_parts
from rsvpflow.schemas import CONCAT_PARTS
from rsvpflow.streaming.compaction import Compactor, folded
from rsvpflow.streaming.sinks import Sink
from rsvpflow.streaming.stores import batch_folder, previous_batch, read_store, snapshot_since, write_batch


def top_k_sink(store: str, schema: T.StructType, key: str, order: Callable[[], list[Column]],
               k: int = 10) -> Sink:
    """Publish the top ``k`` after every batch of an all-time aggregate.

    Totals only grow, so a key outside the previous top k that did not
    change cannot enter it: the new top k is the best of the previous k and
    the keys the batch changed (which replace their older rows).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous_batch(spark, store, schema, batch_id).select(*schema.fieldNames())
        prev = prev.drop("rank").withColumn("_prio", F.lit(0))
        changed = batch.select(*prev.columns[:-1]).withColumn("_prio", F.lit(1))
        both = prev.unionByName(changed)
        others = [c for c in both.columns if c not in (key, "_prio")]
        newest = both.groupBy(key).agg(F.max_by(F.struct(*others), "_prio").alias("_r")) \
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in others])
        write_batch(top_k(newest, order(), k), store, batch_id)
    return write


def _literal(value, kind: T.DataType) -> Column:
    """A position as a constant: a number, or a struct of partition and offset."""
    if isinstance(kind, T.StructType):
        return F.struct(*[F.lit(value[f.name]).cast(f.dataType).alias(f.name) for f in kind.fields])
    return F.lit(value).cast(kind)


def buffer_sink(store: str, schema: T.StructType, limit: int = LIMIT, drop: int = DROP) -> Sink:
    """Keep the live buffer from first-record-per-id updates, whatever order the log is read in.

    The batch holds, for every id it touched, the id's first valid record
    (lowest seq, from the streaming aggregation's state) and whether it is
    new.  ``firsts`` keeps all of these.  ``rows`` carries every id whose first
    record is not before a floor, ``2 * limit`` of them at most; ``buffer`` is cut
    from them to the size that the accepted count in ``meta`` gives.  A copy that
    is read late but lies earlier in the log moves its id down and perhaps out.
    Should that leave too few rows, they are taken anew from ``firsts``.
    """
    columns, position = schema.fieldNames(), schema["seq"].dataType
    ranked = T.StructType([T.StructField("rank", T.IntegerType())] + schema.fields)
    meta_schema = T.StructType([T.StructField("accepted", T.LongType()), T.StructField("floor", position)])

    touched_schema = T.StructType([*schema.fields, T.StructField("is_new", T.BooleanType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select(*touched_schema.fieldNames()), f"{store}/firsts", batch_id)
        touched = spark.read.schema(touched_schema).parquet(batch_folder(f"{store}/firsts", batch_id))
        firsts = touched.select(*columns)
        meta = previous_batch(spark, f"{store}/meta", meta_schema, batch_id).first()
        accepted = (meta["accepted"] if meta else 0) + touched.where("is_new").count()
        floor = meta["floor"] if meta else None
        carried = previous_batch(spark, f"{store}/rows", ranked, batch_id).select(*columns)
        carried = carried.join(firsts.select("rsvp_id"), "rsvp_id", "left_anti").select(*columns)
        above = firsts if floor is None else firsts.where(F.col("seq") >= _literal(floor, position))
        rows = top_k(carried.unionByName(above), [F.desc("seq")], 2 * limit).persist()
        size = buffer_size(F.lit(accepted), limit, drop)
        if floor is not None and rows.agg(F.count("*") < size).first()[0]:
            rows.unpersist()
            every = read_store(spark, f"{store}/firsts", schema).where(F.col("batch_id") <= batch_id)
            every = first_per_id(every, {c: c for c in columns}).select(*columns)
            rows = top_k(every, [F.desc("seq")], 2 * limit).persist()
        last = rows.where(F.col("rank") == 2 * limit).first()
        write_batch(rows, f"{store}/rows", batch_id)
        write_batch(rows.where(F.col("rank") <= size), f"{store}/buffer", batch_id)
        write_batch(spark.createDataFrame([(accepted, last["seq"] if last else floor)], meta_schema), f"{store}/meta", batch_id)
        rows.unpersist()
    return write


def _concat_state(spark, store: str, upto: int | None = None) -> DataFrame:
    """The parts of every key: those in the newest base snapshot and in the batches after it.

    With ``upto`` (a compaction at that batch) only snapshots before it are
    read, so the snapshot being written is never also read.
    """
    snapshot, since = snapshot_since(spark, store, CONCAT_PARTS, upto)
    deltas = read_store(spark, f"{store}/updates", CONCAT_PARTS).where(F.col("batch_id") > F.lit(since))
    if upto is not None:
        deltas = deltas.where(F.col("batch_id") <= F.lit(upto))
    deltas = deltas.drop("batch_id")
    return merge_parts(deltas if snapshot is None else deltas.unionByName(snapshot))


def concat_sink(store: str, compact_every: int = 0) -> Sink:
    """Gather each batch's inserts per key; the stored table merges the batches.

    Every insert keeps its position, so the log may be read in any order.
    Every ``compact_every`` batches the table so far is written as a base
    snapshot, so reads merge only the snapshot and the batches after it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(insert_parts(batch), f"{store}/updates", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_batch(_concat_state(batch.sparkSession, store, batch_id), f"{store}/base", batch_id)
    return write


def concat_table(spark, store: str) -> DataFrame:
    """The stored concatenating-upsert table."""
    return joined_parts(_concat_state(spark, store))


class ChangelogRejected(RuntimeError):
    """An in-order consumer met a message it cannot decode."""

    def __init__(self, seq: int):
        super().__init__(f"rejected changelog message at seq {seq}")
        self.seq = seq


def changelog_upsert_sink(store: str, decode: Callable[[DataFrame], DataFrame],
                          fold: Callable[..., DataFrame], strict: bool = False,
                          compactor: Compactor | None = None) -> Sink:
    """Decode a batch of changelog messages and stage its upsert.

    Accepted messages are folded per key (latest totals, earliest
    descriptive values, first and last applied seq) into ``updates``;
    rejected ones go to ``quarantine`` with their seq and reason.  With
    ``strict`` the consumer applies the messages before the batch's first
    rejected one, then stops with an error naming its seq; a restart
    re-runs the batch and stops at the same message.  A ``compactor`` merges
    the staged batches into the current table from time to time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            first_bad = None
            if strict:
                first_bad = decoded.agg(F.min(F.when(F.col("reason").isNotNull(), F.col("seq")))) \
                    .collect()[0][0]
                before = None if first_bad is None else F.lit(first_bad)
                write_batch(fold(decoded, None, before), f"{store}/updates", batch_id)
            else:
                write_batch(cl.rejects(decoded), f"{store}/quarantine", batch_id)
                write_batch(fold(decoded), f"{store}/updates", batch_id)
        finally:
            decoded.unpersist()
        if compactor is not None:
            compactor.after_batch(batch.sparkSession, batch_id)
        if first_bad is not None:
            raise ChangelogRejected(first_bad)
    return write


def current_table(spark, store: str, schema: T.StructType,
                  fold: Callable[..., DataFrame],
                  base: DataFrame | None, columns: Sequence[str]) -> DataFrame:
    """The current table: its compacted parts (or the starting table)
    folded with every staged batch after them."""
    return folded(spark, store, schema, fold, base).select(*columns)
