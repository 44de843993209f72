"""Sinks for update-mode aggregates, applied per micro-batch.

A sink is a function ``(batch_df, batch_id) -> None`` for ``foreachBatch``.
The file sinks replace their own output for a retried batch id, so a batch
that is delivered twice leaves every table unchanged.  The JDBC and Kafka
appends are at least once: they tag rows with the batch id (JDBC) or carry
totals keyed by the aggregate key (Kafka), so a repeat is harmless to readers
that keep the latest total per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.streaming.stores import write_batch

Sink = Callable[[DataFrame, int], None]


def history_sink(store: str) -> Sink:
    """Append the batch's changed totals, tagged with the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("position"), store, batch_id)
    return write


def changelog_sink(store: str, keys: Sequence[str], encode: Callable[[DataFrame], DataFrame]) -> Sink:
    """Publish the batch's changed totals as JSON messages keyed by ``keys``.

    Messages carry totals, never deltas; a key appears once per batch, so
    the batch id (``seq``) orders each key's messages.  A ``position``, where
    the attributes come from, goes into a column of its own.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        messages = encode(batch)
        write_batch(messages.withColumn("seq", F.lit(batch_id).cast("long")), store, batch_id)
    return write


def fan_out(*sinks: Sink) -> Sink:
    """Hand one computed batch to several sinks; it is computed once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def transform_to_sink(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Run a user transform on each batch before the sink."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sink(transform(batch), batch_id)
    return write


def jdbc_append_sink(url: str, table: str, properties: dict[str, str] | None = None) -> Sink:
    """Append each batch's rows, tagged with the batch id, to a database table.

    Plain JDBC appends cannot replace a retried batch; the table should
    carry ``batch_id`` so readers can drop a batch's repeated rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write \
            .format("jdbc").option("url", url).option("dbtable", table).mode("append")
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.save()
    return write


def kafka_changelog_sink(options: dict[str, str], topic: str, keys: Sequence[str],
                         encode: Callable[[DataFrame], DataFrame]) -> Sink:
    """Publish changed totals to a Kafka topic, keyed by the aggregate key so
    that each key's messages stay in order within one partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        messages = encode(batch).select(F.to_json(F.struct(*keys)).alias("key"), "value")
        writer = messages.write.format("kafka").option("topic", topic)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
    return write
