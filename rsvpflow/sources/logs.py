"""Append-only logs kept as files: the raw RSVP log and published changelogs.

Offline, a log is a folder of parquet files with a ``seq`` column giving
arrival order; a streaming reader takes a bounded number of files per
micro-batch.  With a Kafka broker and the Kafka connector on the classpath,
the same readers take ``fmt="kafka"``; ``positioned`` gives its records their ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

# Bytes of files that a stream reads per micro-batch, in however many files they come.
BATCH_BYTES = 1 << 30


def bounded(reader: DataStreamReader, files_per_batch: int = 0) -> DataStreamReader:
    """Bound the micro-batches of a file stream: so many files each, or (0) as many as hold BATCH_BYTES.

    Every micro-batch of a stateful query opens all of its state, so many small files should share one.
    """
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def land_ordered_log(df: DataFrame, path: str, rows_per_file: int, order: str = "seq") -> str:
    """Append ``df`` to the log at ``path`` as files of about ``rows_per_file``
    rows each, in ``order`` (a whole-number column such as an arrival position).

    Used to replay a landed table through a streaming job (a backfill).
    Each file covers a contiguous range of ``order`` and is written by its
    own job, so file modification times follow the order and a file stream
    reader sees the files in sequence.  The source scan stays parallel with
    the range filter pushed down; only one file's rows meet in one task.
    Ranges hold equal numbers of rows, whatever gaps ``order`` has; their
    bounds come from one aggregate of quantiles.
    """
    n = df.count()
    if not n:
        return path
    files = max(1, -(-n // rows_per_file))
    shares = [i / files for i in range(1, files)]
    found = df.agg(F.percentile_approx(order, shares, max(10_000, 100 * files))).first()[0] if shares else None
    bounds = sorted({bound + 1 for bound in found or []})
    edges = [None, *bounds, None]
    single_input = df.rdd.getNumPartitions() == 1
    for low, high in zip(edges, edges[1:]):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col(order) >= F.lit(low))
        if high is not None:
            cond = cond & (F.col(order) < F.lit(high))
        if low is None:
            # Rows without a position have no place in the order: they go first.
            cond = cond | F.col(order).isNull()
        chunk = df.where(cond)
        # One file per range: rows of a range from several input partitions
        # meet in one task; a single input partition already writes one file.
        (chunk if single_input else chunk.repartition(1)).write.mode("append").parquet(path)
    return path


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The whole log as a batch."""
    return spark.read.schema(schema).parquet(path)


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType,
                    files_per_batch: int = 1, fmt: str = "parquet",
                    kafka_options: dict[str, str] | None = None) -> DataFrame:
    """The log as a stream from its start, with micro-batches as in ``bounded``."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        return positioned(reader.load())
    return bounded(spark.readStream.schema(schema), files_per_batch).parquet(path)


def positioned(records: DataFrame) -> DataFrame:
    """Records of a log with several partitions as ``(seq, value)``.

    An offset repeats across partitions, so ``seq`` is a struct of timestamp,
    partition and offset: unique, and compared in that order.
    """
    return records.select(F.struct("timestamp", "partition", "offset").alias("seq"),
                          F.col("value").cast("string").alias("value"))


def spread(log: DataFrame) -> DataFrame:
    """The rows of a log dealt out to all cores, for costly work on each.

    A file is read in no more tasks than it has row groups, and those may be few and large.
    """
    return log.repartition(log.sparkSession.sparkContext.defaultParallelism, "seq")


def newer(rows: DataFrame, mark: int | dict[int, int]) -> DataFrame:
    """Rows whose position lies behind ``mark``.

    For a log with several partitions, ``mark`` holds the last offset already
    seen of each; a partition that it does not name is read from its start.
    """
    if not isinstance(mark, dict):
        return rows.where(F.col("seq") > F.lit(mark))
    seen = F.lit(False)
    for partition, offset in mark.items():
        seen = seen | ((F.col("seq.partition") == partition) & (F.col("seq.offset") <= offset))
    return rows.where(~seen)


def tail_log(log: DataFrame, mark: int | dict[int, int]) -> DataFrame:
    """Rows of a raw log newer than ``mark``, passed on unchanged.

    Each viewer runs its own streaming query with its own checkpoint, so
    every viewer sees every new row and none takes rows from another.  On
    files the position filter is pushed to the scan, which skips row groups
    wholly at or below the mark.
    """
    return newer(log, mark).select("seq", "value")


def latest_mark(log: DataFrame) -> int | dict[int, int]:
    """The newest position in a raw log (for several partitions, in each), for a viewer that starts from now.

    Take it once when the viewer first connects and keep it with the
    viewer's checkpoint; a restarted viewer resumes from its checkpoint.
    """
    if isinstance(log.schema["seq"].dataType, T.StructType):
        newest = log.groupBy("seq.partition").agg(F.max("seq.offset").alias("offset"))
        return {r["partition"]: r["offset"] for r in newest.collect()}
    newest = log.agg(F.max("seq")).first()[0]
    return -1 if newest is None else newest
