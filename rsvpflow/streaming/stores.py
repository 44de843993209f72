"""Tables written one micro-batch at a time.

Each batch writes its own folder, named by the zero-padded batch id, and
a retried batch overwrites exactly that folder: appends are idempotent and
a batch id never holds a key twice.  ``batch_id`` is a column of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_folder(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/{batch_id:012d}"


def write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    """Write (or, on a retry, replace) the rows of one batch."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")) \
        .write.mode("overwrite").parquet(batch_folder(store, batch_id))


def with_batch_id(schema: T.StructType) -> T.StructType:
    if "batch_id" in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])


def read_store(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All batches of a store; empty (with the schema) before the first one."""
    full = with_batch_id(schema)
    try:
        return spark.read.schema(full).parquet(f"{store.rstrip('/')}/*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], full)
        raise


def _file_system(spark: SparkSession, folder: str):
    """Hadoop's path and file system of a folder, wherever it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_ids(spark: SparkSession, store: str) -> list[int]:
    """The batches of a store, in order, from the names of its folders."""
    path, files = _file_system(spark, store)
    return sorted(int(f.getPath().getName()) for f in files.listStatus(path)) if files.exists(path) else []


def read_batches(spark: SparkSession, store: str, schema: T.StructType, ids: Sequence[int]) -> DataFrame:
    """Some batches of a store; the folders of all others stay closed."""
    full = with_batch_id(schema)
    if not ids:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*[batch_folder(store, i) for i in ids])


def remove_folders(spark: SparkSession, folders: Sequence[str]) -> None:
    """Delete folders; callers name only those that they wrote in the same run."""
    for folder in folders:
        path, files = _file_system(spark, folder)
        files.delete(path, True)


def latest_batch(spark: SparkSession, store: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of the newest batch (below ``before`` when given): a snapshot store."""
    rows = read_store(spark, store, schema)
    if before is not None:
        rows = rows.where(F.col("batch_id") < F.lit(before))
    newest = rows.select(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == newest)


def previous_batch(spark: SparkSession, store: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The snapshot written by the batch before ``batch_id``.

    Micro-batch ids are consecutive and every batch writes its snapshot
    before it commits, so the previous folder is read directly; listing
    every earlier batch is only the fallback.
    """
    if batch_id == 0:
        return spark.createDataFrame([], with_batch_id(schema))
    try:
        return spark.read.schema(with_batch_id(schema)).parquet(batch_folder(store, batch_id - 1))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return latest_batch(spark, store, schema, before=batch_id)


def snapshot_since(spark: SparkSession, store: str, schema: T.StructType,
                   below: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest base snapshot of a folded table (below batch ``below``) and
    its batch id; ``(None, -1)`` before the first compaction."""
    snapshots = read_store(spark, f"{store.rstrip('/')}/base", schema)
    if below is not None:
        snapshots = snapshots.where(F.col("batch_id") < F.lit(below))
    newest = snapshots.agg(F.max("batch_id")).collect()[0][0]
    if newest is None:
        return None, -1
    return snapshots.where(F.col("batch_id") == F.lit(newest)).drop("batch_id"), newest
