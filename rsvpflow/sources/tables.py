"""Landed parquet tables, one file or folder per table name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rsvpflow.sources.logs import bounded


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int = 0) -> DataFrame:
    """Table ``name`` as a stream of its files, in no set order, with micro-batches as in ``bounded``.

    The pattern at the end lets a table be a single file, which a stream does not take by name.
    """
    reader = bounded(spark.readStream.schema(schema), files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")
