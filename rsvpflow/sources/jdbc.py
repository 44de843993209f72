"""History and current tables kept in a relational database, read over JDBC.

The JDBC driver jar must be on the classpath.  Large tables are read in
parallel by splitting a numeric or date column into ranges; predicates and
column selection are pushed into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a table; with ``partition_column`` the read is split into
    ``partitions`` range queries between ``lower`` and ``upper``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()
