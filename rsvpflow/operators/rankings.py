"""Rankings: top-k lists, per-group top-k and fully numbered orderings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.session import checkpoint_root

def events_by_yes_order() -> list[Column]:
    """Events by yes answers: most first, ties by id, null id last."""
    return [F.desc_nulls_last("yes"), F.asc_nulls_last("event_id")]


def topics_by_count_order() -> list[Column]:
    """Topics by count: highest first, ties by name, null name last."""
    return [F.desc_nulls_last("count"), F.asc_nulls_last("topic_name")]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank``.

    Each task keeps its own best k before one merge (TakeOrderedAndProject),
    so only k rows per task cross the network; numbering runs on those k.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered in ``rank``.

    The rank filter lets Spark cut each group to k rows per task before the
    shuffle (WindowGroupLimit), so a hot group does not move whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """All rows with consecutive positions 1, 2, ... in a total ``order``.

    A global sort range-partitions the rows; each row gets an id holding its
    partition index and its place within the partition.  The sorted rows are
    checkpointed so both passes see the same partitions, then the per-
    partition counts (one row per partition, a bound fixed by the partition
    count) are turned into offsets and broadcast back.  No step moves all
    rows into one task.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    frozen = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    counts = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = frozen.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), 33)
    position = (F.col("_offset") + local + 1).cast("int")
    return joined.select(position.alias(name), *cols)
