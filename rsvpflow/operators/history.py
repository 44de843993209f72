"""Appended history tables: one row per changed key per micro-batch.

Rows hold cumulative totals, so they are never summed.  A retried batch may
have been appended twice; its rows are then exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.rankings import number_rows


def history_dedup_batches(history: DataFrame) -> DataFrame:
    """Every distinct history row once (drops the copies of retried batches)."""
    return history.distinct()


def latest_per_key(history: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Per key, the row of its greatest ``version``.

    One aggregation with map-side reduction: a key that changed in every
    batch is cut to one row per task before the shuffle.
    """
    others = [c for c in history.columns if c not in keys and c != version]
    # The largest (version, row) struct is the row of the latest version; rows
    # sharing a key and version are copies, so the rest never decides.
    latest = history.groupBy(*keys).agg(F.max(F.struct(version, *others)).alias("_row"))
    others = [version, *others]
    return latest.select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c)
                           for c in history.columns])


def history_to_current(history: DataFrame, keys: list[str] = ["event_id"]) -> DataFrame:
    """Rebuild a current table: each key's row from its latest batch."""
    return latest_per_key(history, keys)


def history_as_of(history: DataFrame, batch_id: int, keys: list[str] = ["event_id"]) -> DataFrame:
    """The table as it stood after ``batch_id``; later batches are ignored
    (the filter reaches the parquet scan)."""
    return latest_per_key(history.where(F.col("batch_id") <= F.lit(batch_id)), keys)


def history_by_yes(history: DataFrame) -> DataFrame:
    """Every history row, copies kept, numbered by yes, then batch, then id."""
    order = [F.desc_nulls_last("yes"), F.asc("batch_id"), F.asc_nulls_last("event_id")]
    return number_rows(history, order)


# Reference SQL (DuckDB): each event's row from its latest batch.
HISTORY_TO_CURRENT_SQL = """
SELECT DISTINCT h.* FROM event_history h
JOIN (SELECT event_id, max(batch_id) AS b FROM event_history GROUP BY event_id) m
  ON h.event_id = m.event_id AND h.batch_id = m.b
"""

# Reference SQL (DuckDB): the event table as it stood after batch 10.
HISTORY_AS_OF_SQL = """
SELECT DISTINCT h.* FROM event_history h
JOIN (SELECT event_id, max(batch_id) AS b FROM event_history WHERE batch_id <= 10
      GROUP BY event_id) m
  ON h.event_id = m.event_id AND h.batch_id = m.b
"""

# Reference SQL (DuckDB): distinct history rows.
HISTORY_DEDUP_SQL = "SELECT DISTINCT * FROM event_history"

# Reference SQL (DuckDB): every history row numbered by yes, batch and id.
HISTORY_BY_YES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY yes DESC NULLS LAST, batch_id, event_id) AS INTEGER)
         AS position, *
FROM event_history
"""
