"""The concatenating upsert: per key, new strings go before old ones.

Per (customer_id, name) the stored string joins every inserted string,
newest first, with ';'; once any inserted string is null the stored value
stays null.  Parts keep their positions, so batches can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["customer_id", "name"]


def concat_inserts(rsvps: DataFrame) -> DataFrame:
    """One insert per RSVP: member id and country as key, event id as the
    string; rows with a null key part are rejected."""
    rows = rsvps.select(F.col("member.member_id").alias("customer_id"),
                        F.col("group.group_country").alias("name"),
                        F.col("event.event_id").alias("str"), "seq")
    return rows.where(F.col("customer_id").isNotNull() & F.col("name").isNotNull())


def insert_parts(inserts: DataFrame) -> DataFrame:
    """Per key, its inserted strings with their positions.

    The whole string of a key is its result, so the key's parts meet in one
    row by definition; collection is partial per task.
    """
    part = F.struct(F.col("seq").alias("o"), F.col("str").alias("s"))
    return inserts.groupBy(*KEY).agg(F.collect_list(part).alias("parts"))


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per key from several, such as those of several batches."""
    return parts.groupBy(*KEY).agg(F.flatten(F.collect_list("parts")).alias("parts"))


def joined_parts(parts: DataFrame) -> DataFrame:
    """Each key's stored string: its parts from the newest on, or null if one of them is."""
    joined = F.array_join(F.transform(F.sort_array("parts", asc=False), lambda p: p["s"]), ";")
    broken = F.exists("parts", lambda p: p["s"].isNull())
    return parts.select(*KEY, F.when(~broken, joined).alias("str"))


def upsert_concat(rsvps: DataFrame) -> DataFrame:
    return joined_parts(insert_parts(concat_inserts(rsvps)))


# Reference SQL (DuckDB): the concatenating upsert over ``rsvps``.
UPSERT_CONCAT_SQL = """
SELECT member.member_id AS customer_id, "group".group_country AS name,
       CASE WHEN count(*) = count(event.event_id)
            THEN string_agg(event.event_id, ';' ORDER BY seq DESC) END AS str
FROM rsvps
WHERE member.member_id IS NOT NULL AND "group".group_country IS NOT NULL
GROUP BY 1, 2
"""
