"""Reports over the stored tables: attendance, trends, monitoring and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rsvpflow.functions.json_codec import JsonChecks, with_parsed_json
from rsvpflow.operators.rankings import top_k_per_group
from rsvpflow.plans.batch import event_changelog_compact_job
from rsvpflow.sources.tables import read_table

HOUR_MS = 3_600_000


def event_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """How many people are coming to each event, by every member's latest answer and their guests.

    Answers are reduced to one per member before the shuffle by event; a
    late, older answer never replaces a newer one.
    """
    answers = read_table(spark, folder, "rsvps").select(
        F.col("event.event_id").alias("event_id"), F.col("member.member_id").alias("member_id"),
        F.struct("mtime", "seq", "response", "guests").alias("answer"))
    latest = answers.dropna(subset=["event_id", "member_id"]).groupBy("event_id", "member_id").agg(
        F.max("answer").alias("answer"))
    yes, no = (F.col("answer.response") == answer for answer in ("yes", "no"))
    return latest.groupBy("event_id").agg(
        F.count_if(yes).alias("members_yes"), F.count_if(no).alias("members_no"),
        F.sum(F.when(yes, 1 + F.coalesce("answer.guests", F.lit(0))).otherwise(0)).alias("headcount"))


EVENT_HEADCOUNT_SQL = """
WITH latest AS (
  SELECT event.event_id AS event_id, response, guests,
         row_number() OVER (PARTITION BY event.event_id, member.member_id
                            ORDER BY mtime DESC NULLS LAST, seq DESC) AS n
  FROM rsvps WHERE event.event_id IS NOT NULL AND member.member_id IS NOT NULL)
SELECT event_id, count(*) FILTER (response = 'yes') AS members_yes, count(*) FILTER (response = 'no') AS members_no,
       CAST(coalesce(sum(1 + coalesce(guests, 0)) FILTER (response = 'yes'), 0) AS BIGINT) AS headcount
FROM latest WHERE n = 1 GROUP BY event_id
"""


def history_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The appended topic history as it is stored, repeats kept."""
    return read_table(spark, folder, "topic_history").select("batch_id", "country", "topic_name", "count")


def history_topics_as_of(spark: SparkSession, folder: str, batch_id: int = 10) -> DataFrame:
    """The topic table as it stood after a batch: each topic's newest row up to it."""
    rows = history_topics(spark, folder).where(F.col("batch_id") <= batch_id)
    newest = rows.groupBy("country", "topic_name").agg(F.max(F.struct("batch_id", "count")).alias("row"))
    return newest.select("row.batch_id", "country", "topic_name", "row.count")


HISTORY_TOPICS_AS_OF_SQL = """
SELECT max(batch_id) AS batch_id, country, topic_name, arg_max("count", batch_id) AS "count"
FROM topic_history WHERE batch_id <= 10 GROUP BY country, topic_name
"""


def rising_topics(spark: SparkSession, folder: str, batches: int = 10, k: int = 10) -> DataFrame:
    """The topics of each country whose totals grew most over the latest batches."""
    history = history_topics(spark, folder)
    recent = history.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(batches)
    before = F.when(F.col("batch_id") < recent.select(F.min("batch_id")).scalar(), F.struct("batch_id", "count"))
    totals = history.groupBy("country", "topic_name").agg(
        F.max(F.struct("batch_id", "count"))["count"].alias("count"), F.max(before)["count"].alias("before"))
    growth = F.col("count").cast("long") - F.coalesce("before", F.lit(0))
    grown = totals.withColumn("growth", growth).where("growth > 0")
    ranked = top_k_per_group(grown, ["country"], [F.desc("growth"), F.asc("topic_name")], k)
    return ranked.select("country", "rank", "topic_name", "growth", "count")


RISING_TOPICS_SQL = """
WITH recent AS (SELECT min(batch_id) AS first FROM (
       SELECT DISTINCT batch_id FROM topic_history ORDER BY batch_id DESC LIMIT 10)),
totals AS (
  SELECT country, topic_name, arg_max("count", batch_id) AS "count",
         coalesce(arg_max("count", batch_id) FILTER (batch_id < (SELECT first FROM recent)), 0) AS before
  FROM topic_history GROUP BY country, topic_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY "count" - before DESC, topic_name) AS rank
  FROM totals WHERE "count" > before)
SELECT country, CAST(rank AS INTEGER) AS rank, topic_name, CAST("count" - before AS BIGINT) AS growth, "count"
FROM ranked WHERE rank <= 10
"""


def audit_current_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose row in the current table disagrees with the totals last published, to find lost updates."""
    table = read_table(spark, folder, "event_current").select(
        "event_id", F.lit(True).alias("stored"), F.col("yes").alias("table_yes"), F.col("no").alias("table_no"))
    published = event_changelog_compact_job(spark, folder).select(
        "event_id", F.col("yes").alias("published_yes"), F.col("no").alias("published_no"), "last_seq")
    same = F.col("table_yes").eqNullSafe(F.col("published_yes")) & F.col("table_no").eqNullSafe(F.col("published_no"))
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("last_seq").isNull(), "unpublished") \
        .when(~same, "different")
    both = table.join(published, "event_id", "full_outer").withColumn("status", status)
    return both.where("status is not null").select(
        "event_id", "status", "table_yes", "table_no", "published_yes", "published_no", "last_seq")


def log_health_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of the raw log: records, unreadable and redelivered ones, and the longest delay of an answer.

    A redelivery repeats the id and time of an earlier record in log order,
    which is time, then partition, then offset.
    """
    log = read_table(spark, folder, "log_records").select("timestamp", "partition", "offset", "value")
    parsed = with_parsed_json(log, "value", "_v")
    json = JsonChecks(F.col("_v"))
    fields = parsed.select("timestamp", "partition", "offset", F.coalesce(json.is_object(), F.lit(False)).alias("readable"),
                           json.field("rsvp_id").alias("_id"), json.field("mtime").alias("_mtime"))

    def whole(name: str):
        kind = F.schema_of_variant(name)
        number = F.when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE"), F.try_variant_get(name, "$", "double"))
        return F.when(F.col("readable") & (number == F.floor(number)), F.try_variant_get(name, "$", "bigint"))

    typed = fields.select("timestamp", "partition", "offset", "readable", whole("_id").alias("id"), whole("_mtime").alias("mtime"))
    known = F.coalesce(F.col("id") != 0, F.lit(False)) & F.col("mtime").isNotNull()
    # Records without an id or time repeat nothing; a key of their own spreads them over all tasks.
    alone = F.when(~known, F.xxhash64("partition", "offset")).alias("alone")
    earlier = Window.partitionBy("id", "mtime", "alone").orderBy("timestamp", "partition", "offset")
    marked = typed.withColumn("known", known).withColumn("alone", alone).withColumn("place", F.row_number().over(earlier))
    return marked.groupBy((F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_MS))).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("known") & (F.col("place") > 1)).alias("redelivered"),
        F.max(F.col("timestamp") - F.col("mtime")).alias("max_delay_ms"))
