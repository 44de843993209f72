import json

import duckdb
import pytest

from rsvpflow.plans import reports


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("report, sql, table", [
    (reports.event_headcount, reports.EVENT_HEADCOUNT_SQL, "rsvps"),
    (reports.history_topics_as_of, reports.HISTORY_TOPICS_AS_OF_SQL, "topic_history"),
    (reports.rising_topics, reports.RISING_TOPICS_SQL, "topic_history"),
    (reports.history_topics, "SELECT * FROM topic_history", "topic_history"),
])
def test_report_equals_its_sql(spark, data_dir, report, sql, table):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert _rows(report(spark, folder).collect()) == _rows(con.execute(sql).fetchall())


def test_log_health_equals_a_plain_count(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    records = duckdb.sql(f'SELECT "timestamp", "partition", "offset", value FROM '
                         f"read_parquet('{folder}/log_records.parquet') ORDER BY 1, 2, 3").fetchall()
    hours, seen = {}, set()
    for time, _, _, value in records:
        hour = hours.setdefault(time - time % 3_600_000, [0, 0, 0, None])
        hour[0] += 1
        try:
            fields = json.loads(value or "")
        except ValueError:
            fields = None
        if not isinstance(fields, dict):
            hour[1] += 1
            continue
        rsvp, mtime = (v if type(v := fields.get(k)) is int else None for k in ("rsvp_id", "mtime"))
        if mtime is not None:
            hour[3] = max(time - mtime, hour[3] if hour[3] is not None else time - mtime)
            hour[2] += bool(rsvp) and (rsvp, mtime) in seen
            seen.add((rsvp, mtime))
    assert _rows(reports.log_health_by_hour(spark, folder).collect()) == _rows((h, *v) for h, v in hours.items())


def test_audit_finds_each_kind_of_disagreement(spark, tmp_path):
    text = {k: "x" for k in ("event_id", "group_city", "group_country", "group_id", "group_name", "event_name")}
    message = text | {"group_lon": 1.5, "group_lat": 2.5}
    published = [("same", 3, 1), ("different", 4, 1), ("missing", 1, 0), ("null", 1, 0)]
    rows = [(i, 0, json.dumps(message | {"event_id": e, "yes": y, "no": n})) for i, (e, y, n) in enumerate(published)]
    spark.createDataFrame(rows, "seq long, batch_id long, value string").write.parquet(f"{tmp_path}/event_changelog.parquet")
    current = [("same", 3, 1), ("different", 3, 1), ("unpublished", 2, 2), ("null", None, 0)]
    spark.createDataFrame(current, "event_id string, yes int, no int").write.parquet(f"{tmp_path}/event_current.parquet")
    found = {r.event_id: r[1:] for r in reports.audit_current_events(spark, str(tmp_path)).collect()}
    assert found == {"different": ("different", 3, 1, 4, 1, 1), "missing": ("missing", None, None, 1, 0, 2),
                     "unpublished": ("unpublished", 2, 2, None, None, None), "null": ("different", None, 0, 1, 0, 3)}
