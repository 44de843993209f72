import time

from rsvpflow import schemas as S
from rsvpflow.plans import streams
from rsvpflow.sources.logs import read_log_stream
from rsvpflow.sources.tables import read_table
from rsvpflow.streaming import jobs
from rsvpflow.streaming.remembered import HOUR_MS, remembering_sink, start_remembered
from rsvpflow.streaming.stores import batch_ids
from tests.builders import rsvp, rsvps

DAY_MS = 86_400_000


def _land(spark, path, rows):
    rsvps(spark, rows).coalesce(1).write.mode("append").parquet(path)


def test_late_first_records_pass_and_ids_are_forgotten(spark, tmp_path):
    log, out, checkpoint = (str(tmp_path / name) for name in ("log", "out", "checkpoint"))

    def seen(keep_hours):
        jobs.run(start_remembered(read_log_stream(spark, log, S.RSVP), checkpoint, out, keep_hours))
        return sorted((r.rsvp_id, r.seq) for r in spark.read.parquet(out).collect())

    now = 1_772_000_000_000
    _land(spark, log, [rsvp(5, rsvp_id=1, mtime=now), rsvp(4, rsvp_id=1, mtime=now), rsvp(6, rsvp_id=None), rsvp(7, rsvp_id=9, venue=False)])
    assert seen(1) == [(1, 4)]
    # a year late, but never seen before; and a copy after a restart
    _land(spark, log, [rsvp(8, rsvp_id=2, mtime=now - 365 * DAY_MS), rsvp(9, rsvp_id=1, mtime=now)])
    assert seen(1 / 3600) == [(1, 4), (2, 8)]
    time.sleep(2)
    _land(spark, log, [rsvp(10, rsvp_id=2, mtime=now)])
    assert seen(1) == [(1, 4), (2, 8), (2, 10)]


def test_ids_stay_remembered_over_snapshots_and_retries(spark, tmp_path):
    out, store = str(tmp_path / "out"), str(tmp_path / "store")
    sink = remembering_sink(out, store, HOUR_MS, compact_every=2)

    def deliver(batch_id, *rows):
        sink(spark.createDataFrame(rows, "rsvp_id long, seq long, response string"), batch_id)
        return sorted((r.rsvp_id, r.seq, r.batch_id) for r in spark.read.parquet(out).collect())

    expected = []
    for i in range(6):  # each batch brings one new id, twice, and all earlier ones again
        rows = [(i, None, "no"), (i, 10 * i + 1, "yes"), (i, 10 * i + 2, "no"), *[(j, 10 * i, "yes") for j in range(i)]]
        expected.append((i, 10 * i + 1, i))
        assert deliver(i, *rows) == expected
        assert deliver(i, *rows) == expected  # a retry changes nothing
    assert batch_ids(spark, f"{store}/base") == [3, 5]
    assert batch_ids(spark, f"{store}/seen") == [0, 4, 5]  # an earlier run may have begun the first
