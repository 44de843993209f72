from pyspark.sql import functions as F

from rsvpflow import schemas as S
from rsvpflow.operators.tallies import event_tallies
from rsvpflow.plans import streams
from rsvpflow.plans.service import Service
from rsvpflow.sources.frames import parse_rsvps, text_frames
from rsvpflow.sources.logs import land_ordered_log, positioned, read_log_stream
from rsvpflow.sources.tables import read_table
from rsvpflow.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_live_feed_keeps_the_first_frame(spark, tmp_path):
    # Made-up frames of which all are valid.
    payload = '{"rsvp_id": %d, "response": "yes", "venue": {"lon": 1.5, "lat": 2.5}, "member": {"member_name": "A"}}'
    rows = [(i, "text", payload % (i + 1)) for i in range(5)]
    spark.createDataFrame(rows, "seq long, kind string, payload string").write.parquet(str(tmp_path / "rsvp_frames.parquet"))
    assert {r.rsvp_id for r in streams.live_rsvp_feed(spark, str(tmp_path)).collect()} == {1, 2, 3, 4, 5}


def test_the_service_ends_when_any_query_ends(spark, smoke_dir, tmp_path):
    import pytest
    from pyspark.errors import StreamingQueryException

    from rsvpflow.streaming import jobs, sinks

    frames = read_table(spark, smoke_dir, "rsvp_frames")
    feed = land_ordered_log(frames, str(tmp_path / "feed"), 500)

    def broken(batch, batch_id):
        raise RuntimeError("made-up sink failure for the test")

    steady = jobs.start_batches(read_log_stream(spark, feed, S.FRAMES), str(tmp_path / "c1"),
                                sinks.history_sink(str(tmp_path / "h")),
                                {"processingTime": "1 second"})
    failing = jobs.start_batches(read_log_stream(spark, feed, S.FRAMES), str(tmp_path / "c2"),
                                 broken, {"processingTime": "1 second"})
    with pytest.raises(StreamingQueryException):
        jobs.run_until_any_ends(spark, [steady, failing])
    assert not steady.isActive and not failing.isActive


def test_continuous_service_stops_all_queries_when_one_ends(spark, smoke_dir, tmp_path):
    import threading
    import time

    frames = read_table(spark, smoke_dir, "rsvp_frames")
    feed = land_ordered_log(frames, str(tmp_path / "feed"), 500)
    service = Service(spark, str(tmp_path / "service"))

    def stop_ingest_when_running():
        deadline = time.time() + 120
        while time.time() < deadline:
            active = spark.streams.active
            if len(active) == 7 and all(q.lastProgress for q in active):
                ingest = [q for q in active if "raw_log" in str(q.lastProgress.get("sink", {}))]
                (ingest or active)[0].stop()
                return
            time.sleep(0.5)

    stopper = threading.Thread(target=stop_ingest_when_running)
    stopper.start()
    service.run(read_log_stream(spark, feed, S.FRAMES), {"processingTime": "1 second"})
    stopper.join()
    assert spark.streams.active == []


def test_partitions_may_be_read_in_any_order(spark, tmp_path):
    # Made-up records: both partitions have an offset 5, and the earliest record is read last.
    value = '{"response": "%s", "event": {"event_id": "e", "event_name": "%s"}, "group": {"group_country": "de"}}'
    files = [[(0, 5, 30, value % ("yes", "third")), (0, 9, 40, None)],
             [(1, 5, 30, value % ("no", "fourth")), (1, 6, 35, "ping")],
             [(2, 1, 20, value % ("YES", "first"))]]
    for rows in files:
        df = spark.createDataFrame(rows, S.LOG_RECORDS).coalesce(1)
        df.write.mode("append").parquet(str(tmp_path / "log_records.parquet"))
    got = {r.event_id: (r.event_name, r.yes, r.no) for r in streams.partitioned_log_service(spark, str(tmp_path)).collect()}
    assert got == {"e": ("first", 1, 1), None: (None, 0, 0)}


def test_partitioned_log_gives_the_batch_tallies(spark, smoke_dir):
    records = read_table(spark, smoke_dir, "log_records")
    expected = event_tallies(parse_rsvps(positioned(records)))
    assert _rows(streams.partitioned_log_service(spark, smoke_dir)) == _rows(expected)


def test_a_log_in_one_row_group_is_parsed_on_all_cores(spark, smoke_dir, tmp_path):
    log, cores = str(tmp_path / "log"), spark.sparkContext.defaultParallelism
    text_frames(read_table(spark, smoke_dir, "rsvp_frames")).coalesce(1).write.parquet(log)
    service = Service(spark, str(tmp_path / "service"), log=read_log_stream(spark, log, S.RAW_LOG))
    jobs.run(service.parse())
    parsed = spark.read.parquet(service.path("rsvps"))
    assert parsed.select(F.input_file_name()).distinct().count() == cores > 1
    assert parsed.count() == spark.read.parquet(log).count()
