"""Streaming jobs: restarts, retried batches and agreement with batch results."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rsvpflow import schemas as S
from rsvpflow.operators import changelog as cl
from rsvpflow.operators.history import latest_per_key
from rsvpflow.operators.tallies import event_tallies
from rsvpflow.plans import batch, streams
from rsvpflow.sources.logs import land_ordered_log, read_log_stream
from rsvpflow.sources.tables import read_table
from rsvpflow.streaming import jobs, sinks, stateful
from rsvpflow.streaming.compaction import Compactor, compactions
from rsvpflow.streaming.stores import batch_ids, read_store
from tests.builders import rsvp, rsvps


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tallies_survive_a_stop_and_restart(spark, tmp_path):
    rows = [rsvp(i, event_id=f"e{i % 3}", response=["yes", "no", None][i % 4 % 3],
                 event_name=f"n{i}") for i in range(40)]
    df = rsvps(spark, rows)
    log, store, ckpt = str(tmp_path / "log"), str(tmp_path / "history"), str(tmp_path / "ckpt")
    land_ordered_log(df.where(F.col("seq") < 25), log, 10)
    stream = read_log_stream(spark, log, S.RSVP)
    jobs.run(jobs.start_update(event_tallies(stream), ckpt, sinks.history_sink(store)))
    land_ordered_log(df.where(F.col("seq") >= 25), log, 10)
    stream = read_log_stream(spark, log, S.RSVP)
    jobs.run(jobs.start_update(event_tallies(stream), ckpt, sinks.history_sink(store)))
    history = read_store(spark, store, S.EVENT_TALLY)
    assert history.select("batch_id").distinct().count() == 5
    final = latest_per_key(history, ["event_id"]).select(*S.EVENT_TALLY_COLUMNS)
    assert _rows(final) == _rows(event_tallies(df))


def test_a_retried_batch_replaces_its_rows(spark, tmp_path):
    store = str(tmp_path / "history")
    sink = sinks.history_sink(store)
    batch_rows = event_tallies(rsvps(spark, [rsvp(0), rsvp(1, event_id="e2")]))
    sink(batch_rows, 3)
    sink(batch_rows, 3)
    assert read_store(spark, store, S.EVENT_TALLY).count() == 2


def test_top_k_refresh_equals_top_k_of_the_input_so_far(spark, tmp_path):
    rows = [rsvp(i, event_id=f"e{(i * 7) % 11}", response="yes" if i % 3 else "no")
            for i in range(60)]
    df = rsvps(spark, rows)
    log = land_ordered_log(df, str(tmp_path / "log"), 15)
    def order():
        return [F.desc_nulls_last("yes"), F.asc_nulls_last("event_id")]

    sink = stateful.top_k_sink(str(tmp_path / "top"), streams.TOP_EVENTS, "event_id", order, 3)
    jobs.run(jobs.start_update(event_tallies(read_log_stream(spark, log, S.RSVP)),
                               str(tmp_path / "ckpt"), sink))
    snapshots = read_store(spark, str(tmp_path / "top"), streams.TOP_EVENTS)
    batches = sorted(r.batch_id for r in snapshots.select("batch_id").distinct().collect())
    assert batches == [0, 1, 2, 3]
    for b in batches:
        got = [r.event_id for r in snapshots.where(F.col("batch_id") == b).orderBy("rank").collect()]
        seen = df.where(F.col("seq") < 15 * (b + 1))
        expected = event_tallies(seen).orderBy(*order()).limit(3)
        assert got == [r.event_id for r in expected.collect()]


def test_streams_of_files_in_mixed_order_match_batch_jobs(spark, smoke_dir, tmp_path):
    folder = str(tmp_path)
    spark.read.parquet(f"{smoke_dir}/rsvps.parquet").repartition(4).write.parquet(f"{folder}/rsvps.parquet")
    tallies, counts = _rows(batch.event_tallies_job(spark, folder)), _rows(batch.topic_counts_job(spark, folder))
    for files, last_batch in ((0, 0), (1, 3)):  # all files in one micro-batch, and one in each
        def rows(job):
            return _rows(job(spark, folder, files_per_batch=files))

        assert rows(streams.stream_event_tallies) == tallies
        assert rows(streams.stream_topic_counts) == counts
        history = streams.stream_event_history(spark, folder, files_per_batch=files)
        assert history.agg(F.max("batch_id")).first()[0] == last_batch and _rows(history.drop("batch_id")) == tallies
        assert rows(streams.stream_event_changelog) == _rows(batch.encode_event_changelog_job(spark, folder))
        assert rows(streams.stream_top_events) == _rows(batch.top_events_job(spark, folder))
        assert rows(streams.stream_recent_rsvps) == _rows(batch.recent_rsvps_job(spark, folder))


def test_live_buffer_when_the_newest_file_repeats_later_read_records(spark, tmp_path):
    folder, path = str(tmp_path), str(tmp_path / "rsvps.parquet")
    newest = [rsvp(5000 + i, rsvp_id=10_000 + i if i < 600 else i - 600) for i in range(1800)]
    rsvps(spark, newest).coalesce(1).write.parquet(path)  # files are read from the oldest one on
    rsvps(spark, [rsvp(i, rsvp_id=i) for i in range(1200)]).coalesce(1).write.mode("append").parquet(path)
    assert _rows(streams.stream_recent_rsvps(spark, folder)) == _rows(batch.recent_rsvps_job(spark, folder))
    assert _rows(streams.stream_recent_rsvps(spark, folder, files_per_batch=1)) == _rows(batch.recent_rsvps_job(spark, folder))


def test_live_buffer_refills_when_many_rows_move_down(spark, smoke_dir, tmp_path):
    """Copies of newest records are read before the first records of their ids: more than the buffer carries move away."""
    folder, path = str(tmp_path), str(tmp_path / "rsvps.parquet")
    parts = [[rsvp(9000 + i, rsvp_id=i) for i in range(1, 1500)], [rsvp(5000 + i, rsvp_id=3000 + i) for i in range(900)],
             [rsvp(i, rsvp_id=i) for i in range(1, 1500)]]
    for rows in parts:
        rsvps(spark, rows).coalesce(1).write.mode("append").parquet(path)
    assert _rows(streams.stream_recent_rsvps(spark, folder)) == _rows(batch.recent_rsvps_job(spark, folder))
    assert _rows(streams.stream_recent_rsvps(spark, folder, files_per_batch=1)) == _rows(batch.recent_rsvps_job(spark, folder))


def test_concatenating_upsert_takes_files_in_any_order(spark, smoke_dir, tmp_path):
    spark.read.parquet(f"{smoke_dir}/rsvps.parquet").repartition(10).write.parquet(f"{tmp_path}/rsvps.parquet")
    assert _rows(streams.stream_upsert_concat(spark, str(tmp_path))) == _rows(batch.upsert_concat_job(spark, smoke_dir))


def test_stream_jobs_match_batch_jobs(spark, smoke_dir):
    assert _rows(streams.stream_upsert_concat(spark, smoke_dir)) == \
        _rows(batch.upsert_concat_job(spark, smoke_dir))


def test_changelog_upserts_take_files_in_any_order(spark, smoke_dir, tmp_path, monkeypatch):
    from rsvpflow.sources.tables import read_table
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    mixed = str(tmp_path)
    for kind in ("event", "topic"):
        read_table(spark, smoke_dir, f"{kind}_current").write.parquet(f"{mixed}/{kind}_current.parquet")
        log = read_table(spark, smoke_dir, f"{kind}_changelog")
        for part in (2, 0, 3, 1):  # later messages may lie in earlier files
            log.where(F.pmod(F.xxhash64("seq"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(
                f"{mixed}/{kind}_changelog.parquet")
    assert _rows(streams.event_changelog_to_current(spark, mixed)) == \
        _rows(batch.event_changelog_upsert_batch(spark, smoke_dir))
    assert _rows(streams.topic_changelog_to_current(spark, mixed)) == \
        _rows(batch.topic_changelog_upsert_batch(spark, smoke_dir))


def test_frame_stream_job_matches_batch_parse(spark, smoke_dir):
    from rsvpflow.sources.frames import parse_rsvps, text_frames
    from rsvpflow.sources.tables import read_table
    expected = event_tallies(parse_rsvps(text_frames(read_table(spark, smoke_dir, "rsvp_frames"))))
    got = streams.event_tally_stream_job(spark, smoke_dir)
    assert _rows(got) == _rows(expected)


def test_strict_upsert_stops_at_the_first_reject(spark, smoke_dir):
    from rsvpflow.sources.tables import read_table
    log = read_table(spark, smoke_dir, "event_changelog")
    decoded = cl.decode_event_updates(log)
    base = read_table(spark, smoke_dir, "event_current")
    expected = cl.fold_event_updates(decoded, base, cl.first_reject_seq(decoded)) \
        .select(*S.STORED_EVENT_COLUMNS)
    got = streams.event_changelog_to_current_strict(spark, smoke_dir, rows_per_batch=20)
    assert _rows(got) == _rows(expected)


def test_chain_publishes_decodes_and_upserts(spark, smoke_dir):
    tallies = batch.event_tallies_job(spark, smoke_dir)
    ok = tallies.dropna().where(F.col("yes") < 2 ** 31)
    expected = ok.select("event_id", "group_country", "group_city", "group_id", "group_name",
                         F.col("group_lon").cast("float"), F.col("group_lat").cast("float"),
                         "event_name", F.col("yes").cast("int"), F.col("no").cast("int"))
    got = streams.rsvps_to_current_events(spark, smoke_dir, rows_per_batch=300)
    assert _rows(got) == _rows(expected)


def test_tails_each_see_every_new_row(spark, smoke_dir):
    first = streams.live_tail(spark, smoke_dir, mark=100)
    second = streams.live_tail(spark, smoke_dir, mark=100)
    assert _rows(first) == _rows(second)
    assert first.where(F.col("seq") <= 100).count() == 0
    from rsvpflow.sources.tables import read_table
    frames = read_table(spark, smoke_dir, "rsvp_frames")
    assert first.count() == frames.where((F.col("kind") == "text") & (F.col("seq") > 100)).count()


def test_compacted_stores_equal_the_whole_fold(spark, smoke_dir, tmp_path):
    from rsvpflow.operators.upsert import concat_inserts, upsert_concat
    from rsvpflow.sources.tables import read_table
    changelog = read_table(spark, smoke_dir, "event_changelog")
    base = read_table(spark, smoke_dir, "event_current")
    log = land_ordered_log(changelog, str(tmp_path / "changelog"), 15)
    store = str(tmp_path / "current")
    compactor = Compactor(store, streams.EVENT_UPDATES, ["event_id"], cl.fold_event_updates, base, every=2)
    sink = stateful.changelog_upsert_sink(store, cl.decode_event_updates, cl.fold_event_updates, compactor=compactor)
    jobs.run(jobs.start_batches(read_log_stream(spark, log, S.CHANGELOG), str(tmp_path / "c1"), sink))
    assert len(compactions(spark, store)) >= 2
    got = stateful.current_table(spark, store, streams.EVENT_UPDATES, cl.fold_event_updates, base,
                                 S.STORED_EVENT_COLUMNS)
    assert _rows(got) == _rows(batch.event_changelog_upsert_batch(spark, smoke_dir))

    rsvp_log = land_ordered_log(read_table(spark, smoke_dir, "rsvps"), str(tmp_path / "rsvps"), 150)
    concat_store = str(tmp_path / "concat")
    jobs.run(jobs.start_batches(concat_inserts(read_log_stream(spark, rsvp_log, S.RSVP)),
                                str(tmp_path / "c2"), stateful.concat_sink(concat_store, 2)))
    got = stateful.concat_table(spark, concat_store)
    assert _rows(got) == _rows(upsert_concat(read_table(spark, smoke_dir, "rsvps")))


def _write_tables(spark, folder, rows):
    rsvps(spark, rows).write.parquet(f"{folder}/rsvps.parquet")


@settings(max_examples=3, deadline=None)
@given(st.integers(4, 25), st.integers(0, 2 ** 16))
def test_any_micro_batch_split_gives_the_batch_table(spark, tmp_path_factory, rows_per_batch, seed):
    import random
    rng = random.Random(seed)
    rows = [rsvp(i, event_id=rng.choice(["e1", "e2", "e3", None]),
                 response=rng.choice(["yes", "no", "YES", None]),
                 topics=rng.choice([["Jazz"], ["Jazz", "Jazz"], [None], None, []]),
                 city=rng.choice(["A", None])) for i in range(40)]
    folder = str(tmp_path_factory.mktemp("tables"))
    _write_tables(spark, folder, rows)
    df = rsvps(spark, rows)
    tallies = event_tallies(df).dropna()
    expected = tallies.select("event_id", "group_country", "group_city", "group_id", "group_name",
                              F.col("group_lon").cast("float"), F.col("group_lat").cast("float"),
                              "event_name", F.col("yes").cast("int"), F.col("no").cast("int"))
    got = streams.rsvps_to_current_events(spark, folder, rows_per_batch=rows_per_batch)
    assert _rows(got) == _rows(expected)
    from rsvpflow.operators.tallies import topic_counts
    counts = topic_counts(df).dropna().select("country", "topic_name", F.col("count").cast("int"))
    assert _rows(streams.rsvps_to_current_topics(spark, folder)) == \
        _rows(counts)


def test_raw_log_resumes_without_loss_or_repeats(spark, smoke_dir, tmp_path):
    from rsvpflow.sources.frames import text_frames
    from rsvpflow.sources.logs import read_log
    from rsvpflow.sources.tables import read_table
    frames = read_table(spark, smoke_dir, "rsvp_frames")
    feed, raw, ckpt = str(tmp_path / "feed"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    land_ordered_log(frames.where(F.col("seq") < 120), feed, 50)
    jobs.run(jobs.raw_log_job(read_log_stream(spark, feed, S.FRAMES), raw, ckpt))
    land_ordered_log(frames.where(F.col("seq") >= 120), feed, 50)
    jobs.run(jobs.raw_log_job(read_log_stream(spark, feed, S.FRAMES), raw, ckpt))
    assert _rows(read_log(spark, raw, S.RAW_LOG)) == _rows(text_frames(frames))


def test_json_lines_scan_infers_the_schema(spark, smoke_dir):
    df = streams.json_file_scan(spark, smoke_dir)
    assert {"event", "group", "member", "rsvp_id"} <= set(df.columns)
    assert dict(df.dtypes)["rsvp_id"] == "bigint"


def test_every_sink_ignores_a_repeated_batch(spark, tmp_path):
    from pyspark.sql import types as T

    from rsvpflow.operators.upsert import concat_inserts
    from rsvpflow.operators.tallies import topic_counts
    df = rsvps(spark, [rsvp(i, event_id=f"e{i % 2}", topics=["Jazz"]) for i in range(6)])
    tallies = event_tallies(df)
    firsts = jobs.first_records(df, {"rsvp_id": "rsvp_id", "seq": "seq"})
    pair = T.StructType([T.StructField("rsvp_id", T.LongType()), T.StructField("seq", T.LongType())])
    changelog = spark.createDataFrame(
        [(0, 0, '{"country": "us", "topic_name": "Jazz", "count": 3}'), (1, 0, "ping")],
        "seq long, batch_id long, value string")
    cases = [
        (sinks.history_sink(str(tmp_path / "h")), tallies, [str(tmp_path / "h")]),
        (sinks.changelog_sink(str(tmp_path / "c"), ["country", "topic_name"],
                              cl.encode_topic_changelog), topic_counts(df), [str(tmp_path / "c")]),
        (stateful.top_k_sink(str(tmp_path / "t"), streams.TOP_EVENTS, "event_id",
                             lambda: [F.desc("yes"), F.asc("event_id")], 1), tallies,
         [str(tmp_path / "t")]),
        (stateful.buffer_sink(str(tmp_path / "b"), pair, limit=3, drop=2), firsts,
         [str(tmp_path / "b/buffer"), str(tmp_path / "b/meta")]),
        (stateful.concat_sink(str(tmp_path / "k"), 1), concat_inserts(df),
         [str(tmp_path / "k/updates"), str(tmp_path / "k/base")]),
        (stateful.changelog_upsert_sink(str(tmp_path / "u"), cl.decode_topic_updates,
                                        cl.fold_topic_updates), changelog,
         [str(tmp_path / "u/updates"), str(tmp_path / "u/quarantine")]),
    ]
    for sink, batch_df, stores in cases:
        sink(batch_df, 0)
        first = [_rows(spark.read.parquet(f"{s}/*")) for s in stores]
        sink(batch_df, 0)
        assert [_rows(spark.read.parquet(f"{s}/*")) for s in stores] == first


def test_transform_runs_before_the_sink(spark, tmp_path):
    store = str(tmp_path / "h")
    sink = sinks.transform_to_sink(event_tallies, sinks.history_sink(store))
    sink(rsvps(spark, [rsvp(0), rsvp(1)]), 7)
    got = read_store(spark, store, S.EVENT_TALLY).collect()
    assert [(r.event_id, r.yes, r.batch_id) for r in got] == [("e1", 2, 7)]


def test_watermark_dedup_keeps_one_record_per_id_within_the_delay(spark, smoke_dir):
    got = streams.stream_dedup_rsvps(spark, smoke_dir, delay="4 days", rows_per_batch=300)
    expected = batch.distinct_valid_rsvps_job(spark, smoke_dir)
    assert sorted({r.rsvp_id for r in got.collect()}) == sorted(r.rsvp_id for r in expected.collect())
    # An id is passed on again only when its copies lie further apart than the delay.
    spans = got.groupBy("rsvp_id").agg(F.count("*").alias("n"),
                                       (F.max("mtime") - F.min("mtime")).alias("span"))
    assert spans.where((F.col("n") > 1) & (F.col("span") < 4 * 86_400_000)).count() == 0


def test_published_totals_never_decrease_and_batches_hold_a_key_once(spark, smoke_dir, tmp_path):
    import json

    from rsvpflow.sources.tables import read_table
    rows = read_table(spark, smoke_dir, "rsvps")
    log = land_ordered_log(rows, str(tmp_path / "log"), 250)
    changelog, history = str(tmp_path / "changelog"), str(tmp_path / "history")
    sink = sinks.fan_out(sinks.history_sink(history),
                         sinks.changelog_sink(changelog, ["event_id"], cl.encode_event_changelog))
    jobs.run(jobs.start_update(event_tallies(read_log_stream(spark, log, S.RSVP)),
                               str(tmp_path / "ckpt"), sink))
    stored = read_store(spark, history, S.EVENT_TALLY)
    assert stored.select("batch_id").distinct().count() == 4
    assert stored.groupBy("batch_id", "event_id").count().where(F.col("count") > 1).count() == 0
    messages = read_store(spark, changelog, streams.EVENT_MESSAGES).orderBy("seq").collect()
    last = {}
    for m in messages:
        value = json.loads(m.value)
        before = last.get(m.event_id, (0, 0))
        assert value["yes"] >= before[0] and value["no"] >= before[1]
        last[m.event_id] = (value["yes"], value["no"])
    final = {r.event_id: (r.yes, r.no) for r in event_tallies(rows).collect()}
    assert last == final


def test_a_restarted_strict_consumer_stops_at_the_same_message(spark, tmp_path):
    import pytest
    from pyspark.errors import StreamingQueryException

    # Made-up changelog; the message at seq 5 is broken on purpose.
    values = [f'{{"country": "de", "topic_name": "T{i}", "count": {i}}}' for i in range(10)]
    values[5] = '{"country": "de", "topic_name": "T5", "count": 12.5}'
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)],
                               "seq long, batch_id long, value string")
    log = land_ordered_log(df, str(tmp_path / "log"), 4)
    store, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    sink = stateful.changelog_upsert_sink(store, cl.decode_topic_updates, cl.fold_topic_updates,
                                          strict=True)
    tables = []
    for _ in range(2):
        query = jobs.start_batches(read_log_stream(spark, log, S.CHANGELOG), ckpt, sink)
        with pytest.raises(StreamingQueryException, match="at seq 5"):
            query.awaitTermination()
        tables.append(_rows(stateful.current_table(spark, store, streams.TOPIC_UPDATES,
                                                   cl.fold_topic_updates, None,
                                                   ["country", "topic_name", "count"])))
    assert tables[0] == tables[1] == sorted((("de", f"T{i}", i) for i in range(5)), key=repr)


def test_folders_stay_level_and_only_changed_parts_are_rewritten(spark, tmp_path):
    store = str(tmp_path / "current")
    fold, schema = cl.fold_topic_updates, streams.TOPIC_UPDATES

    def upsert(compactor, batch_id):
        # Made-up changelog: every batch changes one key, and now and then a new one comes.
        rows = [(batch_id, 0, f'{{"country": "de", "topic_name": "T{n}", "count": {batch_id}}}') for n in {0, batch_id // 5}]
        sink = stateful.changelog_upsert_sink(store, cl.decode_topic_updates, fold, compactor=compactor)
        sink(spark.createDataFrame(rows, "seq long, batch_id long, value string"), batch_id)

    compactor = Compactor(store, schema, ["country", "topic_name"], fold, None, every=2, parts=8)
    sizes = []
    for batch_id in range(18):
        upsert(compactor, batch_id)
        if batch_id in (9, 11, 13, 15):
            upsert(compactor, batch_id)  # a retried compaction changes nothing
        sizes.append(len(batch_ids(spark, f"{store}/updates")) + len(batch_ids(spark, f"{store}/parts")))
    assert max(sizes) == max(sizes[:8])
    assert compactions(spark, store)[-1] == 17
    got = stateful.current_table(spark, store, schema, fold, None, ["topic_name", "count"])
    last = {f"T{n}": min(5 * n + 4, 17) for n in range(4)} | {"T0": 17}
    assert {r["topic_name"]: r["count"] for r in got.collect()} == last


def test_attributes_come_from_the_first_record_whatever_arrives_first(spark, tmp_path):
    rows = [rsvp(i, event_name=f"name {i}") for i in range(6)]
    changelog, store = str(tmp_path / "changelog"), str(tmp_path / "current")
    publish = sinks.changelog_sink(changelog, ["event_id"], cl.encode_event_changelog)
    compactor = Compactor(store, streams.EVENT_UPDATES, ["event_id"], cl.fold_event_updates, None, every=2)
    upsert = stateful.changelog_upsert_sink(store, cl.decode_event_updates, cl.fold_event_updates, compactor=compactor)
    for batch_id, known in enumerate([rows[4:], rows[2:], rows]):  # older records are read later
        publish(event_tallies(rsvps(spark, known), with_position=True), batch_id)
    messages = read_store(spark, changelog, streams.EVENT_MESSAGES)
    for batch_id, seq in enumerate([2, 0, 1]):
        upsert(messages.where(F.col("seq") == seq), batch_id)
    got = stateful.current_table(spark, store, streams.EVENT_UPDATES, cl.fold_event_updates, None, ["event_name", "yes"])
    assert [tuple(r) for r in got.collect()] == [("name 0", 6)]


def test_small_files_share_a_micro_batch(spark, smoke_dir, tmp_path):
    read_table(spark, smoke_dir, "rsvps").repartition(3).write.parquet(str(tmp_path / "rsvps.parquet"))
    history = streams.stream_event_history(spark, str(tmp_path))
    assert {r.batch_id for r in history.select("batch_id").collect()} == {0}
    one_by_one = streams.stream_event_history(spark, str(tmp_path), files_per_batch=1)
    assert one_by_one.agg({"batch_id": "max"}).first()[0] == 2
    assert sorted(map(str, one_by_one.drop("batch_id").collect())) == sorted(map(str, history.drop("batch_id").collect()))
