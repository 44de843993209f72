"""Physical plan checks: no Python in batch plans, one shuffle per aggregate,
filters and column pruning reaching the parquet scan."""

from rsvpflow.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_shuffle_once_and_stay_in_the_jvm(spark, smoke_dir):
    for job in (batch.event_tallies_job, batch.topic_counts_job):
        plan = _plan(job(spark, smoke_dir))
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert "EvalPython" not in plan


def test_country_filter_and_pruning_reach_the_scan(spark, smoke_dir):
    plan = _plan(batch.top_topics_job(spark, smoke_dir))
    assert "PushedFilters: [IsNotNull(group.group_country), EqualTo(group.group_country,gb)]" in plan
    assert "member" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_events_is_a_bounded_top_k(spark, smoke_dir):
    plan = _plan(batch.top_events_job(spark, smoke_dir))
    assert "TakeOrderedAndProject" in plan


def test_changelog_messages_are_parsed_once(spark, smoke_dir):
    for job in (batch.event_changelog_compact_job, batch.event_changelog_rejects_job,
                batch.event_changelog_upsert_batch, batch.topic_changelog_upsert_batch):
        plan = _plan(job(spark, smoke_dir))
        assert plan.count("parseJson") == 1, plan


def test_frames_are_parsed_once_when_quarantined(spark, smoke_dir):
    plan = _plan(batch.frame_parse_rejects_job(spark, smoke_dir))
    assert plan.count("parseJson") == 1 and plan.count("from_json") == 1, plan
    assert "Filter" not in plan.split("Scan")[0].split("Generate")[0]


def test_per_group_top_lists_are_cut_before_the_shuffle(spark, smoke_dir):
    for job in (batch.top_events_per_country_job, batch.top_topics_all_countries_job):
        plan = _plan(job(spark, smoke_dir))
        below_window_exchange = plan.split("Exchange hashpartitioning")[1]
        assert "WindowGroupLimit" in below_window_exchange, plan


def test_numbering_broadcasts_only_partition_offsets(spark, smoke_dir):
    df = batch.events_by_yes_job(spark, smoke_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "_offset" in plan and "Window" in plan
    assert [r.position for r in df.orderBy("position").collect()] == list(range(1, df.count() + 1))
