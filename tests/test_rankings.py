import pandas as pd
from pyspark.sql import functions as F

from rsvpflow.operators import serving
from rsvpflow.operators.rankings import events_by_yes_order, number_rows, top_k
from rsvpflow.schemas import STORED_EVENT, STORED_TOPIC


def test_ties_break_by_key_and_null_key_goes_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 9), ("c", 9)], "event_id string, yes long")
    got = [(r["rank"], r.event_id) for r in top_k(df, events_by_yes_order(), 3).collect()]
    assert got == [(1, "c"), (2, None), (3, "a")]


def test_unknown_country_gives_nothing(spark):
    topics = spark.createDataFrame([("us", "Jazz", 3)], STORED_TOPIC)
    assert serving.serve_trending_topics(topics, "US").count() == 0
    assert serving.topics_by_count(topics, "zz").count() == 0


def test_positions_are_consecutive_across_partitions(spark):
    rows = [(i % 7, f"k{i % 13}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "yes long, event_id string, id long").repartition(5)
    out = number_rows(df, [F.desc("yes"), F.asc("event_id"), F.asc("id")]).toPandas()
    expected = pd.DataFrame(rows, columns=["yes", "event_id", "id"]) \
        .sort_values(["yes", "event_id", "id"], ascending=[False, True, True])
    assert out.sort_values("position")["id"].tolist() == expected["id"].tolist()
    assert sorted(out["position"]) == list(range(1, 401))


def test_served_events_skip_null_yes_and_rename(spark):
    current = spark.createDataFrame([("e1", "us", "T", "g", "G", 1.0, 2.0, "A", None, 1),
                                     ("e2", "us", "T", "g", "G", 1.0, 2.0, None, 4, 0)],
                                    STORED_EVENT)
    served = serving.serve_trending_events(current).collect()
    assert [(r["rank"], r.eventId, r.yesResponse) for r in served] == [(1, "e2", 4)]
    marker = serving.event_markers(current).first()
    assert marker.label == "(4)"


def test_top_event_topics_pairs_each_event_with_its_country(spark):
    current = spark.createDataFrame([("e1", "us", None, None, None, None, None, "A", 5, 0),
                                     ("e2", "us", None, None, None, None, None, "B", 4, 0),
                                     ("e3", None, None, None, None, None, None, "C", 3, 0)],
                                    STORED_EVENT)
    topics = spark.createDataFrame([("us", f"t{i:02d}", 100 - i) for i in range(12)], STORED_TOPIC)
    out = serving.top_event_topics(current, topics).collect()
    assert len(out) == 20
    assert {r.event_id for r in out} == {"e1", "e2"}
    assert max(r.topic_rank for r in out) == 10


def test_ranked_outputs_arrive_in_order(spark, data_dir):
    from rsvpflow.plans import batch
    folder = f"{data_dir}/sf0.001"
    for job, col in [(batch.top_events_job, "rank"), (batch.top_topics_job, "rank"),
                     (batch.events_by_yes_job, "position"), (batch.topics_by_count_job, "position"),
                     (batch.history_events_by_yes_job, "position"), (batch.recent_rsvps_job, "rank"),
                     (batch.serve_trending_events_job, "rank")]:
        values = [r[col] for r in job(spark, folder).collect()]
        assert values == list(range(1, len(values) + 1)), job.__name__


def test_json_answers_parse_back_to_the_served_rows(spark, data_dir):
    import json

    from rsvpflow.plans import batch
    folder = f"{data_dir}/sf0.001"
    served = {r["rank"]: r.asDict() for r in batch.serve_trending_events_job(spark, folder).collect()}
    answers = batch.served_events_json_job(spark, folder).collect()
    assert len(answers) == len(served)
    for r in answers:
        value = json.loads(r.value)
        assert list(value) == ["eventId", "eventName", "groupId", "groupName", "groupCountry",
                               "groupLon", "groupLat", "yesResponse", "noResponse"]
        row = served[r["rank"]]
        assert all(value[k] == row[k] if not isinstance(row[k], float)
                   else abs(value[k] - row[k]) < 1e-4 for k in value)
    topics = batch.served_topics_json_job(spark, folder).collect()
    assert all(list(json.loads(r.value)) == ["country", "topicName", "count"] for r in topics)
