import collections

from rsvpflow.operators.heavy_hitters import heavy_hitters


def test_guarantees_hold_against_exact_counts(spark):
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(10) for _ in range(400)] + \
        [f"cold{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "event_id string").repartition(6)
    share, k = 0.04, 50
    got = {r.event_id: r.estimate for r in heavy_hitters(df, ["event_id"], share, k).collect()}
    exact = collections.Counter(keys)
    total = len(keys)
    eps = 1 / (k + 1)
    for key, count in exact.items():
        if count >= share * total:
            assert key in got
    for key, estimate in got.items():
        assert exact[key] >= (share - eps) * total
        assert 0 <= exact[key] - estimate <= eps * total


def test_landed_rsvps_meet_the_listing_guarantees(spark, data_dir):
    from pyspark.sql import functions as F

    from rsvpflow.operators.heavy_hitters import approx_top_events, approx_topic_counts
    from rsvpflow.operators.tallies import event_tallies, topic_counts
    from rsvpflow.sources.tables import read_table
    rsvps = read_table(spark, f"{data_dir}/sf0.01", "rsvps")
    exact = {r.event_id: r.yes for r in event_tallies(rsvps).where(F.col("event_id").isNotNull())
             .collect()}
    total = sum(exact.values())
    got = {r.event_id: r.yes_estimate for r in approx_top_events(rsvps).collect()}
    assert all(e in got for e, y in exact.items() if y >= 0.01 * total)
    assert all(exact[e] >= 0.009 * total and abs(exact[e] - v) <= 0.001 * total
               for e, v in got.items())
    counts = {(r.country, r.topic_name): r["count"] for r in topic_counts(rsvps)
              .where(F.col("country").isNotNull() & F.col("topic_name").isNotNull()).collect()}
    total = sum(counts.values())
    got = {(r.country, r.topic_name): r.count_estimate for r in approx_topic_counts(rsvps).collect()}
    assert all(p in got for p, c in counts.items() if c >= 0.001 * total)
    assert all(counts[p] >= 0.0009 * total and abs(counts[p] - v) <= 0.0001 * total
               for p, v in got.items())
