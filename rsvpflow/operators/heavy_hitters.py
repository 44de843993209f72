"""Approximate heavy hitters in one bounded-memory pass (Misra-Gries).

Each task folds its Arrow batches into at most ``k`` weighted counters,
subtracting the (k+1)-th largest counter whenever there are more; each
estimate then undercounts by at most (task weight)/(k+1).  Summaries are
mergeable: summing them across tasks undercounts by at most W/(k+1) for the
total weight W.  Listing every key whose estimate reaches
``share*W - W/(k+1)`` therefore lists all keys with at least ``share`` of
the weight and none below ``share - 1/(k+1)``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.tallies import event_fields, topic_mentions
from rsvpflow.session import checkpoint_root


def _summaries(keyed: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Per task, at most ``k`` counters plus one row with null keys holding
    the task's total weight."""
    def summarize(batches):
        counters, total = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += int(pdf["w"].sum())
            batch = pdf.groupby(keys, sort=False)["w"].sum()
            counters = batch if counters is None else counters.add(batch, fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        rows = [] if counters is None else [counters.rename("w").reset_index()]
        rows.append(pd.DataFrame({**{c: [None] for c in keys}, "w": [total]}))
        yield pd.concat(rows, ignore_index=True)

    schema = ", ".join(f"`{c}` string" for c in keys) + ", w long"
    return keyed.select(*keys, F.lit(1).cast("long").alias("w")).mapInPandas(summarize, schema)


def heavy_hitters(keyed: DataFrame, keys: list[str], share: float, k: int,
                  estimate: str = "estimate") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts.

    ``keyed`` must not hold null keys.  The input is read once: the merged
    summaries (at most ``k`` rows per task) are checkpointed, and the total
    weight is read back from their null-key row.
    """
    checkpoint_root(keyed.sparkSession)
    merged = _summaries(keyed, keys, k).groupBy(*keys).agg(F.sum("w").alias(estimate)) \
        .checkpoint(eager=True)
    is_total = F.col(keys[0]).isNull()
    total = merged.where(is_total).select(F.sum(estimate)).scalar()
    floor = total * F.lit(share - 1.0 / (k + 1))
    return merged.where(~is_total & (F.col(estimate) >= floor))


def approx_top_events(rsvps: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Events holding at least ``share`` of all yes answers (null id excluded)."""
    yes = event_fields(rsvps).where(F.col("response").eqNullSafe("yes") & F.col("event_id").isNotNull())
    return heavy_hitters(yes.select("event_id"), ["event_id"], share, k, "yes_estimate")


def approx_topic_counts(rsvps: DataFrame, share: float = 0.001, k: int = 10000) -> DataFrame:
    """(country, topic) pairs holding at least ``share`` of all mentions."""
    mentions = topic_mentions(rsvps).where(F.col("country").isNotNull() & F.col("topic_name").isNotNull())
    return heavy_hitters(mentions, ["country", "topic_name"], share, k, "count_estimate")
