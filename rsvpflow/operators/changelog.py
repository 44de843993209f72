"""Changelogs of totals: encode, decode with quarantine, compact and upsert.

A changelog message carries a key's new *totals*, never a delta, so
applying a message replaces counts and replaying messages changes nothing.
Each message is parsed once into a VARIANT and every field is type-checked
in the JVM; rejected messages keep their position and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.json_codec import JsonChecks, encode_json, with_parsed_json
from rsvpflow.schemas import EVENT_TALLY_COLUMNS, POSITION, STORED_EVENT_COLUMNS, STORED_EVENT_DESCRIPTIVE

# Fields of an event update in message order, with how each is checked:
# text must be a JSON string, number any number, count a whole number in
# the signed 32-bit range; numbers may also arrive as strings holding one.
EVENT_UPDATE_FIELDS = [
    ("event_id", "text"), ("group_city", "text"), ("group_country", "text"),
    ("group_id", "text"), ("group_name", "text"), ("group_lon", "number"),
    ("group_lat", "number"), ("event_name", "text"), ("yes", "count"), ("no", "count"),
]
TOPIC_UPDATE_FIELDS = [("country", "text"), ("topic_name", "text"), ("count", "count")]
_LOWEST = -(2 ** 63)


def _decode(changelog: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    # Staged projections: each message is parsed once, each field looked up
    # once and typed once; the checks then only compare small columns.
    base = ["seq", "batch_id", "value", *[c for c in changelog.columns if c == "position"]]
    parsed = with_parsed_json(changelog.select(*base), "value", "_v")
    j = JsonChecks(F.col("_v"))
    looked_up = parsed.select(
        *base, F.col("_v").isNull().alias("_not_json"), j.is_object().alias("_object"),
        *[j.field(name).alias(f"_f_{name}") for name, _ in fields])
    typed_cols = []
    for name, kind in fields:
        f = JsonChecks(F.col(f"_f_{name}"))
        typed_cols.append((F.col(f"_f_{name}").isNull() | F.is_variant_null(F.col(f"_f_{name}")))
                          .alias(f"_missing_{name}"))
        if kind == "text":
            typed_cols.append(f.self_kind().alias(f"_kind_{name}"))
            typed_cols.append(f.self_string().alias(name))
        else:
            typed_cols.append(f.self_number().alias(name))
    typed = looked_up.select(*base, "_not_json", "_object", *typed_cols)

    checks: list[tuple[Column, str]] = [(F.col("_not_json"), "not JSON"),
                                        (~F.col("_object"), "not a JSON object")]
    values: dict[str, Column] = {}
    for name, kind in fields:
        checks.append((F.col(f"_missing_{name}"), f"missing field {name}"))
        if kind == "text":
            checks.append((F.col(f"_kind_{name}") != "STRING", f"wrong type of {name}"))
            values[name] = F.col(name)
            continue
        number = F.col(name)
        checks.append((number.isNull(), f"wrong type of {name}"))
        if kind == "count":
            checks.append((~JsonChecks.is_whole(number), f"{name} is not a whole number"))
            checks.append((~JsonChecks.in_int_range(number), f"{name} out of 32-bit range"))
            values[name] = number.try_cast("int")
        else:
            values[name] = number.try_cast("float")
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, text in checks[1:]:
        reason = reason.when(cond, F.lit(text))
    return typed.select(*base, reason.alias("reason"), *[v.alias(k) for k, v in values.items()])


def decode_event_updates(changelog: DataFrame) -> DataFrame:
    """Check and decode event messages; ``reason`` is null for accepted ones."""
    return _decode(changelog, EVENT_UPDATE_FIELDS)


def decode_topic_updates(changelog: DataFrame) -> DataFrame:
    """Check and decode topic messages; ``reason`` is null for accepted ones."""
    return _decode(changelog, TOPIC_UPDATE_FIELDS)


def _accepted(updates: DataFrame, before: Column | None = None) -> Column:
    """Whether a row is applied: decoded without a reason, and before ``before``.

    Decoded rows are never filtered directly: a filter on ``reason`` would
    be pushed below the decoding and repeat the parsing for every use.
    Folds instead aggregate conditionally and keep keys with an accepted row.
    """
    ok = F.col("reason").isNull() if "reason" in updates.columns else F.lit(True)
    if before is not None:
        ok = ok & (before.isNull() | (F.col("seq") < before))
    return ok


def rejects(decoded: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected message, exact copies collapsed.

    Each message yields zero or one row (a generator, not a filter, so the
    decoding is not repeated below it); only rejected messages reach the
    de-duplicating shuffle.
    """
    row = F.struct("seq", "batch_id", "value", "reason")
    bad = decoded.select(F.inline(F.filter(F.array(row), lambda r: r["reason"].isNotNull())))
    return bad.distinct()


def first_reject_seq(decoded: DataFrame) -> Column:
    """Seq of the first rejected message (null if none), as a scalar subquery."""
    return decoded.select(F.min(F.when(F.col("reason").isNotNull(), F.col("seq")))).scalar()


def fold_event_updates(updates: DataFrame, base: DataFrame | None = None,
                       before: Column | None = None) -> DataFrame:
    """Upsert event updates into a current table (``base``, may be absent).

    Per event: a row already in ``base`` keeps its descriptive columns, a
    new event takes them from its earliest accepted update (by the position of their
    source where messages carry it, then by seq); yes and no come
    from the latest accepted update, replacing, never adding.  ``updates``
    may be decoded messages (with ``reason``; only accepted ones apply,
    and with ``before`` only those positioned before it) or per-batch
    folds (``first_seq``/``last_seq``).  ``base`` may itself be a fold; a row
    that stems from the starting table has no ``first_seq``.  The fold is
    associative and idempotent, so batches can be applied in any order and
    grouping, and replayed.
    One shuffle on ``event_id``.
    """
    ok = _accepted(updates, before)
    if "first_seq" not in updates.columns:
        position = F.col("position") if "position" in updates.columns else F.lit(None).cast(POSITION)
        updates = updates.withColumns({"first_position": position, "first_seq": F.col("seq"), "last_seq": F.col("seq")})
    parts = [updates.select(*STORED_EVENT_COLUMNS, F.lit(1).alias("_prio"), "first_position", "first_seq", "last_seq",
                            ok.alias("_ok"))]
    if base is not None:
        position, first, last = (F.col(c) if c in base.columns else F.lit(None).cast(kind) for c, kind in (
            ("first_position", POSITION), ("first_seq", "long"), ("last_seq", "long")))
        parts.append(base.select(*STORED_EVENT_COLUMNS, F.when(first.isNull(), 0).otherwise(1).alias("_prio"),
                                 position.alias("first_position"), first.alias("first_seq"), last.alias("last_seq"), F.lit(True).alias("_ok")))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    ok = F.col("_ok")
    order = F.when(ok, F.struct("_prio", "first_position", "first_seq"))
    folded = both.groupBy("event_id").agg(
        F.min_by(F.struct(*STORED_EVENT_DESCRIPTIVE), order)
        .alias("_d"),
        F.max_by(F.struct("yes", "no"), F.when(ok, F.coalesce(F.col("last_seq"), F.lit(_LOWEST))))
        .alias("_c"),
        F.min(order).alias("_f"),
        F.max(F.when(ok, F.col("last_seq"))).alias("last_seq"),
        F.count(F.when(ok, 1)).alias("_n"),
    )
    return folded.where(F.col("_n") > 0).select(
        "event_id", *[F.col(f"_d.{c}").alias(c) for c in STORED_EVENT_DESCRIPTIVE],
        "_c.yes", "_c.no", "_f.first_seq", "last_seq", "_f.first_position")


def fold_topic_updates(updates: DataFrame, base: DataFrame | None = None,
                       before: Column | None = None) -> DataFrame:
    """Upsert topic updates: per exact (country, topic_name) the latest
    accepted count replaces the stored one; new keys are inserted; others
    are kept."""
    ok = _accepted(updates, before)
    if "last_seq" not in updates.columns:
        updates = updates.withColumn("last_seq", F.col("seq"))
    parts = [updates.select("country", "topic_name", "count", "last_seq", ok.alias("_ok"))]
    if base is not None:
        last = F.col("last_seq") if "last_seq" in base.columns else F.lit(None).cast("long")
        parts.append(base.select("country", "topic_name", "count", last.alias("last_seq"),
                                 F.lit(True).alias("_ok")))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    ok = F.col("_ok")
    folded = both.groupBy("country", "topic_name").agg(
        F.max_by("count", F.when(ok, F.coalesce(F.col("last_seq"), F.lit(_LOWEST)))).alias("count"),
        F.max(F.when(ok, F.col("last_seq"))).alias("last_seq"),
        F.count(F.when(ok, 1)).alias("_n"))
    return folded.where(F.col("_n") > 0).drop("_n")


def encode_event_changelog(tallies: DataFrame) -> DataFrame:
    """One JSON message per event tally; null fields are left out."""
    position = [c for c in tallies.columns if c == "position"]
    return tallies.select("event_id", encode_json(*EVENT_TALLY_COLUMNS).alias("value"), *position)


def encode_topic_changelog(counts: DataFrame) -> DataFrame:
    """One JSON message per topic count; null fields are left out."""
    return counts.select("country", "topic_name",
                         encode_json("country", "topic_name", "count").alias("value"))
