"""Changelog decoding and upserts against a plain-Python fold of the same tables."""

import json
import math
import os
import re

import pytest

from rsvpflow.plans import batch
from rsvpflow.sources.tables import read_table

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
EVENT_FIELDS = [("event_id", "text"), ("group_city", "text"), ("group_country", "text"),
                ("group_id", "text"), ("group_name", "text"), ("group_lon", "number"),
                ("group_lat", "number"), ("event_name", "text"), ("yes", "count"), ("no", "count")]
TOPIC_FIELDS = [("country", "text"), ("topic_name", "text"), ("count", "count")]
DESCRIPTIVE = ["group_country", "group_city", "group_id", "group_name", "group_lon", "group_lat",
               "event_name"]


def decode(value, fields):
    """(decoded dict, None) or (None, reason kind)."""
    try:
        obj = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None, "json"
    if not isinstance(obj, dict):
        return None, "object"
    out = {}
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            return None, "missing"
        if kind == "text":
            if not isinstance(v, str):
                return None, "type"
            out[name] = v
            continue
        if isinstance(v, bool):
            return None, "type"
        if isinstance(v, str):
            if not NUMBER.fullmatch(v):
                return None, "type"
            v = float(v)
        elif not isinstance(v, (int, float)):
            return None, "type"
        if kind == "count":
            if float(v) != math.floor(float(v)):
                return None, "whole"
            if not -2 ** 31 <= v <= 2 ** 31 - 1:
                return None, "range"
            out[name] = int(v)
        else:
            out[name] = float(v)
    return out, None


def messages(spark, folder, table):
    rows = {r.seq: (r.batch_id, r.value) for r in read_table(spark, folder, table).collect()}
    return sorted(rows.items())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_event_rejects(spark, folder):
    expected = {seq for seq, (_, v) in messages(spark, folder, "event_changelog")
                if decode(v, EVENT_FIELDS)[0] is None}
    got = batch.event_changelog_rejects_job(spark, folder).collect()
    assert sorted(r.seq for r in got) == sorted(expected)


def test_topic_rejects(spark, folder):
    expected = {seq for seq, (_, v) in messages(spark, folder, "topic_changelog")
                if decode(v, TOPIC_FIELDS)[0] is None}
    got = batch.topic_changelog_rejects_job(spark, folder).collect()
    assert sorted(r.seq for r in got) == sorted(expected)


def _fold_events(spark, folder, base_rows, stop_at_reject=False):
    table = {r.event_id: r.asDict() for r in base_rows}
    for seq, (_, value) in messages(spark, folder, "event_changelog"):
        decoded, _ = decode(value, EVENT_FIELDS)
        if decoded is None:
            if stop_at_reject:
                break
            continue
        key = decoded["event_id"]
        if key not in table:
            table[key] = {k: decoded[k] for k in ["event_id", *DESCRIPTIVE]}
        table[key]["yes"], table[key]["no"] = decoded["yes"], decoded["no"]
    return table


def _event_rows(table):
    def cell(v):
        return round(v, 3) if isinstance(v, float) else v
    return sorted((tuple(cell(r[c]) for c in ["event_id", *DESCRIPTIVE, "yes", "no"])
                   for r in table.values()), key=repr)


def test_event_upsert(spark, folder):
    base = read_table(spark, folder, "event_current").collect()
    expected = _event_rows(_fold_events(spark, folder, base))
    got = [r.asDict() for r in batch.event_changelog_upsert_batch(spark, folder).collect()]
    assert _event_rows({r["event_id"]: r for r in got}) == expected


def test_event_compact(spark, folder):
    expected = _event_rows(_fold_events(spark, folder, []))
    got = [r.asDict() for r in batch.event_changelog_compact_job(spark, folder).collect()]
    assert _event_rows({r["event_id"]: r for r in got}) == expected


def test_topic_upsert(spark, folder):
    table = {(r.country, r.topic_name): r["count"]
             for r in read_table(spark, folder, "topic_current").collect()}
    for _, (_, value) in messages(spark, folder, "topic_changelog"):
        decoded, _ = decode(value, TOPIC_FIELDS)
        if decoded is not None:
            table[(decoded["country"], decoded["topic_name"])] = decoded["count"]
    got = {(r.country, r.topic_name): r["count"]
           for r in batch.topic_changelog_upsert_batch(spark, folder).collect()}
    assert got == table


def test_serving_after_the_upsert(spark, folder):
    base = read_table(spark, folder, "event_current").collect()
    table = _fold_events(spark, folder, base)
    ranked = sorted((r for r in table.values() if r["yes"] is not None),
                    key=lambda r: (-r["yes"], r["event_id"]))[:10]
    got = batch.serve_events_after_upsert_job(spark, folder).orderBy("rank").collect()
    assert [(r.eventId, r.yesResponse) for r in got] == [(r["event_id"], r["yes"]) for r in ranked]
