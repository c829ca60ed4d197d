"""Feed ingest against a row-by-row statement of its rules, on the test
tables and on built captures with every kind of defect."""

import gzip
import json
from datetime import datetime

import pandas as pd
import pytest
from bruteforce import MISSING, spark_json, strict_json
from helpers import data_dir, duck
from pyspark.sql import functions as F

from roadwatch import schemas
from roadwatch.operators import feeds
from roadwatch.sources.tables import read_table

FOLDERS = ["odd", "sf0.01"]


def _expected(captures):
    """captures: iterable of (capture_id, captured_at, url, body bytes or None)."""
    outcome, alerts, rejects = {}, {}, {}
    for cid, at, url, body in captures:
        if body is None or not url.split("?", 1)[0].endswith("georss"):
            outcome[cid] = ("not_feed", None, None)
            continue
        try:
            text = bytes(body).decode("utf-8")
        except UnicodeDecodeError:
            outcome[cid] = ("bad_utf8", None, None)
            rejects[(cid, None)] = "bad_utf8"
            continue
        v = strict_json(text)
        if v is MISSING:
            outcome[cid] = ("bad_json", None, None)
            rejects[(cid, None)] = "bad_json"
            continue
        elements = v.get("alerts") if isinstance(v, dict) else None
        if not isinstance(elements, list):
            outcome[cid] = ("no_alerts", None, None)
            continue
        n_obj = 0
        for pos, e in enumerate(elements):
            if isinstance(e, dict):
                n_obj += 1
                sid = e.get("_id")
                if isinstance(sid, str):
                    aid = sid
                elif isinstance(sid, int) and not isinstance(sid, bool):
                    aid = str(sid)
                else:
                    aid = f"{cid}-{pos}"
                alerts[(cid, pos)] = (aid, {k: x for k, x in e.items() if k != "comments"})
            else:
                rejects[(cid, pos)] = "not_object"
        outcome[cid] = ("alerts", len(elements), n_obj)
    return outcome, alerts, rejects


def _check(captures_df, local_rows):
    outcome, alerts, rejects = _expected(local_rows)
    got = {r.capture_id: (r.outcome, r.n_elements, r.n_alerts)
           for r in feeds.classify_captures(captures_df).collect()}
    assert got == outcome
    got = {(r.capture_id, r.pos): (r.alert_id, spark_json(r.doc))
           for r in feeds.ingest_feed_captures(captures_df).select(
               "capture_id", "pos", "alert_id", F.to_json("doc").alias("doc")).collect()}
    assert got == alerts
    rows = feeds.capture_rejects(captures_df).collect()
    assert len(rows) == len(rejects)
    assert {(r.capture_id, r.pos): r.reason for r in rows} == rejects
    summary = feeds.ingest_run_summary(captures_df).first()
    assert summary.captures == len(outcome)
    assert summary.alerts == len(alerts)
    assert summary.rejected_captures == sum(1 for k in rejects if k[1] is None)
    assert summary.distinct_alert_ids == len({a for a, _ in alerts.values()})


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_on_tables(spark, folder):
    root = data_dir(folder)
    local = duck(root, "SELECT capture_id, captured_at, url, body FROM feed_captures")
    rows = [(r.capture_id, r.captured_at, r.url, None if r.body is None or r.body is pd.NA else bytes(r.body))
            for r in local.itertuples(index=False)]
    _check(read_table(spark, root, "feed_captures"), rows)


def test_ingest_on_built_captures(spark):
    # Made-up captures for the test: one of each defect the ingest must handle.
    at = datetime(2026, 3, 2, 8, 0, 0)
    good = {"alerts": [{"uuid": "u1", "type": "JAM", "comments": [1], "nested": {"comments": 2}},
                       7, None, {"uuid": "u2", "_id": 12345, "city": "Ñuñoa ☃"}, {"_id": "given"}, [1]],
            "startTimeMillis": 1}
    body = json.dumps(good, ensure_ascii=False).encode()
    built = [
        (1, at, "https://x/live-map/api/georss?top=1", body),
        (1, at, "https://x/live-map/api/georss?top=1", body),      # landed twice
        (2, at, "https://x/api/georss", gzip.compress(body)),       # still compressed
        (3, at, "https://x/api/georss", b'{"alerts": [1, 2'),       # cut short
        (4, at, "https://x/api/georss", b'\xff\xfe{"alerts": []}'),  # invalid UTF-8
        (5, at, "https://x/api/georss", b'{"alerts": []}'),
        (6, at, "https://x/api/georss", b'{"jams": []}'),
        (7, at, "https://x/api/georss", b'{"alerts": null}'),
        (8, at, "https://x/api/georss", b'{"alerts": "none"}'),
        (9, at, "https://x/api/GeoRSS", body),                      # case differs: not a feed
        (10, at, "https://x/api/georss/", body),                    # trailing slash: not a feed
        (11, at, "https://x/api/xgeorss", body),                    # suffix matches
        (12, at, "https://x/script.js?u=georss", body),             # only in the query
        (13, at, "https://x/api/georss", None),
        (14, at, "https://x/api/georss", b'[{"alerts": []}]'),
        (15, at, "https://x/api/georss", b'{"alerts": [7], "alerts": [{"uuid": "u3", "a": 1, "a": 2}]}'),  # last counts
        (16, at, "https://x/api/georss", b'{"alerts": [{"_id": true}]} trailing'),
    ]
    df = spark.createDataFrame([(c, t, u, 200, "application/json", b) for c, t, u, b in built],
                               schemas.FEED_CAPTURES)
    _check(df, built)
    kinds = {r.capture_id: (r.kind, r.n_elements) for r in feeds.alerts_member_kinds(df).collect()}
    assert kinds == {1: ("array", 6), 5: ("array", 0), 7: ("null", None), 8: ("string", None),
                     11: ("array", 6), 15: ("array", 1)}


def test_dedup_and_cap(spark):
    root = data_dir("sf0.01")
    alerts = feeds.ingest_feed_captures(read_table(spark, root, "feed_captures"))
    local = alerts.select("alert_id", "capture_id", "pos", F.to_json("doc").alias("doc")).collect()
    firsts = {}
    for r in sorted(local, key=lambda r: (r.capture_id, r.pos)):
        key = json.dumps(spark_json(r.doc), sort_keys=True, default=str)
        if key not in firsts:
            firsts[key] = [(r.capture_id, r.pos), 0]
        firsts[key][1] += 1
    got = {(r.capture_id, r.pos): r.copies for r in feeds.dedup_alerts(alerts).collect()}
    assert got == {tuple(v[0]): v[1] for v in firsts.values()}
    ordered = sorted((r.capture_id, r.pos) for r in local)
    for n in (0, 3, len(ordered) + 5):
        capped = [(r.capture_id, r.pos) for r in feeds.cap_ingest(alerts, n).collect()]
        assert sorted(capped) == ordered[:n]


@pytest.mark.parametrize("folder", FOLDERS)
def test_filter_feed_responses(spark, folder):
    from helpers import assert_same_rows

    from roadwatch.plans.feeds import FILTER_FEED_RESPONSES_SQL
    root = data_dir(folder)
    assert_same_rows(feeds.filter_feed_responses(read_table(spark, root, "feed_captures")),
                     duck(root, FILTER_FEED_RESPONSES_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_report_lag(spark, folder):
    import numpy as np
    root = data_dir(folder)
    alerts = feeds.ingest_feed_captures(read_table(spark, root, "feed_captures"))
    rows = alerts.select("captured_at", F.to_json("doc").alias("doc")).collect()
    first = {}
    for r in rows:
        doc = spark_json(r.doc)
        uuid, rep = doc.get("uuid"), doc.get("reported_ms")
        if not isinstance(uuid, str) or not isinstance(rep, int) or isinstance(rep, bool):
            continue
        seen, prev = first.get(uuid, (r.captured_at, rep))
        first[uuid] = (min(seen, r.captured_at), min(prev, rep))
    by_day = {}
    for seen, rep in first.values():
        by_day.setdefault(seen.date(), []).append(seen.timestamp() - rep / 1000)
    got = {r.day: r for r in feeds.alert_report_lag(alerts).collect()}
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        v = np.sort(np.array(lags))
        assert got[day].alerts == len(v)
        for q, est in ((0.5, got[day].p50_lag_s), (0.9, got[day].p90_lag_s)):
            assert np.mean(v < est - 1e-6) <= q + 0.01 and np.mean(v <= est + 1e-6) >= q - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_city_hotspots(spark, folder):
    alerts = feeds.ingest_feed_captures(read_table(spark, data_dir(folder), "feed_captures"))
    groups = {}
    for r in alerts.select("captured_at", F.to_json("doc").alias("doc")).collect():
        doc = spark_json(r.doc)

        def text(name):
            v = doc.get(name)
            return v if isinstance(v, str) else None

        g = groups.setdefault((r.captured_at.date(), text("city"), text("type")), [0, set()])
        g[0] += 1
        if text("uuid") is not None:
            g[1].add(text("uuid"))
    want = {}
    for (day, city, kind), (rows, uuids) in groups.items():
        rivals = [len(u) for (d, _, k), (_, u) in groups.items() if d == day and k == kind]
        want[(day, city, kind)] = (rows, len(uuids), 1 + sum(n > len(uuids) for n in rivals))
    got = {(r.day, r.city, r.type): (r.rows, r.alerts, r.city_rank)
           for r in feeds.alert_city_hotspots(alerts).collect()}
    assert got == want
    assert any(city is None for _, city, _ in want)


def test_dedup_alerts_compares_numbers_by_value(spark):
    texts = ['{"n": 100, "loc": {"x": 1.5}}', '{"loc": {"x": 1.50}, "n": 1E2}', '{"n": 100.0, "loc": {"x": 15e-1}}',
             '{"n": "100.0", "loc": {"x": 1.5}}', '{"n": "100", "loc": {"x": 1.5}}', '{"n": 101, "loc": {"x": 1.5}}',
             '{"n": -3.0, "s": "a\\"b 2.0"}', '{"n": -3, "s": "a\\"b 2.0"}',
             '{"n": 1e10, "s": "1.0E10"}', '{"n": 10000000000, "s": "1.0E10"}', '{"n": 1.5e10, "s": "1.0E10"}',
             '{"n": 1.23456789e7}', '{"n": 12345678.9}', '{"n": 1e-5}', '{"n": 0.00001}', '{"n": -0e0}', '{"n": 0}',
             '{"n": -1.25E-4, "s": "-0.0"}', '{"n": -0.000125, "s": "-0.0"}', '{"n": -0.0}', '{"n": 0.05}', '{"n": 5e-2}']
    rows = [(f"id{i}", 1, i, t) for i, t in enumerate(texts)]
    alerts = spark.createDataFrame(rows, "alert_id string, capture_id bigint, pos int, t string") \
        .select("alert_id", "capture_id", "pos", F.parse_json("t").alias("doc"))
    got = {r.pos: r.copies for r in feeds.dedup_alerts(alerts).collect()}
    assert got == {0: 3, 3: 1, 4: 1, 5: 1, 6: 2, 8: 2, 10: 1, 11: 2, 13: 2, 15: 3, 17: 2, 20: 2}


def test_very_long_texts_are_compared(spark):
    # Made-up descriptions, far longer than any regular-expression stack.
    long, escaped = "x" * 100_000, "\\n" * 20_000
    texts = [f'{{"d": "{long}", "n": 1.0}}', f'{{"n": 1, "d": "{long}"}}', f'{{"d": "{escaped}", "n": 1E9}}']
    alerts = spark.createDataFrame([(f"id{i}", 1, i, t) for i, t in enumerate(texts)],
                                   "alert_id string, capture_id bigint, pos int, t string")
    alerts = alerts.select("alert_id", "capture_id", "pos", F.parse_json("t").alias("doc"))
    assert {r.pos: r.copies for r in feeds.dedup_alerts(alerts).collect()} == {0: 2, 2: 1}
