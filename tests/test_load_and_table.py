"""Service load per minute and the typed alert table against row-by-row statements of their rules."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from bruteforce import MISSING, strict_json
from helpers import data_dir, duck

from roadwatch import schemas
from roadwatch.operators import served, store
from roadwatch.plans import lookups as lookup_jobs
from roadwatch.plans import served as served_jobs

MINUTE = 60_000_000
EPOCH = datetime(1970, 1, 1)


def _load(requests):
    """requests: (start, length) in microseconds."""
    started, busy, changes = Counter(), Counter(), defaultdict(list)
    for start, length in requests:
        end = start + length
        started[start // MINUTE] += 1
        for m in range(start // MINUTE, (end - 1) // MINUTE + 1):
            lo, hi = max(start, m * MINUTE), min(end, (m + 1) * MINUTE)
            busy[m] += hi - lo
            changes[m] += [(lo, 1), (hi, -1)]
    out = {}
    for m, moves in changes.items():
        now = peak = 0
        for _, change in sorted(moves):  # ends sort before starts
            now += change
            peak = max(peak, now)
        out[EPOCH + timedelta(minutes=m)] = (started[m], busy[m], peak)
    return out


def _rows(df):
    return {r.minute: (r.started, r.busy_us, r.peak) for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_service_load(spark, folder):
    root = data_dir(folder)
    log = duck(root, "SELECT DISTINCT request_seq, epoch_us(ts) AS at, elapsed_us FROM served_log WHERE elapsed_us > 0")
    assert _rows(served_jobs.service_load_by_minute(spark, root)) == _load(
        zip(log["at"].astype(int).tolist(), log.elapsed_us.astype(int).tolist()))


def test_load_of_long_touching_and_repeated_requests(spark):
    cases = [(0, 5 * MINUTE), (10, 20), (30, 5), (MINUTE, MINUTE), (2 * MINUTE, 1), (9 * MINUTE, MINUTE), (-5, 10)]
    rows = [(i, EPOCH + timedelta(microseconds=at), "k", length, 200, "cache") for i, (at, length) in enumerate(cases)]
    log = spark.createDataFrame(rows + rows[:3] + [(99, EPOCH, "k", None, 200, "cache"), (98, EPOCH, "k", 0, 200, "cache")],
                                schemas.SERVED_LOG)
    assert _rows(served.service_load_by_minute(log)) == _load(cases)
    assert served.service_load_by_minute(log.limit(0)).count() == 0


def test_typed_alerts_keep_rows_with_odd_members(spark):
    docs = ['{"uuid":"u","thumbs_up":3.0,"reliability":"5","confidence":1e1,"reported_ms":1500,"loc":{"x":1,"y":-2.5}}',
            '{"uuid":7,"city":"","type":null,"thumbs_up":2.5,"reported_ms":9e18,"loc":[1,2]}', "[1]", '{"a":1} x', ""]
    stored = spark.createDataFrame([(str(i), d, EPOCH) for i, d in enumerate(docs)], schemas.STORED_ALERTS)
    first, second = store.typed_alerts(stored).orderBy("alert_key").collect()
    assert (first.uuid, first.thumbs_up, first.reliability, first.confidence, first.lon, first.lat) == ("u", 3, None, 10, 1.0, -2.5)
    assert first.reported_at == datetime.fromtimestamp(1.5)
    assert (second.uuid, second.city, second.type, second.thumbs_up, second.reported_at, second.lon) == (
        None, "", None, None, None, None)
    assert {r.alert_key for r in store.unreadable_alerts(stored).collect()} == {"2", "3", "4"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_alert_table(spark, folder, tmp_path):
    root = data_dir(folder)
    stored = duck(root, "SELECT alert_key, doc FROM stored_alerts")
    docs = {k: strict_json(d) for k, d in zip(stored.alert_key, stored.doc)}
    objects = {k: d for k, d in docs.items() if d is not MISSING and isinstance(d, dict)}
    table = lookup_jobs.build_alert_table(spark, root, str(tmp_path / "out")).toPandas()
    assert Counter(table.alert_key) == Counter(list(objects))
    for r in table.itertuples(index=False):
        want = objects[r.alert_key]
        city = want.get("city")
        assert r.city == city if isinstance(city, str) else pd.isna(r.city)
        ms = want.get("reported_ms")
        if type(ms) is int:
            assert r.reported_at == pd.Timestamp(ms, unit="ms")
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantine.count() + len(table) == len(stored)
