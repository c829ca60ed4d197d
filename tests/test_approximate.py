"""Approximate request-log statistics, checked against exact answers within
their stated error bounds."""

import numpy as np
import pytest
from helpers import data_dir, duck

from roadwatch.plans import served

FOLDERS = ["odd", "sf0.01"]
OUTCOME = """CASE WHEN status IS NULL THEN 'failed' WHEN status = 200 AND source IS NOT DISTINCT FROM 'cache'
              THEN 'hit' WHEN status = 200 THEN 'miss' ELSE 'error' END"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles_within_rank_error(spark, folder):
    root = data_dir(folder)
    exact = duck(root, f"SELECT {OUTCOME} AS outcome, elapsed_us FROM (SELECT DISTINCT * FROM served_log) "
                       "WHERE elapsed_us IS NOT NULL")
    got = {r.outcome: r for r in served.latency_quantiles_by_outcome(spark, root).collect()}
    assert set(got) == set(exact.outcome)
    for outcome, values in exact.groupby("outcome").elapsed_us:
        v = np.sort(values.to_numpy())
        row = got[outcome]
        assert row.n == len(v)
        for q, est in ((0.5, row.p50_us), (0.9, row.p90_us), (0.99, row.p99_us)):
            assert est in set(v)
            assert np.mean(v < est) <= q + 0.01 and np.mean(v <= est) >= q - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_per_day_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = duck(root, "SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(DISTINCT alert_key) AS keys "
                       "FROM (SELECT DISTINCT * FROM served_log) GROUP BY 1")
    got = {r.day: r for r in served.approx_distinct_keys_per_day(spark, root).collect()}
    assert len(got) == len(exact)
    for r in exact.itertuples(index=False):
        row = got[r.day.date() if hasattr(r.day, "date") else r.day]
        assert row.requests == r.requests
        assert abs(row.distinct_keys - r.keys) <= 0.05 * r.keys


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_thresholds(spark, folder):
    root = data_dir(folder)
    n = duck(root, "SELECT count(*) AS n FROM (SELECT DISTINCT * FROM served_log)").n[0]
    exact = duck(root, "SELECT alert_key, count(*) AS c FROM (SELECT DISTINCT * FROM served_log) "
                       "WHERE alert_key IS NOT NULL AND alert_key <> '' GROUP BY 1")
    counts = dict(zip(exact.alert_key, exact.c))
    got = {r.alert_key: r.est_requests for r in served.heavy_hitter_keys(spark, root).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= 0.9 * 0.01 * n and abs(est - counts[key]) <= 0.001 * n
