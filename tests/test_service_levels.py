"""Levels merged from hourly summaries against the requests themselves."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from helpers import data_dir
from roadwatch import schemas
from roadwatch.operators import service_levels
from roadwatch.plans import served


def check(row, requests):
    times = sorted(r.elapsed_us for r in requests if r.elapsed_us is not None)
    keys = len({r.alert_key for r in requests if r.alert_key is not None})
    assert (row.requests, row.timed) == (len(requests), len(times))
    assert row.distinct_keys == pytest.approx(keys, rel=0.05)
    for q, value in ((0.5, row.p50_us), (0.9, row.p90_us), (0.99, row.p99_us)):
        if not times:
            assert value is None
            continue
        below, upto = (find(times, value) / len(times) for find in (bisect_left, bisect_right))
        assert value in times[bisect_left(times, value):][:1] and below <= q + 0.01 and upto >= q - 0.01


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trailing_day(spark, name):
    log = spark.read.parquet(f"{data_dir(name)}/served_log.parquet").distinct().collect()
    hour = {r: r.ts.replace(minute=0, second=0, microsecond=0) for r in log}
    rows = served.rolling_service_levels(spark, data_dir(name)).collect()
    assert {r.hour for r in rows} == set(hour.values()) and len(rows) == len(set(hour.values()))
    for row in rows[::5]:
        check(row, [r for r in log if row.hour - timedelta(hours=23) <= hour[r] <= row.hour])


def test_any_span_from_the_summaries(spark):
    # Invented requests: a third never timed, one hour without any latency, empty and missing keys.
    at = datetime(2026, 3, 2)
    rows = [(i, at + timedelta(minutes=7 * i), [None, "", "a", f"k{i}"][i % 4], None if i % 3 == 0 or i < 9 else i * 37 % 1009, 200, None)
            for i in range(3000)]
    log = spark.createDataFrame(rows + rows[:50], schemas.SERVED_LOG)
    summaries = service_levels.hourly_summaries(log).cache()
    check(service_levels.merged_levels(summaries).first(), spark.createDataFrame(rows, schemas.SERVED_LOG).collect())
    first = service_levels.rolling_levels(summaries, 1).orderBy("hour").first()
    assert (first.requests, first.timed, first.p50_us, first.distinct_keys) == (9, 0, None, 4)
    assert service_levels.rolling_levels(summaries.limit(0)).count() == 0
