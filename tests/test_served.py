"""Request-log analytics against expected-result SQL over the same tables."""

import pytest
from helpers import assert_same_rows, data_dir, duck
from pyspark.sql import functions as F

from roadwatch.functions.requests import rate_bp
from roadwatch.operators import served as requests
from roadwatch.plans import served

CASES = [
    ("classify_outcomes", served.CLASSIFY_OUTCOMES_SQL),
    ("request_totals", served.REQUEST_TOTALS_SQL),
    ("hit_miss_rates", served.HIT_MISS_RATES_SQL),
    ("access_counts", served.ACCESS_COUNTS_SQL),
    ("alert_stats", served.ALERT_STATS_SQL),
    ("running_totals", served.RUNNING_TOTALS_SQL),
    ("rate_checkpoints", served.RATE_CHECKPOINTS_SQL),
    ("hourly_hit_rates", served.HOURLY_HIT_RATES_SQL),
    ("error_breakdown", served.ERROR_BREAKDOWN_SQL),
    ("latency_summary_by_outcome", served.LATENCY_SUMMARY_BY_OUTCOME_SQL),
    ("top_requested_alerts", served.TOP_REQUESTED_ALERTS_SQL),
    ("out_of_order_requests", served.OUT_OF_ORDER_REQUESTS_SQL),
    ("normalize_served_source", served.NORMALIZE_SERVED_SOURCE_SQL),
    ("clean_served_log", served.CLEAN_SERVED_LOG_SQL),
    ("stats_snapshot_job", served.ALERT_STATS_SQL),
    ("hit_rate_by_popularity", served.HIT_RATE_BY_POPULARITY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    root = data_dir(folder)
    assert_same_rows(getattr(served, name)(spark, root), duck(root, sql))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_totals_and_rates_sql(spark, folder):
    root = data_dir(folder)
    totals = served.request_totals(spark, root).first().asDict()
    rates = served.hit_miss_rates(spark, root).first().asDict()
    want = duck(root, served.TOTALS_AND_RATES_SQL).iloc[0].to_dict()
    assert {k: int(v) for k, v in want.items()} == {**totals, "hit_rate_bp": rates["hit_rate_bp"],
                                                   "miss_rate_bp": rates["miss_rate_bp"]}


def test_rates_of_large_totals(spark):
    cases = [(200, 4_000_002), (2_000_201, 4_000_002), (1, 3), (1, 20_000), (10 ** 15 + 1, 2 * 10 ** 15 + 1), (5, 0)]
    got = spark.createDataFrame(cases, "a bigint, b bigint").select("a", "b", rate_bp(F.col("a"), F.col("b"))).collect()
    assert {(a, b): r for a, b, r in got} == {(a, b): (20_000 * a + b) // (2 * b) if b else None for a, b in cases}


def test_log_times_ignore_the_session_time_zone(spark):
    # Clocks in New York skip 02:00 to 03:00 on this day.
    rows = spark.sql("SELECT timestamp_ntz'2026-03-08 03:10:00' AS ts, 1L AS request_seq, 'k' AS alert_key, 5L AS elapsed_us,"
                     " 200 AS status, 'cache' AS source UNION ALL SELECT timestamp_ntz'2026-03-08 02:30:00.25', 2L, 'k', 5L,"
                     " 200, 'cache'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.lateness_us for r in requests.out_of_order_requests(rows).collect()] == [39 * 60_000_000 + 59_750_000]
        lines = {r.request_seq: r.value for r in requests.format_access_log(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert lines[2].startswith("2026-03-08 02:30:00,250 - [CACHE HIT] id=k at 2026-03-08 02:30:00")
