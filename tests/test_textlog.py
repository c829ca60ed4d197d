"""Text-log parsing and checks against expected-result SQL and built lines."""

from datetime import datetime

import pytest
from helpers import assert_same_rows, data_dir, duck

from roadwatch import schemas
from roadwatch.operators import textlog
from roadwatch.plans.textlog import (PARSE_ACCESS_LINES_SQL, PARSE_RATE_LINES_SQL,
                                     TEXT_LOG_ALERT_STATS_SQL, VERIFY_RATE_LINES_SQL)
from roadwatch.sources.tables import read_table

def _lines(spark, folder):
    return read_table(spark, data_dir(folder), "access_lines")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_access_lines(spark, folder):
    assert_same_rows(textlog.parse_access_lines(_lines(spark, folder)), duck(data_dir(folder), PARSE_ACCESS_LINES_SQL))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_rate_lines(spark, folder):
    assert_same_rows(textlog.parse_rate_lines(_lines(spark, folder)), duck(data_dir(folder), PARSE_RATE_LINES_SQL))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_text_log_alert_stats(spark, folder):
    assert_same_rows(textlog.text_log_alert_stats(_lines(spark, folder)), duck(data_dir(folder), TEXT_LOG_ALERT_STATS_SQL))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_verify_rate_lines(spark, folder):
    want = duck(data_dir(folder), VERIFY_RATE_LINES_SQL)
    assert_same_rows(textlog.verify_rate_lines(_lines(spark, folder)), want)


def test_built_lines(spark):
    # Made-up log lines for the test, including torn and odd ones.
    p = "2026-03-02 10:00:00,123 - "
    lines = [
        p + "[CACHE HIT] id=abc at 2026-03-02 10:00:00 | Time: 0.015s",
        p + "[CACHE MISS] id=x at y at 2026-03-02 10:00:00 | Time: 12.340s\r",
        p + "❌ Error 404 for id=None",
        p + "❌ Error 400 for id=",
        p + "Total Requests: 10 | Hits: 1 | Misses: 1 | Hit Rate: 10.00% | Miss Rate: 10.00%",
        p + "[CACHE HIT] id=abc at 2026-03-02 10:00:00 | Time: 0.01",
        "",
        p + "[CACHE HIT] id=abc at 2026-03-02 10:00:00 | Time: 0.015s\r\r",
        "2026-03-02 10:00:00 - [CACHE HIT] id=abc at 2026-03-02 10:00:00 | Time: 0.015s",
    ]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], schemas.ACCESS_LINES)
    got = {r.line_no: (r.logged_at, r.outcome, r.alert_key, r.status, r.elapsed_us)
           for r in textlog.parse_access_lines(df).collect()}
    at = datetime(2026, 3, 2, 10, 0, 0, 123000)
    assert got == {1: (at, "hit", "abc", 200, 15000), 2: (at, "miss", "x at y", 200, 12340000),
                   3: (at, "error", "None", 404, None), 4: (at, "error", "", 400, None)}
    rates = textlog.verify_rate_lines(df).collect()
    assert [(r.line_no, r.counted_hits, r.counted_misses, r.consistent) for r in rates] == [(5, 1, 1, True)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_format_then_parse_round_trip(spark, folder):
    """Rendering the request log as text and parsing it back gives every
    answered request and every rate checkpoint again."""
    from pyspark.sql import functions as F

    from roadwatch.operators import served
    log = read_table(spark, data_dir(folder), "served_log")
    lines = served.format_access_log(log).select(
        F.lit("rendered").alias("log_file"), (F.col("request_seq") * 2 + F.col("line")).alias("line_no"), "value")
    parsed = textlog.parse_access_lines(lines)
    requests = served.classify_outcomes(log).filter("outcome <> 'failed'").join(
        served.clean_served_log(log).select("request_seq", "ts", "elapsed_us"), "request_seq")
    want = {(r.request_seq, r.outcome, r.alert_key if r.alert_key is not None else "None", r.status,
             None if r.outcome == "error" else ((r.elapsed_us or 0) + 500) // 1000 * 1000,
             r.ts.replace(microsecond=r.ts.microsecond // 1000 * 1000))
            for r in requests.collect()}
    got = {(r.line_no // 2, r.outcome, r.alert_key, r.status, r.elapsed_us, r.logged_at) for r in parsed.collect()}
    assert got == want
    rates = textlog.parse_rate_lines(lines).select(
        (F.col("line_no") / 2).cast("bigint").alias("request_seq"), "requests", "hits", "misses",
        "hit_rate_bp", "miss_rate_bp")
    assert sorted(rates.collect()) == sorted(served.rate_checkpoints(log).collect())


def test_impossible_times_and_huge_numbers(spark):
    # Made-up log lines for the test.
    p, nines = "2026-03-02 10:00:00,123 - ", "9" * 50
    lines = [p + "[CACHE HIT] id=a at 2026-99-99 99:99:99 | Time: 0.015s",
             p + f"[CACHE HIT] id=b at 2026-03-02 10:00:00 | Time: {nines}.015s",
             p + f"Total Requests: {nines} | Hits: 1 | Misses: 1 | Hit Rate: 10.00% | Miss Rate: 10.00%"]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], schemas.ACCESS_LINES)
    assert [(r.alert_key, r.elapsed_us) for r in textlog.parse_access_lines(df).collect()] == [("b", None)]
    assert [(r.requests, r.hits, r.hit_rate_bp) for r in textlog.parse_rate_lines(df).collect()] == [(None, 1, 1000)]
