"""Jobs over the lookup service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch import schemas
from roadwatch.operators import cache_curve, served, service_levels
from roadwatch.session import run_dir
from roadwatch.sources import sinks
from roadwatch.sources.store_io import written_once
from roadwatch.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "served_log")


def classify_outcomes(spark, root):
    return served.classify_outcomes(_log(spark, root))


def request_totals(spark, root):
    return served.request_totals(_log(spark, root))


def hit_miss_rates(spark, root):
    return served.hit_miss_rates(_log(spark, root))


def access_counts(spark, root):
    return served.access_counts(_log(spark, root))


def alert_stats(spark, root):
    return served.alert_stats(_log(spark, root))


def hit_rate_by_popularity(spark, root):
    return served.hit_rate_by_popularity(_log(spark, root))


def cache_size_curve(spark, root, capacities=(41, 164, 656, 2624, 10496)):
    """The hit share that caches of other sizes would reach; 41 alerts fill the present one."""
    return cache_curve.cache_size_curve(_log(spark, root), capacities)


def running_totals(spark, root):
    return served.running_totals(_log(spark, root))


def rate_checkpoints(spark, root, every: int = 10):
    return served.rate_checkpoints(_log(spark, root), every)


def hourly_hit_rates(spark, root):
    return served.hourly_hit_rates(_log(spark, root))


def rolling_service_levels(spark, root, out: str | None = None, hours: int = 24):
    """Write a summary of every hour, and report the trailing ``hours`` from the summaries alone."""
    out = out or run_dir(spark, "hourly_summaries")
    sinks.write_table(service_levels.hourly_summaries(_log(spark, root)), out)
    return service_levels.rolling_levels(spark.read.schema(service_levels.SUMMARIES).parquet(out), hours)


def service_load_by_minute(spark, root):
    return served.service_load_by_minute(_log(spark, root))


def error_breakdown(spark, root):
    return served.error_breakdown(_log(spark, root))


def latency_summary_by_outcome(spark, root):
    return served.latency_summary_by_outcome(_log(spark, root))


def latency_quantiles_by_outcome(spark, root):
    return served.latency_quantiles_by_outcome(_log(spark, root))


def approx_distinct_keys_per_day(spark, root):
    return served.approx_distinct_keys_per_day(_log(spark, root))


def heavy_hitter_keys(spark, root, share: float = 0.01):
    return served.heavy_hitter_keys(_log(spark, root), share)


def top_requested_alerts(spark, root, k: int = 20):
    return served.top_requested_alerts(_log(spark, root), k)


def out_of_order_requests(spark, root):
    return served.out_of_order_requests(_log(spark, root))


def normalize_served_source(spark, root):
    return served.normalize_served_source(_log(spark, root))


def clean_served_log(spark, root, out: str | None = None):
    """Write the log without repeated shipments and return the written table."""
    out = out or run_dir(spark, "clean_served_log")
    sinks.write_table(served.clean_served_log(_log(spark, root)), out)
    return spark.read.schema(schemas.SERVED_LOG).parquet(out)


def stats_snapshot_job(spark, root, out: str | None = None):
    """Write per-key statistics as a JSON snapshot, replacing the previous one."""
    out = out or run_dir(spark, "stats_snapshot")
    sinks.write_stats_snapshot(served.alert_stats(_log(spark, root)), out)
    return sinks.read_stats_snapshot(spark, out)


def format_access_log(spark, root, out: str | None = None, every: int = 10):
    """Render the log as text lines, append them to a log folder, return the lines."""
    lines = written_once(served.format_access_log(_log(spark, root), every), "log_lines")
    out = out or run_dir(spark, "access_log")
    sinks.append_text_log(lines, out)
    return lines


# Expected-result SQL (DuckDB dialect, tables as views under their own names) that
# states what the jobs above return; tests compare each job with it.
_DISTINCT_LOG = """
WITH log AS (SELECT DISTINCT * FROM served_log),
o AS (
  SELECT *, CASE WHEN status IS NULL THEN 'failed'
                 WHEN status = 200 AND source IS NOT DISTINCT FROM 'cache' THEN 'hit'
                 WHEN status = 200 THEN 'miss' ELSE 'error' END AS outcome
  FROM log)
"""

CLASSIFY_OUTCOMES_SQL = _DISTINCT_LOG + "SELECT request_seq, alert_key, status, outcome FROM o"

CLEAN_SERVED_LOG_SQL = _DISTINCT_LOG + "SELECT request_seq, ts, alert_key, elapsed_us, status, source FROM log"

REQUEST_TOTALS_SQL = _DISTINCT_LOG + """
SELECT count(*)::BIGINT AS requests, count_if(outcome = 'hit')::BIGINT AS hits,
       count_if(outcome = 'miss')::BIGINT AS misses, count_if(outcome = 'error')::BIGINT AS errors,
       count_if(outcome = 'failed')::BIGINT AS failed
FROM o"""

HIT_MISS_RATES_SQL = _DISTINCT_LOG + """,
t AS (SELECT count(*)::BIGINT AS n, count_if(outcome = 'hit')::BIGINT AS h,
             count_if(outcome = 'miss')::BIGINT AS m FROM o)
SELECT n AS requests, h AS hits, m AS misses,
       floor((20000 * h + n) / (2 * nullif(n, 0)))::BIGINT AS hit_rate_bp,
       floor((20000 * m + n) / (2 * nullif(n, 0)))::BIGINT AS miss_rate_bp
FROM t"""

ACCESS_COUNTS_SQL = _DISTINCT_LOG + "SELECT alert_key, count(*)::BIGINT AS requests FROM o GROUP BY alert_key"

ALERT_STATS_SQL = _DISTINCT_LOG + """
SELECT alert_key, count(*)::BIGINT AS requests, count_if(outcome = 'hit')::BIGINT AS hits,
       count_if(outcome = 'miss')::BIGINT AS misses,
       coalesce(sum(elapsed_us), 0)::BIGINT AS total_time_us
FROM o WHERE status IS NOT NULL GROUP BY alert_key"""

RUNNING_TOTALS_SQL = _DISTINCT_LOG + """
SELECT request_seq,
       count(*) OVER w AS requests,
       sum((outcome = 'hit')::BIGINT) OVER w AS hits,
       sum((outcome = 'miss')::BIGINT) OVER w AS misses
FROM o WINDOW w AS (ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RATE_CHECKPOINTS_SQL = """
WITH r AS (""" + RUNNING_TOTALS_SQL.replace("SELECT request_seq,", "SELECT request_seq, status,", 1) + """)
SELECT request_seq, requests::BIGINT AS requests, hits::BIGINT AS hits, misses::BIGINT AS misses,
       floor((20000 * hits + requests) / (2 * requests))::BIGINT AS hit_rate_bp,
       floor((20000 * misses + requests) / (2 * requests))::BIGINT AS miss_rate_bp
FROM r WHERE requests % 10 = 0 AND status = 200"""

HOURLY_HIT_RATES_SQL = _DISTINCT_LOG + """
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS requests,
       count_if(outcome = 'hit')::BIGINT AS hits, count_if(outcome = 'miss')::BIGINT AS misses,
       count_if(outcome = 'error')::BIGINT AS errors, count_if(outcome = 'failed')::BIGINT AS failed,
       floor((20000 * count_if(outcome = 'hit') + count(*)) / (2 * count(*)))::BIGINT AS hit_rate_bp
FROM o GROUP BY 1"""

ERROR_BREAKDOWN_SQL = _DISTINCT_LOG + """
SELECT status, count(*)::BIGINT AS requests, count(DISTINCT alert_key)::BIGINT AS distinct_keys
FROM o GROUP BY status"""

LATENCY_SUMMARY_BY_OUTCOME_SQL = _DISTINCT_LOG + """
SELECT outcome, count(*)::BIGINT AS requests, sum(elapsed_us)::BIGINT AS total_us,
       min(elapsed_us) AS min_us, max(elapsed_us) AS max_us,
       sum(elapsed_us)::DOUBLE / count(*) AS mean_us
FROM o WHERE elapsed_us IS NOT NULL GROUP BY outcome"""

NORMALIZE_SERVED_SOURCE_SQL = _DISTINCT_LOG + """
SELECT request_seq, status,
       CASE WHEN status = 200 THEN coalesce(source, 'unknown') END AS source_read,
       coalesce(status = 200 AND coalesce(source, 'unknown') = 'cache', false) AS is_hit
FROM o"""

OUT_OF_ORDER_REQUESTS_SQL = _DISTINCT_LOG + """,
p AS (SELECT request_seq, ts, max(ts) OVER (ORDER BY request_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM o)
SELECT request_seq, ts, (epoch_us(prior) - epoch_us(ts))::BIGINT AS lateness_us
FROM p WHERE ts < prior"""

TOP_REQUESTED_ALERTS_SQL = _DISTINCT_LOG + """,
n AS (SELECT count(*) AS n FROM o),
k AS (SELECT alert_key, count(*)::BIGINT AS requests FROM o
      WHERE alert_key IS NOT NULL AND alert_key <> '' GROUP BY alert_key)
SELECT row_number() OVER (ORDER BY requests DESC, alert_key)::INTEGER AS rank, alert_key, requests,
       floor((20000 * requests + n) / (2 * n))::BIGINT AS share_bp
FROM k, n ORDER BY requests DESC, alert_key LIMIT 20"""

TOTALS_AND_RATES_SQL = """
WITH t AS (""" + REQUEST_TOTALS_SQL + """)
SELECT requests, hits, misses, errors, failed,
       floor((20000 * hits + requests) / (2 * nullif(requests, 0)))::BIGINT AS hit_rate_bp,
       floor((20000 * misses + requests) / (2 * nullif(requests, 0)))::BIGINT AS miss_rate_bp
FROM t"""

HIT_RATE_BY_POPULARITY_SQL = """
WITH s AS (""" + ALERT_STATS_SQL + """)
SELECT floor(log2(requests))::INTEGER AS band, (1::BIGINT << floor(log2(requests))::INTEGER) AS min_requests,
       count(*)::BIGINT AS keys, sum(requests)::BIGINT AS requests, sum(hits)::BIGINT AS hits,
       sum(misses)::BIGINT AS misses,
       floor((20000 * sum(hits) + sum(requests)) / (2 * sum(requests)))::BIGINT AS hit_rate_bp
FROM s GROUP BY 1, 2"""
