"""Jobs over captured feed exchanges."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas
from roadwatch.operators import feeds, history
from roadwatch.session import run_dir
from roadwatch.sources import sinks
from roadwatch.sources.store_io import append_new_rows
from roadwatch.sources.tables import read_table


def _captures(spark, root):
    return read_table(spark, root, "feed_captures")


def run_feed_ingest(spark: SparkSession, captures, alerts_path: str, rejects_path: str,
                    suffix: str = feeds.FEED_SUFFIX) -> None:
    """Append new alerts and quarantine rejects; re-running on the same captures adds nothing."""
    append_new_rows(feeds.capture_rejects(captures, suffix), rejects_path,
                    ["capture_id", "pos"], schemas.CAPTURE_REJECTS)
    append_new_rows(feeds.ingest_feed_captures(captures, suffix), alerts_path,
                    ["capture_id", "pos"], schemas.ALERTS)


def ingest_feed_captures(spark, root, out: str | None = None):
    """Run feed ingest into an alerts table and a rejects table; return the alerts."""
    out = out or run_dir(spark, "feed_ingest")
    run_feed_ingest(spark, _captures(spark, root), f"{out}/alerts", f"{out}/rejects")
    return spark.read.schema(schemas.ALERTS).parquet(f"{out}/alerts")


def capture_rejects(spark, root, out: str | None = None):
    """Quarantine report: write the rejected captures and elements, return them."""
    out = out or run_dir(spark, "capture_rejects")
    append_new_rows(feeds.capture_rejects(_captures(spark, root)), out,
                    ["capture_id", "pos"], schemas.CAPTURE_REJECTS)
    return spark.read.schema(schemas.CAPTURE_REJECTS).parquet(out)


def filter_feed_responses(spark, root, suffix: str = feeds.FEED_SUFFIX):
    return feeds.filter_feed_responses(_captures(spark, root), suffix)


def classify_captures(spark, root):
    return feeds.classify_captures(_captures(spark, root))


def alerts_member_kinds(spark, root):
    return feeds.alerts_member_kinds(_captures(spark, root))


def explode_alert_elements(spark, root):
    return feeds.explode_alert_elements(_captures(spark, root))


def ingest_run_summary(spark, root):
    return feeds.ingest_run_summary(_captures(spark, root))


def cap_ingest(spark, root, n: int | None = 10000):
    return feeds.cap_ingest(feeds.ingest_feed_captures(_captures(spark, root)), n)


def dedup_alerts(spark, root):
    return feeds.dedup_alerts(feeds.ingest_feed_captures(_captures(spark, root)))


def alert_sightings(spark, root):
    return feeds.alert_sightings(feeds.ingest_feed_captures(_captures(spark, root)))


def alert_report_lag(spark, root):
    return feeds.alert_report_lag(feeds.ingest_feed_captures(_captures(spark, root)))


def alert_city_hotspots(spark, root):
    return feeds.alert_city_hotspots(feeds.ingest_feed_captures(_captures(spark, root)))


def alert_history(spark, root, out: str | None = None):
    """Write the change history of every alert in the feed and return it."""
    out = out or run_dir(spark, "alert_history")
    versions = history.alert_history(feeds.ingest_feed_captures(_captures(spark, root)))
    sinks.write_table(versions, out)
    return spark.read.schema(versions.schema).parquet(out)


def alert_type_daily(spark, root):
    return feeds.alert_type_daily(feeds.ingest_feed_captures(_captures(spark, root)))


FILTER_FEED_RESPONSES_SQL = """
SELECT DISTINCT capture_id, captured_at, url, status_code FROM feed_captures
WHERE body IS NOT NULL AND split_part(url, '?', 1) LIKE '%georss'"""
