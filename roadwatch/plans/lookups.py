"""Jobs of the lookup service over the request, store and snapshot tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import incidents, lookups, store
from roadwatch.operators.feeds import utc_date
from roadwatch.session import run_dir
from roadwatch.sources import sinks
from roadwatch.sources.tables import read_table


def _requests(spark, root):
    return read_table(spark, root, "lookup_requests")


def _stored(spark, root):
    return read_table(spark, root, "stored_alerts")


def _cache(spark, root):
    return read_table(spark, root, "cache_entries")


def validate_requests(spark, root):
    return lookups.validate_requests(_requests(spark, root))


def lookup_alerts(spark, root):
    return lookups.lookup_alerts(_requests(spark, root), _stored(spark, root))


def tiered_lookup(spark, root):
    return lookups.tiered_lookup(_requests(spark, root), _cache(spark, root), _stored(spark, root))


def label_first_touch(spark, root):
    return lookups.label_first_touch(_requests(spark, root), _cache(spark, root), _stored(spark, root))


def refresh_hot_table(spark, root, out: str | None = None):
    """Write the next snapshot table (existing entries untouched) and return it."""
    out = out or run_dir(spark, "hot_table")
    snapshot = lookups.refresh_hot_table(_requests(spark, root), _cache(spark, root), _stored(spark, root))
    sinks.write_table(snapshot, out)
    return spark.read.parquet(out)


def run_request_batch(spark: SparkSession, requests, cache, stored, log_path: str,
                      snapshot_path: str):
    """Serve one batch of requests: write the request log and the next snapshot.

    Keys are resolved once.  The log holds no documents; the returned rows get
    theirs from the resolved keys when they are read."""
    resolved = lookups.resolve_requested(requests, stored, cache)
    sinks.write_table(lookups.serve_resolved(requests, resolved.drop("doc")), log_path)
    sinks.write_table(lookups.next_snapshot(cache, resolved), snapshot_path)
    return lookups.serve_resolved(requests, resolved)


def serve_request_batch(spark, root, out: str | None = None):
    out = out or run_dir(spark, "serve_batch")
    return run_request_batch(spark, _requests(spark, root), _cache(spark, root), _stored(spark, root),
                             f"{out}/request_log", f"{out}/hot_table")


def response_envelope(spark, root):
    served = lookups.serve_requests(_requests(spark, root), _cache(spark, root), _stored(spark, root))
    return lookups.response_envelope(served)


def missing_ids(spark, root):
    return lookups.missing_ids(_requests(spark, root), _stored(spark, root))


def per_client_outcomes(spark, root):
    return lookups.per_client_outcomes(_requests(spark, root), _stored(spark, root))


def request_key_defects(spark, root):
    return lookups.request_key_defects(_requests(spark, root), _stored(spark, root))


def request_status_drift(spark, root):
    return lookups.request_status_drift(read_table(spark, root, "served_log"), _stored(spark, root),
                                        _cache(spark, root))


_SMALLEST_KEY = object()


def get_alert(spark, root, key=_SMALLEST_KEY):
    """Point lookup of a key; by default of the smallest stored key.  A NULL or empty key finds nothing.

    The key is a literal in the plan, so the equality filter reaches the
    Parquet scan and skips row groups whose key range excludes it."""
    stored = _stored(spark, root)
    if key is _SMALLEST_KEY:
        first = store.list_alert_ids(stored, 1).first()
        key = first.alert_key if first else None
    return store.get_alert(stored, key or "")


def list_alert_ids(spark, root, n: int = store.DEFAULT_LISTING_CAP):
    return store.list_alert_ids(_stored(spark, root), n)


def collect_alert_ids(spark, root, n: int = store.DEFAULT_LISTING_CAP):
    return store.collect_alert_ids(_stored(spark, root), n)


def validate_stored_alerts(spark, root):
    return store.validate_stored_alerts(_stored(spark, root))


def build_alert_table(spark, root, out: str | None = None):
    """Write the stored alerts as a typed table, a folder per reported day, and unreadable rows to a quarantine table."""
    out = out or run_dir(spark, "alert_table")
    sinks.write_table(store.unreadable_alerts(_stored(spark, root)), f"{out}/quarantine")
    typed = store.typed_alerts(_stored(spark, root))
    by_day = typed.withColumn("reported_day", utc_date(F.col("reported_at")))
    # Ranges keep a day's rows together but split a day too large for one task.
    (by_day.repartitionByRange("reported_day", "alert_key")
     .write.mode("overwrite").partitionBy("reported_day").parquet(f"{out}/alerts"))
    return spark.read.schema(by_day.schema).parquet(f"{out}/alerts").select(*typed.columns)


def incident_groups(spark, root, radius_m: float = 1000, minutes: float = 30):
    """Which stored alerts report the same incident."""
    return incidents.incident_groups(incidents.placed_alerts(_stored(spark, root)), radius_m, minutes)


def strip_stored_comments(spark, root):
    return store.strip_stored_comments(_stored(spark, root))


def export_alerts_json(spark, root, out: str | None = None):
    """Write one JSON line per readable document, replacing the previous export."""
    out = out or run_dir(spark, "alerts_json")
    sinks.write_json_lines(store.export_alerts_json(_stored(spark, root)), "json", out)
    lines = spark.read.text(out)
    return lines.select(F.get_json_object("value", "$._id").alias("alert_key"), F.col("value").alias("json"))


def check_cache_entries(spark, root):
    return store.check_cache_entries(_cache(spark, root), _stored(spark, root))


# Expected-result SQL (DuckDB dialect, tables as views under their own names) that
# states what the jobs above return; tests compare each job with it.
VALIDATE_REQUESTS_SQL = """
SELECT request_seq, alert_key, coalesce(alert_key <> '', false) AS valid,
       CASE WHEN coalesce(alert_key <> '', false) THEN NULL ELSE 400 END::INTEGER AS status
FROM lookup_requests"""

MISSING_IDS_SQL = """
SELECT alert_key, count(*)::BIGINT AS requests, min(request_seq) AS first_seq FROM lookup_requests
WHERE alert_key IS NOT NULL AND alert_key <> ''
  AND alert_key NOT IN (SELECT alert_key FROM stored_alerts)
GROUP BY alert_key"""

REQUEST_STATUS_DRIFT_SQL = """
WITH log AS (SELECT DISTINCT * FROM served_log),
known AS (SELECT alert_key FROM stored_alerts
          UNION SELECT substr(cache_key, 7) FROM cache_entries
          WHERE starts_with(cache_key, 'event:') AND length(cache_key) > 6),
c AS (SELECT request_seq, alert_key, status AS recorded_status,
        CASE WHEN alert_key IN (SELECT alert_key FROM known) THEN 200 ELSE 404 END AS current_status
      FROM log WHERE status IN (200, 404) AND alert_key IS NOT NULL AND alert_key <> '')
SELECT request_seq, alert_key, recorded_status, current_status::INTEGER AS current_status
FROM c WHERE recorded_status <> current_status"""
