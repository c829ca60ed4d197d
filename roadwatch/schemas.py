"""Declared schemas of the tables the jobs read and write.

Sources are always read with these schemas rather than inferred ones, so a
file with a drifted type fails loudly instead of silently changing results.
"""

FEED_CAPTURES = ("capture_id bigint, captured_at timestamp, url string, status_code int, "
                 "content_type string, body binary")
SEED_ARRAYS = "file_name string, loaded_at timestamp, content string"
STORED_ALERTS = "alert_key string, doc string, inserted_at timestamp"
LOOKUP_REQUESTS = "request_seq bigint, requested_at timestamp_ntz, alert_key string, client string"
SERVED_LOG = ("request_seq bigint, ts timestamp_ntz, alert_key string, elapsed_us bigint, "
              "status int, source string")
ACCESS_LINES = "log_file string, line_no bigint, value string"
CACHE_ENTRIES = "cache_key string, value string, ttl_s bigint, snapshot_at timestamp"

TABLES = {
    "feed_captures": FEED_CAPTURES,
    "seed_arrays": SEED_ARRAYS,
    "stored_alerts": STORED_ALERTS,
    "lookup_requests": LOOKUP_REQUESTS,
    "served_log": SERVED_LOG,
    "access_lines": ACCESS_LINES,
    "cache_entries": CACHE_ENTRIES,
}

# Outputs that other jobs read back.
ALERTS = "alert_id string, capture_id bigint, pos int, captured_at timestamp, doc variant"
CAPTURE_REJECTS = "capture_id bigint, pos int, reason string, captured_at timestamp"
ALERT_STATS = "alert_key string, requests bigint, hits bigint, misses bigint, total_time_us bigint"
REQUEST_LOG = ("request_seq bigint, requested_at timestamp_ntz, client string, alert_key string, "
               "status int, source string")
