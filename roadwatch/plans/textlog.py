"""Jobs over the load client's text log."""

from __future__ import annotations

from roadwatch.operators import textlog
from roadwatch.sources.tables import read_table


def _lines(spark, root):
    return read_table(spark, root, "access_lines")


def parse_access_lines(spark, root):
    return textlog.parse_access_lines(_lines(spark, root))


def parse_rate_lines(spark, root):
    return textlog.parse_rate_lines(_lines(spark, root))


def text_log_alert_stats(spark, root):
    return textlog.text_log_alert_stats(_lines(spark, root))


def verify_rate_lines(spark, root):
    return textlog.verify_rate_lines(_lines(spark, root))


# Expected-result SQL (DuckDB dialect, tables as views under their own names) that
# states what the jobs above return; tests compare each job with it.
_CLEAN_LINES = """WITH l AS (SELECT log_file, line_no,
  CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS v FROM access_lines)"""

PARSE_ACCESS_LINES_SQL = _CLEAN_LINES + r""",
m AS (SELECT log_file, line_no, v,
  regexp_matches(v, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - \[CACHE (HIT|MISS)\] id=(.*) at \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} \| Time: (\d+)\.(\d{3})s$', 's') AS hm,
  regexp_matches(v, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - ❌ Error (\d+) for id=(.*)$', 's') AS er
  FROM l)
SELECT log_file, line_no,
  strptime(left(v, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
  CASE WHEN hm THEN lower(regexp_extract(v, '\[CACHE (HIT|MISS)\]', 1)) ELSE 'error' END AS outcome,
  CASE WHEN hm THEN regexp_extract(v, '^.{26}\[CACHE (?:HIT|MISS)\] id=(.*) at \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} \| Time: \d+\.\d{3}s$', 1, 's')
       ELSE regexp_extract(v, '^.{26}❌ Error \d+ for id=(.*)$', 1, 's') END AS alert_key,
  CASE WHEN hm THEN 200 ELSE CAST(regexp_extract(v, 'Error (\d+) for', 1) AS INTEGER) END AS status,
  CASE WHEN hm THEN CAST(regexp_extract(v, 'Time: (\d+)\.\d{3}s$', 1) AS BIGINT) * 1000000
                  + CAST(regexp_extract(v, 'Time: \d+\.(\d{3})s$', 1) AS BIGINT) * 1000 END AS elapsed_us
FROM m WHERE hm OR er"""

PARSE_RATE_LINES_SQL = _CLEAN_LINES + r"""
SELECT log_file, line_no, strptime(left(v, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
  CAST(regexp_extract(v, 'Total Requests: (\d+)', 1) AS BIGINT) AS requests,
  CAST(regexp_extract(v, 'Hits: (\d+)', 1) AS BIGINT) AS hits,
  CAST(regexp_extract(v, 'Misses: (\d+)', 1) AS BIGINT) AS misses,
  CAST(replace(regexp_extract(v, 'Hit Rate: (\d+\.\d{2})%', 1), '.', '') AS BIGINT) AS hit_rate_bp,
  CAST(replace(regexp_extract(v, 'Miss Rate: (\d+\.\d{2})%', 1), '.', '') AS BIGINT) AS miss_rate_bp
FROM l WHERE regexp_matches(v, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - Total Requests: \d+ \| Hits: \d+ \| Misses: \d+ \| Hit Rate: \d+\.\d{2}% \| Miss Rate: \d+\.\d{2}%$', 's')"""

TEXT_LOG_ALERT_STATS_SQL = "WITH p AS (" + PARSE_ACCESS_LINES_SQL + """)
SELECT alert_key, count(*)::BIGINT AS requests, count_if(outcome = 'hit')::BIGINT AS hits,
  count_if(outcome = 'miss')::BIGINT AS misses, coalesce(sum(elapsed_us), 0)::BIGINT AS total_time_us
FROM p GROUP BY alert_key"""

VERIFY_RATE_LINES_COUNTS_SQL = "WITH p AS (" + PARSE_ACCESS_LINES_SQL + "), r AS (" + PARSE_RATE_LINES_SQL + """)
SELECT r.log_file, r.line_no, r.hits, r.misses,
  (SELECT count(*) FROM p WHERE p.log_file = r.log_file AND p.line_no < r.line_no AND outcome = 'hit')::BIGINT AS counted_hits,
  (SELECT count(*) FROM p WHERE p.log_file = r.log_file AND p.line_no < r.line_no AND outcome = 'miss')::BIGINT AS counted_misses
FROM r"""

VERIFY_RATE_LINES_SQL = "WITH v AS (" + VERIFY_RATE_LINES_COUNTS_SQL + """)
SELECT *, hits = counted_hits AND misses = counted_misses AS consistent FROM v"""
