"""Text formats of the load client's log, as patterns and formatters.

Line layouts (after the prefix '<yyyy-MM-dd HH:mm:ss,SSS> - '):
  [CACHE HIT] id=<key> at <yyyy-MM-dd HH:mm:ss> | Time: <seconds, 3 places>s
  [CACHE MISS] id=<key> at <yyyy-MM-dd HH:mm:ss> | Time: <seconds, 3 places>s
  ❌ Error <status> for id=<key>
  Total Requests: <n> | Hits: <h> | Misses: <m> | Hit Rate: <x.xx>% | Miss Rate: <y.yy>%
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3})"
_SECOND = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"

# Groups: 1 stamp, 2 millis, 3 HIT|MISS, 4 key, 5 time, 6 whole seconds, 7 milliseconds.
ACCESS_PATTERN = (r"(?s)^" + _STAMP + r" - \[CACHE (HIT|MISS)\] id=(.*) at (" + _SECOND
                  + r") \| Time: (\d+)\.(\d{3})s\z")
# Groups: 1 stamp, 2 millis, 3 status, 4 key.
ERROR_PATTERN = r"(?s)^" + _STAMP + r" - ❌ Error (\d+) for id=(.*)\z"
# Groups: 1 stamp, 2 millis, 3 n, 4 h, 5 m, 6-7 hit rate, 8-9 miss rate.
RATE_PATTERN = (r"(?s)^" + _STAMP + r" - Total Requests: (\d+) \| Hits: (\d+) \| Misses: (\d+)"
                r" \| Hit Rate: (\d+)\.(\d{2})% \| Miss Rate: (\d+)\.(\d{2})%\z")


def strip_one_cr(value: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def stamp_to_ntz(stamp: Column, millis: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus milliseconds as a wall-clock timestamp."""
    return F.concat(stamp, F.lit("."), millis).try_cast("timestamp_ntz")


def log_second(ts: Column) -> Column:
    """A wall-clock time to the second, whatever the session time zone."""
    return F.substring(ts.cast("string"), 1, 19)


def log_prefix(ts: Column) -> Column:
    return F.concat(log_second(ts), F.lit(","), F.rpad(F.substring(ts.cast("string"), 21, 3), 3, "0"), F.lit(" - "))


def seconds_3dp(elapsed_us: Column) -> Column:
    """Microseconds as seconds with three decimals, rounded half up."""
    ms = F.floor((F.coalesce(elapsed_us, F.lit(0)) + F.lit(500)) / F.lit(1000)).cast("bigint")
    return F.format_string("%d.%03d", F.floor(ms / 1000).cast("bigint"), ms % 1000)


def percent_2dp(bp: Column) -> Column:
    """Basis points as a percentage with two decimals."""
    return F.format_string("%d.%02d", F.floor(bp / 100).cast("bigint"), bp % 100)


def access_line(outcome: Column, key: Column, ts: Column, elapsed_us: Column, status: Column) -> Column:
    """The hit, miss or error line of one request; NULL for failed requests."""
    shown_key = F.coalesce(key, F.lit("None"))
    hit_miss = F.concat(
        log_prefix(ts),
        F.when(outcome == "hit", F.lit("[CACHE HIT] id=")).otherwise(F.lit("[CACHE MISS] id=")),
        shown_key, F.lit(" at "), log_second(ts),
        F.lit(" | Time: "), seconds_3dp(elapsed_us), F.lit("s"))
    error = F.concat(log_prefix(ts), F.lit("❌ Error "), status.cast("string"),
                     F.lit(" for id="), shown_key)
    return (F.when(outcome.isin("hit", "miss"), hit_miss)
            .when(outcome == "error", error))


def rate_line(ts: Column, requests: Column, hits: Column, misses: Column,
              hit_bp: Column, miss_bp: Column) -> Column:
    return F.concat(
        log_prefix(ts), F.lit("Total Requests: "), requests.cast("string"),
        F.lit(" | Hits: "), hits.cast("string"), F.lit(" | Misses: "), misses.cast("string"),
        F.lit(" | Hit Rate: "), percent_2dp(hit_bp), F.lit("% | Miss Rate: "),
        percent_2dp(miss_bp), F.lit("%"))
