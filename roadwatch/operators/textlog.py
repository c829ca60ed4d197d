"""Parsing and checking the load client's text log (``access_lines``).

A log file may be very large, so nothing here windows over a whole file:
per-file running counts go through :func:`running.grouped_running`, which
cuts each file into bounded runs of consecutive line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import logtext as L
from roadwatch.functions.jsondoc import computed_once, present
from roadwatch.operators.running import grouped_running

ACCESS_COLUMNS = ["log_file", "line_no", "logged_at", "outcome", "alert_key", "status", "elapsed_us"]


def _fields(value: Column, pattern: str, groups: str) -> Column:
    """The ``groups`` of a pattern for whole lines, all at once; the last may hold any text.  NULL if it does not match."""
    found = F.regexp_replace(value, pattern, groups.replace(" ", "\0"))
    return F.when(value.rlike(pattern), F.split(found, "\0", groups.count(" ") + 1))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """One row per complete hit, miss or error line."""
    v = L.strip_one_cr(F.col("value"))

    def answered(f: Column) -> Column:
        return F.when(f[2].try_cast("timestamp_ntz").isNotNull(), F.struct(
            L.stamp_to_ntz(f[0], f[1]).alias("logged_at"), F.lower(f[3]).alias("outcome"), f[5].alias("alert_key"),
            F.lit(200).alias("status"), f[4].try_cast("bigint").alias("elapsed_us")))

    def error(f: Column) -> Column:
        return F.when(f[0].isNotNull(), F.struct(
            L.stamp_to_ntz(f[0], f[1]).alias("logged_at"), F.lit("error").alias("outcome"), f[3].alias("alert_key"),
            f[2].try_cast("int").alias("status"), F.lit(None).cast("bigint").alias("elapsed_us")))

    # Whole seconds, milliseconds and three zeros, side by side, are microseconds.
    line = F.coalesce(computed_once(_fields(v, L.ACCESS_PATTERN, "$1 $2 $5 $3 $6$7000 $4"), answered),
                      computed_once(_fields(v, L.ERROR_PATTERN, "$1 $2 $3 $4"), error))
    parsed = lines.select("log_file", "line_no", present(line).alias("line")).select("log_file", "line_no", "line.*")
    return parsed.filter(F.col("logged_at").isNotNull())


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """One row per complete cumulative rate line, rates in basis points; a count beyond 64 bits is NULL."""
    v = L.strip_one_cr(F.col("value"))
    fields = _fields(v, L.RATE_PATTERN, "$1 $2 $3 $4 $5 $6$7 $8$9")
    f, names = F.col("f"), ["requests", "hits", "misses", "hit_rate_bp", "miss_rate_bp"]
    parsed = lines.select("log_file", "line_no", present(fields).alias("f")).select(
        "log_file", "line_no", L.stamp_to_ntz(f[0], f[1]).alias("logged_at"),
        *[f[i].try_cast("bigint").alias(name) for i, name in enumerate(names, 2)])
    return parsed.filter(F.col("logged_at").isNotNull())


def text_log_alert_stats(lines: DataFrame) -> DataFrame:
    """Per key as written: requests, hits, misses and summed hit/miss latency."""
    return parse_access_lines(lines).groupBy("alert_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == "hit").alias("hits"),
        F.count_if(F.col("outcome") == "miss").alias("misses"),
        F.coalesce(F.sum("elapsed_us"), F.lit(0)).cast("bigint").alias("total_time_us"))


def verify_rate_lines(lines: DataFrame) -> DataFrame:
    """Each rate line with hits and misses recounted from the lines before it."""
    access = parse_access_lines(lines).select(
        "log_file", "line_no", (F.col("outcome") == "hit").cast("bigint").alias("h"),
        (F.col("outcome") == "miss").cast("bigint").alias("m"), F.lit(None).cast("bigint").alias("hits"),
        F.lit(None).cast("bigint").alias("misses"), F.lit(False).alias("is_rate"))
    rates = parse_rate_lines(lines).select(
        "log_file", "line_no", F.lit(0).cast("bigint").alias("h"), F.lit(0).cast("bigint").alias("m"),
        "hits", "misses", F.lit(True).alias("is_rate"))
    run = grouped_running(access.unionByName(rates), ["log_file"], "line_no", ["h", "m"])
    return (run.filter("is_rate")
            .select("log_file", "line_no", "hits", "misses",
                    F.col("run_h").alias("counted_hits"), F.col("run_m").alias("counted_misses"),
                    ((F.col("run_h") == F.col("hits")) & (F.col("run_m") == F.col("misses"))).alias("consistent")))
