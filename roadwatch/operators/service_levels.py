"""Service levels over any span of hours, from one small summary per hour.

A summary holds the exact number of requests, a quantile sketch of their
latencies and a sketch of the distinct keys.  Summaries merge, so a day, a
month or a trailing window needs no second look at the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.served import distinct_requests

#: Size of the quantile sketches; ranks are off by about 0.4 % at most.
QUANTILE_K = 800
#: Size of the key sketches as a power of two; counts are off by about 1 %.
KEYS_LG_K = 14
SUMMARIES = "hour timestamp_ntz, requests bigint, timed bigint, latency binary, keys binary"


def hourly_summaries(log: DataFrame) -> DataFrame:
    """One row per clock hour of ``ts`` with requests: ``requests``, ``timed`` (those with a latency) and two sketches."""
    rows = distinct_requests(log, "ts", "alert_key", "elapsed_us")
    # The sketch of keys skips empty strings, so every key gets a first letter.
    return rows.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("elapsed_us").alias("timed"),
        F.kll_sketch_agg_bigint("elapsed_us", QUANTILE_K).alias("latency"),
        F.hll_sketch_agg(F.concat(F.lit("="), "alert_key"), KEYS_LG_K).alias("keys"))


def merged_levels(summaries: DataFrame, *by: str) -> DataFrame:
    """Service levels of all ``summaries`` with equal ``by`` columns (without any: of all of them).

    Returns ``by``, ``requests``, ``timed``, ``distinct_keys`` (an estimate) and the
    latencies ``p50_us``, ``p90_us`` and ``p99_us``, each a value that occurs; NULL
    where no request was timed.
    """
    merged = summaries.groupBy(*by).agg(
        F.sum("requests").alias("requests"), F.sum("timed").alias("timed"),
        F.kll_merge_agg_bigint("latency", QUANTILE_K).alias("latency"), F.hll_union_agg("keys").alias("keys"))
    quantiles = [F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("latency", F.lit(q))).alias(name)
                 for name, q in (("p50_us", 0.5), ("p90_us", 0.9), ("p99_us", 0.99))]
    return merged.select(*by, "requests", "timed", F.hll_sketch_estimate("keys").alias("distinct_keys"), *quantiles)


def rolling_levels(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """For every hour that has a summary, the levels of it and the ``hours`` - 1 clock hours before."""
    reach = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("later")
    spread = summaries.withColumnRenamed("hour", "of").select("*", reach).withColumn(
        "hour", F.col("of") + F.make_dt_interval(hours=F.col("later")))
    return merged_levels(spread.join(summaries.select("hour"), "hour", "left_semi"), "hour")
