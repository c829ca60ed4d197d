"""Analytics over the lookup service's request log (``served_log``).

A request is one ``request_seq``; rows shipped more than once are identical
copies and count once.  Every aggregate here is a hash aggregate with a
map-side partial step, so a key that draws a large share of the traffic is
collapsed within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import logtext
from roadwatch.functions.requests import outcome, rate_bp
from roadwatch.operators.running import global_running

LOG_COLUMNS = ["request_seq", "ts", "alert_key", "elapsed_us", "status", "source"]


def distinct_requests(log: DataFrame, *cols: str) -> DataFrame:
    """One row per request_seq with the named columns (default: all).

    Copies shipped twice are identical rows, so a distinct over the columns a
    job needs is a distinct per request: a hash aggregate that drops copies
    within each task before the shuffle and moves only those columns."""
    keep = [c for c in (cols or LOG_COLUMNS) if c != "request_seq"]
    return log.select("request_seq", *keep).distinct()


def with_outcome(log: DataFrame, *cols: str) -> DataFrame:
    """Distinct requests with the named columns and their outcome: hit, miss,
    error or failed."""
    keep = list(dict.fromkeys([*(cols or LOG_COLUMNS[1:]), "status", "source"]))
    return distinct_requests(log, *keep).withColumn("outcome", outcome(F.col("status"), F.col("source")))


def clean_served_log(log: DataFrame) -> DataFrame:
    """The log without repeated shipments, all columns unchanged."""
    return distinct_requests(log).select(*LOG_COLUMNS)


def classify_outcomes(log: DataFrame) -> DataFrame:
    return with_outcome(log, "alert_key").select("request_seq", "alert_key", "status", "outcome")


def normalize_served_source(log: DataFrame) -> DataFrame:
    """The source as the load client reads it: 'unknown' for an answered
    request without one, NULL for non-200 answers."""
    status_ok = F.coalesce(F.col("status") == 200, F.lit(False))
    source_read = F.when(status_ok, F.coalesce(F.col("source"), F.lit("unknown")))
    return (distinct_requests(log, "status", "source")
            .select("request_seq", "status", source_read.alias("source_read"))
            .withColumn("is_hit", F.coalesce(status_ok & (F.col("source_read") == "cache"), F.lit(False))))


def _outcome_counts():
    o = F.col("outcome")
    return [F.count(F.lit(1)).alias("requests"),
            F.count_if(o == "hit").alias("hits"),
            F.count_if(o == "miss").alias("misses"),
            F.count_if(o == "error").alias("errors"),
            F.count_if(o == "failed").alias("failed")]


def request_totals(log: DataFrame) -> DataFrame:
    """One row: requests, hits, misses, errors, failed (0 on empty input)."""
    return with_outcome(log, "status").select("outcome").agg(*_outcome_counts())


def hit_miss_rates(log: DataFrame) -> DataFrame:
    """Hit and miss shares of all attempts in basis points, rounded half up."""
    totals = request_totals(log)
    return totals.select("requests", "hits", "misses",
                         rate_bp(F.col("hits"), F.col("requests")).alias("hit_rate_bp"),
                         rate_bp(F.col("misses"), F.col("requests")).alias("miss_rate_bp"))


def access_counts(log: DataFrame) -> DataFrame:
    """Attempts per key as sent, failed requests included."""
    return distinct_requests(log, "alert_key").groupBy("alert_key").agg(F.count(F.lit(1)).alias("requests"))


def alert_stats(log: DataFrame) -> DataFrame:
    """Per key: answered requests, hits, misses and summed latency (NULL adds 0)."""
    answered = with_outcome(log, "alert_key", "elapsed_us").filter(F.col("status").isNotNull())
    return answered.groupBy("alert_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == "hit").alias("hits"),
        F.count_if(F.col("outcome") == "miss").alias("misses"),
        F.coalesce(F.sum("elapsed_us"), F.lit(0)).cast("bigint").alias("total_time_us"))


def hit_rate_by_popularity(log: DataFrame) -> DataFrame:
    """Cache effectiveness by key popularity.

    Keys are banded by their answered requests (band b holds keys with 2^b to
    2^(b+1) - 1 of them); per band: keys, requests, hits, misses and hit rate.
    Shows whether the cache serves the hot keys and misses the long tail.
    """
    band = F.floor(F.log2(F.col("requests"))).cast("int")
    return (alert_stats(log).groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("keys"), F.sum("requests").cast("bigint").alias("requests"),
                 F.sum("hits").cast("bigint").alias("hits"), F.sum("misses").cast("bigint").alias("misses"))
            .select("band", F.expr("shiftleft(CAST(1 AS BIGINT), band)").alias("min_requests"),
                    "keys", "requests", "hits", "misses",
                    rate_bp(F.col("hits"), F.col("requests")).alias("hit_rate_bp")))


def _cumulative(log: DataFrame, cols: list[str] = LOG_COLUMNS) -> DataFrame:
    """Distinct requests (with ``cols``) and cumulative requests, hits and
    misses by request_seq."""
    cols = list(dict.fromkeys(["request_seq", *cols, "status"]))
    flagged = with_outcome(log, *cols).select(
        *cols, "outcome",
        F.lit(1).cast("bigint").alias("one"),
        (F.col("outcome") == "hit").cast("bigint").alias("is_hit"),
        (F.col("outcome") == "miss").cast("bigint").alias("is_miss"))
    run = global_running(flagged, "request_seq", sums=["one", "is_hit", "is_miss"])
    return run.select(*cols, "outcome",
                      F.col("run_one").alias("requests"),
                      F.col("run_is_hit").alias("hits"),
                      F.col("run_is_miss").alias("misses"))


def running_totals(log: DataFrame) -> DataFrame:
    """Cumulative attempts, hits and misses after each request (by request_seq)."""
    return _cumulative(log, ["request_seq"]).select("request_seq", "requests", "hits", "misses")


def _checkpoints(cumulative: DataFrame, every: int) -> DataFrame:
    at_checkpoint = (F.col("requests") % every == 0) & F.coalesce(F.col("status") == 200, F.lit(False))
    return (cumulative.filter(at_checkpoint)
            .withColumn("hit_rate_bp", rate_bp(F.col("hits"), F.col("requests")))
            .withColumn("miss_rate_bp", rate_bp(F.col("misses"), F.col("requests"))))


def rate_checkpoints(log: DataFrame, every: int = 10) -> DataFrame:
    """Cumulative rates at every ``every``-th attempt when it was answered 200."""
    return _checkpoints(_cumulative(log, ["request_seq"]), every).select(
        "request_seq", "requests", "hits", "misses", "hit_rate_bp", "miss_rate_bp")


def format_access_log(log: DataFrame, every: int = 10) -> DataFrame:
    """The log rendered as the load client's text lines.

    Line 0 is the hit, miss or error line of each request (none for failed
    ones); line 1 is the rate line after a checkpoint request.  Both come
    from one pass over the cumulative counts.
    """
    at_checkpoint = (F.col("requests") % every == 0) & F.coalesce(F.col("status") == 200, F.lit(False))
    request_line = logtext.access_line(F.col("outcome"), F.col("alert_key"), F.col("ts"),
                                       F.col("elapsed_us"), F.col("status"))
    rate = logtext.rate_line(F.col("ts"), F.col("requests"), F.col("hits"), F.col("misses"),
                             rate_bp(F.col("hits"), F.col("requests")),
                             rate_bp(F.col("misses"), F.col("requests")))
    lines = F.array(F.struct(F.lit(0).alias("line"), request_line.alias("value")),
                    F.struct(F.lit(1).alias("line"), F.when(at_checkpoint, rate).alias("value")))
    return (_cumulative(log).select("request_seq", F.explode(lines).alias("l"))
            .select("request_seq", "l.line", "l.value")
            .filter(F.col("value").isNotNull()))


def hourly_hit_rates(log: DataFrame) -> DataFrame:
    """Attempts, outcome counts and hit rate per wall-clock hour of ts."""
    ts = F.col("ts")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    hourly = with_outcome(log, "ts").groupBy(hour.alias("hour")).agg(*_outcome_counts())
    return hourly.withColumn("hit_rate_bp", rate_bp(F.col("hits"), F.col("requests")))


def _clock_us(ts: Column) -> Column:
    """Microseconds of a wall clock since 1970, whatever the session time zone."""
    since = ts - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def service_load_by_minute(log: DataFrame) -> DataFrame:
    """Requests started, busy time and peak concurrency of every minute with a request in flight.

    A request is in flight from ``ts`` for ``elapsed_us``; those without a
    positive one are left out.  Starts and ends become changes of one running
    count, so a request costs two rows however many minutes it spans, and a
    minute's figures follow from its changes and the count it began with.
    """
    start = _clock_us(F.col("ts"))
    timed = distinct_requests(log, "ts", "elapsed_us").filter("ts IS NOT NULL AND elapsed_us > 0")
    changes = F.array(F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
                      F.struct((start + F.col("elapsed_us")).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))
    moments = (timed.select(F.explode(changes).alias("c")).groupBy("c.at")
               .agg(F.sum("c.change").alias("change"), F.sum("c.started").alias("started"))
               .withColumn("minute", F.expr("floor(at / 60000000D)")))
    run = global_running(moments, "at", sums=["change"], prior_max=["minute"])
    left_us = (F.col("minute") + 1) * 60_000_000 - F.col("at")
    minutes = run.groupBy("minute").agg(
        F.sum("started").alias("started"), F.sum(F.col("change") * left_us).alias("busy_us"),
        F.max("run_change").alias("peak"), F.min("at").alias("first_at"),
        F.min_by(F.struct((F.col("run_change") - F.col("change")).alias("carried"), "prior_max_minute"), "at").alias("before"))
    carried, minute = F.col("before.carried"), F.col("minute")
    idle_start = F.col("first_at") > minute * 60_000_000  # nothing changed at the minute's very beginning
    own = minutes.select("minute", "started", (F.col("busy_us") + carried * 60_000_000).alias("busy_us"),
                         F.when(idle_start, F.greatest("peak", carried)).otherwise(F.col("peak")).alias("peak"))
    # Minutes without any change, between two with one, are as busy as their neighbours' border.
    between = (minutes.filter((carried > 0) & (F.col("before.prior_max_minute") < minute - 1))
               .select(F.explode(F.sequence(F.col("before.prior_max_minute") + 1, minute - 1)).alias("minute"),
                       F.lit(0).alias("started"), (carried * 60_000_000).alias("busy_us"), carried.alias("peak")))
    begins = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=minute.cast("int"))
    return own.unionByName(between).filter("peak > 0").select(
        begins.alias("minute"), *[F.col(c).cast("bigint").alias(c) for c in ("started", "busy_us", "peak")])


def error_breakdown(log: DataFrame) -> DataFrame:
    """Requests and distinct keys per response status (NULL = no response)."""
    return distinct_requests(log, "status", "alert_key").groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("alert_key").alias("distinct_keys"))


def latency_summary_by_outcome(log: DataFrame) -> DataFrame:
    timed = with_outcome(log, "elapsed_us").filter(F.col("elapsed_us").isNotNull())
    return timed.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("elapsed_us").cast("bigint").alias("total_us"),
        F.min("elapsed_us").alias("min_us"),
        F.max("elapsed_us").alias("max_us"),
        (F.sum("elapsed_us") / F.count(F.lit(1))).cast("double").alias("mean_us"))


def latency_quantiles_by_outcome(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per outcome (rank error 1/accuracy)."""
    timed = with_outcome(log, "elapsed_us").filter(F.col("elapsed_us").isNotNull())
    q = F.percentile_approx("elapsed_us", [0.5, 0.9, 0.99], accuracy)
    return (timed.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("outcome", "n",
                    F.col("q")[0].cast("bigint").alias("p50_us"),
                    F.col("q")[1].cast("bigint").alias("p90_us"),
                    F.col("q")[2].cast("bigint").alias("p99_us")))


def approx_distinct_keys_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and HyperLogLog++ distinct keys per calendar day of ts."""
    return distinct_requests(log, "ts", "alert_key").groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("alert_key", rsd).alias("distinct_keys"))


def _key_counts(log: DataFrame) -> DataFrame:
    valid = F.coalesce(F.col("alert_key") != "", F.lit(False))
    return distinct_requests(log, "alert_key").filter(valid).groupBy("alert_key").agg(
        F.count(F.lit(1)).alias("requests"))


def heavy_hitter_keys(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys drawing at least ``share`` of all distinct requests, with their counts.

    Counts are exact: the per-key aggregate is partial-aggregated per task, and
    the total is a scalar subquery rather than a join.
    """
    total = log.agg(F.count_distinct("request_seq")).scalar()
    return (_key_counts(log)
            .filter(F.col("requests") >= F.lit(share) * total)
            .select("alert_key", F.col("requests").alias("est_requests")))


def top_requested_alerts(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested keys with their share of all requests."""
    total = log.agg(F.count_distinct("request_seq")).scalar()
    top = _key_counts(log).orderBy(F.col("requests").desc(), F.col("alert_key").asc()).limit(k)
    ranked = Window.orderBy(F.col("requests").desc(), F.col("alert_key").asc())
    return top.select(F.row_number().over(ranked).alias("rank"), "alert_key", "requests",
                      rate_bp(F.col("requests"), total).alias("share_bp"))


def out_of_order_requests(log: DataFrame) -> DataFrame:
    """Requests whose ts is earlier than the latest ts of any earlier request."""
    run = global_running(distinct_requests(log, "ts"), "request_seq",
                         prior_max=["ts"])
    late = run.filter(F.col("ts") < F.col("prior_max_ts"))
    # A difference of wall clocks, so that no clock change of the session's time zone enters it.
    lateness = F.expr("cast(cast(cast(prior_max_ts - ts AS interval second) AS decimal(20, 6)) * 1000000 AS bigint)")
    return late.select("request_seq", "ts", lateness.alias("lateness_us"))
