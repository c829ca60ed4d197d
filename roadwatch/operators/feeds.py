"""Feed ingest: captured map-client exchanges -> alert rows, rejects and reports.

A capture is a feed response when it has a body and its URL path (the text
before the first '?') ends with the feed suffix.  Its body must be strict
UTF-8 and exactly one JSON value; when that value is an object whose
``alerts`` member is an array, every object element becomes one alert row
without its top-level ``comments`` member.  Undecodable or unparsable bodies
and non-object elements are quarantined with a reason.

Captures landed more than once are identical copies.  Capture-level reports
compute their narrow result per landed row and de-duplicate that result, so
bodies are never shuffled for them; ingest de-duplicates the feed bodies once
(a grouping on the whole row, which aggregates map-side) before exploding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import jsondoc as J

FEED_SUFFIX = "georss"


def is_feed_capture(url: Column, body: Column, suffix: str = FEED_SUFFIX) -> Column:
    """Has a body, and the URL before its first '?' ends with ``suffix`` (exact)."""
    return body.isNotNull() & F.substring_index(url, "?", 1).endswith(suffix)


def filter_feed_responses(captures: DataFrame, suffix: str = FEED_SUFFIX) -> DataFrame:
    """Answered feed responses, one row per capture_id."""
    return (captures.filter(is_feed_capture(F.col("url"), F.col("body"), suffix))
            .select("capture_id", "captured_at", "url", "status_code")
            .distinct())


def _parsed(captures: DataFrame, suffix: str) -> DataFrame:
    """Feed captures (one row per landed row) with decode and parse results."""
    feed = captures.filter(is_feed_capture(F.col("url"), F.col("body"), suffix))
    text = J.strict_utf8(F.col("body"))
    return feed.select("capture_id", "captured_at", text.isNotNull().alias("utf8_ok"),
                       J.parse_json_strict(text).alias("value"))


def _alerts_array(value: Column) -> Column:
    """The value's ``alerts`` member as array<variant>, NULL unless it is an array."""
    return F.try_variant_get(value, "$['alerts']", "array<variant>")


def classify_captures(captures: DataFrame, suffix: str = FEED_SUFFIX) -> DataFrame:
    """Ingest outcome of every capture: not_feed, bad_utf8, bad_json, no_alerts or alerts."""
    others = (captures.filter(~is_feed_capture(F.col("url"), F.col("body"), suffix))
              .select("capture_id", F.lit("not_feed").alias("outcome"),
                      F.lit(None).cast("int").alias("n_elements"), F.lit(None).cast("int").alias("n_alerts")))
    parsed = _parsed(captures, suffix).withColumn("elements", _alerts_array(F.col("value")))
    outcome = (F.when(~F.col("utf8_ok"), "bad_utf8").when(F.col("value").isNull(), "bad_json")
               .when(F.col("elements").isNull(), "no_alerts").otherwise("alerts"))
    feed = parsed.select(
        "capture_id", outcome.alias("outcome"),
        F.size(F.col("elements")).alias("n_elements"),
        F.size(F.filter(F.col("elements"), lambda e: J.is_object(e))).alias("n_alerts"))
    feed = feed.select("capture_id", "outcome",
                       *[F.when(F.col("outcome") == "alerts", F.col(c)).alias(c)
                         for c in ("n_elements", "n_alerts")])
    return others.unionByName(feed).distinct()


def alerts_member_kinds(captures: DataFrame, suffix: str = FEED_SUFFIX) -> DataFrame:
    """Parsed feed bodies that are objects with an ``alerts`` member, and its JSON kind."""
    parsed = _parsed(captures, suffix)
    m = J.member(F.col("value"), "alerts")
    kind = J.json_kind(m)
    rows = (parsed.filter(J.is_object(F.col("value")) & m.isNotNull())
            .select("capture_id", kind.alias("kind"),
                    F.when(kind == "array", F.size(_alerts_array(F.col("value")))).alias("n_elements")))
    return rows.distinct()


def feed_elements(captures: DataFrame, suffix: str = FEED_SUFFIX) -> DataFrame:
    """One row per alerts-array element of each feed capture row, as landed
    (no de-duplication, so it also runs on a stream without state)."""
    feed = captures.filter(is_feed_capture(F.col("url"), F.col("body"), suffix))
    value = J.parse_json_strict(J.strict_utf8(F.col("body")))
    return feed.select("capture_id", "captured_at",
                       F.posexplode(_alerts_array(value)).alias("pos", "element"))


def _elements(captures: DataFrame, suffix: str) -> DataFrame:
    """One row per alerts-array element of each distinct feed capture."""
    feed = (captures.filter(is_feed_capture(F.col("url"), F.col("body"), suffix))
            .select("capture_id", "captured_at", "url", "body").distinct())
    return feed_elements(feed, suffix)


def explode_alert_elements(captures: DataFrame, suffix: str = FEED_SUFFIX) -> DataFrame:
    """Every alerts-array element, objects or not, with its position and JSON kind."""
    return _elements(captures, suffix).select(
        "capture_id", "pos", J.json_kind(F.col("element")).alias("element_kind"), "element")


def alerts_from_elements(elements: DataFrame) -> DataFrame:
    """Object elements -> alert rows (``comments`` removed, ``_id`` kept as key)."""
    objects = elements.filter(J.is_object(F.col("element")))
    supplied_id = J.plain_id_text(J.member(F.col("element"), "_id"))
    return objects.select(
        F.coalesce(supplied_id, F.concat_ws("-", F.col("capture_id"), F.col("pos"))).alias("alert_id"),
        "capture_id", "pos", "captured_at",
        J.without_members(F.col("element"), "comments").alias("doc"))


def ingest_feed_captures(captures: DataFrame, suffix: str = FEED_SUFFIX) -> DataFrame:
    """Alert rows: one per object element of each feed response's alerts array."""
    return alerts_from_elements(_elements(captures, suffix))


def capture_rejects(captures: DataFrame, suffix: str = FEED_SUFFIX) -> DataFrame:
    """Feed captures or elements ingest could not use, with the reason."""
    parsed = _parsed(captures, suffix)
    bad_bodies = (parsed.filter(~F.col("utf8_ok") | F.col("value").isNull())
                  .select("capture_id", F.lit(None).cast("int").alias("pos"),
                          F.when(~F.col("utf8_ok"), "bad_utf8").otherwise("bad_json").alias("reason"),
                          "captured_at")
                  .distinct())
    bad_elements = (parsed.select("capture_id", "captured_at",
                                  F.posexplode(_alerts_array(F.col("value"))).alias("pos", "element"))
                    .filter(~J.is_object(F.col("element")))
                    .select("capture_id", "pos", F.lit("not_object").alias("reason"), "captured_at")
                    .distinct())
    return bad_bodies.unionByName(bad_elements)


def ingest_run_summary(captures: DataFrame, suffix: str = FEED_SUFFIX) -> DataFrame:
    """One row of run counters; all 0 on empty input."""
    outcomes = classify_captures(captures, suffix)
    capture_counts = outcomes.agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("outcome") != "not_feed").alias("feed_captures"),
        F.count_if(F.col("outcome").isin("bad_utf8", "bad_json")).alias("rejected_captures"),
        F.coalesce(F.sum(F.col("n_elements") - F.col("n_alerts")), F.lit(0)).cast("bigint")
        .alias("rejected_elements"),
        F.coalesce(F.sum("n_alerts"), F.lit(0)).cast("bigint").alias("alerts"))
    distinct_ids = ingest_feed_captures(captures, suffix).agg(
        F.count_distinct("alert_id").alias("distinct_alert_ids"))
    return capture_counts.select(
        "captures", "feed_captures", "rejected_captures", "rejected_elements", "alerts",
        distinct_ids.scalar().alias("distinct_alert_ids"))


def cap_ingest(alerts: DataFrame, n: int | None = 10000) -> DataFrame:
    """The first ``n`` alerts in arrival order (capture_id, then pos)."""
    if n is None:
        return alerts
    return alerts.orderBy("capture_id", "pos").limit(n)


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """First copy (smallest capture_id, pos) of each distinct document, with its copy count."""
    grouped = alerts.groupBy(J.content_hash(F.col("doc")).alias("_content")).agg(
        F.min_by(F.struct("alert_id", "capture_id", "pos", "doc"),
                 F.struct("capture_id", "pos")).alias("first"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.select("first.alert_id", "first.capture_id", "first.pos", "first.doc", "copies")


def alert_sightings(alerts: DataFrame) -> DataFrame:
    """Per alert uuid: captures, rows, first and last sighting, top thumbs_up, versions."""
    with_uuid = alerts.select(
        J.string_member(F.col("doc"), "uuid").alias("uuid"), "capture_id", "captured_at",
        J.whole_member(F.col("doc"), "thumbs_up").alias("thumbs_up"),
        J.content_hash(F.col("doc")).alias("_content"))
    return (with_uuid.filter(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.count_distinct("capture_id").alias("captures"),
        F.count(F.lit(1)).alias("rows"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.max("thumbs_up").alias("max_thumbs_up"),
        F.count_distinct("_content").alias("versions")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def alert_type_daily(alerts: DataFrame) -> DataFrame:
    """Rows and distinct alert uuids per UTC day and reported type."""
    return (alerts.select(utc_date(F.col("captured_at")).alias("day"),
                          J.string_member(F.col("doc"), "type").alias("type"),
                          J.string_member(F.col("doc"), "uuid").alias("uuid"))
            .groupBy("day", "type").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("uuid").alias("alerts")))


def alert_city_hotspots(alerts: DataFrame) -> DataFrame:
    """Where the feed reports most: per UTC day, city and reported type, the
    rows and distinct alert uuids, and the city's rank among the cities of
    that day and type (1 = most distinct alerts; ties share a rank).

    Alerts without a city (or type) form a NULL city (or type) group of their
    own, ranked like any other.  The distinct count is grouped on the uuid as
    well, so a city holding most of the traffic is still spread over tasks;
    the ranking window runs over the aggregated rows, one per day, type and
    city.
    """
    per_city = (alerts.select(utc_date(F.col("captured_at")).alias("day"),
                              J.string_member(F.col("doc"), "city").alias("city"),
                              J.string_member(F.col("doc"), "type").alias("type"),
                              J.string_member(F.col("doc"), "uuid").alias("uuid"))
                .groupBy("day", "city", "type").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.count_distinct("uuid").alias("alerts")))
    by_alerts = Window.partitionBy("day", "type").orderBy(F.col("alerts").desc())
    return per_city.select("day", "city", "type", "rows", "alerts",
                           F.rank().over(by_alerts).cast("int").alias("city_rank"))


def alert_report_lag(alerts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How fresh the feed is: per UTC day of first sighting, the alerts first
    seen that day and approximate median and 90th percentile of the delay,
    in seconds, from the alert's reported time (``reported_ms``) to its first
    capture.  Alerts without a string uuid or an integer reported_ms are left
    out; a uuid reported with different times keeps its earliest one.
    """
    sightings = (alerts.select(J.string_member(F.col("doc"), "uuid").alias("uuid"), "captured_at",
                               J.whole_member(F.col("doc"), "reported_ms").alias("reported_ms"))
                 .filter(F.col("uuid").isNotNull() & F.col("reported_ms").isNotNull())
                 .groupBy("uuid")
                 .agg(F.min("captured_at").alias("first_seen"), F.min("reported_ms").alias("reported_ms")))
    lag = ((F.unix_micros(F.col("first_seen")) - F.col("reported_ms") * 1000) / F.lit(1_000_000)).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (sightings.groupBy(utc_date(F.col("first_seen")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"), q.alias("q"))
            .select("day", "alerts", F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p90_lag_s")))
