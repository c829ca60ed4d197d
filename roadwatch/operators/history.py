"""The change history of alerts: one row per version of each alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import jsondoc as J
from roadwatch.operators.running import with_range
from roadwatch.sources.store_io import written_once


def with_uuid(alerts: DataFrame) -> DataFrame:
    """``alerts`` whose document has a string ``uuid``, with it as a column."""
    return alerts.withColumn("uuid", J.string_member(F.col("doc"), "uuid")).filter("uuid IS NOT NULL")


def alert_history(alerts: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Versions of every alert: the longest runs of equal documents in order of ``capture_id`` and ``pos``.

    Returns ``uuid``, ``version`` (from 1), ``capture_id``, ``pos``, ``valid_from`` and
    ``doc`` of the version's first sighting, ``valid_to`` (when the next version
    was first seen; NULL for the last) and ``sightings``.  Content that returns
    after a change is a new version.  Alerts without a string ``uuid`` are left out.

    Runs are found within ranges of ``capture_id`` and then joined across their
    borders, so the sightings of an alert that is in every capture are spread
    over tasks.  Only digests are sorted; documents move once, with the result.
    """
    num_ranges = num_ranges or int(alerts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    alerts = written_once(with_uuid(alerts).select("uuid", "capture_id", "pos", "captured_at", "doc",
                                                   J.content_hash(F.col("doc")).alias("content")), "uuid_alerts")
    rows = with_range(alerts.drop("doc"), "capture_id", num_ranges)
    order = Window.partitionBy("uuid", "_range").orderBy("capture_id", "pos")
    changed = ~F.col("content").eqNullSafe(F.lag("content").over(order))
    rows = rows.withColumn("_changed", changed.cast("int")).withColumn(
        "_run", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = written_once(rows.groupBy("uuid", "_range", "_run").agg(
        F.min(F.struct("capture_id", "pos", "captured_at")).alias("first"), F.count(F.lit(1)).alias("n"),
        F.min("content").alias("content")), "alert_runs")

    # One row per alert and range: does its first run go on from the range before, and how many versions came before?
    ranges = runs.groupBy("uuid", "_range").agg(
        F.max("_run").alias("runs"), F.min_by("content", "_run").alias("begins"), F.max_by("content", "_run").alias("ends"))
    by_range = Window.partitionBy("uuid").orderBy("_range")
    goes_on = F.col("begins").eqNullSafe(F.lag("ends").over(by_range)).cast("int")
    ranges = ranges.withColumn("goes_on", goes_on)
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("uuid", "_range", (F.coalesce(earlier, F.lit(0)) - F.col("goes_on")).alias("before"))

    versions = written_once(
        runs.join(ranges, ["uuid", "_range"]).groupBy("uuid", (F.col("before") + F.col("_run")).alias("version"))
        .agg(F.min("first").alias("first"), F.sum("n").alias("sightings")), "alert_versions")
    following = versions.select("uuid", (F.col("version") - 1).alias("version"), F.col("first.captured_at").alias("valid_to"))
    versions = versions.select("uuid", "version", "first.capture_id", "first.pos", "sightings")
    return (versions.join(following, ["uuid", "version"], "left")
            .join(alerts.select("capture_id", "pos", F.col("captured_at").alias("valid_from"), "doc"), ["capture_id", "pos"])
            .select("uuid", "version", "capture_id", "pos", "valid_from", "valid_to", "sightings", "doc"))
