"""Seed files (one JSON array of alert documents per file) and merging new
alerts into the stored collection.

Each file is parsed whole, in the task that reads it; its elements are then
exploded into rows, so a large file becomes many rows after one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import jsondoc as J


def _elements(seeds: DataFrame) -> DataFrame:
    return seeds.select("file_name", F.posexplode(J.parse_array_strict(F.col("content"))).alias("idx", "element"))


def seed_alert_id(element: Column, file_name: Column, idx: Column) -> Column:
    """Supplied ``_id`` in string form, else '<file_name>#<idx>'."""
    return F.coalesce(J.id_text(J.member(element, "_id")),
                      F.concat(file_name, F.lit("#"), idx.cast("string")))


def ingest_seed_arrays(seeds: DataFrame) -> DataFrame:
    """One row per object element of each readable seed array, document unchanged."""
    return (_elements(seeds).filter(J.is_object(F.col("element")))
            .select("file_name", F.col("idx").cast("int").alias("idx"),
                    seed_alert_id(F.col("element"), F.col("file_name"), F.col("idx")).alias("alert_id"),
                    F.col("element").alias("doc")))


def seed_array_rejects(seeds: DataFrame) -> DataFrame:
    """Unreadable files (bad_json, not_array) and non-object elements (not_object)."""
    problem = F.when(J.parse_array_strict(F.col("content")).isNull(),
                     F.when(J.parse_json_strict(F.col("content")).isNull(), "bad_json").otherwise("not_array"))
    files = seeds.select("file_name", F.lit(None).cast("int").alias("idx"), J.present(problem).alias("reason"))
    elements = (_elements(seeds).filter(~J.is_object(F.col("element")))
                .select("file_name", F.col("idx").cast("int").alias("idx"), F.lit("not_object").alias("reason")))
    return files.unionByName(elements)


def union_alert_batches(seed_alerts: DataFrame, feed_alerts: DataFrame) -> DataFrame:
    """All seed and feed alert rows, tagged with their origin; nothing removed."""
    seed = seed_alerts.select(F.lit("seed").alias("origin"), "file_name", "idx",
                              F.lit(None).cast("bigint").alias("capture_id"), F.lit(None).cast("int").alias("pos"),
                              F.lit(None).cast("timestamp").alias("captured_at"), "alert_id", "doc")
    feed = feed_alerts.select(F.lit("feed").alias("origin"), F.lit(None).cast("string").alias("file_name"),
                              F.lit(None).cast("int").alias("idx"), "capture_id", "pos", "captured_at",
                              "alert_id", "doc")
    return seed.unionByName(feed)


def new_store_rows(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Rows to insert: one per alert_id not yet stored, the first copy winning
    (seed before feed; seed by file_name, idx; feed by capture_id, pos).

    The choice is a grouped min_by, which combines map-side, so an id repeated
    many times in a batch never gathers its copies in one task.
    """
    order = F.struct(F.when(F.col("origin") == "seed", 0).otherwise(1), "file_name", "idx",
                     "capture_id", "pos")
    firsts = batch.groupBy("alert_id").agg(F.min_by(F.col("doc"), order).alias("doc"))
    return (firsts.join(stored_keys, firsts["alert_id"] == stored_keys["alert_key"], "left_anti")
            .select(F.col("alert_id").alias("alert_key"),
                    F.to_json(J.with_string_id(F.col("doc"), F.col("alert_id"))).alias("doc"),
                    F.current_timestamp().alias("inserted_at")))
