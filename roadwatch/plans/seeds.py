"""Jobs over seed files and the merge of new alerts into the stored collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch import schemas
from roadwatch.operators import feeds, seeds
from roadwatch.session import run_dir
from roadwatch.sources import sinks
from roadwatch.sources.store_io import append_new_rows
from roadwatch.sources.tables import read_table

SEED_ALERTS = "file_name string, idx int, alert_id string, doc variant"
SEED_REJECTS = "file_name string, idx int, reason string"


def _seeds(spark, root):
    return read_table(spark, root, "seed_arrays")


def run_seed_ingest(seed_files: DataFrame, alerts_path: str, rejects_path: str) -> None:
    """Append seed alerts and quarantine rejects; re-running adds nothing."""
    append_new_rows(seeds.seed_array_rejects(seed_files), rejects_path, ["file_name", "idx"], SEED_REJECTS)
    append_new_rows(seeds.ingest_seed_arrays(seed_files), alerts_path, ["file_name", "idx"], SEED_ALERTS)


def ingest_seed_arrays(spark, root, out: str | None = None):
    out = out or run_dir(spark, "seed_ingest")
    run_seed_ingest(_seeds(spark, root), f"{out}/alerts", f"{out}/rejects")
    return spark.read.schema(SEED_ALERTS).parquet(f"{out}/alerts")


def seed_array_rejects(spark, root):
    return seeds.seed_array_rejects(_seeds(spark, root))


def _batch(spark, root) -> DataFrame:
    return seeds.union_alert_batches(seeds.ingest_seed_arrays(_seeds(spark, root)),
                                     feeds.ingest_feed_captures(read_table(spark, root, "feed_captures")))


def union_alert_batches(spark, root):
    return _batch(spark, root)


def merge_into_store(spark: SparkSession, batch: DataFrame, store_path: str) -> DataFrame:
    """Append the batch's new alert ids to the store table at ``store_path``.

    Existing rows are never rewritten; an id already stored, or a re-run of
    the same batch, adds nothing.  Assumes one writer per store at a time.
    """
    stored_keys = spark.read.schema(schemas.STORED_ALERTS).parquet(store_path).select("alert_key")
    new_rows = seeds.new_store_rows(batch, stored_keys)
    new_path = f"{store_path}_pending"
    sinks.write_table(new_rows, new_path)
    sinks.write_table(spark.read.schema(schemas.STORED_ALERTS).parquet(new_path), store_path, mode="append")
    return spark.read.schema(schemas.STORED_ALERTS).parquet(store_path)


def merge_alerts_into_store(spark, root, out: str | None = None):
    """Copy the exported collection into a store table, then merge this batch into it."""
    out = out or run_dir(spark, "store")
    sinks.write_table(read_table(spark, root, "stored_alerts"), f"{out}/stored_alerts")
    return merge_into_store(spark, _batch(spark, root), f"{out}/stored_alerts")
