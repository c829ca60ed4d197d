"""Seed-file ingest, batch union and store merge against row-by-row rules."""

import json
from datetime import datetime

import pytest
from bruteforce import MISSING, id_text, spark_json, strict_json
from helpers import data_dir, duck
from pyspark.sql import functions as F

from roadwatch import schemas
from roadwatch.operators import feeds, seeds
from roadwatch.plans.seeds import merge_into_store
from roadwatch.sources.tables import read_table


def _expected(files):
    alerts, rejects = {}, {}
    for name, content in files:
        v = strict_json(content)
        if v is MISSING:
            rejects[(name, None)] = "bad_json"
        elif not isinstance(v, list):
            rejects[(name, None)] = "not_array"
        else:
            for i, e in enumerate(v):
                if isinstance(e, dict):
                    aid = id_text(e["_id"]) if "_id" in e else None
                    alerts[(name, i)] = (aid if aid is not None else f"{name}#{i}", e)
                else:
                    rejects[(name, i)] = "not_object"
    return alerts, rejects


def _check(df, files):
    alerts, rejects = _expected(files)
    got = {(r.file_name, r.idx): (r.alert_id, spark_json(r.doc)) for r in seeds.ingest_seed_arrays(df).select(
        "file_name", "idx", "alert_id", F.to_json("doc").alias("doc")).collect()}
    assert got == alerts
    got = {(r.file_name, r.idx): r.reason for r in seeds.seed_array_rejects(df).collect()}
    assert got == rejects


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_seed_ingest_on_tables(spark, folder):
    root = data_dir(folder)
    local = duck(root, "SELECT file_name, content FROM seed_arrays")
    _check(read_table(spark, root, "seed_arrays"), list(zip(local.file_name, local.content)))


def test_seed_ingest_on_built_files(spark):
    # Made-up seed files for the test, one per defect.
    docs = [{"_id": "abc", "a": 1, "comments": []}, {"_id": {"$oid": "65f0aa"}}, {"_id": 42},
            {"_id": {"$oid": "x", "more": 1}}, {"b": "Ñ"}, 3, "s", None, [1], {"_id": "abc", "a": 1, "comments": []}]
    text = json.dumps(docs, ensure_ascii=False)
    files = [("f1.json", text), ("f2.json", "﻿" + text), ("f3.json", text[:-5]),
             ("f4.json", '{"_id": "x"}'), ("f5.json", "[]"), ("f6.json", json.dumps(docs, indent=2))]
    df = spark.createDataFrame([(n, datetime(2026, 1, 1), c) for n, c in files], schemas.SEED_ARRAYS)
    _check(df, files)


def test_union_and_merge(spark, tmp_path):
    root = data_dir("odd")
    seed_rows = seeds.ingest_seed_arrays(read_table(spark, root, "seed_arrays"))
    feed_rows = feeds.ingest_feed_captures(read_table(spark, root, "feed_captures"))
    batch = seeds.union_alert_batches(seed_rows, feed_rows)
    assert batch.count() == seed_rows.count() + feed_rows.count()

    store_path = str(tmp_path / "store")
    read_table(spark, root, "stored_alerts").write.parquet(store_path)
    before = {r.alert_key: (r.doc, r.inserted_at) for r in spark.read.parquet(store_path).collect()}
    local = batch.select("origin", "file_name", "idx", "capture_id", "pos", "alert_id",
                         F.to_json("doc").alias("doc")).collect()
    firsts = {}
    for r in sorted(local, key=lambda r: (0 if r.origin == "seed" else 1, r.file_name or "", r.idx or 0,
                                          r.capture_id or 0, r.pos or 0)):
        firsts.setdefault(r.alert_id, spark_json(r.doc))
    merged = merge_into_store(spark, batch, store_path)
    after = {r.alert_key: (r.doc, r.inserted_at) for r in merged.collect()}
    assert merged.count() == len(after)
    new = {k: v for k, v in firsts.items() if k not in before}
    assert len(after) == len(before) + len(new)
    for k, v in before.items():
        assert after[k] == v
    for k, doc in new.items():
        assert spark_json(after[k][0]) == {**doc, "_id": k}
    again = merge_into_store(spark, batch, store_path)
    assert again.count() == len(after)
    empty = batch.limit(0)
    assert merge_into_store(spark, empty, store_path).count() == len(after)


def test_seed_files_read_whole(spark, tmp_path):
    """Seed files written to storage and read back whole ingest like the table rows."""
    root = data_dir("odd")
    local = duck(root, "SELECT file_name, content FROM seed_arrays")
    names = {}
    for i, (name, content) in enumerate(zip(local.file_name, local.content)):
        target = tmp_path / f"seed_{i:03d}.json"
        target.write_bytes(content.encode("utf-8"))
        names[target.name] = name
    from roadwatch.sources.tables import read_seed_files
    files = read_seed_files(spark, str(tmp_path))
    got = {}
    for r in seeds.ingest_seed_arrays(files).select("file_name", "idx", "alert_id", F.to_json("doc").alias("doc")).collect():
        got[(names[r.file_name.rsplit("/", 1)[1]], r.idx)] = spark_json(r.doc)
    alerts, _ = _expected(list(zip(local.file_name, local.content)))
    assert got == {k: v[1] for k, v in alerts.items()}
