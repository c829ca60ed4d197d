"""Alert versions and the table of current alerts against reading all sightings in order."""

import json
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from roadwatch import schemas
from roadwatch.operators import feeds, history, lookups
from roadwatch.plans import feeds as plans
from roadwatch.sources.keyed_table import KeyedTable
from roadwatch.sources.tables import read_table
from roadwatch.streaming import jobs


def versions(rows):
    """(uuid, version) -> first sighting, times and count, from (uuid, capture_id, pos, captured_at, doc) in any order."""
    out = {}
    for uuid, seen in groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(seen, key=lambda r: json.dumps(r[4], sort_keys=True))]
        for n, run in enumerate(runs, 1):
            later = runs[n][0][3] if n < len(runs) else None
            out[uuid, n] = (run[0][1], run[0][2], run[0][3], later, len(run))
    return out


def as_rows(alerts):
    return [(r.uuid, r.capture_id, r.pos, r.captured_at, json.loads(r.doc, parse_float=float)) for r in
            history.with_uuid(alerts).select("uuid", "capture_id", "pos", "captured_at", F.to_json("doc").alias("doc")).collect()]


def found(table):
    return {(r.uuid, r.version): (r.capture_id, r.pos, r.valid_from, r.valid_to, r.sightings) for r in table.collect()}


@pytest.mark.parametrize("num_ranges", [1, 7])
def test_history_of_built_alerts(spark, num_ranges):
    # Made-up sightings: one alert is in every capture, its content changes back and forth.
    rng, at = random.Random(num_ranges), datetime(2026, 3, 2)
    rows = [(c, p, at + timedelta(minutes=rng.randint(-99, 99)),
             json.dumps({"uuid": "hot" if p == 0 else f"u{rng.randint(0, 40)}", "n": c // 40 % 2 if c < 200 else rng.randint(0, 1)}))
            for c in range(400) for p in range(rng.randint(1, 3))]
    rows += [(500, 0, at, '{"uuid": 7}'), (500, 1, at, "{}"), (501, 0, at, '{"n": 1.0, "uuid": "same"}'),
             (502, 0, at, '{"uuid": "same", "n": 1}')]
    alerts = spark.createDataFrame(rows, "capture_id long, pos int, captured_at timestamp, doc string").withColumn(
        "doc", F.parse_json("doc"))
    got = found(history.alert_history(alerts, num_ranges))
    assert got.pop(("same", 1))[4] == 2
    assert got == versions([r for r in as_rows(alerts) if r[0] != "same"])


def test_history_of_the_feed(spark):
    for name in ("sf0.001", "odd"):
        alerts = as_rows(feeds.ingest_feed_captures(read_table(spark, data_dir(name), "feed_captures")))
        got = found(plans.alert_history(spark, data_dir(name)))
        assert got == versions(alerts) and sum(v[4] for v in got.values()) == len(alerts)


def test_current_alerts_in_any_order(spark, tmp_path):
    captures = read_table(spark, data_dir("sf0.001"), "feed_captures")
    latest = {r[0]: r[1:] for r in sorted(as_rows(feeds.ingest_feed_captures(captures)), key=lambda r: r[:3])}
    for seed in (1, 2):
        base = f"{tmp_path}/{seed}"
        for share in ("0", "1", "1", "2"):  # the second part lands twice; every landing restarts the stream
            part = captures.filter(f"pmod(xxhash64(capture_id, {seed}), 3) = {share}")
            part.repartition(2).write.mode("append").parquet(f"{base}/landing")
            jobs.start_current_alerts(spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint", buckets=4,
                                      max_files=1).awaitTermination()
        rows = jobs.current_alerts(f"{base}/table").read(spark).withColumn("doc", F.to_json("doc")).collect()
        assert len(rows) == len(latest)
        assert {r.uuid: (r.capture_id, r.pos, r.captured_at, json.loads(r.doc, parse_float=float)) for r in rows} == latest


def test_an_update_touches_only_its_buckets(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "k string, n int, v string", "k", ("n",), buckets=16)
    rows = spark.createDataFrame([(f"k{i}", 1, "old") for i in range(100)], table.schema)
    table.replace(rows)
    before, _ = table.folders(spark)
    table.replace(spark.createDataFrame([("k5", 2, "new"), ("k6", 0, "late")], table.schema))
    after, version = table.folders(spark)
    assert version == 2 and 1 <= sum(before[b] != after[b] for b in after) <= 2
    table.replace(rows.limit(0))
    assert {r.k: r.v for r in table.read(spark).collect()} == {f"k{i}": "old" for i in range(100)} | {"k5": "new"}
    # An update that stopped before its switch is not seen.
    rows.write.parquet(f"{tmp_path}/rows/unfinished/bucket=1")
    assert table.read(spark).count() == 100


def test_lookups_read_few_files_however_large_the_store(spark, tmp_path):
    store = jobs.alert_store(f"{tmp_path}/store", buckets=64)
    stored = read_table(spark, data_dir("sf0.01"), "stored_alerts")
    store.replace(stored)
    assert store.read(spark).count() == stored.count()
    requests = read_table(spark, data_dir("sf0.01"), "lookup_requests").orderBy("request_seq").limit(6)
    assert len(store.around(requests).inputFiles()) <= 6 < len(store.read(spark).inputFiles()) / 5
    requests.coalesce(1).write.parquet(f"{tmp_path}/landing")
    jobs.start_lookup_alerts(spark, f"{tmp_path}/landing", store, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    got, expected = (df.withColumn("doc", F.to_json("doc")).orderBy("request_seq").collect() for df in (
        spark.read.schema(jobs.LOOKUP_ROWS).parquet(f"{tmp_path}/out"), lookups.lookup_alerts(requests, stored)))
    assert got == expected


def test_empty_feed(spark):
    none = spark.createDataFrame([], schemas.FEED_CAPTURES)
    assert history.alert_history(feeds.ingest_feed_captures(none)).count() == 0
