"""Laws that hold across jobs, and properties of their physical plans."""

from collections import Counter

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from roadwatch.operators import lookups, served, store
from roadwatch.plans import feeds as feed_jobs
from roadwatch.plans import lookups as lookup_jobs
from roadwatch.plans import served as served_jobs
from roadwatch.plans import textlog as text_jobs
from roadwatch.sources.tables import read_table

ROOT = "sf0.01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_outcomes_sum_to_total_and_running_totals_end_there(spark):
    root = data_dir(ROOT)
    t = served_jobs.request_totals(spark, root).first()
    assert t.requests == t.hits + t.misses + t.errors + t.failed
    last = served_jobs.running_totals(spark, root).orderBy(F.col("request_seq").desc()).first()
    assert (last.requests, last.hits, last.misses) == (t.requests, t.hits, t.misses)


def test_lookups_keep_every_request(spark):
    root = data_dir(ROOT)
    n = read_table(spark, root, "lookup_requests").count()
    for job in (lookup_jobs.lookup_alerts, lookup_jobs.tiered_lookup, lookup_jobs.label_first_touch):
        df = job(spark, root)
        assert df.count() == n and df.select("request_seq").distinct().count() == n
    statuses = {r.status for r in lookup_jobs.lookup_alerts(spark, root).select("status").distinct().collect()}
    assert statuses <= {200, 400, 404, 500}


def test_repartitioning_changes_no_result(spark):
    root = data_dir(ROOT)
    log = read_table(spark, root, "served_log")
    requests = read_table(spark, root, "lookup_requests")
    stored = read_table(spark, root, "stored_alerts")
    for parts in (1, 13):
        assert Counter(served.alert_stats(log.repartition(parts)).collect()) == \
            Counter(served.alert_stats(log).collect())
        assert Counter(served.running_totals(log.repartition(parts)).collect()) == \
            Counter(served.running_totals(log).collect())
        a = lookups.lookup_alerts(requests.repartition(parts), stored.repartition(parts)).select(
            "request_seq", "status", F.to_json("doc"))
        b = lookups.lookup_alerts(requests, stored).select("request_seq", "status", F.to_json("doc"))
        assert Counter(a.collect()) == Counter(b.collect())


def test_point_lookup_pushes_its_filter(spark):
    stored = read_table(spark, data_dir(ROOT), "stored_alerts")
    plan = _plan(store.get_alert(stored, "abc"))
    assert "EqualTo(alert_key,abc)" in plan


@pytest.mark.parametrize("job", [
    served_jobs.alert_stats, served_jobs.running_totals, served_jobs.format_access_log,
    lookup_jobs.lookup_alerts, lookup_jobs.label_first_touch, lookup_jobs.per_client_outcomes,
    feed_jobs.ingest_run_summary, feed_jobs.dedup_alerts, text_jobs.verify_rate_lines,
], ids=lambda f: f.__name__)
def test_batch_plans_stay_on_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir(ROOT)))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(served_jobs.request_totals(spark, data_dir(ROOT)))
    assert "ReadSchema: struct<request_seq:bigint,status:int,source:string>" in plan


@pytest.mark.parametrize("job", [served_jobs.running_totals, served_jobs.out_of_order_requests],
                         ids=lambda f: f.__name__)
def test_running_totals_scan_the_log_unfiltered(spark, job):
    # The range of a row is computed once, above the de-duplication; no filter
    # on it may reach the scans, or the branches could not share one shuffle.
    scans = [line for line in _plan(job(spark, data_dir(ROOT))).splitlines() if "FileScan parquet" in line]
    assert scans and all("DataFilters: []" in line for line in scans)
