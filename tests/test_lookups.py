"""Lookup-service jobs against a row-by-row statement of their rules."""

from collections import Counter

import pandas as pd
import pytest
from bruteforce import (MISSING, cache_entry_key, cached_doc, id_text, spark_json, stored_doc,
                        strict_json, valid_key)
from helpers import assert_same_rows, data_dir, duck
from pyspark.sql import functions as F

from roadwatch.operators import lookups, store
from roadwatch.plans.lookups import MISSING_IDS_SQL, REQUEST_STATUS_DRIFT_SQL, VALIDATE_REQUESTS_SQL
from roadwatch.sources.store_io import not_written
from roadwatch.sources.tables import read_table
from roadwatch.streaming import jobs

FOLDERS = ["odd", "sf0.01"]


def _tables(spark, root):
    return (read_table(spark, root, "lookup_requests"), read_table(spark, root, "cache_entries"),
            read_table(spark, root, "stored_alerts"))


def _local(root):
    req = duck(root, "SELECT request_seq, requested_at, client, alert_key FROM lookup_requests")
    stored = duck(root, "SELECT alert_key, doc FROM stored_alerts")
    cache = duck(root, "SELECT cache_key, value FROM cache_entries")
    return req, dict(zip(stored.alert_key, stored.doc)), dict(zip(cache.cache_key, cache.value))


def _expected_tiered(root, with_cache=True, first_touch=False):
    req, stored, cache = _local(root)
    cached = {cache_entry_key(k): v for k, v in cache.items() if cache_entry_key(k) is not None}
    out, seen = {}, set()
    for seq, key in sorted(zip(req.request_seq, req.alert_key), key=lambda r: r[0]):
        key = None if pd.isna(key) else key
        if not valid_key(key):
            out[seq] = (key, 400, None, None)
        elif with_cache and key in cached:
            doc = cached_doc(cached[key])
            out[seq] = (key, 200, "cache", doc) if doc is not None else (key, 500, None, None)
        elif key not in stored:
            out[seq] = (key, 404, None, None)
        else:
            doc = stored_doc(stored[key], key)
            if doc is None:
                out[seq] = (key, 500, None, None)
            else:
                source = "store"
                if first_touch:
                    source = "cache" if key in seen else "store"
                    seen.add(key)
                out[seq] = (key, 200, source, doc)
    return out


def _actual(df, with_source=True):
    cols = ["request_seq", "alert_key", "status"] + (["source"] if with_source else [])
    pdf = df.select(*cols, F.to_json("doc").alias("doc")).toPandas()
    return {r.request_seq: (r.alert_key, r.status, getattr(r, "source", None) if with_source else None,
                            spark_json(r.doc)) for r in pdf.itertuples(index=False)}


def _same(actual, expected, with_source=True):
    assert set(actual) == set(expected)
    for seq, exp in expected.items():
        got = actual[seq]
        if not with_source:
            exp = (exp[0], exp[1], None, exp[3])
        assert got == exp, (seq, got, exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookup_alerts(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    _same(_actual(lookups.lookup_alerts(req, stored), False),
          _expected_tiered(root, with_cache=False), with_source=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tiered_lookup(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    _same(_actual(lookups.tiered_lookup(req, cache, stored)), _expected_tiered(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_first_touch(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    _same(_actual(lookups.label_first_touch(req, cache, stored)), _expected_tiered(root, first_touch=True))


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_keys_split_path_used(spark, folder):
    """The hot-key split join keeps every row, whatever the share threshold."""
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    from roadwatch.operators import skew
    keys = lookups.requested_keys(req)
    for share in (0.0, 0.05, 1.0):
        joined = skew.split_join(req.filter(F.col("alert_key") != ""), keys, "alert_key", "inner",
                                 share=share, count_col="requests")
        assert joined.count() == req.filter(F.col("alert_key") != "").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_response_envelope(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    served = lookups.serve_requests(req, cache, stored)
    env = lookups.response_envelope(served).join(served.select("request_seq", "source", "doc"), "request_seq")
    pdf = env.select("status", F.to_json("body").alias("body"), "source", F.to_json("doc").alias("doc")).toPandas()
    errors = {}
    for r in pdf.itertuples(index=False):
        body = spark_json(r.body)
        if r.status == 200:
            assert body == {"source": r.source, "data": spark_json(r.doc)}
        else:
            assert list(body) == ["error"] and isinstance(body["error"], str) and body["error"]
            errors.setdefault(r.status, set()).add(body["error"])
    assert all(len(v) == 1 for v in errors.values())





@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_ids(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    assert_same_rows(lookups.missing_ids(req, stored), duck(root, MISSING_IDS_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_per_client_outcomes(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    expected = _expected_tiered(root, with_cache=False)
    reqs = duck(root, "SELECT request_seq, client, alert_key FROM lookup_requests")
    table = Counter()
    keys = {}
    for r in reqs.itertuples(index=False):
        status = expected[r.request_seq][1]
        table[(r.client, "requests")] += 1
        table[(r.client, status)] += 1
        if not pd.isna(r.alert_key):
            keys.setdefault(r.client, set()).add(r.alert_key)
    want = pd.DataFrame([(c, table[(c, "requests")], table[(c, 200)], table[(c, 400)], table[(c, 404)],
                          table[(c, 500)], len(keys.get(c, ()))) for c in set(reqs.client)],
                        columns=["client", "requests", "ok", "bad_request", "not_found", "unreadable",
                                 "distinct_keys"])
    assert_same_rows(lookups.per_client_outcomes(req, stored), want)


def _defect(key, stored):
    if key is None:
        return "null"
    if key == "":
        return "empty"
    if key.strip() == "" and all(c.isspace() for c in key):
        return "blank"
    if key[0].isspace() or key[-1].isspace():
        return "padded"
    if len(key) > 64:
        return "too_long"
    return "stored" if key in stored else "unknown"


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_key_defects(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    reqs, stored_docs, _ = _local(root)
    counts, distinct = Counter(), {}
    for k in reqs.alert_key:
        k = None if pd.isna(k) else k
        d = _defect(k, stored_docs)
        counts[d] += 1
        if k is not None:
            distinct.setdefault(d, set()).add(k)
    want = pd.DataFrame([(d, n, len(distinct.get(d, ()))) for d, n in counts.items()],
                        columns=["defect", "requests", "distinct_keys"])
    assert_same_rows(lookups.request_key_defects(req, stored), want)




@pytest.mark.parametrize("folder", FOLDERS)
def test_request_status_drift(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    log = read_table(spark, root, "served_log")
    assert_same_rows(lookups.request_status_drift(log, stored, cache), duck(root, REQUEST_STATUS_DRIFT_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_requests(spark, folder):
    root = data_dir(folder)
    want = duck(root, VALIDATE_REQUESTS_SQL)
    assert_same_rows(lookups.validate_requests(read_table(spark, root, "lookup_requests")), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_hot_table(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    expected = _expected_tiered(root)
    _, _, cache_rows = _local(root)
    want = {k: (cached_doc(v), False) for k, v in cache_rows.items()}
    for key, status, source, doc in expected.values():
        if status == 200 and source == "store" and f"event:{key}" not in cache_rows:
            want[f"event:{key}"] = (doc, True)
    got = lookups.refresh_hot_table(req, cache, stored).select(
        "cache_key", F.to_json("doc").alias("doc"), "is_new").toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        assert (spark_json(r.doc), r.is_new) == want[r.cache_key]


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_cache_entries(spark, folder):
    root = data_dir(folder)
    req, cache, stored = _tables(spark, root)
    _, stored_rows, cache_rows = _local(root)
    got = store.check_cache_entries(cache, stored).toPandas()
    assert len(got) == len(cache_rows)
    for r in got.itertuples(index=False):
        key = cache_entry_key(r.cache_key)
        cached = cached_doc(cache_rows[r.cache_key])
        in_store = key is not None and key in stored_rows
        stale = None
        if cached is not None and in_store and stored_doc(stored_rows[key], key) is not None:
            stale = {**cached, "_id": key} != stored_doc(stored_rows[key], key)
        stale_got = None if pd.isna(r.stale) else bool(r.stale)
        assert (r.alert_key if not pd.isna(r.alert_key) else None, bool(r.valid_json), bool(r.in_store),
                stale_got) == (key, cached is not None, in_store, stale)


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_documents(spark, folder):
    root = data_dir(folder)
    stored = read_table(spark, root, "stored_alerts")
    _, rows, _ = _local(root)
    reasons = {}
    for key, text in rows.items():
        v = strict_json(text)
        if v is MISSING:
            reasons[key] = "bad_json"
        elif not isinstance(v, dict):
            reasons[key] = "not_object"
        elif "_id" not in v:
            reasons[key] = "no_id"
        elif id_text(v["_id"]) != key:
            reasons[key] = "id_mismatch"
    got = store.validate_stored_alerts(stored).toPandas()
    assert dict(zip(got.alert_key, got.reason)) == reasons

    exported = store.export_alerts_json(stored).toPandas()
    want = {k: stored_doc(t, k) for k, t in rows.items() if stored_doc(t, k) is not None}
    assert {r.alert_key: spark_json(r.json) for r in exported.itertuples(index=False)} == want

    stripped = store.strip_stored_comments(stored).select(
        "alert_key", F.to_json("doc").alias("doc"), "had_comments").toPandas()
    want = {}
    for k, t in rows.items():
        v = strict_json(t)
        if isinstance(v, dict):
            want[k] = ({m: x for m, x in v.items() if m != "comments"}, "comments" in v)
    assert {r.alert_key: (spark_json(r.doc), bool(r.had_comments)) for r in stripped.itertuples(index=False)} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing(spark, folder):
    root = data_dir(folder)
    stored = read_table(spark, root, "stored_alerts")
    keys = sorted(duck(root, "SELECT alert_key FROM stored_alerts").alert_key, key=lambda k: k.encode())
    for n in (0, 5, 10000):
        assert [r.alert_key for r in store.list_alert_ids(stored, n).collect()] == keys[:n]
        row = store.collect_alert_ids(stored, n).first()
        assert list(row.ids) == keys[:n] and row.total == len(keys)
    k = keys[len(keys) // 2]
    got = store.get_alert(stored, k).select("alert_key", F.to_json("doc").alias("doc")).collect()
    _, rows, _ = _local(root)
    assert len(got) == 1 and spark_json(got[0].doc) == stored_doc(rows[k], k)
    assert store.get_alert(stored, k.upper() + " ").count() == (1 if (k.upper() + " ") in rows else 0)
    assert store.get_alert(stored, "").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_known_keys_answer_as_the_documents_do(spark, folder):
    requests, cache, stored = _tables(spark, data_dir(folder))
    keys = lookups.requested_keys(requests)
    known = keys.join(lookups.known_keys(stored, cache), "alert_key", "left").fillna(404, ["status"])
    columns = ["alert_key", "status", "source"]
    expected = lookups.resolve_keys(keys, stored, cache)
    assert Counter(known.select(columns).collect()) == Counter(expected.select(columns).collect())


def test_new_rows_away_from_written_ones_are_not_joined(spark, tmp_path):
    path, schema = f"{tmp_path}/log", "id bigint"
    spark.range(10).write.parquet(path)
    later, mixed = spark.range(10, 20), spark.range(5, 15)
    assert not_written(later, path, ["id"], schema, F.col("id").between(10, 19)) is later
    left = not_written(mixed, path, ["id"], schema, F.col("id").between(5, 14))
    assert sorted(r.id for r in left.collect()) == [10, 11, 12, 13, 14]


def test_requests_answered_before_are_not_looked_up_again(spark, tmp_path, monkeypatch):
    requests, _, stored = _tables(spark, data_dir("odd"))
    requests.limit(20).coalesce(1).write.parquet(f"{tmp_path}/landing")
    looked_up, look_up = [], lookups.lookup_alerts
    monkeypatch.setattr(lookups, "lookup_alerts", lambda new, store: looked_up.append(new.count()) or look_up(new, store))
    for checkpoint in ("first", "second"):  # a new checkpoint reads all requests again
        jobs.start_lookup_alerts(spark, f"{tmp_path}/landing", stored, f"{tmp_path}/out", f"{tmp_path}/{checkpoint}").awaitTermination()
    assert looked_up == [20, 0]
    assert spark.read.schema(jobs.LOOKUP_ROWS).parquet(f"{tmp_path}/out").count() == 20
