"""The lookup service as batch jobs: resolve requested alert keys against a
cache snapshot and the stored collection.

Resolution depends only on the key, so each job first reduces the requests to
their distinct valid keys (a grouped count with a map-side partial step),
resolves those keys with ordinary joins against the snapshot and the store,
and only then attaches the answer to every request.  That last join is the one
that meets the traffic skew; it goes through :func:`skew.split_join`.

Keys compare exactly: no trimming, case folding or normalisation.  NULL and
empty keys never reach a join (they are answered 400 on the spot), so they
cannot pile up in one shuffle partition either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import jsondoc as J
from roadwatch.functions.requests import CACHE_PREFIX, is_valid_key, key_from_cache_key
from roadwatch.operators.skew import split_join
from roadwatch.sources.store_io import written_once

# Error texts of responses with status 400, 404 and 500.
MISSING_ID_ERROR = "the request names no alert"
NOT_FOUND_ERROR = "no stored alert has this key"
UNREADABLE_ERROR = "stored document could not be read"

CACHE_PAYLOAD_MEMBER = "extra_payload"


# --- documents ------------------------------------------------------------

def stored_document(doc_text: Column, key: Column) -> Column:
    """A stored doc as the service returns it: the parsed object with ``_id``
    set to the key string; NULL when the text is not exactly one JSON object."""
    return J.with_string_id(J.parse_object(doc_text), key)


def cached_document(value: Column) -> Column:
    """A cached value without its filler member; NULL unless a JSON object."""
    return J.without_members(J.parse_object(value), CACHE_PAYLOAD_MEMBER)


def stored_documents(stored: DataFrame) -> DataFrame:
    """alert_key, doc (NULL when unreadable)."""
    return stored.select("alert_key", stored_document(F.col("doc"), F.col("alert_key")).alias("doc"))


def cache_documents(cache: DataFrame) -> DataFrame:
    """Snapshot entries that name an alert: alert_key, doc (NULL when unreadable)."""
    return (cache.select(key_from_cache_key(F.col("cache_key")).alias("alert_key"),
                         cached_document(F.col("value")).alias("doc"))
            .filter(F.col("alert_key").isNotNull()))


# --- requests -------------------------------------------------------------

def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``valid`` and status 400 for NULL or empty keys."""
    valid = is_valid_key(F.col("alert_key"))
    return requests.select("request_seq", "alert_key", valid.alias("valid"),
                           F.when(~valid, F.lit(400)).cast("int").alias("status"))


def requested_keys(requests: DataFrame) -> DataFrame:
    """Distinct valid keys with their request count and first request_seq."""
    return (requests.filter(is_valid_key(F.col("alert_key")))
            .groupBy("alert_key")
            .agg(F.count(F.lit(1)).alias("requests"), F.min("request_seq").alias("first_seq")))


def resolve_keys(keys: DataFrame, stored: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Per distinct key: status, serving tier and document.

    With a snapshot, an entry for the key wins (200 'cache', or 500 when its
    value does not parse); otherwise the store answers 200 'store', 404 when
    it lacks the key, or 500 when the stored doc cannot be read.
    """
    # Join on the raw text and parse after the join, so only requested
    # documents are parsed, however large the store is.
    raw = stored.select("alert_key", F.lit(True).alias("_in_store"), F.col("doc").alias("_store_text"))
    out = keys.join(raw, "alert_key", "left").withColumn(
        "_store_doc", stored_document(F.col("_store_text"), F.col("alert_key")))
    in_store = F.col("_in_store").isNotNull()
    store_status = (F.when(~in_store, F.lit(404))
                    .when(F.col("_store_doc").isNull(), F.lit(500)).otherwise(F.lit(200)))
    if cache is None:
        status, source, doc = store_status, F.lit("store"), F.col("_store_doc")
    else:
        cached = cache_documents(cache).select("alert_key", F.lit(True).alias("_in_cache"),
                                               F.col("doc").alias("_cache_doc"))
        out = out.join(cached, "alert_key", "left")
        in_cache = F.col("_in_cache").isNotNull()
        status = F.when(in_cache, F.when(F.col("_cache_doc").isNull(), F.lit(500)).otherwise(F.lit(200))) \
            .otherwise(store_status)
        source = F.when(in_cache, F.lit("cache")).otherwise(F.lit("store"))
        doc = F.when(in_cache, F.col("_cache_doc")).otherwise(F.col("_store_doc"))
    ok = status == 200
    return out.select(*keys.columns, status.cast("int").alias("status"),
                      F.when(ok, source).alias("source"), F.when(ok, doc).alias("doc"))


def known_keys(stored: DataFrame, cache: DataFrame) -> DataFrame:
    """Every key that the snapshot or the store holds, with the status and tier of its answer.

    The answers are those of :func:`resolve_keys`, without documents: a small
    table for those who ask for many batches of keys.
    """
    def answers(docs: DataFrame, tier: str) -> DataFrame:
        ok = F.col("readable")
        return docs.select("alert_key", F.when(ok, 200).otherwise(500).alias("status"), F.when(ok, F.lit(tier)).alias("source"))

    cached = answers(cache_documents(cache).select("alert_key", F.col("doc").isNotNull().alias("readable")), "cache")
    held = answers(stored.select("alert_key", J.parse_object(F.col("doc")).isNotNull().alias("readable")), "store")
    return cached.unionByName(held.join(cached, "alert_key", "left_anti"))


def resolve_requested(requests: DataFrame, stored: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """:func:`resolve_keys` for the keys of ``requests``, written once for all the joins that read it."""
    return written_once(resolve_keys(requested_keys(requests), stored, cache), "resolved_keys")


def answer(requests: DataFrame, resolved: DataFrame, keep: tuple[str, ...] = (),
           label_first: bool = False) -> DataFrame:
    """Attach the per-key answers of ``resolved`` to every request; invalid keys answer 400.

    The result has ``keep``, ``status``, ``source`` and, if ``resolved`` has it, ``doc``.
    With ``label_first`` a key's first store read caches it, so later ones are cache hits.
    """
    valid = is_valid_key(F.col("alert_key"))
    cols = ["request_seq", *keep, "alert_key"]
    answered = split_join(requests.filter(valid).select(*cols), resolved, "alert_key", "inner", count_col="requests")
    if label_first:
        repeat = (F.col("source") == "store") & (F.col("request_seq") != F.col("first_seq"))
        answered = answered.withColumn("source", F.when(repeat, F.lit("cache")).otherwise(F.col("source")))
    rejected = requests.filter(~valid).select(*cols, F.lit(400).alias("status"))
    return answered.drop("requests", "first_seq").unionByName(rejected, allowMissingColumns=True)


def lookup_alerts(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Every request resolved against the store alone: status and document."""
    return answer(requests, resolve_requested(requests, stored)).select("request_seq", "alert_key", "status", "doc")


def tiered_lookup(requests: DataFrame, cache: DataFrame, stored: DataFrame) -> DataFrame:
    """Every request resolved from the snapshot first, then the store."""
    return answer(requests, resolve_requested(requests, stored, cache)).select(
        "request_seq", "alert_key", "status", "source", "doc")


def serve_resolved(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Answers with repeat store reads relabelled as cache hits, plus the request's time and client."""
    served = answer(requests, resolved, ("requested_at", "client"), label_first=True)
    return served.select("request_seq", "requested_at", "client", "alert_key", "status", "source",
                         *[c for c in resolved.columns if c == "doc"])


def serve_requests(requests: DataFrame, cache: DataFrame, stored: DataFrame) -> DataFrame:
    """Tiered lookup as the service answers it: see :func:`serve_resolved`."""
    return serve_resolved(requests, resolve_requested(requests, stored, cache))


def label_first_touch(requests: DataFrame, cache: DataFrame, stored: DataFrame) -> DataFrame:
    return serve_requests(requests, cache, stored).select(
        "request_seq", "alert_key", "status", "source", "doc")


def next_snapshot(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every current entry unchanged, plus the keys that ``resolved`` read from the store."""
    current = cache.select("cache_key", cached_document(F.col("value")).alias("doc"),
                           F.lit(False).alias("is_new"))
    added = (resolved.filter(F.col("source") == "store")
             .select(F.concat(F.lit(CACHE_PREFIX), F.col("alert_key")).alias("cache_key"), "doc",
                     F.lit(True).alias("is_new"))
             .join(cache.select("cache_key"), "cache_key", "left_anti"))
    return current.unionByName(added)


def refresh_hot_table(requests: DataFrame, cache: DataFrame, stored: DataFrame) -> DataFrame:
    """The next snapshot after serving ``requests``."""
    return next_snapshot(cache, resolve_keys(requested_keys(requests), stored, cache))


def response_envelope(served: DataFrame) -> DataFrame:
    """The service's response body per request: {source, data} or {error}."""
    ok = F.to_variant_object(F.struct(F.col("source").alias("source"), F.col("doc").alias("data")))

    def error(text: str) -> Column:
        return F.to_variant_object(F.struct(F.lit(text).alias("error")))

    status = F.col("status")
    body = (F.when(status == 200, ok).when(status == 400, error(MISSING_ID_ERROR))
            .when(status == 404, error(NOT_FOUND_ERROR)).otherwise(error(UNREADABLE_ERROR)))
    return served.select("request_seq", "status", body.alias("body"))


def missing_ids(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid requested keys the store lacks, with request count and first request_seq."""
    return (requested_keys(requests)
            .join(stored.select("alert_key"), "alert_key", "left_anti")
            .select("alert_key", "requests", "first_seq"))


def per_client_outcomes(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Per client: requests and how many resolved 200, 400, 404 and 500.

    Requests are first reduced to (client, key) pairs with counts, so the join
    with per-key statuses sees each pair once however skewed the traffic is.
    """
    pairs = requests.groupBy("client", "alert_key").agg(F.count(F.lit(1)).alias("n"))
    statuses = resolve_keys(requested_keys(requests), stored).select("alert_key", "status")
    valid = is_valid_key(F.col("alert_key"))
    resolved = (pairs.filter(valid).join(statuses, "alert_key", "inner")
                .unionByName(pairs.filter(~valid).withColumn("status", F.lit(400))))

    def count_status(code: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == code, F.col("n"))), F.lit(0)).cast("bigint")

    return resolved.groupBy("client").agg(
        F.sum("n").cast("bigint").alias("requests"),
        count_status(200).alias("ok"), count_status(400).alias("bad_request"),
        count_status(404).alias("not_found"), count_status(500).alias("unreadable"),
        F.count("alert_key").alias("distinct_keys"))


# Java regular expressions over Unicode white space.
_BLANK = r"^\p{IsWhite_Space}+\z"
_PADDED = r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"
MAX_KEY_LENGTH = 64


def request_key_defects(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Requests per key defect class (first that applies), with distinct keys."""
    keys = requests.groupBy("alert_key").agg(F.count(F.lit(1)).alias("n"))
    stored_keys = stored.select("alert_key", F.lit(True).alias("_stored"))
    k = F.col("alert_key")
    defect = (F.when(k.isNull(), "null").when(k == "", "empty").when(k.rlike(_BLANK), "blank")
              .when(k.rlike(_PADDED), "padded").when(F.length(k) > MAX_KEY_LENGTH, "too_long")
              .when(F.col("_stored").isNotNull(), "stored").otherwise("unknown"))
    return (keys.join(stored_keys, "alert_key", "left")
            .groupBy(defect.alias("defect"))
            .agg(F.sum("n").cast("bigint").alias("requests"), F.count("alert_key").alias("distinct_keys")))


def request_status_drift(log: DataFrame, stored: DataFrame, cache: DataFrame) -> DataFrame:
    """Logged 200/404 answers that the current store and snapshot would answer differently."""
    key = F.col("alert_key")
    checked = (log.select("request_seq", "alert_key", "status").distinct()
               .filter(F.col("status").isin(200, 404) & is_valid_key(key))
               .select("request_seq", "alert_key", F.col("status").alias("recorded_status")))
    keys = checked.groupBy("alert_key").agg(F.count(F.lit(1)).alias("requests"))
    known = (stored.select("alert_key")
             .unionByName(cache.select(key_from_cache_key(F.col("cache_key")).alias("alert_key")))
             .filter(key.isNotNull()).distinct().withColumn("_known", F.lit(True)))
    current = (keys.join(known, "alert_key", "left")
               .select("alert_key", "requests",
                       F.when(F.col("_known").isNotNull(), 200).otherwise(404).alias("current_status")))
    return (split_join(checked, current, "alert_key", "inner", count_col="requests")
            .filter(F.col("recorded_status") != F.col("current_status"))
            .select("request_seq", "alert_key", "recorded_status",
                    F.col("current_status").cast("int").alias("current_status")))
