"""Jobs over the stored alert collection and the cache snapshot.

Stored documents are JSON text keyed by ``alert_key``.  Their ``_id`` member
comes in several forms (a string, ``{"$oid": hex}``, a number, or absent);
every job that hands a document out sets ``_id`` to the key string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import jsondoc as J
from roadwatch.functions.requests import key_from_cache_key
from roadwatch.operators.lookups import cached_document, stored_document

DEFAULT_LISTING_CAP = 10000


def get_alert(stored: DataFrame, key) -> DataFrame:
    """The stored alert with exactly this key (zero or one row).

    ``key`` is a string or a Column; the equality filter reaches the Parquet
    scan, so row groups whose key range excludes it are skipped.
    """
    k = key if not isinstance(key, str) else F.lit(key)
    return (stored.filter((F.col("alert_key") == k) & (k != F.lit("")))
            .select("alert_key", stored_document(F.col("doc"), F.col("alert_key")).alias("doc")))


def list_alert_ids(stored: DataFrame, n: int = DEFAULT_LISTING_CAP) -> DataFrame:
    """The ``n`` smallest keys in binary order (a per-task top-n, then a merge)."""
    return stored.select("alert_key").orderBy("alert_key").limit(n)


def collect_alert_ids(stored: DataFrame, n: int = DEFAULT_LISTING_CAP) -> DataFrame:
    """One row: the capped listing as a sorted array, and the full key count.

    The array holds at most ``n`` keys by construction.
    """
    total = stored.groupBy().count().scalar()
    ids = list_alert_ids(stored, n).agg(F.sort_array(F.collect_list("alert_key")).alias("ids"))
    return ids.select(F.coalesce(F.col("ids"), F.array().cast("array<string>")).alias("ids"),
                      total.alias("total"))


def validate_stored_alerts(stored: DataFrame) -> DataFrame:
    """Stored rows with a problem: bad_json, not_object, no_id or id_mismatch."""

    def reason(v: Column) -> Column:
        id_value = J.member(v, "_id")
        return (F.when(v.isNull(), "bad_json").when(~J.is_object(v), "not_object")
                .when(id_value.isNull(), "no_id")
                .when(~F.coalesce(J.id_text(id_value) == F.col("alert_key"), F.lit(False)), "id_mismatch"))

    found = J.computed_once(J.parse_json_strict(F.col("doc")), reason)
    return stored.select("alert_key", J.present(found).alias("reason"))


_MS_OF_YEARS_1_TO_9999 = (-62_135_596_800_000, 253_402_300_799_999)


def typed_alerts(stored: DataFrame) -> DataFrame:
    """Readable documents as columns.  A member of an unexpected kind is NULL; it never costs the row."""
    doc = F.col("_v")
    reported_ms = J.whole_member(doc, "reported_ms")
    place = J.member(doc, "loc")
    return stored.select("alert_key", "inserted_at", J.present(J.parse_object(F.col("doc"))).alias("_v")).select(
        "alert_key", "inserted_at",
        *[J.string_member(doc, c).alias(c) for c in ("uuid", "type", "subtype", "street", "city", "country", "description")],
        J.number_member(place, "x").alias("lon"), J.number_member(place, "y").alias("lat"),
        F.when(reported_ms.between(*_MS_OF_YEARS_1_TO_9999), F.timestamp_millis(reported_ms)).alias("reported_at"),
        *[J.whole_member(doc, c).alias(c) for c in ("reliability", "confidence", "thumbs_up")])


def unreadable_alerts(stored: DataFrame) -> DataFrame:
    """Stored rows whose document is not exactly one JSON object, unchanged."""
    return stored.filter(J.parse_object(F.col("doc")).isNull())


def strip_stored_comments(stored: DataFrame) -> DataFrame:
    """Readable documents without their top-level ``comments`` member."""
    return (stored.select("alert_key", J.present(J.parse_object(F.col("doc"))).alias("_v"))
            .select("alert_key", J.without_members(F.col("_v"), "comments").alias("doc"),
                    J.has_member(F.col("_v"), "comments").alias("had_comments")))


def export_alerts_json(stored: DataFrame) -> DataFrame:
    """Readable documents as JSON text with ``_id`` set to the key string."""
    doc = stored_document(F.col("doc"), F.col("alert_key"))
    return (stored.select("alert_key", J.present(doc).alias("_v"))
            .select("alert_key", F.to_json(F.col("_v")).alias("json")))


def check_cache_entries(cache: DataFrame, stored: DataFrame) -> DataFrame:
    """Per snapshot entry: the alert it names, whether it parses, is stored, is stale."""
    entries = cache.select("cache_key", key_from_cache_key(F.col("cache_key")).alias("alert_key"),
                           cached_document(F.col("value")).alias("_cached"))
    raw = stored.select("alert_key", F.lit(True).alias("_in_store"), F.col("doc").alias("_text"))
    joined = entries.join(raw, "alert_key", "left").withColumn(
        "_stored", stored_document(F.col("_text"), F.col("alert_key")))
    valid_json = F.col("_cached").isNotNull()
    in_store = F.col("_in_store").isNotNull()
    cached_as_stored = J.with_string_id(F.col("_cached"), F.col("alert_key"))
    stale = F.when(valid_json & in_store & F.col("_stored").isNotNull(),
                   J.canonical_json(cached_as_stored) != J.canonical_json(F.col("_stored")))
    return joined.select("cache_key", "alert_key", valid_json.alias("valid_json"),
                         in_store.alias("in_store"), stale.alias("stale"))
