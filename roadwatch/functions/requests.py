"""Expressions over lookup requests and their logged answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CACHE_PREFIX = "event:"


def outcome(status: Column, source: Column) -> Column:
    """'hit' (200 from the cache), 'miss' (any other 200), 'error' or 'failed'.

    The source is compared exactly, so NULL, 'unknown' or 'Cache' are misses;
    a NULL status means no response came.
    """
    return (F.when(status.isNull(), F.lit("failed"))
            .when(status == 200,
                  F.when(source.eqNullSafe(F.lit("cache")), F.lit("hit")).otherwise(F.lit("miss")))
            .otherwise(F.lit("error")))


def is_valid_key(key: Column) -> Column:
    """A key the service looks up: neither NULL nor empty (spaces are valid)."""
    return F.coalesce(key != F.lit(""), F.lit(False))


def rate_bp(part: Column, total: Column) -> Column:
    """10000 * part / total rounded half up, in integer arithmetic; NULL for 0."""
    total = F.nullif(total, F.lit(0)).cast("decimal(38,0)")
    numerator = F.lit(20000).cast("decimal(38,0)") * part.cast("decimal(38,0)") + total
    return F.call_function("div", numerator, F.lit(2) * total)


def key_from_cache_key(cache_key_col: Column) -> Column:
    """The alert key named by a cache key, or NULL when the prefix is not
    exactly 'event:' or nothing follows it."""
    rest = F.substring(cache_key_col, len(CACHE_PREFIX) + 1, 1 << 30)
    return F.when(cache_key_col.startswith(CACHE_PREFIX) & (F.length(rest) > 0), rest)


def seeded_hash(seed, salt: str, *parts: Column) -> Column:
    """Hex md5 of seed, salt and key parts: a repeatable uniform draw per row."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[p.cast("string") for p in parts]))


def seeded_int(lo: int, hi: int, seed, salt: str, *parts: Column) -> Column:
    """Integer uniform over [lo, hi] drawn from :func:`seeded_hash`."""
    h = F.conv(F.substring(seeded_hash(seed, salt, *parts), 1, 12), 16, 10).cast("bigint")
    return (F.lit(lo) + h % F.lit(hi - lo + 1)).cast("int")
