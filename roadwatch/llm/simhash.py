"""Near-duplicate documents by SimHash, searched through the anchor points of a covering code.

A text's fingerprint has 64 bits; texts whose fingerprints differ in few bits
are near copies.  Two fingerprints within three bits agree in at least one
32-bit half up to a single bit.  The anchors of a half are the words of a
Hamming code over 31 of its bits with the last bit left free: every half lies
within one bit of an anchor (the covering radius).  Each fingerprint is filed
at its nearest anchor and sent to every anchor within radius plus threshold,
two bits, so that any two close fingerprints meet at one, where they are
compared in full.  There are 2**27 anchors per half.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.components import components, spanning_links
from roadwatch.llm.tables import in_small_batches, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_ROWS = 1 << 16
_FREE_BIT = 1 << 31


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` as a signed 64-bit number.

    Letters A-Z count as lower case; words are separated by ASCII white space.
    A text with fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    ones, n = np.zeros(64, np.int64), len(words) - k + 1
    for at in range(0, n, _ROWS):
        spans = zip(starts[at:min(at + _ROWS, n)].tolist(), ends[at + k - 1:at + k - 1 + _ROWS].tolist())
        hashes = b"".join([digest(joined[a:b], _SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`fingerprint`; NULL counts as empty."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(F.coalesce(text, F.lit("")))


def _anchor_flips() -> list[list[int]]:
    """For each syndrome of the Hamming code: the bits to flip to reach its anchors, nearest first."""
    flips = []
    for syndrome in range(32):
        nearest = 1 << (syndrome - 1) if syndrome else 0
        pairs = [(1 << (i - 1)) | (1 << ((i ^ syndrome) - 1)) for i in range(1, 32) if syndrome and i < i ^ syndrome]
        flips.append([nearest, nearest | _FREE_BIT, *pairs])
    return flips


def _anchors(half: Column, number: int) -> Column:
    """All anchors near ``half`` (32 bits), the nearest first."""
    syndrome = F.lit(0)
    for k in range(5):
        covered = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        syndrome = syndrome + F.bit_count(half.bitwiseAND(F.lit(covered))) % 2 * (1 << k)
    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in _anchor_flips()])
    return F.transform(F.get(table, syndrome), lambda flip: half.bitwiseXOR(flip) + F.lit(number << 32))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of distinct fingerprints within ``max_bits`` (at most 3): ``node`` > ``root``, possibly repeated.

    ``prints`` has one row per fingerprint, in column ``fingerprint``.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover distances up to {MAX_BITS} bits")
    halves = [F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(2 ** 32 - 1))]
    near = F.concat(*[_anchors(half, i) for i, half in enumerate(halves)])
    home = F.array(*[F.get(_anchors(half, i), F.lit(0)) for i, half in enumerate(halves)])
    filed = prints.select(F.explode(home).alias("anchor"), F.col("fingerprint").alias("root"))
    sent = prints.select(F.explode(near).alias("anchor"), F.col("fingerprint").alias("node"))
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("root")))
    return sent.join(filed, "anchor").filter((F.col("node") > F.col("root")) & (distance <= max_bits)).drop("anchor")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` of the group.  NULL texts count
    as empty, and all texts without words share fingerprint zero.  A row without
    ``doc_id`` belongs to its group but never names it; ``component_id`` is NULL
    if no row of the group has an id.  Other columns are ignored.
    """
    rows = saved(in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"),
                             fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = components(spanning_links(close_pairs(prints.select("fingerprint"), max_bits)))
    grouped = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(grouped.join(names, "root").select("fingerprint", "component_id"), "named_fingerprints")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-copy group, the one with the smallest ``doc_id``.

    Columns stay as they are.  Rows that repeat the kept ``doc_id`` are the same
    document and stay with it; rows without ``doc_id`` cannot be told apart and stay.
    """
    groups = near_copies(docs, shingle_words, max_bits)
    dropped = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
