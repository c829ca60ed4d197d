"""Exact de-duplication of documents with a two-pass Bloom filter.

Two texts are equal when nothing but white space tells them apart.  The first
pass sets the filter's bits from every text hash and keeps the bits that more
than one row has set.  The second pass looks each row up: a row with an unset
bit has no copy anywhere and passes straight through; only the rest, true
copies and a few chance hits, are shuffled by hash and compared exactly.

The filter is a table of 64-bit words.  It has 16 bits per row, but at most
``MAX_FILTER_BITS``, so the copy sent to executors never exceeds 2**20 rows.
Beyond that size chance hits grow more common: more rows are shuffled, and the
result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import saved, text_or_empty

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MAX_FILTER_BITS = 2 ** 26
_PROBES = ("probe_1", "probe_2")


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of ``text`` without white space, in UTF-8."""
    return F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)


def repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """The filter after the first pass: ``word``, ``set_bits`` with the bits that two or more rows set."""
    probes = digests.select(F.explode(F.array(*_positions(bits))).alias("position"))
    shared = probes.groupBy("position").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    bit = F.expr("shiftleft(1L, cast(position % 64 AS int))")
    return (shared.groupBy(F.expr("position div 64").alias("word"))
            .agg(F.bit_or(bit).alias("set_bits")))


def _positions(bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64("text_sha256", F.lit(i)), F.lit(bits)) for i in range(len(_PROBES))]


def mark_possible_copies(rows: DataFrame, filter_words: DataFrame, bits: int) -> DataFrame:
    """``rows`` plus ``may_repeat``: false only where no other row has the same ``text_sha256``."""
    hits = F.lit(True)
    for probe, position in zip(_PROBES, _positions(bits)):
        words = filter_words.select(F.col("word").alias(f"{probe}_word"), F.col("set_bits").alias(f"{probe}_bits"))
        rows = (rows.withColumn(probe, position)
                .withColumn(f"{probe}_word", F.expr(f"{probe} div 64"))
                .join(F.broadcast(words), f"{probe}_word", "left"))
        hits = hits & F.expr(f"coalesce(getbit({probe}_bits, cast({probe} % 64 AS int)), 0) = 1")
    return (rows.withColumn("may_repeat", hits)
            .drop(*_PROBES, *[f"{p}_{x}" for p in _PROBES for x in ("word", "bits")]))


def _digests(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.char_length(text).cast("long").alias("n_chars"), text_digest(text).alias("text_sha256"))
    return saved(rows.withColumn("row", F.monotonically_increasing_id()), "text_digests")


def _filter(digests: DataFrame) -> tuple[DataFrame, int]:
    bits = 64
    while bits < min(16 * digests.count(), MAX_FILTER_BITS):
        bits *= 2
    return saved(repeated_bits(digests, bits), "repeated_bits"), bits


def _groups(repeats: DataFrame) -> DataFrame:
    """One row per repeated text: which row stays, and how many rows hold the text."""
    rank = F.struct("n_chars", F.col("doc_id").isNotNull().alias("has_id"),
                    F.bitwise_not("doc_id").alias("low_id"), F.bitwise_not("row").alias("low_row"), "doc_id", "row")
    return (repeats.groupBy("text_sha256")
            .agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"),
                    F.col("best.row").alias("keep_row"), F.col("best.n_chars").alias("keep_chars")))


def match_copies(docs: DataFrame) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id``, ``text``) whether it stays.

    Returns ``doc_id``, ``keep_id`` (the document that stays for this text),
    ``group_size``, ``kept`` and ``text_sha256``.  Of equal texts the longest
    original stays, then the smallest ``doc_id``; a row without ``doc_id``
    stays only if no row of its group has one.  A NULL text is an empty text.
    Of rows that repeat both ``doc_id`` and text exactly one is kept.  Other
    columns are ignored; an empty table gives an empty result.
    """
    digests = _digests(docs)
    marked = mark_possible_copies(digests, *_filter(digests))
    single = marked.filter(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    repeats = marked.filter("may_repeat")
    groups = saved(_groups(repeats), "copy_groups")
    grouped = repeats.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    return single.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, chosen as in :func:`match_copies`; columns unchanged.

    Rows whose text is unique are not shuffled.
    """
    digests = _digests(docs)
    words, bits = _filter(digests)
    groups = saved(_groups(mark_possible_copies(digests, words, bits).filter("may_repeat")), "copy_groups")
    text = text_or_empty()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       F.char_length(text).cast("long").alias("n_chars"), text_digest(text).alias("text_sha256"))
    marked = mark_possible_copies(rows, words, bits)
    single = marked.filter(~F.col("may_repeat")).select("doc")
    best = marked.filter("may_repeat").join(
        groups.select("text_sha256", F.col("keep_chars").alias("n_chars"), "keep_id"), ["text_sha256", "n_chars"])
    best = best.filter(F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["text_sha256"])
    return single.unionByName(best.select("doc")).select("doc.*")
