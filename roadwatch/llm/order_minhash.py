"""Document fingerprints that follow edit distance: Order MinHash.

Each of ``SKETCHES`` random orders picks the two smallest word pairs of a text.
Repeated pairs are numbered, so that a text that says something twice differs
from one that says it once.  The two picks are then hashed in the order in
which they stand in the text: moving a passage changes the fingerprint, which
a plain MinHash would not notice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import in_small_batches, text_or_empty
from roadwatch.llm.word_runs import mixed, run_hashes, word_hashes, words_of
from roadwatch.operators.running import with_range

SKETCHES = 64
KMER_WORDS = 2
PICKS = 2
_COLUMNS = 8192
_ORDERS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64), np.uint64(7)) | np.uint64(1)


def numbered(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with the number of equal ones before it."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    at = np.arange(len(kmers))
    out = np.empty_like(kmers)
    out[order] = mixed(ranked, (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64))
    return out


def sketch(text: str) -> np.ndarray:
    """``SKETCHES`` numbers of 16 bits; all zero for a text without words."""
    words = words_of(text)
    if not words:
        return np.zeros(SKETCHES, np.uint16)
    values = numbered(run_hashes(word_hashes(words), min(KMER_WORDS, len(words))))
    ranks, places = [], []
    for at in range(0, len(values), _COLUMNS):
        drawn = values[at:at + _COLUMNS] * _ORDERS[:, None]
        picks = min(PICKS, drawn.shape[1])
        best = np.argpartition(drawn, picks - 1, axis=1)[:, :picks]
        ranks.append(np.take_along_axis(drawn, best, 1))
        places.append(best + at)
    rank, place = np.hstack(ranks), np.hstack(places)
    picks = min(PICKS, place.shape[1])
    place = np.sort(np.take_along_axis(place, np.argpartition(rank, picks - 1, axis=1)[:, :picks], 1), axis=1)
    pair = mixed(values[place[:, 0]], values[place[:, -1]])
    return (pair >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal numbers in two sketches: 1 for equal texts, near 0 for unrelated ones."""
    return float((a == b).mean())


def edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the one after it; ``guest`` rows only end their part."""
    last = None
    for batch in batches:
        rows = []
        for part, guest, doc_id, text in zip(batch["part"], batch["guest"], batch["id"], batch["text"]):
            own = sketch(text)
            if last and last[0] == part:
                _, before_id, before, print_ = last
                changed = edited(before, text)
                new = sketch(changed)
                rows.append((before_id, len(before), hashlib.sha256(changed.encode()).hexdigest(),
                             print_.astype(">u2").tobytes().hex(), new.astype(">u2").tobytes().hex(),
                             likeness(print_, new), likeness(print_, own)))
            last = None if guest else (part, doc_id, text, own)
        yield pd.DataFrame(rows, columns=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                          "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and a version of it whose second half comes from the next document.

    The next document is the one with the next smaller ``doc_id``; after the last
    comes the first.  Rows without ``doc_id`` come last, and rows that share one
    stand together in the order of their texts.  NULL texts are empty.

    Documents are dealt out in ranges of ``doc_id``.  The first one of a range is
    also sent to the range before, whose last document needs it.
    """
    spark = docs.sparkSession
    n_parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    rows = with_range(rows, "doc_id", n_parts, "part")
    # One row per range: where the first document of each range is needed again.
    tops = sorted(tuple(r) for r in rows.groupBy("part").agg(F.max("doc_id")).collect())
    follows = [(top, before) for (_, top), (before, _) in zip(tops, tops[1:] + tops[:1])]
    follows = spark.createDataFrame(follows, "top long, needed_in int")
    sent = rows.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("top")), "left").select(
        "doc_id", "text", F.explode(F.array(F.struct("part", F.lit(False).alias("guest")),
                                            F.struct(F.col("needed_in").alias("part"), F.lit(True).alias("guest")))).alias("to"))
    sent = sent.select("to.part", "to.guest", "doc_id", "text").filter("part IS NOT NULL")
    sent = sent.repartition(n_parts // 4, "part").sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text")
    compared = sent.select("part", "guest", F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(
        _compare, "id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
    return compared.withColumn("doc_id", F.col("id").cast("long")).select("doc_id", *compared.columns[1:])
