"""Removal of long passages that repeat across documents, by hashes of word runs in tables.

Prefixes of ten words are sampled first: one is chosen if it has the smallest
hash in some window of 50 words, so every window has a chosen prefix, the same
one wherever the window occurs.  Only windows around a prefix that documents
share are hashed whole.  A window with the same hash in several documents is a
repeat, and its smallest document keeps the passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import in_small_batches, saved, text_or_empty
from roadwatch.llm.word_runs import run_hashes, run_values, word_hashes, words_of

WINDOW_WORDS = 50
PREFIX_WORDS = 10
_KEY = ["doc_id", "version"]


def sampled_prefixes(hashes: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """Hashes of the prefixes chosen for a text: at least one within every window."""
    prefixes, span = run_hashes(hashes, PREFIX_WORDS), window - PREFIX_WORDS + 1
    lowest = run_values(prefixes, span, np.minimum)
    if not len(lowest):
        return prefixes[:0]
    edge = np.zeros(span - 1, np.uint64)
    return np.unique(prefixes[prefixes == run_values(np.concatenate([edge, lowest, edge]), span, np.maximum)])


def windows_with(hashes: np.ndarray, shared: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """Starts of the windows that contain a prefix of ``shared``."""
    found = np.isin(run_hashes(hashes, PREFIX_WORDS), shared).astype(np.uint8)
    return np.flatnonzero(run_values(found, window - PREFIX_WORDS + 1, np.maximum))


def without_windows(words: list[bytes], starts: np.ndarray, window: int = WINDOW_WORDS) -> list[bytes]:
    """``words`` without those covered by a window of ``starts``."""
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _overview(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = words_of(text)
            chosen = sampled_prefixes(word_hashes(words)) if len(words) >= WINDOW_WORDS else np.zeros(0, np.uint64)
            rows.append((len(words), hashlib.sha256(b" ".join(words)).hexdigest(), _signed(chosen)))
        more = pd.DataFrame(rows, columns=["n_words", "text_sha256", "prefixes"], index=batch.index)
        yield pd.concat([batch[["id", "version"]], more], axis=1)


def _lengthen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, version, text, shared in batch.itertuples(index=False):
            hashes = word_hashes(words_of(text))
            starts = windows_with(hashes, np.asarray(shared, np.int64).view(np.uint64))
            yield pd.DataFrame({"doc_id": doc_id, "version": version, "start": starts.astype(np.int32),
                                "node": _signed(run_hashes(hashes, WINDOW_WORDS)[starts])})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, starts in zip(batch["text"], batch["starts"]):
            words = words_of(text)
            kept = without_windows(words, np.asarray(starts, np.int64))
            rows.append((b" ".join(kept).decode(), len(words) - len(kept)))
        yield pd.concat([batch[_KEY], pd.DataFrame(rows, columns=["text", "n_removed"], index=batch.index)], axis=1)


def _overviews(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: word count, checksum of its words and sampled prefixes."""
    texts = _texts(docs).select(F.col("doc_id").cast("string").alias("id"), "version", "text")
    rows = texts.mapInPandas(_overview, "id string, version long, n_words long, text_sha256 string, prefixes array<long>")
    return saved(rows.select(F.col("id").cast("long").alias("doc_id"), "version", "n_words", "text_sha256", "prefixes"),
                 "prefixes")


def _texts(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def _rewritten(docs: DataFrame, overviews: DataFrame) -> DataFrame:
    """The documents that lose words: ``doc_id``, ``version`` (hash of the old text), new ``text``, ``n_removed``."""
    first, last = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    leaves = overviews.filter("doc_id IS NOT NULL").select(*_KEY, F.explode("prefixes").alias("prefix")).distinct()
    inner = saved(leaves.groupBy("prefix").agg(first, last).filter("first_doc < last_doc").select("prefix"), "inner_nodes")
    shared = leaves.join(inner, "prefix").groupBy(*_KEY).agg(F.collect_list("prefix").alias("shared"))
    held = saved(_texts(docs).join(shared, _KEY).dropDuplicates(_KEY), "sharing_documents")
    suffixes = saved(held.select(*_KEY, "text", "shared").mapInPandas(
        _lengthen, "doc_id long, version long, start int, node long"), "suffixes")
    deep = saved(suffixes.groupBy("node").agg(first, last).filter("first_doc < last_doc").select("node", "first_doc"),
                 "repeats")
    covered = (suffixes.join(deep, "node").filter("doc_id > first_doc")
               .groupBy(*_KEY).agg(F.collect_list("start").alias("starts")))
    return held.select(*_KEY, "text").join(covered, _KEY).mapInPandas(
        _cut, "doc_id long, version long, text string, n_removed long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents that lose repeated passages: ``doc_id``, ``text`` (kept words, one space apart), ``n_removed``.

    A word goes if a window of 50 words around it also occurs in a document with
    a smaller ``doc_id``.  Windows are judged on the texts as given.  Rows without
    ``doc_id`` have no rank: they keep their words and take none from others.
    Rows that share a ``doc_id`` take nothing from each other.
    """
    return _rewritten(docs, _overviews(docs)).select("doc_id", "text", "n_removed")


def passage_report(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``n_words``, ``n_removed`` and ``kept_sha256`` of the words that remain."""
    overviews = _overviews(docs)
    changed = _rewritten(docs, overviews).select(*_KEY, "n_removed", F.sha2("text", 256).alias("new_sha256"))
    return overviews.drop("prefixes").join(changed, _KEY, "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("new_sha256", "text_sha256").alias("kept_sha256"))
