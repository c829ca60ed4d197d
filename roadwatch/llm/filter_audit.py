"""What each document filter removes, alone, in order and in every combination.

Five filters judge every text on their own.  A document's failures form a set
of filters, so all questions about their order follow from a histogram of at
most 32 failure sets per part of the corpus: a group of filters removes the
documents whose set meets the group.

A filter's fair share of the removals is its Shapley value, read from the
Hart-Mas-Colell potential of that removal game: the potential of a group is
its removals plus the potentials of the group without each member, divided by
its size.  A filter's share is the potential of all filters minus the
potential without it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import saved, text_or_empty

FILTERS = "ABCDE"
_SETS = 1 << len(FILTERS)
_ORDERS = factorial(len(FILTERS))
_SPACE = r"[\x20\x09-\x0D]+"
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """Bits of the filters that ``text`` fails on its own: 1 short (under 200 words), 2 repetitive (under half
    of its words distinct), 4 shouting (over 3 % capitals A-Z), 8 symbols (any of ``#$%&*|``)."""
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [n < 200, 100 * distinct < 50 * n, 100 * capitals.cast("long") > 3 * F.char_length(text).cast("long"),
             text.rlike(r"[#$%&*|]")]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (bits as in :func:`text_failures`, and 16 for a copy), ``docs``, ``good``, ``toxic``.

    A copy is a text that also stands in a document with a smaller ``doc_id``, in whatever part.
    """
    text = text_or_empty()
    rows = saved(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                             F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed")),
                 "text_failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = (labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))
            .agg(F.count(F.lit(1)).alias("docs"), F.count_if(F.col("quality") == 1).alias("good"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")))


def removals(counts: np.ndarray) -> np.ndarray:
    """Documents removed by every group of filters, from ``counts`` by failure set."""
    sets = np.arange(_SETS)
    return (sets[:, None] & sets[None, :] != 0) @ counts


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of every group of filters, times 120, which makes all of them whole numbers."""
    out = np.zeros(_SETS, np.int64)
    for group in range(1, _SETS):
        members = [1 << i for i in range(len(FILTERS)) if group >> i & 1]
        out[group] = (_ORDERS * removed[group] + sum(out[group ^ m] for m in members)) // len(members)
    return out


def order_report(part: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its rows of :func:`failure_counts`."""
    counts = np.zeros((_SETS, 3), np.int64)
    np.add.at(counts, part["failed"].to_numpy(), part[["docs", "good", "toxic"]].to_numpy(np.int64))
    removed, total, everything = removals(counts), counts[:, 0].sum(), _SETS - 1
    potential, rows = potentials(removed[:, 0]), []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, at in enumerate(order, 1):
            after = before | 1 << at
            lost, good, toxic = removed[after] - removed[before]
            rows.append((part["part"].iloc[0], "".join(FILTERS[i] for i in order), step, total - removed[after, 0], lost,
                         removed[1 << at, 0] - lost, counts[1 << at, 0], good, toxic,
                         potential[everything] - potential[everything ^ 1 << at]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _REPORT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five text filters interact in every part (``lang``) of ``docs``, for all 120 orders.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` (0 or 1).  The filters, by letter: A under 200
    words, B under half of the words distinct, C over 3 % capitals, D a symbol of
    ``#$%&*|``, E a copy of a document with a smaller ``doc_id``.  Words are
    separated by ASCII white space.

    Returns one row per ``part``, ``filter_order`` and ``step``: the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter
    but removed earlier), ``unique_fails`` (failing no other filter), the removed
    ones labelled good or toxic (``good_lost``, ``toxic_lost``) and ``shapley``, the
    filter's removals summed over all orders.

    A NULL text is empty, a NULL ``lang`` is the part ``""``.  Rows that repeat a
    ``doc_id`` each count and are no copies of each other; a row without ``doc_id``
    is never a copy.  A document with several label rows has every label that one
    of them gives it.  An empty table gives no rows; other columns are ignored.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(order_report, _REPORT)
