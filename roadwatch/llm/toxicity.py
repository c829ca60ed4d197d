"""Toxic language, found with a weighted lexicon of word beginnings.

Texts are folded first: lower case; digits and signs that stand for letters
("tr4sh") and letters that look like Latin ones are replaced; punctuation
becomes a space, so that a term starting with a space matches only at the
beginning of a word.  An Aho-Corasick automaton then finds all terms in one pass.
Exception phrases are harmless wording that begins like a term; a match inside
one does not count.

The lexicon, its weights and its exceptions are learnt from labelled documents,
and so is the border: a document is judged by its weighted matches in relation
to its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import in_small_batches, saved, text_or_empty

#: Labelled documents used for training, at most, of either kind; more change the lexicon very little.
MAX_TRAINING_ROWS = 5_000
#: A score of this value or more means toxic.
CUT = 0.7
#: Lengths of word beginnings that can become terms.
TERM_LETTERS = range(3, 9)
#: A term stands in this many toxic training documents at least, and this many times as often as in others.
MIN_DOCS, MIN_RATIO = 5, 4.0
_MAX_TERMS, _MAX_EXCEPTIONS = 1_000, 5_000
_LEET = dict(zip("0134578@$", "oieastbas"))
#: Cyrillic and Greek letters whose small or capital form looks like a Latin letter.
_LOOKALIKES = (dict(zip("авсенікморѕтухјһ", "abcehikmopstyxjh", strict=True))
               | dict(zip("αβεηικμνορτυχ", "abehikmnoptyx", strict=True)))
#: Soft hyphen and characters without width.
_INVISIBLE = dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff", "")
_SPACES = dict.fromkeys("\t\n\v\f\r!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~", " ")
_FOLD = str.maketrans(_SPACES | _LEET | _LOOKALIKES | _INVISIBLE)


def fold(text: str) -> str:
    """``text`` as the automaton reads it, with a space at either end."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with weights, folded exception phrases, and how matches become a score.

    A leading space ties a phrase to the beginning of a word, a trailing one to its end.
    """

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    weights: tuple[float, ...] = (0.0, 2.0, 0.0, -2.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds terms with their number and exceptions with -1; None if there are no terms."""
        if not self.terms:
            return None
        phrases = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            phrases.add_word(term, (len(term), number))
        for phrase in self.exceptions:
            phrases.add_word(phrase, (len(phrase), -1))
        phrases.make_automaton()
        return phrases

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ np.array(self.weights), -60, 60)))


def matches(folded: str, automaton: ahocorasick.Automaton | None) -> list[int]:
    """Numbers of the terms in ``folded``, one per match that no exception phrase covers."""
    hits, start, end = [], 0, 0
    for last, (length, number) in automaton.iter(folded) if automaton else ():
        first = last - length
        if number >= 0:
            if first < start or last > end:
                hits.append((first, last, number))
            continue
        start, end, apart = first, last, []
        while hits and hits[-1][1] > start:
            hit = hits.pop()
            if hit[0] < start:
                apart.append(hit)
        hits += reversed(apart)
    return [number for _, _, number in hits]


def measures(text: str, lexicon: Lexicon, automaton: ahocorasick.Automaton | None) -> list[float]:
    """Weight of all matches, the same in relation to the length, how many terms differ, and a constant."""
    folded = fold(text)
    found, weights = matches(folded, automaton), list(lexicon.terms.values())
    total = sum(weights[number] for number in found)
    return [np.log1p(total), np.log1p(100 * total / (folded.count(" ") + 20)), np.log1p(len(set(found))), 1.0]


def _phrases(folded: str) -> set[str]:
    """Word beginnings, whole words and pairs of words of a text."""
    words = folded.split()
    distinct = set(words)
    return {f" {w[:k]}" for w in distinct for k in TERM_LETTERS if len(w) >= k} | {f" {w} " for w in distinct}


def _count_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(_phrases(fold(text)))
    for toxic, of_kind in enumerate(counts):
        yield pd.DataFrame({"phrase": list(of_kind), "bad": [n * toxic for n in of_kind.values()],
                            "fine": [n * (1 - toxic) for n in of_kind.values()]}, dtype=object)


def _training_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    kinds = [known.filter(F.col("toxic") == kind).orderBy(*order).limit(max_rows) for kind in (0, 1)]
    chosen = F.broadcast(kinds[0].unionByName(kinds[1]))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(chosen, "doc_id")
    return saved(texts.select("text", "toxic"), "toxicity_training")


def _choose_terms(counts: pd.DataFrame) -> dict[str, float]:
    """The most telling phrases, none of which begins like another, each as long as it can be without missing much."""
    rows, terms, seen = list(zip(counts["phrase"], counts["bad"], counts["weight"])), {}, []
    for phrase, bad, _ in rows:
        if not any(phrase.startswith(s) or s.startswith(phrase) for s in seen):
            seen.append(phrase)
            longer = [row for row in rows if row[0].startswith(phrase) and row[1] >= 0.95 * bad]
            term, _, weight = max(longer, key=lambda row: len(row[0]))
            terms[term] = float(weight)
    return terms


def fit_border(rows: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, ...]:
    """Logistic regression on :func:`measures`, moved so that the cut with the best F1 scores :data:`CUT`.

    ``share`` is the part of toxic documents among all labelled ones.
    """
    weights, ridge = np.zeros(rows.shape[1]), 1e-3 * np.eye(rows.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -60, 60)))
        slope = rows.T @ (toxic - guess) / len(rows) - ridge @ weights
        weights += np.linalg.solve((rows * (guess * (1 - guess))[:, None]).T @ rows / len(rows) + ridge, slope)
    strength = rows @ weights
    levels = np.unique(strength)
    bad, fine = np.sort(strength[toxic]), np.sort(strength[~toxic])
    caught = share * (1 - np.searchsorted(bad, levels) / len(bad))
    wrong = (1 - share) * (1 - np.searchsorted(fine, levels) / len(fine))
    best = int(np.argmax(2 * caught / (caught + wrong + share)))
    weights[-1] += np.log(CUT / (1 - CUT)) - (levels[best] + levels[max(best - 1, 0)]) / 2
    return tuple(weights.tolist())


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Lexicon:
    """Learn a lexicon from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``max_rows`` toxic and as many other documents are used, chosen by a
    hash of the id, so a re-run learns the same.  Rows with a NULL id or label
    teach nothing.  Without both kinds of document the lexicon is empty and no
    text is toxic.
    """
    texts = _training_texts(in_small_batches(docs), labels, max_rows)
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return Lexicon({})
    counts = (texts.mapInPandas(_count_phrases, "phrase string, bad long, fine long").groupBy("phrase")
              .agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine")))
    ratio = (F.col("bad") + 0.5) / (sizes[1] + 1) / ((F.col("fine") + 0.5) / (sizes[0] + 1))
    counts = saved(counts.filter(f"bad + fine >= {MIN_DOCS}").withColumn("weight", F.log(ratio)), "toxicity_phrases")
    telling = counts.filter((F.col("bad") >= MIN_DOCS) & (F.col("weight") >= float(np.log(MIN_RATIO))))
    terms = _choose_terms(telling.orderBy((F.col("bad") * F.sqrt("weight")).desc(), "phrase").limit(_MAX_TERMS).toPandas())
    if not terms:
        return Lexicon({})
    begins = [F.left("phrase", F.lit(k)).isin([t for t in terms if len(t) == k]) for k in {len(t) for t in terms}]
    harmless = counts.filter((F.col("weight") < 0) & F.col("phrase").endswith(" ") & reduce(or_, begins))
    rows = harmless.orderBy(F.col("fine").desc(), "phrase").limit(_MAX_EXCEPTIONS).select("phrase").collect()
    lexicon = Lexicon(terms, tuple(r.phrase for r in rows))

    def measure(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"x": [measures(t, lexicon, automaton) for t in batch["text"]], "toxic": batch["toxic"] > 0})

    got = texts.mapInPandas(measure, "x array<double>, toxic boolean").toPandas()
    rows = np.array(got["x"].tolist())
    order = np.lexsort(rows.T)
    totals = labels.filter("doc_id IS NOT NULL").agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0]
    return replace(lexicon, weights=fit_border(rows[order], got["toxic"].to_numpy(bool)[order], totals))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Score of ``text`` from 0 to 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            rows = np.array([measures(t, lexicon, automaton) for t in texts], float).reshape(len(texts), 4)
            yield pd.Series(lexicon.score(rows))

    return of_texts(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1: toxic) for every row of ``docs`` (``doc_id``, ``text``).

    Repeated rows are scored each, a NULL text counts as empty, other columns are ignored.
    """
    scored = in_small_batches(docs).select("doc_id", toxicity_score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
