"""The toxicity lexicon: folding, matching against a plain search, and accuracy on documents it has not seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm.toxicity import Lexicon, fold, matches, measures, score_documents, train


def test_folding():
    assert fold("Tr4sh\nТRАSН!") == " trash trash  "  # the second word has Cyrillic letters
    assert fold("l\u200bo\u00ads3r") == " loser "
    assert fold("") == "  "


def plain_matches(text, terms, exceptions):
    spans = [(i, i + len(e)) for e in exceptions for i in range(len(text)) if text.startswith(e, i)]
    return sorted(n for n, t in enumerate(terms) for i in range(len(text)) if text.startswith(t, i)
                  and not any(a <= i and i + len(t) <= b for a, b in spans))


@pytest.mark.parametrize("seed", range(40))
def test_matches_are_those_of_a_plain_search(seed):
    rng = random.Random(seed)
    piece = lambda n: "".join(rng.choice("ab ") for _ in range(n))
    terms = {piece(rng.randint(1, 4)): 1.0 for _ in range(4)}
    exceptions = tuple({piece(rng.randint(3, 7)) for _ in range(3)} - set(terms))
    text = piece(60)
    assert sorted(matches(text, Lexicon(terms, exceptions).automaton())) == plain_matches(text, terms, exceptions)


def test_a_longer_text_dilutes_matches():
    lexicon = Lexicon({" troll": 5.0}, (" trolley ",))
    score = lambda text: lexicon.score(np.array([measures(text, lexicon, lexicon.automaton())]))[0]
    assert score("you troll") > score("you troll " + "and so on " * 500) > score("you took the trolley")


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: every fourth is insulting, in two vocabularies, partly disguised."""
    rng, rows = random.Random(1), []
    plain = ["".join(rng.choice("aeioumnrstl") for _ in range(rng.randint(2, 8))) for _ in range(600)] + ["grubby"] * 20
    for i in range(1200):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 300))]
        if i % 4 == 0:
            bad = rng.choice([["grubworm", "gr0bian", "GRUBWORM!"], ["fiesling", "f1esling"]])
            for at in range(0, len(words), 25):
                words[at] = rng.choice(bad)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_unseen_documents(corpus):
    held_out = F.col("doc_id") % 3 == 1
    scored = score_documents(corpus, train(corpus.select("doc_id", "text"), corpus.filter(~held_out)))
    wrong = scored.join(corpus, "doc_id").filter(held_out & (F.col("predicted") != F.col("toxic")))
    assert wrong.count() <= 4


def test_odd_rows(spark, corpus):
    odd = spark.createDataFrame([(1, None, 0.1), (2, "", 0.1), (None, "fiesling fiesling", 0.1), (4, "x " * 300_000, 0.1),
                                 (4, "x " * 300_000, 0.1), (5, " \n", None)], "doc_id long, text string, score double")
    lexicon = train(corpus, corpus.select("doc_id", "toxic").unionByName(
        spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int")))
    rows = score_documents(odd, lexicon).collect()
    assert sorted((r.doc_id or 0, r.predicted) for r in rows) == [(0, 1), (1, 0), (2, 0), (4, 0), (4, 0), (5, 0)]
    assert all(0 <= r.score <= 1 for r in rows)
    assert score_documents(odd.limit(0), lexicon).count() == 0


def test_without_both_kinds_nothing_is_toxic(corpus):
    lexicon = train(corpus, corpus.filter("toxic = 0"))
    assert lexicon.terms == {} and score_documents(corpus, lexicon).filter("predicted = 1").count() == 0
