"""The filter audit against applying every order of filters document by document."""

from itertools import permutations

import pytest

from roadwatch.llm.filter_audit import audit_filters

# Made-up texts: short, repetitive, shouting, with symbols, copied, empty, very long.
PROSE = " ".join(f"word{i}" for i in range(250))
TEXTS = [PROSE, PROSE, "short text", "SHORT TEXT", "a " * 300, "A# " * 300, "", None, " \t\n", PROSE + " #",
         PROSE.upper(), "same same", "same same", " x  y", PROSE + " end" * 40_000, "B" * 4 + PROSE, None]


def fails(text: str, copied: bool) -> set[str]:
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
             "D": any(c in "#$%&*|" for c in text), "E": copied}
    return {name for name, failed in tests.items() if failed}


def expected(docs, labels):
    texts = [(i, t or "") for i, t, _ in docs]
    failing = {i: fails(t, any(j < i and u == t for j, u in texts)) for i, t in texts}
    parts = {}
    for i, _, lang in docs:
        parts.setdefault(lang or "", []).append(i)
    rows, shares = {}, {}
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                lost = {i for i in left if f in failing[i]}
                left -= lost
                shares[part, f] = shares.get((part, f), 0) + len(lost)
                rows[part, "".join(order), step] = (
                    len(left), len(lost), sum(f in failing[i] for i in ids) - len(lost),
                    sum(failing[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in lost), sum(labels.get(i, (0, 0))[1] == 1 for i in lost))
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


@pytest.fixture(scope="module")
def inputs():
    langs = ["en", "de", None, ""]
    docs = [(i * 7 % 101, t, langs[i % 4 if i % 3 else 0]) for i, t in enumerate(TEXTS)]
    return docs, {i: (n % 2, n % 3 // 2) for n, (i, _, _) in enumerate(docs) if n % 5}


def test_every_order_is_as_if_applied(spark, inputs):
    docs, labels = inputs
    got = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                        spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))
    rows = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}
    assert rows == expected(docs, labels)
    assert len(rows) == 3 * 120 * 5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "x", "en", 5), (1, "x", "en", 5), (None, "x", "en", 5), (2, "x", "en", 5)],
                                 "doc_id long, text string, lang string, part int")
    labels = spark.createDataFrame([(1, 1, None), (1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    row = audit_filters(docs, labels).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (row.removed, row.kept, row.good_lost) == (1, 3, 0)
    assert audit_filters(docs, labels).filter("filter_order = 'ABCDE' AND step = 1").first().toxic_lost == 2
    assert audit_filters(docs.limit(0), labels).count() == 0
