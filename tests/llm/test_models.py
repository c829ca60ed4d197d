"""Models are judged on rows they have not seen; small rules against plain restatements."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import dom, main_text, order_minhash, pseudo_likelihood, quality
from roadwatch.llm.page_layouts import sample_page


@pytest.fixture(scope="module")
def forest():
    return main_text.train(600)


def invented_text(rng, n):
    """Words of a small made-up language, with more frequent first words."""
    words = [a + b for a in ("ka", "lo", "mi", "tu") for b in ("ra", "sen", "t", "vi")]
    return " ".join(rng.choice(words, n, p=np.arange(16, 0, -1) / 136)) + "."


def test_main_text_of_unseen_layouts(forest):
    pages = [sample_page(seed) for seed in range(10_000, 10_150)]
    found = list(main_text.main_texts([html for html, _ in pages], forest))
    expected = ["\n".join(" ".join(line.split()) for line in text.split("\n")) for _, text in pages]
    assert np.mean([a == b for a, b in zip(found, expected)]) > 0.85


def test_main_text_edge_cases(spark, forest):
    article = "<article><p>One &amp;\n two&nbsp;<b>th</b>ree<br>four.<p>Five and six, seven.</article>"
    rows = [(1, "u", None, 1), (1, "u", None, 1), (2, None, "", 2), (None, "u", "plain words", 3), (4, "u", "<div" * 50, 4),
            (5, "u", f"<nav><ul><li><a href='/'>Home</a></ul></nav>{article}<footer>&copy; us</footer>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in main_text.extract(pages, forest).collect()}
    assert got[1].text == "" and got[1].n_chars == 0 and got[2].text == ""
    assert got[5].text == "One & two three four.\nFive and six, seven."
    assert main_text.extract(pages.limit(0), forest).count() == 0


def test_quality_on_held_out_rows(spark):
    rng = np.random.default_rng(1)
    good = [(i, invented_text(rng, 60), 1) for i in range(0, 80, 2)]
    bad = [(i, " | ".join(["BUY!!"] * 40), 0) for i in range(1, 41, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.train(rows.select("doc_id", "text"), rows.filter("doc_id < 30").select("doc_id", "quality"))
    scored = quality.score_documents(rows.select("doc_id", "text", F.lit(0).alias("score")), model).join(
        rows, "doc_id").filter("doc_id >= 30").collect()
    assert all(r.predicted == r.quality for r in scored)
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x" * 300_000)], "doc_id long, text string")
    assert quality.score_documents(odd, model).filter("score BETWEEN 0 AND 1").count() == 4
    assert quality.drop_low_quality(odd.limit(0), model).count() == 0
    untaught = quality.train(odd, rows.select("doc_id", "quality").limit(0))
    assert quality.drop_low_quality(odd, untaught).count() == 4


def test_quality_learns_from_every_label(spark):
    # Invented texts: the few bad ones come last in the order of hashed ids.
    ids = [r.id for r in spark.range(20_050).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "one two, three four." if at < 20_000 else "BUY!! BUY!! | 100 %", int(at < 20_000)) for at, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = quality.score_documents(docs, model).join(docs.select("doc_id", "quality"), "doc_id")
    assert scored.filter("predicted <> quality").count() == 0


def test_quality_weighs_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, invented_text(rng, int(rng.integers(5, 90))) + " | 7" * int(rng.integers(0, 6)), int(rng.random() < 0.6)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.select("doc_id", "quality"))
    x = (np.array([quality.features(text) for _, text, _ in rows]) - model.mean) / model.scale
    good = np.array([q for *_, q in rows], bool)
    gaps = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ model.weights))) / len(gaps) - 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3
    assert (model.score((x * model.scale) + model.mean) < quality.CUT).sum() == (~good).sum()


def test_paragraphs_of_long_articles_have_siblings():
    page = dom.parse("<article>" + "\n".join(f"<p>Paragraph {i}.</p>" for i in range(400)) + "</article>")
    rows = dom.measures(dom.blocks_of(page))[2:]
    assert [r[-4:-2] + r[-1:] for r in rows] == [[400, i / 399, 1] for i in range(400)]


def test_likelihood_prefers_text_like_the_corpus(spark):
    rng = np.random.default_rng(2)
    rows = [(i, invented_text(rng, 200)) for i in range(60)] + [(100, "?? 17 ZZZ !! " * 40), (101, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(docs).collect()}
    assert got[101].per_word is None and got[101].log_likelihood == 0 and got[None].n_words == 0
    assert got[5].n_words == 200 and got[5].log_likelihood < 0
    assert min(got[i].per_word for i in range(60)) > got[100].per_word
    assert pseudo_likelihood.score_documents(docs.limit(0)).count() == 0


def test_likelihood_tells_rare_words_apart(spark):
    # Invented words: both texts have the same classes in the same order, but the words of the second occur only there.
    rng = np.random.default_rng(5)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    words = ["".join(rng.choice(letters, 6)) for _ in range(600)]
    often, rare = words[:pseudo_likelihood.FREQUENT], words[pseudo_likelihood.FREQUENT:]
    rows = [(i, " ".join(rng.permutation(3 * often + rare))) for i in range(12)]
    rows += [(100, " ".join(rare)), (101, " ".join("".join(rng.choice(letters, 6)) for _ in rare))]
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100].per_word > got[101].per_word + 1


def test_common_words_score_like_rare_ones(spark, monkeypatch):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400)]  # invented words
    rows = [(i, " ".join(rng.choice(words, 300))) for i in range(8)] + [(8, None), (9, " \t")]
    docs, scores = spark.createDataFrame(rows, "doc_id long, text string"), []
    for part in (0, 1):  # every word known to all tasks, or none
        monkeypatch.setattr(pseudo_likelihood, "COMMON_PART", part)
        scores.append({r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_documents(docs).collect()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-6) and len(scores[0]) == 10


def test_words_are_split_at_ascii_white_space(monkeypatch):
    texts = ["", " a  b\n", "\t", "c\x0bd\x0c e", "f\xa0g\x1ch \u2003", "", "i"]
    for size in (1, 8 << 20):
        monkeypatch.setattr(pseudo_likelihood, "_TEXT_BYTES", size)
        found = [[] for _ in texts]
        for start, lengths, words in pseudo_likelihood.split_words(pa.array(texts)):
            ends = np.cumsum(lengths)
            for i, (end, n) in enumerate(zip(ends, lengths), start):
                found[i] += words[end - n:end].to_pylist()
        assert found == [t.encode().split() for t in texts]


def test_training_predicts_every_word():
    for n in (1, 2, 7, 40):
        seen = [i for number in range(pseudo_likelihood.PASSES) for i in range(n)[pseudo_likelihood.targets(number)]]
        assert sorted(seen) == list(range(n))


def test_likelihood_sums_log_probabilities():
    weights, classes = pseudo_likelihood.first_weights(3), np.array([3, 7, 7, 250])
    sides, out, bias = pseudo_likelihood.unpack(weights)
    gap, total = pseudo_likelihood.GAP, 0.0
    padded = [gap, gap, *classes, gap, gap]
    for i, word in enumerate(classes, 2):
        hidden = np.tanh(sum(side[padded[i + s]] for side, s in zip(sides, pseudo_likelihood.SIDES)))
        scores = np.exp(hidden @ out + bias)
        total += np.log(scores[word] / scores.sum())
    assert pseudo_likelihood.log_likelihood(weights, classes) == pytest.approx(total, rel=1e-4)


def test_order_minhash_compares_edits_and_neighbours(spark):
    rng = np.random.default_rng(4)
    texts = {i: invented_text(rng, 300) + str(i) for i in range(0, 90, 3)} | {91: "", 92: "one"}
    rows = [*texts.items(), (95, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("x"))
    got = {r.doc_id: r for r in order_minhash.compare_with_edits(docs).collect()}
    order = sorted(texts | {95: ""}, reverse=True)
    texts[95] = ""
    assert sorted(got, reverse=True) == order
    for doc, after in zip(order, order[1:] + order[:1]):
        changed = order_minhash.edited(texts[doc], texts[after])
        own, new = order_minhash.sketch(texts[doc]), order_minhash.sketch(changed)
        assert got[doc].n_chars == len(texts[doc])
        assert got[doc].near_edited == order_minhash.likeness(own, new)
        assert got[doc].near_next == order_minhash.likeness(own, order_minhash.sketch(texts[after]))
    assert order_minhash.compare_with_edits(docs.limit(0)).count() == 0


def test_order_minhash_sees_order_and_repeats():
    words = [f"w{i}" for i in range(400)]
    text, turned = " ".join(words), " ".join(words[200:] + words[:200])
    a = order_minhash.sketch(text)
    assert order_minhash.likeness(a, order_minhash.sketch(text)) == 1
    assert 0.2 < order_minhash.likeness(a, order_minhash.sketch(turned)) < 0.8
    assert order_minhash.likeness(a, order_minhash.sketch(text + " " + text)) < 0.8
