"""Score documents by masked pseudo-likelihood.

A small network sees the two words on either side of a gap and predicts the
word in it.  A document's score is the sum of the log-probabilities of all its
words, each predicted from both sides.

Words are mapped to 256 classes: the most frequent words of the whole corpus
have one each, and the others share classes by length and kind of characters.
The probability of a word in a shared class is that of the class times the
word's share of the class, from a table of all words of the corpus.  Texts are
split into words and mapped to classes once; training and scoring read the classes.
The network is trained by model averaging: every task passes over its
documents, starting from the same weights, and the results are averaged by the
number of words they saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import in_small_batches, saved, text_or_empty
from roadwatch.llm.word_runs import word_hashes

CLASSES = 256
_LENGTHS, _KINDS = 8, 6
FREQUENT = CLASSES - _LENGTHS * _KINDS
GAP = CLASSES  # stands beyond the ends of a text
SIDES = (-2, -1, 1, 2)
HIDDEN = 24
#: Each pass predicts every second word, the two together all.
PASSES = 2
_ROWS = 1024
_WORDS_COUNTED = 2_000_000
_TEXT_BYTES = 8 << 20
#: Words that make up at least this part of the corpus (so at most its inverse in number) are known to every task.
COMMON_PART = 1e-5
_SHAPES = [(len(SIDES), CLASSES + 1, HIDDEN), (HIDDEN, CLASSES), (CLASSES,)]
_ONES = np.ones(CLASSES, np.float32)
_BOUNDS = np.cumsum([0, *map(np.prod, _SHAPES)]).tolist()
_SIDE_STARTS = np.arange(len(SIDES))[:, None] * (CLASSES + 1)
#: Where the embeddings of all sides, one row per class, lie among the parameters.
_EMBEDDED = np.arange(_BOUNDS[1]).reshape(-1, HIDDEN)
_LOG2_E = np.float32(np.log2(np.e))


def shared_class(word: bytes) -> int:
    """Class of a word that is not among the frequent ones."""
    plain = word.strip(b".,;:!?\"'()")
    if plain.isalpha() and plain.islower():  # most words; the same as below, without decoding
        return FREQUENT + min(len(word) - 1, 2 * _LENGTHS - 1) // 2
    text = word.decode()
    letters = text.strip(".,;:!?\"'()")
    kind = (0 if letters.islower() and letters.isalpha() else 1 if letters.istitle() and letters.isalpha() else
            2 if letters.isupper() and letters.isalpha() else 3 if letters.isalpha() else 4 if letters.isalnum() else 5)
    return FREQUENT + kind * _LENGTHS + min(len(text) - 1, 2 * _LENGTHS - 1) // 2


def split_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Runs of ``texts`` of bounded size: where each starts, the number of words of its texts, and all their words.

    Words are separated by ASCII white space.
    """
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // _TEXT_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.slice(start, end - start)))
        words = lists.flatten()
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        empty = np.flatnonzero(pc.equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False))
        if len(empty):  # a text without words is split into one empty word
            lengths[np.searchsorted(np.cumsum(lengths), empty, side="right")] = 0
            words = words.filter(pc.greater(pc.binary_length(words), 0))
        yield start, lengths, words.cast(pa.binary())


def count_words(docs: DataFrame) -> DataFrame:
    """Every ``word`` of all documents and its count ``n``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[pa.Array]) -> pa.RecordBatch:
            found = pc.value_counts(pa.chunked_array(held, pa.binary()))
            return pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

        held = []
        for batch in batches:
            for _, _, words in split_words(batch.column("text")):
                held.append(words)
                if sum(map(len, held)) > _WORDS_COUNTED:
                    yield counted(held)
                    held = []
        yield counted(held)

    found = in_small_batches(docs).select(text_or_empty().alias("text")).mapInArrow(counts, "word binary, n long")
    return saved(found.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")


def most_frequent(counts: DataFrame, limit: int = FREQUENT) -> list[bytes]:
    """The ``limit`` most frequent words, ties in byte order."""
    return [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


def shares_in_class(counts: DataFrame, frequent: list[bytes]) -> DataFrame:
    """``word``, ``class``, ``n`` and ``log_share`` of every word in a shared class: the log of its part of the class.

    Counts are raised by one, and each class has room for one unseen word.
    """

    def classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = set(frequent)
        for batch in batches:
            words = [bytes(w) for w in batch["word"]]
            batch["class"] = [-1 if w in own else shared_class(w) for w in words]
            batch["hash"] = word_hashes(words).view(np.int64)
            yield batch[batch["class"] >= 0]

    words = saved(counts.mapInPandas(classes, "word binary, n long, class int, hash long"), "word_classes")
    totals = words.groupBy("class").agg((F.sum("n") + F.count("n") + 1).alias("total"))
    # There are at most as many totals as shared classes.
    return words.join(F.broadcast(totals), "class").withColumn("log_share", F.log((F.col("n") + 1) / F.col("total")))


def classified(docs: DataFrame, frequent: list[bytes], common: pd.DataFrame) -> DataFrame:
    """Every row of ``docs`` with its words as ``classes``, a byte each.

    ``within`` sums the ``log_share`` of the ``common`` words, and ``rare`` holds the
    hashes of the others in shared classes.
    """
    known = pa.array([*frequent, *map(bytes, common["word"])], pa.binary())
    known_classes = np.concatenate([np.arange(len(frequent)), common["class"]]).astype(np.uint8)
    known_shares = np.concatenate([np.zeros(len(frequent)), common["log_share"]])

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, lengths, words in split_words(batch.column("text")):
                coded = words.dictionary_encode()
                at = coded.indices.to_numpy()
                place = pc.fill_null(pc.index_in(coded.dictionary, known), -1).to_numpy()
                other = np.flatnonzero(place < 0)
                rare = coded.dictionary.take(pa.array(other)).to_pylist()
                code, share, hashes = np.zeros(len(place), np.uint8), np.zeros(len(place)), np.zeros(len(place), np.int64)
                code[place >= 0], share[place >= 0] = known_classes[place[place >= 0]], known_shares[place[place >= 0]]
                code[other], hashes[other] = [shared_class(w) for w in rare], word_hashes(rare).view(np.int64)
                text, is_rare = np.repeat(np.arange(len(lengths)), lengths), (place < 0)[at]
                ends = np.cumsum(np.bincount(text[is_rare], minlength=len(lengths)))
                codes = np.split(code[at], np.cumsum(lengths)[:-1])
                rows = batch.slice(start, len(lengths))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("id"), pa.array(lengths), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(np.bincount(text, share[at], len(lengths))),
                     pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), hashes[at[is_rare]])],
                    ["row", "id", "n_words", "classes", "within", "rare"])

    texts = in_small_batches(docs).select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("id"),
                                          text_or_empty().alias("text"))
    return saved(texts.mapInArrow(classes, "row long, id string, n_words long, classes binary, within double, rare array<long>"),
                 "word_classes_of_texts")


def unpack(weights: np.ndarray) -> list[np.ndarray]:
    """Views of the parameter vector: context embeddings by side, output matrix, output bias."""
    return [weights[a:b].reshape(shape) for a, b, shape in zip(_BOUNDS, _BOUNDS[1:], _SHAPES)]


def first_weights(seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.standard_normal(sum(int(np.prod(s)) for s in _SHAPES)) * 0.1).astype(np.float32)


def contexts(classes: np.ndarray) -> np.ndarray:
    """Classes on either side of every word, one row per side."""
    reach = max(SIDES)
    padded = np.full(len(classes) + 2 * reach, GAP, np.int16)
    padded[reach:reach + len(classes)] = classes
    return np.stack([padded[reach + s:reach + s + len(classes)] for s in SIDES])


def _last_layer(weights: np.ndarray) -> np.ndarray:
    """View of the output matrix with the bias as its last row."""
    return weights[_BOUNDS[1]:].reshape(HIDDEN + 1, CLASSES)


def forward(weights: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each gap the hidden layer, with a last column of ones, and exp of all outputs, up to a factor for each gap."""
    sides, last = unpack(weights)[0], _last_layer(weights)
    total = sides[0].take(around[0], axis=0)
    for table, c in zip(sides[1:], around[1:]):
        total += table.take(c, axis=0)
    hidden = np.ones((len(total), HIDDEN + 1), np.float32)
    np.tanh(total, out=hidden[:, :HIDDEN])
    outputs = hidden @ (last * _LOG2_E)  # powers of two are faster than those of e
    # The hidden layer lies between -1 and 1, so this is the largest output; small ones need no shift before exp.
    if np.abs(last).sum(axis=0).max() > 80:
        outputs -= outputs.max(axis=1, keepdims=True)
    return hidden, np.exp2(outputs, out=outputs)


def learn(weights: np.ndarray, around: np.ndarray, words: np.ndarray, rate: float) -> None:
    """One gradient step, in place."""
    hidden, error = forward(weights, around)
    # Sums and factors apply to a row each, so they are left to the smaller matrices.
    total = error @ _ONES
    error[np.arange(len(words)), words] -= total
    scale = (rate / len(words) / total)[:, None]
    last = _last_layer(weights)
    back = error @ last[:HIDDEN].T
    back *= scale
    back *= 1 - hidden[:, :HIDDEN] ** 2
    hidden *= scale
    last -= hidden.T @ error
    at = _EMBEDDED.take((around + _SIDE_STARTS).ravel(), axis=0)
    np.subtract.at(weights, at.ravel(), np.tile(back.ravel(), len(SIDES)))


def targets(number: int, passes: int = PASSES) -> slice:
    """Positions of the words that pass ``number`` predicts; every word is a target in one of the passes."""
    return slice(number, None, passes)


def train(texts: DataFrame, passes: int = PASSES) -> np.ndarray:
    """Weights learnt from all words of all texts, given as ``classes`` (see :func:`classified`)."""
    weights = first_weights()
    for number in range(passes):
        start, rate = weights, 4.0 / (1 + number)

        def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Arrays that were sent to a task carry a type object of their own, with which numpy updates them far more slowly.
            own, seen = start.astype(np.float32), 0
            around, words, held = [], [], 0
            for batch in batches:
                for text in batch["classes"]:
                    classes = np.frombuffer(text, np.uint8)
                    at = targets(number, passes)
                    around.append(contexts(classes)[:, at])
                    words.append(classes[at])
                    held += len(words[-1])
                    if held >= 1024:
                        c, w = np.hstack(around), np.concatenate(words)
                        for i in range(0, held, 512):
                            learn(own, c[:, i:i + 512], w[i:i + 512], rate)
                        around, words, seen, held = [], [], seen + held, 0
            if held:
                learn(own, np.hstack(around), np.concatenate(words), rate)
            if seen + held:
                yield pd.DataFrame({"n": [float(seen + held)], "weights": [own.tobytes()]})

        def average(group: pd.DataFrame) -> pd.DataFrame:
            own = np.stack([np.frombuffer(w, np.float32) for w in group["weights"]])
            mean = np.average(own, axis=0, weights=group["n"]).astype(np.float32)
            return pd.DataFrame({"n": [group["n"].sum()], "weights": [mean.tobytes()]})

        schema = "n double, weights binary"
        parts = saved(texts.select("classes").mapInPandas(local, schema), "local_weights")
        groups = max(1, round(parts.count() ** 0.5))
        means = parts.groupBy(F.pmod(F.xxhash64("weights"), F.lit(groups))).applyInPandas(average, schema).toPandas()
        if len(means):
            weights = np.frombuffer(average(means.sort_values(["n", "weights"]))["weights"][0], np.float32)
    return weights


def log_likelihood(weights: np.ndarray, classes: np.ndarray) -> float:
    """Sum over all words of their log-probability, given the words around them."""
    total, around = 0.0, contexts(classes)
    for at in range(0, len(classes), _ROWS):
        some, outputs = classes[at:at + _ROWS], forward(weights, around[:, at:at + _ROWS])[1]
        total += float(np.log(outputs[np.arange(len(some)), some] / (outputs @ _ONES)).sum(dtype=np.float64))
    return total


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on ``docs`` (``doc_id``, ``text``) and score every row.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (the sum) and
    ``per_word`` (the mean: higher is more like the rest of the corpus).  A NULL
    or empty text has no words, likelihood 0 and a NULL mean.  Repeated rows get
    equal scores, but for rounding.
    """
    counts = count_words(docs)
    frequent = most_frequent(counts)
    shares = shares_in_class(counts, frequent)
    least = (counts.agg(F.sum("n")).first()[0] or 0) * COMMON_PART
    texts = classified(docs, frequent, shares.filter(F.col("n") >= least).select("word", "class", "log_share").toPandas())
    weights = train(texts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = weights.astype(np.float32)
        for batch in batches:
            held = batch.pop("classes")
            batch["of_classes"] = [log_likelihood(own, np.frombuffer(c, np.uint8)) for c in held]
            yield batch

    scored = saved(texts.select("row", "id", "n_words", "within", "classes").mapInPandas(
        score, "row long, id string, n_words long, within double, of_classes double"), "class_scores")
    rare = (texts.select("row", F.explode("rare").alias("hash")).join(shares.filter(F.col("n") < least).select("hash", "log_share"), "hash")
            .groupBy("row").agg(F.sum("log_share").alias("rare")))
    total = F.col("of_classes") + F.col("within") + F.coalesce("rare", F.lit(0.0))
    return (scored.join(rare, "row", "left")
            .select(F.col("id").cast("long").alias("doc_id"), "n_words", total.alias("log_likelihood"))
            .withColumn("per_word", F.expr("log_likelihood / nullif(n_words, 0)")))
