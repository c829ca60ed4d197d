"""Pack tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces; all pieces are then
packed into as few sequences as possible by a grouping genetic algorithm.  A
solution is a set of sequences.  Crossover takes well-filled sequences from one
parent whole, empties those sequences of the other parent that hold the same
pieces, and puts the displaced pieces back where they fit best.

Pieces are dealt at random into blocks of bounded size.  Several islands evolve
solutions for each block, every one a row of its own, and between epochs each
island receives the best solution of its neighbour.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from roadwatch.llm.tables import in_small_batches, saved, text_or_empty

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
BLOCK_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
_CACHE_WORDS = 600_000
_WORDS_AT_ONCE = 200
_TEXT_AT_ONCE = 1 << 20

_LETTERS = r"A-Za-zªµºÀ-ÖØ-öø-ÿ"
#: Words that mean the same before and after Unicode normalisation.
_PLAIN = re.compile(f"[!-~{_LETTERS}]+")
#: English endings, letters, single digits and signs: the tokenizer's own pieces of a word.
_RUNS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")
#: Byte-level models name a byte by its Latin-1 character if that is printable, else by the next free one from 256 on.
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer:
    """Token ids of texts, for tokenizers that lower-case and never merge across white space.

    Equal words then have equal ids wherever they stand, so each is encoded once
    and remembered.  Words of Western European letters and ASCII signs are cut
    into runs of letters, digits and runs of signs, as the tokenizer does, and
    equal runs are encoded once too.  Other new words are encoded together, kept
    apart by a special token.
    """

    def __init__(self, path: str, separator: str = "<|endoftext|>"):
        self.tokenizer = Tokenizer.from_file(path)
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _run(self, run: str) -> bytes:
        """Ids of a run, which the tokenizer's model sees as one character per byte."""
        data = run.encode()
        ids = self.known.get(data)
        if ids is None:
            tokens = self.model.tokenize(data.decode("latin-1").translate(_BYTE_LETTERS))
            ids = self.known[data] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def _learn(self, words: set[bytes]) -> None:
        others = []
        for word in words:
            text = word.decode()
            if _PLAIN.fullmatch(text):
                self.known[word] = b"".join(map(self._run, _RUNS.findall(text.lower())))
            else:
                others.append(word)
        for at in range(0, len(others), _WORDS_AT_ONCE):
            some = others[at:at + _WORDS_AT_ONCE]
            ids = self._encode(self.separator.join([w.decode() for w in some]))
            borders = np.flatnonzero(ids == self.separator_id).tolist()
            for word, start, end in zip(some, [-1, *borders], [*borders, len(ids)]):
                self.known[word] = ids[start + 1:end].tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers."""
        data = text.encode()
        if b"<|" in data:  # may hold a special token, whose case matters
            return self._encode(text).tobytes()
        parts = []
        for start, end in _cuts(data):
            words = data[start:end].lower().split()
            found = list(map(self.known.get, words))
            if None in found:
                new = {w for w, ids in zip(words, found) if ids is None}
                if len(self.known) + 2 * len(new) > _CACHE_WORDS:
                    self.known.clear()
                    new = set(words)
                self._learn(new)
                found = map(self.known.__getitem__, words)
            parts.append(b"".join(found))
        return b"".join(parts)


def _cuts(data: bytes) -> Iterator[tuple[int, int]]:
    """Split long texts at spaces, so that the words of a part fit in memory."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _TEXT_AT_ONCE)
        end = len(data) if end < 0 else end
        yield start, end
        start = end


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker for ``path``."""
    if path not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def tokenize(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``length`` tokens of every row of ``docs`` (``doc_id``, ``text``).

    Each document's ids end with ``END_OF_TEXT``; a NULL or empty text has that
    id alone.  Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``,
    little-endian unsigned 32-bit numbers ready to be written to a token file.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_at(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.ids(text) + end
                rows += [(doc_id, i, at // 4, len(ids[at:at + 4 * length]) // 4, ids[at:at + 4 * length])
                         for i, at in enumerate(range(0, len(ids), 4 * length))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    texts = in_small_batches(docs).select(F.col("doc_id").cast("string").alias("doc_id"), text_or_empty().alias("text"))
    cut = texts.mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids binary")
    return cut.withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(sizes: np.ndarray, pieces: np.ndarray, groups: np.ndarray, capacity: int) -> None:
    """Put ``pieces`` (in order) into the fullest group each fits in, or a new one; changes ``groups``.

    ``groups`` holds each piece's group, -1 where it has none yet.
    """
    load = np.bincount(groups[groups >= 0], sizes[groups >= 0]).astype(int) if (groups >= 0).any() else np.zeros(0, int)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some group has room r
    for group, used in enumerate(load.tolist()):
        if 0 < used < capacity:
            room[capacity - used].append(group)
            rooms |= 1 << (capacity - used)
    free = len(load)
    for piece, size in zip(pieces.tolist(), sizes[pieces].tolist()):
        if fits := rooms >> size:
            left = size + (fits & -fits).bit_length() - 1
            group = room[left].pop()
            if not room[left]:
                rooms &= ~(1 << left)
        else:
            group, left, free = free, capacity, free + 1
        groups[piece] = group
        if left := left - size:
            room[left].append(group)
            rooms |= 1 << left


def fitness(sizes: np.ndarray, groups: np.ndarray) -> tuple[int, float]:
    """Fewer groups first, then fuller ones."""
    load = np.bincount(groups, sizes)
    return -int((load > 0).sum()), float((load ** 2).sum())


def crossover(sizes: np.ndarray, host: np.ndarray, donor: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of ``host`` with half of the well-filled groups of ``donor``."""
    load = np.bincount(donor, sizes)
    filled = np.flatnonzero(load >= max(np.median(load[load > 0]), 0.9 * capacity))
    if not len(filled):
        return host.copy()
    given = np.isin(donor, rng.choice(filled, max(1, len(filled) // 2), replace=False))
    broken = np.isin(host, np.unique(host[given]))
    child = np.where(broken, -1, host)
    child[given] = donor[given] + host.max() + 1
    child[child >= 0] = np.unique(child[child >= 0], return_inverse=True)[1]
    displaced = np.flatnonzero(broken & ~given)
    best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], child, capacity)
    return child


def evolve(sizes: np.ndarray, population: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best grouping after some generations; stops at the least possible number of groups."""
    rng = np.random.default_rng(seed)
    least = -int(-(-sizes.sum() // capacity))
    while len(population) < 4:
        # Best fit in decreasing order; later members blur the order to differ.
        blur = rng.uniform(1 - 0.05 * len(population), 1, len(sizes))
        groups = np.full(len(sizes), -1)
        best_fit(sizes, np.argsort(-sizes * blur, kind="stable"), groups, capacity)
        population.append(groups)
        if fitness(sizes, groups)[0] == least:
            return groups
    ranked = sorted(population, key=lambda g: fitness(sizes, g), reverse=True)
    for _ in range(GENERATIONS):
        if fitness(sizes, ranked[0])[0] == least:
            break
        host, donor = rng.choice(len(ranked), 2, replace=False)
        ranked[-1] = crossover(sizes, ranked[host], ranked[donor], capacity, rng)
        ranked.sort(key=lambda g: fitness(sizes, g), reverse=True)
    return ranked[0]


def _islands(blocks: DataFrame, capacity: int) -> DataFrame:
    """Evolve ``groups`` for every block; one row per block, with the best island's solution."""

    @F.pandas_udf("groups array<int>, fewest int, filled double")
    def epoch(lengths: pd.Series, own: pd.Series, guest: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        rows = []
        for sizes, *members, seed in zip(lengths, own, guest, seeds):
            sizes = np.asarray(sizes, int)
            groups = evolve(sizes, [np.array(m, int) for m in members if m is not None], capacity, abs(seed))
            rows.append((groups.tolist(), *fitness(sizes, groups)))
        return pd.DataFrame(rows, columns=["groups", "fewest", "filled"])

    none = F.lit(None).cast("array<int>")
    state = blocks.select("block", F.col("items.length").alias("lengths"), none.alias("own"), none.alias("guest"),
                          F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))).alias("island"))
    ring = Window.partitionBy("block").orderBy("island")
    for number in range(EPOCHS):
        seed = F.xxhash64("block", "island", F.lit(number))
        # Islands of a block are dealt out to different tasks.
        state = state.repartition("block", "island").withColumn("best", epoch("lengths", "own", "guest", seed))
        state = saved(state.select("block", "island", "lengths", "best"), "islands")
        neighbour = F.coalesce(F.lag("best.groups").over(ring),
                               F.last("best.groups").over(ring.rowsBetween(0, Window.unboundedFollowing)))
        if number < EPOCHS - 1:
            state = state.select("block", "island", "lengths", F.col("best.groups").alias("own"), neighbour.alias("guest"))
    order = F.struct("best.fewest", "best.filled", "island")
    return state.groupBy("block").agg(F.max_by("best.groups", order).alias("groups"))


@F.pandas_udf(ArrayType(IntegerType()))
def _offsets(lengths: pd.Series, groups: pd.Series) -> pd.Series:
    """Where each piece starts in its group, pieces in order."""
    placed = []
    for sizes, group in zip(lengths, groups):
        used: dict[int, int] = {}
        starts = []
        for size, g in zip(sizes.tolist(), group.tolist()):
            starts.append(used.get(g, 0))
            used[g] = starts[-1] + size
        placed.append(starts)
    return pd.Series(placed)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is from 1 to ``capacity``.

    Sequences are filled without gaps from offset 0.  Rows may repeat, and
    columns other than ``length`` only travel along.
    """
    columns = pieces.columns
    rows = saved(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    n_blocks = max(1, -(-rows.count() // BLOCK_PIECES))
    block = F.pmod(F.xxhash64("_row"), F.lit(n_blocks)).alias("block")
    blocks = saved(rows.select(block, F.struct(*columns).alias("item")).groupBy("block")
                   .agg(F.collect_list("item").alias("items")), "blocks")
    best = blocks.join(_islands(blocks, capacity), "block").withColumn("offsets", _offsets("items.length", "groups"))
    placed = best.select("block", F.explode(F.arrays_zip("items", "groups", "offsets")).alias("at"))
    return placed.select("at.items.*", (F.col("block") * (4 * BLOCK_PIECES) + F.col("at.groups")).alias("sequence_id"),
                         F.col("at.offsets").cast("long").alias("offset"))


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and ``ids``, joined in order of ``offset``.

    ``pieces`` comes from :func:`tokenize` and ``placed`` from :func:`pack` over the same documents.
    """
    parts = pieces.select("doc_id", "piece", "ids").join(
        placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return parts.groupBy("sequence_id").agg(F.unhex(F.array_join(ordered["ids"], "")).alias("ids"))

