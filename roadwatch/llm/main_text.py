"""Extract the main text of web pages.

Boosted trees judge every block of a page by its subtree, names, depth and
siblings.  Their verdicts are then decoded from the top: a block can only stay
if the blocks around it stay, and a block that goes takes all below it along.
Of all choices that obey this, the most likely one is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.boosting import Forest, fit
from roadwatch.llm.dom import Node, blocks_of, measures, parse, text_of
from roadwatch.llm.page_layouts import sample_page
from roadwatch.llm.tables import in_small_batches

TRAINING_PAGES = 1200
_BLOCKS_AT_ONCE = 20_000


def train(pages: int = TRAINING_PAGES) -> Forest:
    """Learn from ``pages`` generated layouts whose main text is known."""
    rows, labels = [], []
    for seed in range(pages):
        blocks = blocks_of(parse(sample_page(seed)[0]))
        for node, row in zip(blocks[1:], measures(blocks)[1:]):
            rows.append(row)
            labels.append(node.keep == "1")
    return fit(np.array(rows, float), np.array(labels, float))


def decode(blocks: list[Node], log_odds: list[float]) -> set[int]:
    """Ids of the blocks to keep: the most likely set in which no kept block lies in a dropped one."""
    worth = dict(zip(map(id, blocks), log_odds))
    outer = {}
    for node in blocks[1:]:
        up, between = node.parent, []
        while id(up) not in worth and id(up) not in outer:  # inline elements are not judged themselves
            between.append(up)
            up = up.parent
        judged = id(up) if id(up) in worth else outer[id(up)]
        outer |= dict.fromkeys(map(id, (node, *between)), judged)
    for node in reversed(blocks[1:]):
        if (own := worth[id(node)]) > 0:
            worth[outer[id(node)]] += own
    kept = {id(blocks[0])}
    for node in blocks[1:]:
        if worth[id(node)] > 0 and outer[id(node)] in kept:
            kept.add(id(node))
    return kept


def main_texts(pages: list[str], model: Forest) -> Iterator[str]:
    """The main text of each page; empty for a page without any."""
    held, rows = [], []

    def ready() -> Iterator[str]:
        odds, at = model.log_odds(np.array(rows, float)).tolist(), 0
        for root, blocks in held:
            kept = decode(blocks, odds[at:at + len(blocks)])
            at += len(blocks)
            yield text_of(root, kept)
        held.clear()
        rows.clear()

    for html in pages:
        root = parse(html)
        held.append((root, blocks_of(root)))
        rows += measures(held[-1][1])
        if len(rows) > _BLOCKS_AT_ONCE:
            yield from ready()
    if held:
        yield from ready()


def extract(pages: DataFrame, model: Forest | None = None) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (one line per block, empty if the page
    has none or is NULL) and ``n_chars``.  Rows may repeat; other columns are ignored.
    """
    model = model or train()

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series(list(main_texts(list(html), model)), dtype=object)

    found = in_small_batches(pages).select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
