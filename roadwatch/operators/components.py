"""Connected components of a link table, computed with joins.

Each round applies the two star operations: every node first points its larger
neighbours, then its smaller ones, at the smallest node it can see.  The link
table shrinks to one star per component in a logarithmic number of rounds, and
no component is ever gathered in one place.  Nodes are numbers or strings;
strings compare by their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.sources.store_io import written_once

_FOREST_NODES = 500_000


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a stream of links by a spanning forest of them."""
    parent: dict = {}

    def top(x):
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    def stars() -> pd.DataFrame:
        return pd.DataFrame([(x, r) for x in parent if (r := top(x)) != x], columns=["node", "root"])

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["root"].tolist()):
            a, b = top(a), top(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > _FOREST_NODES:
            yield stars()
            parent = {}
    yield stars()


def spanning_links(links: DataFrame) -> DataFrame:
    """``links`` (``node``, ``root``) thinned within each task, components unchanged.

    A dense group of n nodes leaves a task as fewer than n links.
    """
    links = links.select("node", "root").filter("node <> root")
    return links.mapInPandas(_forest, links.schema)


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("low"))


def _star_round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    low = _lowest(both).select("node", F.least("node", "low").alias("low"))
    large = (both.join(low, "node").filter("root > node")
             .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
    low = _lowest(large)
    small = large.join(low, "node").filter("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return small.unionByName(low.withColumnRenamed("low", "root")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has columns ``node`` and ``root``, in any order and repeated at
    will; links with a NULL end or to the node itself are ignored.  Returns
    ``node``, ``root`` for every node that is not the smallest of its component.
    """
    links = links.filter("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    links, before = written_once(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return links
        links, before = written_once(_star_round(links), "links"), state
