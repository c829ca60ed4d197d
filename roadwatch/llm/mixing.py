"""Mix document sources to target weights under a token budget.

The corpus is a tree, for example domain, then language, then source.  The
budget flows from the root down: each node splits its share among its children
by weight.  A child with less text than its share takes all it has, and its
siblings take up the rest by weight; only when all of them are exhausted does
the shortage reach the parent's siblings.

Every leaf then reads its documents in seeded epochs: each epoch is one random
order of the leaf's documents.  The leaf takes whole epochs as long as they fit
and the first documents of the next one, up to its budget of tokens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.tables import saved, text_or_empty

#: Leaves of the tree, at most; their totals are planned on the driver.
MAX_LEAVES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space, the default measure of tokens."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def share_out(budget: float, wants: Sequence[tuple[float, float]]) -> list[float]:
    """Split ``budget`` among siblings given as (weight, available), handing shortages on by weight."""
    given = [0.0] * len(wants)
    open_ = [i for i, (weight, available) in enumerate(wants) if weight > 0 and available > 0]
    while open_ and budget > 1e-9:
        total = sum(wants[i][0] for i in open_)
        full = [i for i in open_ if budget * wants[i][0] / total >= wants[i][1]]
        if not full:
            for i in open_:
                given[i] = budget * wants[i][0] / total
            break
        for i in full:
            given[i] = wants[i][1]
        budget -= sum(given[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return given


def leaf_budgets(available: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens for every leaf path.  ``weights`` maps a path or its end part to a weight; the default is 1."""

    def weight(path: tuple) -> float:
        return next((weights[path[i:]] for i in range(len(path)) if path[i:] in weights), 1.0)

    budgets, level = {(): budget}, 0
    depth = len(next(iter(available), ()))
    totals = [{} for _ in range(depth + 1)]
    for path, tokens in available.items():
        for i in range(depth + 1):
            totals[i][path[:i]] = totals[i].get(path[:i], 0) + tokens
    for level in range(depth):
        children: dict[tuple, list[tuple]] = {}
        for path in sorted(totals[level + 1]):
            children.setdefault(path[:-1], []).append(path)
        budgets = {path: given for parent, paths in children.items() for path, given in
                   zip(paths, share_out(budgets[parent], [(weight(p), totals[level + 1][p]) for p in paths]))}
    return budgets


def _crossing(sizes: DataFrame, part: Column) -> DataFrame:
    """Per leaf, the first ``part`` whose tokens, with all before it, exceed ``rest``; ``before`` are those before it."""
    parts = sizes.groupBy("path", part.alias("part")).agg(
        F.sum("n").alias("n"), F.first("rest").alias("rest"), F.first("before").alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("path").orderBy("part"))
    return (parts.withColumn("upto", upto).filter("upto > rest")
            .groupBy("path").agg(F.min("part").alias("part"), F.min(F.col("upto") - F.col("n")).alias("before")))


def _last_slices(sizes: DataFrame) -> DataFrame:
    """The slice in which each leaf's budget ends: first the right 256 slices are found, then the one among them."""
    group = F.expr("slice div 256")
    coarse = _crossing(sizes.withColumn("before", F.lit(0).cast("long")), group)
    inner = sizes.join(F.broadcast(coarse), "path").filter(group == F.col("part")).drop("part")
    return _crossing(inner, F.col("slice")).withColumnRenamed("part", "last_slice")


def mix(docs: DataFrame, levels: Mapping[str, str], weights: Mapping[tuple, float], share: float = 0.5,
        max_epochs: int = 1, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Select documents so that the tokens of each branch follow ``weights``.

    ``levels`` names the tree's levels from the root down and gives each as an SQL
    expression over ``docs``; NULL is a branch named ''.  ``share`` times the corpus's
    tokens is the budget, and no document is used more than ``max_epochs`` times.
    ``tokens`` measures a document (default: its words; a NULL text has none).

    Returns one row per document and epoch: ``doc`` (the row of ``docs``),
    ``path`` (array of level names), ``epoch`` (from 0) and ``n_tokens``.  A leaf
    never exceeds its budget, so it may fall short of it by less than one
    document.  Repeated rows count as documents of their own, and an empty table
    gives an empty result.
    """
    path = F.array(*[F.coalesce(F.expr(e).cast("string"), F.lit("")) for e in levels.values()])
    n_tokens = tokens if tokens is not None else word_count(text_or_empty())
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), path.alias("path"),
                       n_tokens.cast("long").alias("n_tokens"))
    totals = rows.groupBy("path").agg(F.sum("n_tokens").alias("n")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"the tree has more than {MAX_LEAVES} leaves; use coarser levels")
    held = {tuple(r["path"]): int(r["n"] or 0) for r in totals}
    budgets = leaf_budgets({p: n * max_epochs for p, n in held.items()}, weights, share * sum(held.values()))
    plan = [(list(p), *divmod(int(round(budgets.get(p, 0))), max(n, 1))) for p, n in held.items() if n]
    plan = docs.sparkSession.createDataFrame(plan, "path array<string>, epochs long, rest long")

    placed = rows.join(F.broadcast(plan), "path")
    whole = placed.filter("epochs > 0").select(
        "doc", "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("epochs") - 1)).alias("epoch"), "n_tokens")
    # The last epoch in part: find the slice of the random order in which the budget ends; only its rows are sorted.
    order = F.xxhash64(F.col("doc.doc_id"), F.lit(seed), F.col("epochs"))
    partly = placed.filter("rest > 0").withColumn("draw", order).withColumn(
        "slice", F.shiftrightunsigned("draw", 48).cast("int"))
    sizes = saved(partly.groupBy("path", "slice").agg(F.sum("n_tokens").alias("n"), F.first("rest").alias("rest")),
                  "slice_sizes")
    ends = saved(_last_slices(sizes), "last_slices")
    cut = partly.join(F.broadcast(ends), "path", "left")
    inside = cut.filter("last_slice IS NULL OR slice < last_slice")
    running = Window.partitionBy("path").orderBy("draw", F.col("doc.doc_id")).rowsBetween(Window.unboundedPreceding, 0)
    edge = (cut.filter("slice = last_slice").withColumn("upto", F.col("before") + F.sum("n_tokens").over(running))
            .filter("upto <= rest"))
    first = [x.select("doc", "path", F.col("epochs").alias("epoch"), "n_tokens") for x in (inside, edge)]
    return whole.unionByName(first[0]).unionByName(first[1])
