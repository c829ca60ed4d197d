"""Repair conversations whose turns are missing, blank, repeated, cut off or spoken by the wrong role.

A first pass reduces every turn to one byte, its speaker and its fault, and
finds the cheapest edits of each conversation from these bytes alone
(:mod:`roadwatch.llm.turn_audits`).  A second pass applies the edits to the texts
as they stream by in order.  So a task holds one byte per turn of the
conversation at hand, never its texts, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm import turn_audits as T
from roadwatch.llm.tables import in_small_batches, saved

_SPACE = " \t\n\v\f\r"
_ORDER = ("turn", "role", "head", "digest")
_AUDITS = "conversation string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_TURNS = "conversation string, position long, edit string, role string, text string"
_LEGAL = ((0, 1), (1, 2), (2, 1))


def _ordered(turns: DataFrame) -> DataFrame:
    """``turns`` with the columns that order them; a NULL role or text is one space."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    # Marks a NULL id apart from every other one.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    return turns.select(key.alias("conversation"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        F.left(text, F.lit(64)).alias("head"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


def _turn_code(repeated: Column) -> Column:
    """Speaker and first fault of a turn, as :mod:`~roadwatch.llm.turn_audits` reads them."""
    speaker = F.lit(len(T.SPEAKERS))
    for number, initial in enumerate(T.SPEAKERS):
        speaker = F.when(F.col("role").startswith(initial), number).otherwise(speaker)
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = (F.when(end == "", T.BLANK).when(repeated, T.DUPLICATE)
             .when(~end.isin(".", "!", "?"), T.TRUNCATED).otherwise(T.NO_FAULT))
    return (4 * speaker + fault).cast("int")


def _report(names: list[str], codes: list[bytes]) -> pd.DataFrame:
    """Faults and best edits of conversations, from their turn codes."""
    distinct = sorted(set(codes), key=len)
    found, at = {}, 0
    while at < len(distinct):  # lengths of one power of two together
        size = 1 << len(distinct[at]).bit_length()
        group = []
        while at < len(distinct) and len(distinct[at]) < size:
            group.append(distinct[at])
            at += 1
        width = len(group[-1]) + 1
        table = np.frombuffer(b"".join(c.ljust(width, bytes([T.PADDING])) for c in group), np.uint8).reshape(-1, width)
        speaker, fault = table // 4, np.where(table == T.PADDING, 0, table % 4)
        pairs = speaker[:, :-1], speaker[:, 1:]
        legal = sum((pairs[0] == a) & (pairs[1] == b) for a, b in _LEGAL) > 0
        illegal = (~legal & (table[:, 1:] != T.PADDING)).sum(1)
        counts = [(fault == kind).sum(1) for kind in (T.BLANK, T.DUPLICATE, T.TRUNCATED)]
        found |= zip(group, zip(*counts, illegal, *T.audits(table)))
    return pd.DataFrame([(name, *found[code]) for name, code in zip(names, codes)],
                        columns=[c.split()[0] for c in _AUDITS.split(", ")])


def _audit_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its turns, which follow each other in order."""
    name, parts = None, []
    for batch in batches:
        keys, codes = batch["conversation"].to_numpy(), batch["code"].to_numpy(np.uint8)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        done = []
        for a, b in zip(starts, starts[1:]):
            if a < b and keys[a] != name:
                done.append((name, b"".join(parts)))
                name, parts = keys[a], []
            parts.append(codes[a:b].tobytes())
        done = [pair for pair in done if pair[0] is not None]
        if done:
            yield _report(*map(list, zip(*done)))
    if name is not None:
        yield _report([name], [b"".join(parts)])


def audit_turns(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation: ``conversation`` and the columns of :func:`repair_report`."""
    rows = _ordered(turns).repartition("conversation")
    same = Window.partitionBy("conversation", "role", "digest").orderBy("turn")
    rows = (rows.withColumn("copy", F.row_number().over(same))
            .select("conversation", *_ORDER, "copy", _turn_code(F.col("copy") > 1).alias("code"))
            .sortWithinPartitions("conversation", *_ORDER, "copy"))
    return rows.select("conversation", "code").mapInPandas(_audit_stream, _AUDITS)


def _repair_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each conversation's audit, which comes before its turns."""
    name, edits, at, last, position = None, "", 0, "", 0
    for batch in batches:
        out = []

        def say(edit: str, role: str, text: str) -> None:
            nonlocal last, position
            out.append((name, position, edit, role, text))
            last, position = role[:1], position + 1

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                say("I", "assistant" if last == "u" else "user", "")
                at += 1

        for key, audit, role, text in zip(batch["conversation"], batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                name, edits, at, last, position = key, audit, 0, "", 0
                insert()
                continue
            edit = edits[at]
            at += 1
            if edit != "D":
                say(edit, role if edit == "K" else "assistant" if last == "u" else "user", text)
            insert()
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _TURNS.split(", ")])


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of ``audits`` (from :func:`audit_turns`).

    Returns ``conversation``, ``position`` (from 0), ``edit`` (K, R or I), ``role`` and
    ``text``.  The turns of a conversation stay in one partition, in order.
    """
    first = audits.select("conversation", "audit")
    both = _ordered(in_small_batches(turns)).unionByName(first, allowMissingColumns=True)
    both = both.repartition("conversation").sortWithinPartitions(
        "conversation", F.col("audit").isNull(), *_ORDER)
    return both.select("conversation", "audit", "role", "text").mapInPandas(_repair_stream, _TURNS)


def _digest_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    name, digest = None, None
    for batch in batches:
        done = []
        for key, role, text in zip(batch["conversation"], batch["role"], batch["text"]):
            if key != name:
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
    if name is not None:
        yield pd.DataFrame([(name, digest.hexdigest())], columns=["conversation", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A turn's first fault
    counts: blank, duplicate (role and text as in an earlier turn) or truncated
    (no ``.``, ``!`` or ``?`` at the end).  Returns ``conv_id``, ``gaps`` (missing turn
    numbers, as many as a long can say), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that may
    not follow each other), ``cost``, ``audit`` (edits as in
    :func:`~roadwatch.llm.turn_audits.audits`) and ``repaired_sha256`` (of the
    ``role:text`` lines).

    Turns are read by number, NULLs first; those of one number by role and text.
    A NULL role or text is one space, rows without ``conv_id`` are one
    conversation, and other columns are ignored.  ``conversations`` (``conv_id``)
    names conversations that the report must have; without turns they get
    zeros, an empty audit and the digest of an empty text.
    """
    audits = saved(audit_turns(turns), "turn_audits")
    digests = repair_turns(turns, audits).mapInPandas(_digest_stream, "conversation string, repaired_sha256 string")
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation")
    number = F.col("turn").cast("decimal(20,0)")
    missing = F.max(number) - F.min(number) + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(key).agg(F.least(missing, F.lit(2 ** 63 - 1)).alias("gaps"))
    ids = (turns if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id")))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (ids.select("conv_id", key).distinct().join(gaps, "conversation", "left").join(audits, "conversation", "left")
            .join(digests, "conversation", "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
