"""Conversation repair against trying all edits, on turns made up for the test."""

import hashlib
import random
from functools import lru_cache

import numpy as np
import pytest

from roadwatch.llm import turn_audits
from roadwatch.llm.conversations import audit_turns, repair_report, repair_turns


def best_edits(codes):
    """Cost and letters of the best repair, by trying every edit at every turn."""

    @lru_cache(None)
    def rest(at, last, inserted):
        speaks = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        tries = [(0, "")] if at == len(codes) and last in ("", "a") else [(10 ** 9, "")]
        if inserted < 3:
            tries.append((3, "I", rest(at, speaks, inserted + 1)))
        if at < len(codes):
            speaker, fault = "suax"[codes[at] // 4], codes[at] % 4
            tries.append((4, "D", rest(at + 1, last, 0)))
            if fault in (turn_audits.NO_FAULT, turn_audits.TRUNCATED):
                if speaker == speaks or (speaker, last) == ("s", ""):
                    tries.append((fault, "K", rest(at + 1, speaker, 0)))
                tries.append((3 + fault, "R", rest(at + 1, speaks, 0)))
        return min((t[0] + t[2][0], t[1] + t[2][1]) if len(t) > 2 else t for t in tries)

    return rest(0, "", 0)


@pytest.mark.parametrize("block", [4096, 3])
def test_audits_are_the_best_of_all(block, monkeypatch):
    monkeypatch.setattr(turn_audits, "_BLOCK", block)
    rng = random.Random(block)
    for _ in range(60):
        rows = [[rng.choice([0, 4, 8, 12, 4, 8, 5, 9, 10, 7, 11, 3]) for _ in range(rng.randint(0, 10))] for _ in range(20)]
        width = max(map(len, rows)) + 1
        table = np.array([row + [turn_audits.PADDING] * (width - len(row)) for row in rows])
        cost, audit = turn_audits.audits(table)
        assert list(zip(cost.tolist(), audit)) == [best_edits(tuple(row)) for row in rows]


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 5, "user", "Where is"), (2, 9, "assistant", "There."), (2, 9, "assistant", "There."), (2, 10, "user", "  "),
    (3, None, "assistant", "Late."), (3, 3, "user", None), (3, 4, None, "Who?"),
    (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    (4, -2 ** 63, "user", "a."), (4, 2 ** 63 - 1, "", "b."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report(spark, turns):
    asked = spark.createDataFrame([(1,), (9,)], "conv_id long")
    rows = {r.conv_id: tuple(r)[1:] for r in repair_report(turns.selectExpr("*", "1 AS conversation", "2 AS cost"), asked).collect()}
    assert rows[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!"))
    assert rows[2] == (3, 1, 1, 1, 1, 11, "KKDD", digest("user:Where is", "assistant:There."))
    assert rows[3] == (0, 1, 0, 0, 1, 10, "RDR", digest("user:Late.", "assistant:Who?"))
    assert rows[None] == (0, 0, 0, 0, 0, 0, "KK", digest("user:No id.", "assistant:None."))
    assert rows[4][1:] == (0, 0, 0, 1, 3, "KR", digest("user:a.", "assistant:b."))
    assert rows[9] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert repair_report(turns.limit(0)).count() == 0


def test_repaired_turns_need_no_further_repair(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "tool"]), f"{rng.randint(0, 30)}{rng.choice('.?x')}")
            for c in range(50) for t in range(rng.choice([1, 4, 9]))]
    rows += [(99, t, "user" if t % 3 else "assistant", f"{t}." * (200_000 if t == 7 else 1)) for t in range(9000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = repair_turns(turns, audit_turns(turns)).collect()
    by_conversation = {}
    for r in repaired:
        by_conversation.setdefault(r.conversation, []).append(r)
    for said in by_conversation.values():
        roles = "".join(r.role[0] for r in said)
        assert [r.position for r in said] == list(range(len(said)))
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
    assert len(by_conversation["=99"]) >= 9000
