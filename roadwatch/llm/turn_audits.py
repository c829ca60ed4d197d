"""The cheapest edits that turn a sequence of turns into a well-formed conversation.

A well-formed conversation is empty, or an optional system turn and then user
and assistant in alternation, ending with the assistant.  Turns come as codes
of one byte, speaker and fault, so that even a very long conversation is small.

The search runs over nodes: a turn still to be read and the last speaker so
far.  First the cheapest cost from every node to the end is found, backwards.
Arcs that keep to this cost are then ranked by the audits (one letter per
edit) that begin with them: by one letter, then two, four and so on, each
ranking made from the one before and from pointers that double their reach.
The lowest rank leads along the audit that comes first in ASCII order.
"""

from __future__ import annotations

import numpy as np

SPEAKERS = "sua"
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Code of a place without a turn, used to bring conversations to one length.
PADDING = 16
#: Costs of the edits: delete, insert, keep and change the role; a cut-off turn that stays costs more.
DELETE, INSERT, KEEP, CHANGE_ROLE, STAYS_CUT = 4, 3, 0, 3, 3
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
_BLOCK = 4096
_NEVER = 1 << 40
# Last speaker so far: none, system, user, assistant.  The next speaker of a well-formed conversation is given by it.
_NEXT = np.array([2, 2, 3, 2])
_END = np.array([0, _NEVER, _NEVER, 0])


def _tables() -> tuple[np.ndarray, ...]:
    """By code: cost of deleting, of keeping (by last speaker), who has then spoken, and cost of a new role."""
    delete, keep = np.full(17, DELETE), np.full((17, 4), _NEVER)
    spoken, change = np.zeros((17, 4), int), np.full(17, _NEVER)
    for code in range(16):
        speaker, fault = divmod(code, 4)
        if fault in (BLANK, DUPLICATE):
            continue
        more = STAYS_CUT if fault == TRUNCATED else 0
        change[code] = CHANGE_ROLE + more
        for last in range(4):
            if speaker + 1 == _NEXT[last] or (speaker, last) == (0, 0):
                keep[code, last], spoken[code, last] = KEEP + more, speaker + 1
    delete[PADDING] = 0
    return delete, keep, spoken, change


_DELETE, _KEEP, _SPOKEN, _CHANGE = _tables()


def _costs(codes: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Cheapest cost to the end from every turn and last speaker, given the costs after the last column."""
    n, size = codes.shape
    cost = np.empty((n, size + 1, 4), np.int64)
    cost[:, size] = end
    for at in range(size - 1, -1, -1):
        code, after = codes[:, at], cost[:, at + 1]
        here = np.minimum(_DELETE[code][:, None] + after, _CHANGE[code][:, None] + after[:, _NEXT])
        here = np.minimum(here, _KEEP[code] + np.take_along_axis(after, _SPOKEN[code], 1))
        here[:, 2] = np.minimum(here[:, 2], INSERT + here[:, 3])
        cost[:, at] = np.minimum(here, INSERT + here[:, _NEXT])
    return cost


def _least_paths(codes: np.ndarray, cost: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters (as places in ``LETTERS``) of the first cheapest audit of each row, and its last speaker at the end."""
    n, size = codes.shape
    node = np.arange(n * (size + 1) * 4).reshape(n, size + 1, 4)
    here, after, flat = node[:, :-1], node[:, 1:], cost.ravel()
    spoken = np.take_along_axis(after, _SPOKEN[codes], 2)
    arcs = [(_DELETE[codes][..., None], after), (INSERT, here[..., _NEXT]), (_KEEP[codes], spoken),
            (_CHANGE[codes][..., None], after[..., _NEXT])]
    to, rank = np.repeat(node[..., None], 4, 3), np.full((*node.shape, 4), _NEVER)
    rank[:, -1, :, 0] = 0
    for i, (price, target) in enumerate(arcs):
        to[:, :-1, :, i] = target
        best = (price + flat[target] == cost[:, :-1]) & (cost[:, :-1] < _NEVER)
        rank[:, :-1, :, i][best] = i + 1
    rank[:, :-1, :, 0][(codes == PADDING)[..., None] & (rank[:, :-1, :, 0] == 1)] = 0
    to, rank, letter, every = to.reshape(-1, 4), rank.reshape(-1, 4), rank.reshape(-1, 4), node.ravel()
    start, steps = node[np.arange(n), 0, last], []
    while True:
        first = rank.argmin(1)
        steps.append(to[every, first])  # where the least audit of 2 ** len(steps) / 2 letters leads
        if (steps[-1][start] % (4 * size + 4) >= 4 * size).all():
            break
        follow = rank[every, first][to]
        open_ = rank < _NEVER
        pairs = rank[open_] * (follow[follow < _NEVER].max() + 1) + np.minimum(follow[open_], follow[follow < _NEVER].max())
        rank = np.full_like(rank, _NEVER)
        rank[open_] = np.unique(pairs, return_inverse=True)[1]
        to = steps[-1][to]
    path = start[:, None]
    for step in reversed(steps):
        path = np.stack([path, step[path]], -1).reshape(n, -1)
    return letter[path, first[path]], steps[-1][start] % 4


def audits(codes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and edits of the best repair of every row of ``codes``, padded at the end with at least one ``PADDING``.

    Edits are D (delete), I (insert), K (keep) and R (change the role), in the
    order of the turns; of equally cheap repairs the one whose letters come first.
    Long rows are worked on in blocks.  That changes nothing, since a letter
    leads from a node to one node only.
    """
    blocks = [codes[:, at:at + _BLOCK] for at in range(0, codes.shape[1], _BLOCK)]
    ends = [np.tile(_END, (len(codes), 1))]
    for block in blocks[:0:-1]:
        ends.append(_costs(block, ends[-1])[:, 0])
    last, total, letters = np.zeros(len(codes), int), None, []
    for block in blocks:
        cost = _costs(block, ends.pop())
        total = cost[:, 0, 0] if total is None else total
        found, last = _least_paths(block, cost, last)
        letters.append(LETTERS[found])
    return total, [row.tobytes().replace(b"\0", b"").decode() for row in np.concatenate(letters, axis=1)]
