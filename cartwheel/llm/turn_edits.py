"""The cheapest edits that give a row of chat turns a legal order of roles.

Legal is an optional system turn and then any number of exchanges of user and
assistant. Turns can be kept (K), given the role of user or assistant (R),
deleted (D), and empty ones can be inserted (I).

What the rest of a conversation costs depends only on which turn came last, so
it is a vector of four numbers. Less its minimum, only a few dozen vectors
occur. The tables below hold, for every vector and every block of BLOCK turns,
the vector before the block: a conversation is read from its end a block at a
time, and blocks are opened up again to read off the edits.
"""

from __future__ import annotations

from functools import reduce

import numpy as np

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
BLOCK = 4

# What came last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# What a new or changed turn can only be, and then comes last.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# What is missing at the end: inserted turns.
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# A turn that must go, then the initials of roles (? for any other), then those of truncated turns.
SYMBOLS = ["-", "s", "u", "a", "?", "S", "U", "A", "!"]
END = tuple(INSERT * len(CLOSING[last]) for last in range(4))


def _before(after: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """Costs before a turn from those after it, and for each state the edits up to that turn and the state they lead to.

    Of equally cheap edits, those that come first in ASCII order are taken: D, I, K, R.
    """
    def best(last: int, inserts: int) -> tuple[int, str, int]:
        options = [(DELETE + after[last], "D", last)]
        if symbol != "-":
            extra = TRUNCATED * (symbol in "SUA!")
            options.append((REROLE + extra + after[NEXT[last]], "R", NEXT[last]))
            kept = FOLLOWS.get(symbol.lower(), {}).get(last)
            if kept is not None:
                options.append((KEEP + extra + after[kept], "K", kept))
        if inserts:
            cost, edits, state = best(NEXT[last], inserts - 1)
            options.append((INSERT + cost, "I" + edits, state))
        return min(options)

    found = [best(last, 2) for last in range(4)]
    return tuple(x[0] for x in found), [x[1:] for x in found]


def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, list]:
    vectors, steps, costs, edits = [END], [], [], []
    for vector in vectors:  # grows while it is read
        steps.append([])
        costs.append([])
        edits.append([])
        for symbol in SYMBOLS:
            before, how = _before(vector, symbol)
            least = min(before)
            before = tuple(x - least for x in before)
            if before not in vectors:
                vectors.append(before)
            steps[-1].append(vectors.index(before))
            costs[-1].append(least)
            edits[-1].append(how)
    return vectors, np.array(steps), np.array(costs), edits


VECTORS, STEPS, COSTS, EDITS = _tables()


def _blocks() -> tuple[np.ndarray, np.ndarray]:
    """By vector after a block and the block's number, its first turn the highest digit: the vector before it and the cost."""
    steps, costs = STEPS, COSTS
    for _ in range(BLOCK - 1):
        costs = (costs[:, None, :] + COSTS[steps].transpose(0, 2, 1)).reshape(len(VECTORS), -1)
        steps = STEPS[steps].transpose(0, 2, 1).reshape(len(VECTORS), -1)
    return steps, costs


BLOCK_STEPS, BLOCK_COSTS = (x.tolist() for x in _blocks())
STEP = STEPS.tolist()


class Turns:
    """A run of turns, each one of SYMBOLS; all of a conversation or a part of it."""

    def __init__(self, symbols: str):
        self.turns = [SYMBOLS.index(x) for x in symbols]
        self.first = len(self.turns) % BLOCK  # shorter than a block, so it is read turn by turn
        self.blocks = [reduce(lambda number, turn: number * len(SYMBOLS) + turn, self.turns[i:i + BLOCK], 0)
                       for i in range(self.first, len(self.turns), BLOCK)]

    def read_back(self, after: int = 0) -> tuple[int, int, list[int]]:
        """From the vector after these turns: the one before them, the cost between, and the vectors after each block."""
        cost, ends = 0, []
        for block in reversed(self.blocks):
            ends.append(after)
            cost += BLOCK_COSTS[after][block]
            after = BLOCK_STEPS[after][block]
        ends.append(after)
        for turn in reversed(self.turns[:self.first]):
            cost += int(COSTS[after, turn])
            after = STEP[after][turn]
        return after, cost, ends[::-1]

    def edits(self, ends: list[int], state: int = NOTHING) -> tuple[list[str], int]:
        """For each turn its edit after those inserted before it, and what comes last in the end."""
        found = []
        for i, after in enumerate(ends):
            start, stop = (0, self.first) if i == 0 else (self.first + (i - 1) * BLOCK, self.first + i * BLOCK)
            opened = []
            for turn in reversed(self.turns[start:stop]):
                opened.append(EDITS[after][turn])
                after = STEP[after][turn]
            for choices in reversed(opened):
                edit, state = choices[state]
                found.append(edit)
        return found, state
