"""The cheapest way to edit a sequence of turns into well-formed turns, for many sequences at once.

A sequence is a string with one code per turn: its role's initial (``x`` for an unknown
role), as a capital if the turn is cut short, or a digit if it must go. ``$`` ends a
conversation. Editing walks through the states :data:`START`, after a system turn, after a
user turn and after an assistant turn; a conversation may end at the start or after an assistant turn.

The nodes are (turn, state). A dynamic program from the end gives every node's cost to the
end; the arcs that keep to these costs are optimal. Nodes are then ranked by their audits of
1, 2, 4, ... letters: the rank of a doubled length comes from the node's rank and
that of the node which its pointer reaches, and the pointers double as well.
"""

from __future__ import annotations

from functools import cache

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
FAR = 1 << 40
#: The state after one more user or assistant turn, and after a kept turn by its role's initial.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT},
        "$": {START: START, ASSISTANT: ASSISTANT}}
RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: The letters of an audit in ASCII order; ``$`` is dropped from it.
LETTERS = np.frombuffer(b"$DIKR", np.uint8)


@cache
def arcs(code: str) -> tuple[tuple[int, int, int, int], ...]:
    """``letter, state, next state, cost`` of everything that may happen to a turn, but for insertions."""
    if code == "$":
        return tuple((0, state, after, 0) for state, after in KEPT["$"].items())
    found = [(1, state, state, DELETE) for state in range(STATES)]
    if not code.isdigit():
        more = CUT_SHORT if code.isupper() else 0
        found += [(3, state, after, more) for state, after in KEPT.get(code.lower(), {}).items()]
        found += [(4, state, NEXT[state], RELABEL + more) for state in range(STATES)]
    return tuple(found)


@cache
def _costs_before(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs to the end before a turn, less the smallest of them, and that one."""
    costs = [FAR] * STATES
    for _, state, then, cost in arcs(code):
        costs[state] = min(costs[state], cost + after[then])
    for state in (USER, ASSISTANT, USER, START, SYSTEM):
        costs[state] = min(costs[state], INSERT + costs[NEXT[state]])
    least = min(costs)
    return tuple(min(c - least, FAR) for c in costs), least


def costs_to_end(codes: str, ends: tuple[int, ...]) -> np.ndarray:
    """Cost from every turn and state to the end of ``codes``, where ``ends`` are the costs from there on."""
    least = min(ends)
    costs, bases = [tuple(min(c - least, FAR) for c in ends)], [least]
    for code in reversed(codes):
        before, more = _costs_before(code, costs[-1])
        costs.append(before)
        bases.append(bases[-1] + more)
    costs = np.array(costs[::-1], np.int64)
    return np.where(costs < FAR, costs + np.array(bases[::-1])[:, None], FAR)


def crossing_costs(codes: str) -> list[int]:
    """The least cost from each state before ``codes`` to each state after it, row by row."""
    ends = [tuple(0 if state == end else FAR for state in range(STATES)) for end in range(STATES)]
    return np.array([costs_to_end(codes, end)[0] for end in ends]).T.ravel().tolist()


class Paths:
    """The least audits among the cheapest edits of several sequences."""

    def __init__(self, sequences: list[str], ends: list[tuple[int, ...]]):
        layers = np.array([len(codes) + 1 for codes in sequences])
        self.first = np.concatenate(([0], np.cumsum(layers)))
        self.costs = np.concatenate([costs_to_end(*both) for both in zip(sequences, ends)])
        letters = np.frombuffer("\0".join([*sequences, ""]).encode(), np.uint8)
        nodes = len(letters) * STATES
        targets, optimal = np.tile(np.arange(nodes), (len(LETTERS), 1)), np.zeros((len(LETTERS), nodes), bool)
        flat = self.costs.ravel()
        for code in np.unique(letters[letters > 0]):
            at = np.flatnonzero(letters == code)
            moves = [(*arc, STATES) for arc in arcs(chr(code))] + [(2, s, NEXT[s], INSERT, 0) for s in range(STATES)]
            for letter, state, then, cost, on in moves:
                node, target = at * STATES + state, at * STATES + then + on
                targets[letter, node] = target
                optimal[letter, node] = (flat[node] < FAR) & (flat[node] == flat[target] + cost)
        self._rank(targets, optimal)

    def _rank(self, targets: np.ndarray, optimal: np.ndarray) -> None:
        """Doubled pointers along every node's least audit, and the nodes' ranks by it."""
        node = np.arange(targets.shape[1])
        self.letter = np.where(optimal.any(axis=0), optimal.argmax(axis=0), -1)
        self.pointers = [np.where(self.letter < 0, node, targets[self.letter, node])]
        self.ranks = self.letter + 1
        while (self.pointers[-1][self.pointers[-1]] != self.pointers[-1]).any():
            pointer = self.pointers[-1]
            pairs = self.ranks * (self.ranks.max() + 1) + self.ranks[pointer]
            self.ranks = np.unique(pairs, return_inverse=True)[1]
            self.pointers.append(pointer[pointer])

    def exits(self) -> np.ndarray:
        """The state in which each sequence is left, for each state in which it is entered."""
        starts = self.first[:-1, None] * STATES + np.arange(STATES)
        return self.pointers[-1][self.pointers[-1][starts]] % STATES

    def _walk(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes of the least audits from ``nodes``, in order, and the sequence of each."""
        path = nodes
        for pointer in reversed(self.pointers):
            path = np.union1d(path, pointer[path])
        path = path[self.letter[path] > 0]
        layer = path // STATES
        path = path[np.lexsort((-self.costs.ravel()[path], layer))]  # insertions before a turn lower the cost one by one
        return path, np.searchsorted(self.first, path // STATES, "right") - 1

    def audits(self, starts: list[int]) -> list[str]:
        """The least audit of every sequence. Equal ranks have equal audits, so each is spelt once."""
        entries = self.first[:-1] * STATES + np.array(starts, np.int64)
        _, some, same = np.unique(self.ranks[entries], return_index=True, return_inverse=True)
        path, sequence = self._walk(entries[some])
        letters = LETTERS[self.letter[path]].tobytes().decode()
        order = np.argsort(some)
        edges = np.searchsorted(sequence, [some[order], some[order] + 1]).T
        spelt = dict(zip(order.tolist(), (letters[a:b] for a, b in edges)))
        return [spelt[i] for i in same.tolist()]

    def edits(self, starts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``sequence, turn, letter, state after it`` of every edit, in order; ``starts`` are the states of entry."""
        path, sequence = self._walk(self.first[:-1] * STATES + np.array(starts, np.int64))
        return sequence, path // STATES - self.first[sequence], LETTERS[self.letter[path]], self.pointers[0][path] % STATES
