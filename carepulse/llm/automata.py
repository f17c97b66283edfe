"""Probabilistic automata learned from example strings by merging prefix-tree states.

All examples form a tree of their beginnings, which counts how often each
character follows and how often a string ends. Starting at the root, two
states become one if their counts could come from the same odds, and so could
those of all states behind them. What remains has loops for the free parts of
a format and single states for its fixed parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that strings are made of, and the symbol for a string's end.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
END = len(ALPHABET)

_CODES = np.zeros(256, dtype=np.int64)
_CODES[np.frombuffer(ALPHABET.encode(), dtype=np.uint8)] = np.arange(END)


#: Kind of each symbol: capital, small letter, digit, one kind per sign, and the end.
_CLASS = [0] * 26 + [1] * 26 + [2] * 10 + list(range(3, 3 + END - 62 + 1))


class Automaton(NamedTuple):
    target: np.ndarray  # next state, by state and symbol
    odds: np.ndarray  # log probability of each symbol, by state


class _Tree:
    """Counts per state: how often it is reached, and how often each symbol follows."""

    def __init__(self, strings: Iterable[str]) -> None:
        self.seen: list[int] = [0]
        self.follows: list[dict[int, int]] = [{}]
        self.kinds: list[dict[int, int]] = [{}]
        self.child: list[dict[int, int]] = [{}]
        for string in strings:
            state = 0
            for symbol in [*_CODES[np.frombuffer(string.encode(), dtype=np.uint8)].tolist(), END]:
                self.seen[state] += 1
                self._count(state, symbol, 1)
                if symbol != END:
                    if symbol not in self.child[state]:
                        self.child[state][symbol] = len(self.seen)
                        self.seen.append(0)
                        self.follows.append({})
                        self.kinds.append({})
                        self.child.append({})
                    state = self.child[state][symbol]

    def _count(self, state: int, symbol: int, n: int) -> None:
        kind = _CLASS[symbol]
        self.follows[state][symbol] = self.follows[state].get(symbol, 0) + n
        self.kinds[state][kind] = self.kinds[state].get(kind, 0) + n

    def alike(self, a: int, b: int, doubt: float) -> bool:
        """Whether the counts of two states, and of all behind them, fit the same odds (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            most = math.sqrt(0.5 * math.log(2 / doubt)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            # Kinds of characters tell rarely seen states apart, which single ones can't.
            for ours, theirs in ((self.kinds[a], self.kinds[b]), (self.follows[a], self.follows[b])):
                if any(abs(ours.get(s, 0) / n - theirs.get(s, 0) / m) > most for s in ours.keys() | theirs.keys()):
                    return False
            pairs += [(self.child[a][s], at) for s, at in self.child[b].items() if s in self.child[a]]
        return True

    def fit(self, a: int, b: int) -> float:
        """Log likelihood of what follows ``b``, by the kinds of characters that follow ``a``."""
        return sum(n * math.log((self.kinds[a].get(kind, 0) + 0.1) / self.seen[a]) for kind, n in self.kinds[b].items())

    def fold(self, a: int, b: int) -> None:
        """Adds the tree below ``b`` to the states reached from ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            for symbol, n in self.follows[b].items():
                self._count(a, symbol, n)
            for symbol, at in self.child[b].items():
                if symbol in self.child[a]:
                    pairs.append((self.child[a][symbol], at))
                else:
                    self.child[a][symbol] = at


def learn_automaton(strings: Iterable[str], doubt: float = 0.05, unseen: float = 0.02) -> Automaton:
    """The automaton of ``strings``, which hold characters of ``ALPHABET`` only.

    States whose counts would differ this much by chance with probability
    ``doubt`` still merge. Each symbol counts ``unseen`` more than seen, so that
    every string has a chance.
    """
    tree = _Tree(strings)
    final = [0]
    while True:
        open_states = [(tree.seen[at], state, symbol, at) for state in final for symbol, at in tree.child[state].items()
                       if at not in final]
        if not open_states:
            break
        # The best known state comes first, since few counts fit any odds.
        _, state, symbol, at = max(open_states, key=lambda s: (s[0], -s[3]))
        # Few counts fit many states. The likeliest one to have made them takes them.
        likely = sorted(final, key=lambda f: tree.fit(f, at), reverse=True)
        same = next((f for f in likely if tree.alike(f, at, doubt)), None)
        if same is None:
            final.append(at)
        else:
            tree.child[state][symbol] = same
            tree.fold(same, at)
    target = np.zeros((len(final), END), dtype=np.int64)
    counts = np.full((len(final), END + 1), unseen)
    kind = np.array(_CLASS)
    place = {at: k for k, at in enumerate(final)}
    for k, at in enumerate(final):
        seen = tree.follows[at]
        # One more count goes to the kinds of characters seen here, and new ones lead where their kind mostly led.
        for symbol in sorted(seen, key=seen.__getitem__):
            same = kind == kind[symbol]
            counts[k, same] += seen[symbol] / tree.seen[at] / same.sum()
            if symbol != END:
                target[k, same[:END]] = place[tree.child[at][symbol]]
        for symbol, n in seen.items():
            counts[k, symbol] += n
        for symbol, there in tree.child[at].items():
            target[k, symbol] = place[there]
    return Automaton(target, np.log(counts / counts.sum(axis=1, keepdims=True)))


def log_likelihoods(strings: pa.Array, automaton: Automaton) -> np.ndarray:
    """Log probability of each string. All strings advance together, longest first."""
    sizes = pc.binary_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = _CODES[np.frombuffer("".join(strings.to_pylist()).encode(), dtype=np.uint8)]
    order = np.argsort(-sizes, kind="stable")
    start = (np.cumsum(sizes) - sizes)[order]
    running = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
    state, total = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes))
    for t, n in enumerate(running):
        symbol = codes[start[:n] + t]
        total[:n] += automaton.odds[state[:n], symbol]
        state[:n] = automaton.target[state[:n], symbol]
    found = np.empty_like(total)
    found[order] = total + automaton.odds[state, END]
    return found
