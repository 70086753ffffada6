"""A finite-state transducer that counts byte-pair tokens while it reads bytes.

After every byte, the last token of the text read so far is unique: it is the one token ending
there that may follow the last token of the text before it.  So the token count is a running value:
the count before the last token, plus one.  A state holds what later bytes can still depend on -
every start position from which a longer token could yet end, with the token before it and its
count relative to the present one - and each transition carries the change of the count.  States
are determinized when first reached and kept in arrays, so that many stretches of text advance
together, one byte a step.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from daybook.llm.vocabulary import neighbours_of

UNKNOWN = -1
#: A transition is stored as next state * WEIGHTS + change of the count + OFFSET.
WEIGHTS, OFFSET = 256, 128


class TokenCounter:
    """Counts tokens of pieces of text.

    ``max_states`` bounds the arrays; beyond it, they start afresh with the next call.
    """

    def __init__(self, content: bytes, max_states: int = 200_000):
        self.neighbours = neighbours_of(content)
        self.max_states = max_states
        # prefix tree of the tokens: children by (node, byte), and the token that ends at each node
        self.child: dict[int, int] = {}
        self.ends: list[int] = [UNKNOWN]
        self.leaf: list[bool] = [True]
        for token, number in self.neighbours.ranks.items():
            node = 0
            for b in token:
                key = node << 8 | b
                if key not in self.child:
                    self.child[key] = len(self.ends)
                    self.leaf[node] = False
                    self.ends.append(UNKNOWN)
                    self.leaf.append(True)
                node = self.child[key]
            self.ends[node] = number
        self.column = np.full(256, UNKNOWN, dtype=np.int64)  # of each byte met so far
        self._restart()

    def _restart(self) -> None:
        columns = max(128, 2 * int(self.column.max() + 1))
        # zero is an unknown transition, so rows take memory only once they are used
        self.next = np.zeros((self.max_states * 5 // 4, min(256, columns)), dtype=np.int32)
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self._number(((0, UNKNOWN, 0),))  # state 0: at the start of a piece

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.zeros_like(self.next)])
        return number

    def _determinize(self, state: int, byte: int) -> None:
        """Work out the transition of a state on a byte from its open starts, and store it."""
        child, ends, leaf, allowed = self.child, self.ends, self.leaf, self.neighbours.allowed
        last = count = None
        grown = []
        for node, before, ahead in self.states[state]:
            node = child.get(node << 8 | byte)
            if node is None:
                continue
            token = ends[node]
            if last is None and token >= 0 and (before < 0 or allowed(before, token)):
                last, count = token, ahead + 1
            if not leaf[node]:
                grown.append((node, before, ahead))
        after = (*[(n, b, a - count) for n, b, a in grown], (0, last, 0))
        number = self._number(after)
        self.next[state, self.column[byte]] = number * WEIGHTS + count + OFFSET

    def _columns(self, data: np.ndarray) -> None:
        """Give every byte of ``data`` a column of the transition table."""
        new = [b for b in np.unique(data & 255).tolist() if self.column[b] < 0]
        used = int(self.column.max()) + 1
        self.column[new] = np.arange(used, used + len(new))
        if used + len(new) > self.next.shape[1]:
            self._restart()

    def count(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens in each stretch of ``data``, which begin at ``starts``, all of them piece starts.

        ``data`` holds bytes, with 256 added to the first byte of every piece.  Stretches advance in
        step, longest first, so that those still being read stay at the front of the arrays.
        """
        if len(self.states) > self.max_states:
            self._restart()
        self._columns(data)
        lengths = np.diff(np.append(starts, len(data)))
        order = np.argsort(-lengths, kind="stable")
        at, left = starts[order], lengths[order]
        state = np.zeros(len(at), dtype=np.int64)
        total = np.zeros(len(at), dtype=np.int64)
        running = len(at)
        for step in range(left[0] if len(left) else 0):
            while left[running - 1] <= step:
                running -= 1
            symbol = data[at[:running] + step]
            now = np.where(symbol >= 256, 0, state[:running])
            column = self.column[symbol & 255]
            packed = self.next[now, column]
            if not packed.all():
                missing = packed == 0
                for s, b in {*zip(now[missing].tolist(), (symbol[missing] & 255).tolist())}:
                    self._determinize(s, b)
                packed = self.next[now, column]
            state[:running] = packed // WEIGHTS
            total[:running] += packed % WEIGHTS - OFFSET
        out = np.empty_like(total)
        out[order] = total
        return out


@lru_cache(maxsize=2)
def counter_of(content: bytes) -> TokenCounter:
    return TokenCounter(content)
