"""Byte-level BPE vocabularies: reading their files, splitting texts, and which tokens may be neighbours.

A vocabulary is plain bytes and numbers, small (tens of thousands of entries) and fixed by its file,
so jobs read the file once and ship its content to the tasks.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

#: How byte-level vocabularies cut a text before merging bytes within each piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level JSON vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from
    256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def ranks_of(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from a rank file or a tokenizer JSON; a lower id merges earlier in both."""
    if content.lstrip()[:1] != b"{":
        return {base64.b64decode(t): int(i) for t, i in map(bytes.split, content.splitlines())}
    letters = byte_letters()
    model = json.loads(content)
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}


def special_tokens_of(content: bytes) -> dict[str, int]:
    """Special strings that the tokenizer recognises inside texts; rank files have none."""
    if content.lstrip()[:1] != b"{":
        return {}
    return {t["content"]: t["id"] for t in json.loads(content)["added_tokens"]}


class Neighbours:
    """Whether byte-pair merging can leave two tokens side by side.

    Merging applies the lowest-ranked pair first, leftmost on ties.  While a token is built, the
    piece of it that touches its neighbour grows; each such piece exists until the rank at which it
    is merged into the next.  Two tokens stay apart exactly when no pair of touching pieces could
    have merged with each other before either was merged away.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._parts: dict[bytes, tuple[bytes, bytes]] = {}
        self.left: dict[int, list[tuple[bytes, float]]] = {}
        self.right: dict[int, list[tuple[bytes, float]]] = {}
        self.known = _Pairs(self)

    def merge(self, data: bytes, below: float = float("inf")) -> list[bytes]:
        """Byte-pair merging of ``data`` with the ranks under ``below``, straight by its definition."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[k] + parts[k + 1], below), k) for k in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def parts(self, token: bytes) -> tuple[bytes, bytes]:
        """The two pieces whose merge makes the token."""
        if token not in self._parts:
            left, right = self.merge(token, self.ranks[token])
            self._parts[token] = left, right
        return self._parts[token]

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The pieces at one end of a token, each with the rank at which it is merged away."""
        piece, until = self.tokens[token], float("inf")
        out = [(piece, until)]
        while len(piece) > 1:
            until = self.ranks[piece]
            piece = self.parts(piece)[side]
            out.append((piece, until))
        return out

    def allowed(self, first: int, second: int) -> bool:
        """Whether ``second`` can follow ``first`` within one piece of text."""
        return self.known[first << 32 | second]


class _Pairs(dict):
    """Answers of ``Neighbours.allowed`` by first << 32 | second, worked out when first asked for."""

    def __init__(self, neighbours: Neighbours):
        self.neighbours = neighbours

    def __missing__(self, key: int) -> bool:
        n = self.neighbours
        first, second = key >> 32, key & 0xFFFFFFFF
        left = n.left.get(first) or n.left.setdefault(first, n.edge(first, 1))
        right = n.right.get(second) or n.right.setdefault(second, n.edge(second, 0))
        rank = n.ranks.get
        self[key] = answer = not any(
            (r := rank(a + b)) is not None and r < a_until and r <= b_until for a, a_until in left for b, b_until in right
        )
        return answer


@lru_cache(maxsize=4)
def neighbours_of(content: bytes) -> Neighbours:
    return Neighbours(ranks_of(content))
