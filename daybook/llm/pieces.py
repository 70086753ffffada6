"""Where byte-level tokenizers cut a text into pieces, found for many texts at once.

The cuts are those of ``vocabulary.SPLIT_PATTERN``: a piece is a run of letters, numbers or other
characters with at most one space before it, an English contraction, or a run of white space without
the last character before a word.  Merging never crosses a cut.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE, LETTER, NUMBER, OTHER, EDGE = 0, 1, 2, 3, 4
SPACE, APOSTROPHE = 32, 39
#: Letters that follow an apostrophe in a contraction.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
#: Bytes of text taken at once; a longer text is taken alone.
SLICE = 4_000_000


@lru_cache(maxsize=1)
def character_classes() -> bytes:
    """The class of every code point, compressed.

    Characters that Python's Unicode tables do not know yet may be letters or numbers to the
    tokenizers library.  Those are asked of the library: one put after a letter, and after a number,
    is of that class if no cut falls before it.
    """
    from tokenizers import pre_tokenizers

    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    categories = [unicodedata.category(chr(c)) for c in range(0x40000)]
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    classes[:0x40000] = [{"L": LETTER, "N": NUMBER}.get(c[0], OTHER) for c in categories]
    unknown = np.array([c for c, category in enumerate(categories) if category == "Cn"])
    for block in np.array_split(unknown, 100):
        for before, kind in (("a", LETTER), ("0", NUMBER)):
            text = "".join(f"{before}{chr(c)}\n\n" for c in block)
            cut = np.zeros(len(text) + 1, dtype=bool)
            cut[[start for _, (start, _) in split(text)]] = True
            classes[block[~cut[1 : 4 * len(block) : 4]]] = kind
    # white space as Unicode defines it
    classes[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    return zlib.compress(classes.tobytes())


@lru_cache(maxsize=1)
def class_table(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed), dtype=np.uint8)


def piece_starts(codes: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each code point; ``first`` marks the first one of every text."""
    kind = classes[codes]
    before = np.where(first, EDGE, np.concatenate([[EDGE], kind[:-1]])).astype(np.uint8)
    last = np.append(first[1:], True)
    after = np.where(last, WHITE, np.append(kind[1:], WHITE))
    after_space = np.concatenate([[False], codes[:-1] == SPACE]) & ~first
    white = kind == WHITE
    starts = (kind != before) & ~(after_space & ~white)
    starts |= white & (after != WHITE)
    at = np.flatnonzero((codes == APOSTROPHE) & starts)
    codes_on, first_on = np.append(codes, [0] * 3), np.append(first, [True] * 3)
    one = at[~first_on[at + 1] & np.isin(codes_on[at + 1], [*map(ord, SHORT_ENDINGS)])]
    pair = codes_on[at + 1].astype(np.int64) << 32 | codes_on[at + 2]
    two = at[~first_on[at + 1] & ~first_on[at + 2] & np.isin(pair, [ord(a) << 32 | ord(b) for a, b in LONG_ENDINGS])]
    starts[np.concatenate([one, two]) + 1] = False
    ends = np.concatenate([one + 2, two + 3])
    starts[ends[ends < len(starts)]] = True
    return starts


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``SLICE`` bytes."""
    offsets = np.asarray(pc.binary_length(texts).fill_null(0)).cumsum()
    begin = 0
    while begin < len(texts):
        done = offsets[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(offsets, done + SLICE, side="right")))
        yield begin, end
        begin = end


def marked_bytes(texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array with 256 added where a piece starts, and where each text starts."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.concatenate([[0], lengths.cumsum()])
    joined = b"".join(texts)
    data = np.frombuffer(joined, dtype=np.uint8).astype(np.int16)
    if len(data):
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(joined.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        first = np.zeros(len(codes), dtype=bool)
        first[np.searchsorted(leads, begins[:-1][lengths > 0])] = True
        data[leads[piece_starts(codes, first, classes)]] += 256
    return data, begins


def distinct_pieces(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces to look at so that each different one is seen once, and which of them each piece is.

    Pieces are compared as numbers, 8 bytes at a time.  Longer ones than 24 bytes each stand for
    themselves, as does every piece whose hash collides with another's.
    """
    words = np.ndarray((len(data) + 17,), dtype="<u8", buffer=data + bytes(24), strides=(1,))
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    masks = np.array([*[(1 << 8 * n) - 1 for n in range(8)], full], dtype=np.uint64)
    at = starts.astype(np.int64)
    parts = [
        words[np.minimum(at + skip, len(words) - 1)] & masks[np.clip(lengths - skip, 0, 8)] for skip in (0, 8, 16)
    ]
    mixed = lengths.astype(np.uint64)
    for part, factor in zip(parts, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)):
        mixed = (mixed ^ part) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(29)
    _, first, which = np.unique(mixed, return_index=True, return_inverse=True)
    alone = lengths > 24
    for part in (*parts, lengths):
        alone |= part != part[first][which]
    own = np.flatnonzero(alone)
    which[own] = len(first) + np.arange(len(own))
    return np.concatenate([first, own]), which
