"""Byte-level BPE encoding and decoding, by backtracking from the longest matches.

An Aho-Corasick automaton over the vocabulary, whose bytes are read as Latin-1 characters, finds every
token in a piece in one pass.  The encoder takes the longest token at each position and falls back
to shorter ones where merging would not leave two tokens side by side.  A prefix of a piece has one
encoding only, so a position given up once is never tried again, and the work stays linear.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from daybook.llm import pieces, vocabulary


class Encoder:
    """Encodes pieces of text and remembers those met lately.

    ``max_bytes`` bounds what is remembered in each of two generations; once the new one is full, the old one
    goes.  ``MAX_PAIRS`` bounds the answers on which tokens may be neighbours, which are worked out again when needed.
    """

    #: What an entry takes besides its bytes.
    ENTRY = 200
    MAX_PAIRS = 1_000_000

    def __init__(self, content: bytes, max_bytes: int = 100_000_000):
        self.neighbours = vocabulary.neighbours_of(content)
        self.max_bytes = max_bytes
        self.encoded: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.room = max_bytes
        ranks = self.neighbours.ranks
        self.sizes = [0] * (max(ranks.values()) + 1)
        #: The longest token that is a proper prefix of each, or -1.
        self.shorter = [-1] * len(self.sizes)
        self.automaton = ahocorasick.Automaton()
        for token, number in ranks.items():
            self.sizes[number] = len(token)
            self.shorter[number] = next((ranks[p] for n in range(len(token) - 1, 0, -1) if (p := token[:n]) in ranks), -1)
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, number))
        self.automaton.make_automaton()

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids that byte-pair merging gives for one piece."""
        whole = self.neighbours.ranks.get(piece)
        if whole is not None:
            return [whole]
        sizes, allowed, shorter = self.sizes, self.neighbours.known, self.shorter
        size = len(piece)
        longest = [-1] * (size + 1)
        for end, (before, number) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - before] = number  # ends ascend, so the longest comes last
        token = longest[0]
        out, at = [token], sizes[token]
        given_up = set()
        token = longest[at]
        while at < size:
            if token < 0:  # nothing fits here, so the token before must be another
                given_up.add(at)
                token = out.pop()
                at -= sizes[token]
                token = shorter[token]
            elif at + sizes[token] not in given_up and (not out or allowed[out[-1] << 32 | token]):
                out.append(token)
                at += sizes[token]
                token = longest[at]
            else:
                token = shorter[token]
        return out

    def remembered(self, piece: bytes) -> bytes:
        """The token ids of a piece as 32-bit integers."""
        ids = self.encoded.get(piece)
        if ids is None:
            ids = self.older.get(piece)
            if ids is None:
                ids = array("i", self.encode_piece(piece)).tobytes()
            self.room -= len(piece) + len(ids) + self.ENTRY
            if self.room < 0:
                self.older, self.encoded, self.room = self.encoded, {}, self.max_bytes
                if len(self.neighbours.known) > self.MAX_PAIRS:
                    self.neighbours.known.clear()
            self.encoded[piece] = ids
        return ids

    def encode_batch(self, texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and how many each text has."""
        data, begins = pieces.marked_bytes(texts, classes)
        joined = b"".join(texts)
        starts = np.flatnonzero(data >= 256)
        lengths = np.diff(np.append(starts, len(joined)))
        look_at, which = pieces.distinct_pieces(joined, starts, lengths)
        encoded = [self.remembered(joined[a : a + n]) for a, n in zip(starts[look_at].tolist(), lengths[look_at].tolist())]
        ids = np.frombuffer(b"".join(encoded), dtype=np.int32)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        # lay the pieces' ids out in the order of the texts
        size, source = sizes[which], (sizes.cumsum() - sizes)[which]
        ends = np.concatenate([[0], size.cumsum()])
        order = np.arange(ends[-1]) + np.repeat(source - ends[:-1], size)
        return ids[order], np.diff(ends[np.searchsorted(starts, begins)])


@lru_cache(maxsize=2)
def encoder_of(content: bytes) -> Encoder:
    return Encoder(content)


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> tuple[list[str], T.StructType]:
    kept = [c for c in df.columns if c != name]
    return kept, T.StructType([*df.select(*kept).schema.fields, T.StructField(name, kind)])


def encode(texts: DataFrame, content: bytes, text: str = "text", name: str = "ids") -> DataFrame:
    """The rows with one more column, the array of token ids of ``text``.

    ``content`` is what a rank file holds (``vocabulary.read_file``).  Special tokens are not used:
    their strings are ordinary text.  Null and empty texts give an empty array.  A column already
    called ``name`` is replaced.
    """
    kept, schema = _with_column(texts, name, T.ArrayType(T.IntegerType(), False))
    classes = pieces.character_classes()
    position = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = encoder_of(content), pieces.class_table(classes)
        for batch in batches:
            column = batch.column(position).cast(pa.binary())
            for a, b in pieces.slices(column):
                ids, counts = encoder.encode_batch([t or b"" for t in column[a:b].to_pylist()], table)
                offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
                arrays = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*[c[a:b] for c in batch.columns], arrays], names=[*batch.schema.names, name])

    return texts.select(*kept).mapInArrow(run, schema)


def decode_ids(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def round_trip_digests(texts: DataFrame, content: bytes, text: str = "text") -> DataFrame:
    """``doc_id``, the number of its text's token ids, and the SHA-256 of the ids and of the bytes they decode to.

    Ids are digested as decimal numbers joined by commas.  Texts are encoded and decoded in one pass, so no ids
    leave the task.
    """
    classes = pieces.character_classes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table, tokens = encoder_of(content), pieces.class_table(classes), vocabulary.neighbours_of(content).tokens
        for batch in batches:
            column = batch.column(1).cast(pa.binary())
            for a, b in pieces.slices(column):
                ids, counts = encoder.encode_batch([t or b"" for t in column[a:b].to_pylist()], table)
                rows = [x.tolist() for x in np.split(ids, counts.cumsum()[:-1])]
                digests = [
                    [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in rows],
                    [hashlib.sha256(decode_ids(row, tokens)).hexdigest() for row in rows],
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(counts), *map(pa.array, digests)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode(encoded: DataFrame, content: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """The rows with one more column, the bytes that the token ids stand for.

    Null and empty arrays give no bytes.  Ids outside the vocabulary raise an error.
    """
    kept, schema = _with_column(encoded, name, T.BinaryType())
    position = kept.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary.neighbours_of(content).tokens
        for batch in batches:
            decoded = [decode_ids(row or [], tokens) for row in (r.as_py() for r in batch.column(position))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, name])

    return encoded.select(*kept).mapInArrow(run, schema)
