"""Token counts of texts, by a finite-state transducer that runs over stretches of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import pieces, transducer, vocabulary

#: Bytes of a stretch, up to the next start of a piece.
STRETCH = 256


def count_batch(texts: list[bytes], content: bytes, classes: np.ndarray) -> np.ndarray:
    """Tokens of each text.

    Special strings are cut out first and count as one token each.  Every stretch begins where a
    piece does, so whatever state comes in, the map of a stretch leads to the same state; composing
    the maps leaves a prefix sum over the stretches' counts, and a text has the difference between
    its ends.
    """
    special = [s.encode() for s in vocabulary.special_tokens_of(content)]
    extra = np.zeros(len(texts), dtype=np.int64)
    parts, owner = texts, np.arange(len(texts))
    if any(s in t for s in special for t in texts):
        parts, owned = [], []
        for i, text in enumerate(texts):
            own = [text]
            for s in special:
                own = [x for t in own for x in t.split(s)]
            extra[i] = len(own) - 1
            parts += own
            owned += [i] * len(own)
        owner = np.array(owned)
    data, begins = pieces.marked_bytes(parts, classes)
    starts = np.flatnonzero(data >= 256)
    if not len(starts):
        return extra
    cuts = np.searchsorted(starts, np.arange(0, len(data), STRETCH))
    stretches = np.unique(np.concatenate([starts[cuts[cuts < len(starts)]], begins[:-1][np.diff(begins) > 0]]))
    scan = np.concatenate([[0], transducer.counter_of(content).count(data, stretches).cumsum()])
    counts = np.diff(scan[np.searchsorted(stretches, begins)])
    return extra + np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64)


def with_token_counts(texts: DataFrame, content: bytes, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """The rows with one more column, the number of tokens that the tokenizer gives for ``text``.

    ``content`` is what a tokenizer's file holds (``vocabulary.read_file``).  No begin or end tokens
    are counted; null and empty texts have 0.  A column that is already called ``name`` is replaced.
    """
    kept = [c for c in texts.columns if c != name]
    schema = texts.select(*kept).withColumn(name, F.lit(0).cast("long")).schema
    classes = pieces.character_classes()
    position = kept.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces.class_table(classes)
        for batch in batches:
            column = batch.column(position).cast(pa.binary())
            counts = [
                count_batch([t or b"" for t in column[a:b].to_pylist()], content, table)
                for a, b in pieces.slices(column)
            ]
            done = np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(done)], names=[*batch.schema.names, name])

    return texts.select(*kept).mapInArrow(count, schema)
