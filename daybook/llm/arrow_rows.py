"""Streaming Arrow batches as rows, and rows as Arrow batches, so that tasks hold little at a time."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def runs_of(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Neighbouring rows that agree in their first ``keys`` columns, read one by one."""
    return itertools.groupby(rows_of(batches), key=itemgetter(slice(keys)))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows in batches of ``size``; those of variable length should be small."""
    rows = iter(rows)
    while part := list(itertools.islice(rows, size)):
        columns = [pa.array(values, f.type) for values, f in zip(zip(*part), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
