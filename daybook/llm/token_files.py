"""Token ids in ORC files, ready for training jobs that read them in parallel.

One row per document holds its ids, which ORC stores as run-length encoded integers.  Files follow the
order of the document ids and rows are sorted within them, so stripe and row-index statistics let a
reader skip to a range of documents; a Bloom filter on the id helps to find single ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm import byte_pairs, pieces, vocabulary

COLUMNS = "doc_id long, before long, n_tokens long, ids array<int>"


def encode_texts(texts: list[bytes], content: bytes, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in one array, and how many each text has.

    Special strings inside texts count as their tokens.
    """
    special = {s.encode(): i for s, i in vocabulary.special_tokens_of(content).items()}
    encoder = byte_pairs.encoder_of(content)
    if not any(s in t for s in special for t in texts):
        return encoder.encode_batch(texts, classes)
    # the longest special string comes first where several begin
    cut = re.compile(b"(" + b"|".join(map(re.escape, sorted(special, key=len, reverse=True))) + b")")
    split = [cut.split(t) for t in texts]  # every other part is a special string
    ids, counts = encoder.encode_batch([part for parts in split for part in parts[::2]], classes)
    ordinary = iter(np.split(ids, counts.cumsum()[:-1]))
    done = [
        np.concatenate([np.array([special[part]], np.int32) if i % 2 else next(ordinary) for i, part in enumerate(parts)])
        for parts in split
    ]
    return np.concatenate(done), np.array([*map(len, done)])


def write_token_files(docs: DataFrame, folder: str, content: bytes, end_id: int, files: int | None = None) -> None:
    """Encode every text and write the ids with ``end_id`` after each document, in ascending ``doc_id``.

    The texts are dealt out by ranges of ``doc_id`` before they are encoded, so each is encoded once.
    ``before`` is the number of ids earlier in the same file.  Null and empty texts have the end id
    only; rows that repeat a ``doc_id`` stay side by side in one file; a null ``doc_id`` comes first.
    ``files`` defaults to the number of shuffle partitions.
    """
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    classes = pieces.character_classes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, before = pieces.class_table(classes), 0
        for batch in batches:
            column = batch.column(1).cast(pa.binary())
            for a, b in pieces.slices(column):
                ids, counts = encode_texts([t or b"" for t in column[a:b].to_pylist()], content, table)
                ids = np.insert(ids, counts.cumsum(), end_id)
                offsets = np.concatenate([[0], (counts + 1).cumsum()])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        pa.array(before + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                    ],
                    names=["doc_id", "before", "n_tokens", "ids"],
                )
                before += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, COLUMNS)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 1000)
        # ``before`` counts within one file per task
        .option("maxRecordsPerFile", 0)
        .orc(folder)
    )


def read_token_files(spark: SparkSession, folder: str, checksums: bool = False) -> DataFrame:
    """The documents of ``write_token_files`` with ``start``, the number of ids in all documents before.

    The starts of the files come from one row per file, added up in the order of their documents.  With
    ``checksums``, ids are summed up as they are read (``with_checksums``), and only the sums go on.
    """
    rows = spark.read.schema(COLUMNS).orc(folder).withColumn("file", F.input_file_name())
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"))
    last = "ids"
    if checksums:
        rows, last = with_checksums(rows), "ids_crc32"
    return rows.join(starts, "file").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", last)


def with_checksums(token_rows: DataFrame) -> DataFrame:
    """The rows with ``ids_crc32``, the CRC-32 of their ids as little-endian 32-bit integers, for ``ids``."""
    kept = [c for c in token_rows.columns if c != "ids"]
    position = token_rows.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(position)
            ids, offsets = np.asarray(column.values).astype("<i4", copy=False), np.asarray(column.offsets).tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            columns = [c for i, c in enumerate(batch.columns) if i != position]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])

    return token_rows.mapInArrow(run, token_rows.select(*kept).withColumn("ids_crc32", F.lit(0).cast("long")).schema)
