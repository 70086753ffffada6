"""From raw documents to token ids for training, in stages that each keep what the next one works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import byte_pairs, mixing, near_duplicates, quality, toxicity, vocabulary
from daybook.llm.storage import read_table
from daybook.session import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are predicted toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that interleaves their sources to target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its token ids, in place of its text, and its slot and position in the mixed order.

    The rows are written in that order.  As files may be read in another one, the places of the same
    documents are worked out again here and stay beside the ids, so that sorting by them restores it.
    """
    content = vocabulary.read_file(vocabulary.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.encode(mixing.placed_documents(docs), content).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
