import hashlib
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from daybook.llm import byte_pairs, pieces, token_counts, token_files, vocabulary

# invented fragments that meet in every order
FRAGMENTS = [
    " ", "  ", "\n", "\t", "'s", "'re", "'", "'t", "don't", "a", "bc", "é", "ß", "中文", "12", "½", "!", "?!", " ", "　", "\x1c",
    "😀", "é", "<|endoftext|>", "the", "ing", "Ontario", "\r\n", "_", "'ve'd", "aaaa", "Привет", "tion",
]


def mixed_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randrange(14))) for _ in range(n)] + ["", "a" * 3000, "x" + " " * 2000]


def test_transducer_counts_as_the_tokenizer_does(json_vocabulary):
    texts = mixed_texts(5000)
    classes = pieces.class_table(pieces.character_classes())
    counts = token_counts.count_batch([t.encode() for t in texts], json_vocabulary, classes)
    tokenizer = Tokenizer.from_str(json_vocabulary.decode())
    assert counts.tolist() == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_encoder_gives_the_exact_merges(rank_vocabulary):
    texts = mixed_texts(5000)
    classes = pieces.class_table(pieces.character_classes())
    ids, counts = byte_pairs.encoder_of(rank_vocabulary).encode_batch([t.encode() for t in texts], classes)
    own = tiktoken.Encoding("own", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks_of(rank_vocabulary), special_tokens={})
    assert [x.tolist() for x in np.split(ids, counts.cumsum()[:-1])] == [own.encode_ordinary(t) for t in texts]


def test_counts_of_odd_documents(odd_docs, no_docs, json_vocabulary):
    counted = token_counts.with_token_counts(odd_docs, json_vocabulary, name="n_words")
    assert counted.columns == odd_docs.columns
    tokenizer = Tokenizer.from_str(json_vocabulary.decode())
    for row in counted.collect():
        assert row["n_words"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids)
    assert token_counts.with_token_counts(no_docs, json_vocabulary).count() == 0


def test_round_trip(odd_docs, no_docs, rank_vocabulary):
    encoded = byte_pairs.encode(odd_docs, rank_vocabulary)
    rows = byte_pairs.decode(encoded, rank_vocabulary).collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [r["text"] or "" for r in odd_docs.collect()]
    assert byte_pairs.encode(no_docs, rank_vocabulary).count() == 0


def test_token_files(spark, odd_docs, no_docs, json_vocabulary, scratch):
    token_files.write_token_files(odd_docs, f"{scratch}/some", json_vocabulary, 2, files=3)
    rows = token_files.read_token_files(spark, f"{scratch}/some").orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_str(json_vocabulary.decode())
    start, sums = 0, {}
    for row, doc in zip(rows, odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (doc["doc_id"], start, len(ids), ids)
        start += len(ids)
        sums[row["doc_id"]] = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    checked = token_files.with_checksums(token_files.read_token_files(spark, f"{scratch}/some"))
    assert {r["doc_id"]: r["ids_crc32"] for r in checked.collect()} == sums
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        token_files.write_token_files(odd_docs, f"{scratch}/small", json_vocabulary, 2, files=2)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    summed = token_files.read_token_files(spark, f"{scratch}/small", checksums=True)
    assert sorted(summed.collect()) == sorted(checked.select("doc_id", "start", "n_tokens", "ids_crc32").collect())
    token_files.write_token_files(no_docs, f"{scratch}/none", json_vocabulary, 2, files=3)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_files_of_a_very_long_run_of_spaces(spark, json_vocabulary, scratch):
    texts = ["a" + " " * 1_100_000 + "b", "<|endoftext|>" + " " * 1_100_000, "short"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/spaces", json_vocabulary, 2, files=1)
    tokenizer = Tokenizer.from_str(json_vocabulary.decode())
    for row in token_files.read_token_files(spark, f"{scratch}/spaces").collect():
        assert row["ids"] == [*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]


def test_jobs_digest_ids_and_bytes(spark, data_root, rank_vocabulary):
    from daybook.llm import jobs

    own = tiktoken.Encoding("own", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks_of(rank_vocabulary), special_tokens={})
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for row in jobs.byte_pair_round_trip(spark, f"{data_root}/sf0.001").collect():
        ids = own.encode_ordinary(texts[row["doc_id"]])
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
