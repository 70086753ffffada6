import corpus_pipeline
from daybook.llm import mixing


def test_token_ids_keep_the_mixed_order_of_their_documents(spark, tmp_path):
    rows = [(i, f"text {i} " * (1 + i // 50), "abc"[i % 7 % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    mixed.repartition(5).write.parquet(f"{tmp_path}/mixed")
    corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").write.parquet(f"{tmp_path}/ids")
    encoded = spark.read.parquet(f"{tmp_path}/ids")
    assert encoded.columns == ["doc_id", "source", "slot", "position", "ids"]
    want = mixing.mixed_positions(docs).orderBy("slot", "position").collect()
    assert [r["doc_id"] for r in encoded.orderBy("slot", "position").collect()] == [r["doc_id"] for r in want]
