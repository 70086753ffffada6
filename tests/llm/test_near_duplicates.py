import re

from pyspark.sql import functions as F

from daybook.llm.near_duplicates import near_duplicates, one_of_each


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_brute_force(rows):
    """Every pair compared, then labels spread until nothing changes."""
    sets = {r["doc_id"]: shingles(r["text"]) for r in rows}
    label = {i: i for i in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(s), label[i]) for i, s in sets.items()}


def found(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}


def test_odd_documents_equal_brute_force(odd_docs):
    want = by_brute_force(odd_docs.collect())
    assert found(odd_docs) == want
    assert len({c for _, c in want.values()}) < len(want) - 2
    kept = one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in want.values()}


def test_sample_equals_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert found(docs) == by_brute_force(docs.collect())


def test_shared_passage_and_large_group(spark):
    """A passage in every text links nothing by itself; a chain of near copies is one component."""
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, passage + " " + " ".join(f"w{i}x{j}" for j in range(80 if i % 2 else 5))) for i in range(60)]
    rows += [(100 + i, " ".join(f"c{max(j, 2 * i) if j < 2 * i else j}" for j in range(200))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = by_brute_force(docs.collect())
    assert found(docs) == want
    assert found(docs.coalesce(1)) == want  # one task that learns which elements are frequent


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert one_of_each(no_docs.withColumn("grp", F.lit(1))).count() == 0
