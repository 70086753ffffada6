import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import licences, mixing, nearest_vectors, quality, sharding, toxicity


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated)


def test_quality_counts_and_verdicts(spark, odd_docs, no_docs, data_root):
    sample = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for docs in (odd_docs, sample):
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        rows = quality.quality_verdicts(docs).collect()
        assert len(rows) == len(texts)
        for r in rows:
            want = counts(texts[r["doc_id"]])
            assert tuple(r[c] for c in quality.COUNTS) == want
            assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
            assert not (r["kept"] and r["base_failed"])
        good = quality.good_documents(docs)
        assert good.columns == docs.columns
        assert {r["doc_id"] for r in good.collect()} == {r["doc_id"] for r in rows if r["kept"]}
    assert quality.quality_verdicts(no_docs).count() == quality.good_documents(no_docs).count() == 0


def test_licences(spark, odd_docs, no_docs):
    known = licences.known_digests(spark)
    texts = [
        "MIT Licence\n\nCopyright (c) 2019 Some Body\n" + licences.MIT.replace("\n", "  ").replace('"', "'").upper(),
        "Some prose.\nreleased under the MIT licence\nmore prose",
        "Nothing here",
        None,
        "",
    ]
    rows = licences.scan_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), known).orderBy("doc_id").collect()
    assert [(r["licence"], r["notices"]) for r in rows] == [("MIT", ["MIT"]), (None, ["MIT"]), (None, None), (None, None), (None, None)]
    assert licences.scan_licences(odd_docs, known).count() == odd_docs.count()
    assert licences.scan_licences(no_docs, known).count() == 0


def test_licence_texts_as_they_are_usually_copied(spark):
    texts = licences.TEXTS
    # holders are invented
    bsd = texts["BSD-3-Clause"].replace("the University", "Example Inc.").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND")
    copies = [
        ("MIT", "The MIT License (MIT)\n\nCopyright Example Inc.\n" + licences.MIT),
        ("ISC", "ISC License\n\nCopyright The Example Authors\nAll rights reserved.\n" + texts["ISC"]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\n" + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
        ("BSD-2-Clause", texts["BSD-2-Clause"].replace(", ", ",\n").replace("<year> <owner>", "2020, Example Inc.")),
        ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Example Inc.")),
        ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]),
        ("GPL-3.0-only", texts["GPL-3.0-only"].replace("https:", "http:")),
        *((name, " ".join(text.split(" ")).replace("\n", "\r\n")) for name, text in texts.items()),
        ("House", "Our own terms."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(copies)], "doc_id long, text string")
    rows = licences.scan_licences(docs, licences.known_digests(spark, [("House", "our own terms")])).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == [name for name, _ in copies]
    assert {"GPL-2.0-only", "LGPL-2.1-only", "MPL-2.0", "CC-BY-SA-4.0"} <= {*texts}


def test_shards(odd_docs, no_docs, spark, scratch):
    docs = spark.createDataFrame([(i, "x" * (i % 97)) for i in range(5000)], "doc_id long, text string")
    rows = sharding.shard_documents(docs, 16, f"{scratch}/even").collect()
    size, places = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == r["doc_id"] % 97 + 1 and r["text_crc32"] == zlib.crc32(b"x" * (r["doc_id"] % 97))
        size[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert set(size) == set(range(16)) and max(size.values()) < 1.01 * min(size.values())
    assert all(sorted(p) == [*range(len(p))] for p in places.values())
    assert sharding.shard_documents(odd_docs, 4, f"{scratch}/odd").count() == odd_docs.count()
    assert sharding.shard_documents(no_docs, 4, f"{scratch}/none").count() == 0


def test_rebalancing_moves_little():
    sizes = {s: 100 for s in range(4096)}
    before = sharding.rebalance(sharding.first_map(16), sizes, 16)
    after = sharding.rebalance(before, sizes | {5: 900}, 16)
    assert sum(before[s] != after[s] for s in sizes) <= 10


def test_mixing_stays_within_a_block_of_the_targets(spark, odd_docs, no_docs):
    number = {"a": 3200, "b": 800, "c": 1600, None: 800}
    rows = [(i, s) for i, s in enumerate(s for s, n in number.items() for _ in range(n))]
    weights = {"a": 0.5, "b": 0.125, "c": 0.25, "": 0.125}
    placed = mixing.mixed_positions(spark.createDataFrame(rows, "doc_id long, source string"), weights).collect()
    assert {r["doc_id"] for r in placed} == {i for i, _ in rows} and len(placed) == len(rows)
    assert len({(r["slot"], r["position"]) for r in placed}) == len(rows)
    blocks = sorted({(r["slot"], r["source"] or "") for r in placed})
    assert [s for s, _ in blocks] == [*range(len(blocks))]
    had = Counter()
    for slot, source in blocks:
        had[source] += 1
        assert all(abs(had[s] - w * (slot + 1)) < 1 for s, w in weights.items())
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, odd_docs.collect()))
    assert mixing.mix_documents(no_docs).count() == 0


def test_mixing_shuffles_rows_once_however_many_they_are(spark, tmp_path):
    rows = [(i % 19_000, f"text {i}", "abc"[i % 7 % 3] if i % 11 else None) for i in range(20_000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    # the places of these documents are too large to be sent to every task, as those of a large corpus are
    spark.conf.set(limit, "40000")
    try:
        placed = mixing.placed_documents(docs)
        assert placed._jdf.queryExecution().executedPlan().toString().count(" Exchange ") == 1
        got = placed.collect()
    finally:
        spark.conf.set(limit, usual)
    order = [(r["slot"], r["position"]) for r in got]
    assert order == sorted(order) and sorted((r["doc_id"], r["text"], r["source"] or "") for r in got) == sorted((i, t, s or "") for i, t, s in rows)
    least = docs.groupBy("doc_id").agg(F.min("source").alias("source"))
    want = {r["doc_id"]: (r["slot"], r["position"]) for r in mixing.mixed_positions(least).collect()}
    assert all(want[r["doc_id"]] == (r["slot"], r["position"]) for r in got)


def test_toxicity_on_held_out_documents(spark, odd_docs, no_docs):
    # invented prose in which one documents in five carries invented insults
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(1500):
        words = [rng.choice(vocabulary) for _ in range(60)]
        for _ in range(3 if i % 5 == 0 else 0):
            words[rng.randrange(60)] = rng.choice(["zwuxo", "zwuxor", "krompy"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(docs, known).collect()
    held = [r for r in scored if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in range(1500) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 == 0) for r in held]) > 0.97
    few = spark.createDataFrame([(0, None), (36, 1), (39, 0)], "doc_id long, toxic int")
    scores = toxicity.toxicity_scores(odd_docs, few).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity.drop_toxic(odd_docs, few).columns == odd_docs.columns
    assert toxicity.toxicity_scores(no_docs, few).count() == toxicity.drop_toxic(no_docs, few).count() == 0


def test_toxicity_learns_shorter_grams_from_all_documents(spark):
    # invented words; only the first three texts are labelled, and most grams occur once
    texts = ["abcab bcd", "abd", "cab dab", "bcab xabc", "yabc zbca", "qab"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    known = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    ratios = toxicity.gram_ratios(toxicity.count_grams(docs, known))
    got = {r["gram"]: r["ratio"] for r in ratios.collect()}

    grams = {label: Counter(g for i in ids for w in texts[i].split() for g in toxicity.grams_of(w)) for label, ids in ((1, [0]), (0, [1, 2]))}
    seen = {g for text in texts for w in text.split() for g in toxicity.grams_of(w)}
    before = defaultdict(set)  # the characters that come before each shorter gram
    for gram in seen:
        for k in range(1, len(gram)):
            before[gram[k:]].add(gram[k - 1])

    def estimate(counts, gram, lower):
        same = [n for g, n in counts.items() if g[:-1] == gram[:-1] and len(g) == len(gram) and n]
        return (max(counts.get(gram, 0) - 0.95, 0) + 0.95 * len(same) * lower) / sum(same) if same else lower

    def shared(gram):
        lower = shared(gram[1:]) if len(gram) > 1 else 1 / (1 + sum(len(g) == 1 for g in before))
        return estimate({g: len(c) for g, c in before.items()}, gram, lower)

    want = {g: np.log(estimate(grams[1], g, shared(g[1:])) / estimate(grams[0], g, shared(g[1:]))) for g in seen}
    assert set(got) <= seen and len(got) > 10
    for gram, ratio in want.items():
        assert got.get(gram, 0) == pytest.approx(ratio)

    share = toxicity.TOXIC_SHARE
    values = {w: np.log(1 - share + share * np.exp(sum(want[g] for g in toxicity.grams_of(w)))) for text in texts for w in text.split()}
    for held in (1000, 0):  # a model sent to all tasks, and one that is joined with the words
        rated = {r["doc_id"]: r["ratio"] for r in toxicity.text_ratios(docs, ratios, held).collect()}
        for i, text in enumerate(texts):
            assert rated[i] == pytest.approx(max(0, np.mean([values[w] for w in text.split()])) ** 0.5, abs=1e-8)


@pytest.mark.parametrize("unit", [True, False])
def test_nearest_vectors_recall(spark, unit):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    if unit:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[50:90] = vectors[40]  # ties
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None] * 16), (5060, [float("nan")] * 16)]
    data = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(data, every=20, k=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        last = np.sort(scores)[-10]
        assert len(got) == 10 and all(abs(s - scores[i]) < 1e-9 for i, s in got)
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += sum(s >= last - 1e-9 for _, s in got)
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_vectors.nearest_vectors(data.limit(0), every=20).count() == 0
