"""Quality rules whose limits follow the data: quantile sketches per language and source set them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import free_name
from daybook.session import staged

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
GROUP = ("lang", "source")
#: A source with fewer documents than this takes the limits of its whole language.
ENOUGH = 200
#: How far beyond the middle half of a group a value may lie: so many times that half's width, or at
#: least the absolute distance given, so that groups of very even texts stay lenient.
WIDTHS = 6.0
SLACK = {"symbols_per_word": 0.1, "dup_lines_per_word": 0.1, "repeat_share": 0.2, "word_length": 4.0}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(windows: Column, size: Column) -> Column:
    """Words covered by windows that occur twice or more, from the windows' hashes in text order."""
    marked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # neighbours in hash order tell which windows are repeated
    with_next = F.arrays_zip(
        marked.alias("at"),
        F.concat(F.array(F.lit(None).cast("long")), F.transform(marked, lambda x: x["h"])).alias("before"),
        F.concat(F.slice(F.transform(marked, lambda x: x["h"]), F.lit(2), F.greatest(size, F.lit(1))), F.array(F.lit(None).cast("long"))).alias("after"),
    )
    repeated = F.filter(with_next, lambda x: (x["at"]["h"] == x["before"]) | (x["at"]["h"] == x["after"]))
    places = F.array_sort(F.transform(repeated, lambda x: x["at"]["i"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda s, i: F.struct(
            (s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"), i.alias("last")
        ),
        lambda s: s["words"],
    )


def measure(docs: DataFrame, name: str) -> DataFrame:
    """The rows with a struct column ``name`` of the counts in ``COUNTS``, over the whole text.

    A null text counts as an empty one, for which all counts are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    columns = docs.columns
    words, hashes, pairs, fours, windows = (free_name(docs, n) for n in ("_words", "_hashes", "_pairs", "_fours", "_windows"))

    def joined(array: str, apart: int) -> Column:
        """The hash of each element with the one so many places on."""
        shifted = F.slice(array, F.lit(apart + 1), F.size(array))
        return F.zip_with(array, shifted, lambda a, b: F.xxhash64(a, b))

    # a window's hash joins two of four words, each joining two pairs
    hashed = (
        docs.withColumn(words, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(pairs, joined(hashes, 1))
        .withColumn(fours, joined(pairs, 2))
    )
    complete = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))
    windowed = hashed.withColumn(windows, F.slice(joined(fours, 4), F.lit(1), complete))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    counts = (
        F.size(words),
        F.length(F.array_join(words, "")),
        F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
        F.size(lines) - F.size(F.array_distinct(lines)),
        F.when(repeats, _repeat_words(F.col(windows), F.size(windows))).otherwise(0),
    )
    # Filters on the counts must not move below this select, where they would count all words again.  Spark
    # leaves them above values that depend on where a row is read, so nothing times the partition is added.
    counts = (counts[0] + F.spark_partition_id() * 0, *counts[1:])
    return windowed.select(*columns, F.struct(*[c.cast("long").alias(n) for c, n in zip(counts, COUNTS)]).alias(name))


def base_failed(q: Column) -> Column:
    """Texts that no limits can save: under 20 words, or over 30% of the words in repeated passages."""
    return (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])


def features(q: Column) -> dict[str, Column]:
    words = F.greatest(q["n_words"], F.lit(1))
    return {
        "symbols_per_word": q["n_symbols"] / words,
        "dup_lines_per_word": q["n_dup_lines"] / words,
        "repeat_share": q["n_repeat_words"] / words,
        "word_length": q["word_chars"] / words,
    }


def limits(measured: DataFrame, name: str) -> DataFrame:
    """Lowest and highest accepted value of each feature, per language and source.

    Sketches are built per language and source, over all documents that pass the base rules, and
    merged into one per language.  Missing languages and sources are groups of their own.
    """
    values = features(F.col(name))
    sketches = measured.where(~base_failed(F.col(name))).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(v).alias(f) for f, v in values.items()]
    )
    sketches = staged(sketches, "quality-sketches")
    merged = sketches.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(f).alias(f"all_{f}") for f in values])
    both = sketches.join(merged, F.col("lang").eqNullSafe(F.col("_lang")))

    def fence(feature: str) -> list[Column]:
        sketch = F.when(F.col("n") >= ENOUGH, F.col(feature)).otherwise(F.col(f"all_{feature}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(WIDTHS * (high - low), F.lit(SLACK[feature]))
        return [(low - reach).alias(f"low_{feature}"), (high + reach).alias(f"high_{feature}")]

    return both.select(*[F.col(g).alias(f"_limit_{g}") for g in GROUP], *[c for f in values for c in fence(f)])


def judge(measured: DataFrame, name: str, group_limits: DataFrame) -> DataFrame:
    """The rows with ``name`` extended by ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and each feature lies within its group's limits.
    A group without limits has no document that passes the base rules.
    """
    q = F.col(name)
    within = reduce(
        lambda a, b: a & b, [v.between(F.col(f"low_{f}"), F.col(f"high_{f}")) for f, v in features(q).items()]
    )
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_limit_{g}")) for g in GROUP])
    verdict = q.withField("base_failed", base_failed(q)).withField("kept", ~base_failed(q) & F.coalesce(within, F.lit(False)))
    return measured.join(group_limits, same, "left").withColumn(name, verdict).select(*measured.columns)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: ``doc_id``, the counts, ``base_failed`` and ``kept``."""
    measured = staged(measure(docs.select("doc_id", "text", *GROUP), "q").drop("text"), "quality-counts")
    judged = judge(measured, "q", staged(limits(measured, "q"), "quality-limits"))
    return judged.select("doc_id", *[F.col(f"q.{c}") for c in (*COUNTS, "base_failed", "kept")], *GROUP)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    Texts are measured twice, once for the limits and once to be judged, rather than written out.
    """
    name = free_name(docs, "_quality")
    measured = measure(docs, name)
    return judge(measured, name, staged(limits(measured, name), "quality-limits")).where(F.col(name)["kept"]).select(*docs.columns)
