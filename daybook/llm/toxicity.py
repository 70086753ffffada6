"""Toxicity scores from two class-conditional Kneser-Ney models over the characters of words.

One model is counted on toxic documents, one on ordinary ones.  Both back off to the same lower-order
distribution, built from the continuation counts of all documents, labelled or not, so an expression
too rare to say anything about a class scores alike under both.  A toxic text is ordinary but for a few
words, so it is taken as a mixture: a word is toxic with a small probability, and ordinary otherwise.
What separates the classes is how much likelier a text is under this mixture, per distinct word; a
logistic curve turns this into a score.

Texts are read twice, to count their grams and to be scored; neither pass writes or shuffles them, unless
the labels or the model are too large to be sent to every task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import free_name
from daybook.session import staged

WORD = re.compile(r"[^\W\d_]+")
START, END = "\x02", "\x03"
ORDER = 4
DISCOUNT = 0.95
#: Share of the words of a toxic text that are toxic.
TOXIC_SHARE = 0.003
#: Distinct words that a task remembers at a time.
HELD_WORDS = 500_000
#: The largest model that is sent to every task, in grams.
HELD_GRAMS = 1_000_000
#: Labels that are sent to every task at most.
SENT_LABELS = 2_000_000
#: Labelled documents of each class on which the logistic curve is fitted.
CURVE_DOCS = 4_000


def held_out(doc_id: Column) -> Column:
    """Rows never learned from: every fifth by the CRC-32 of the id's digits."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def grams_of(word: str) -> Iterator[str]:
    """Each character of a word, and its end, with the ``ORDER`` - 1 characters before it."""
    padded = START + word + END
    for i in range(1, len(padded)):
        yield padded[max(0, i + 1 - ORDER) : i + 1]


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case."""
    return set(WORD.findall((text or "").lower()))


def count_grams(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every ``gram`` of all documents, and how often the ``toxic`` and ``ordinary`` texts of ``known`` have it.

    A word counts once per text.  A task adds its words up before it cuts them into grams, and emits
    each gram once per ``HELD_WORDS`` distinct words, so what is shuffled are few rows without texts.
    """
    toxic_unit = 1 << 40  # both counts of a word in one number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            grams: dict[str, int] = {}
            for word, counts in words.items():
                for gram in grams_of(word):
                    grams[gram] = grams.get(gram, 0) + counts
            words.clear()
            both = [divmod(counts, toxic_unit) for counts in grams.values()]
            columns = pa.array([*grams], pa.string()), *(pa.array([b[i] for b in both], pa.int64()) for i in (0, 1))
            return pa.RecordBatch.from_arrays([*columns], names=["gram", "toxic", "ordinary"])

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                unit = 0 if label is None else toxic_unit if label else 1
                for word in words_of(text.as_py()):
                    words[word] = words.get(word, 0) + unit
                if len(words) >= HELD_WORDS:
                    yield counted()
        yield counted()

    if known.count() <= SENT_LABELS:
        known = F.broadcast(known)  # with more labels, the texts are shuffled once
    marked = docs.select("doc_id", "text").join(known, "doc_id", "left").select("text", F.col("toxic").cast("int"))
    counts = marked.mapInArrow(run, "gram string, toxic long, ordinary long")
    return staged(counts.groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary"))), "toxicity-gram-counts")


def head() -> Column:
    """A gram without its last character."""
    return F.expr("left(gram, length(gram) - 1)").alias("head")


def tail() -> Column:
    """A gram without its first character."""
    return F.expr("substring(gram, 2)").alias("tail")


def shared_orders(grams: DataFrame) -> DataFrame:
    """``tail`` and ``shared``, the probability of its last character after the others, in all documents together.

    This is interpolated Kneser-Ney: a shorter gram counts as often as different characters come before it.
    """
    orders = []
    for length in range(ORDER - 1, 0, -1):
        longer = grams.where(F.length("gram") == length + 1).select(tail().alias("gram"))
        if orders:
            longer = longer.unionAll(orders[-1].select(tail().alias("gram")))
        orders.append(staged(longer.groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "toxicity-order"))
    letters = orders.pop()
    total, kinds = letters.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    share = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds / (kinds + 1)) / max(total, 1)
    done = [letters.select(F.col("gram").alias("tail"), share.alias("shared"))]
    while orders:
        order = orders.pop()
        heads = order.groupBy(head()).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        share = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("shared")) / F.col("total")
        joined = order.select("gram", "n", head(), tail()).join(heads, "head").join(done[-1], "tail")
        done.append(staged(joined.select(F.col("gram").alias("tail"), share.alias("shared")), "toxicity-shared"))
    return reduce(DataFrame.unionAll, done)


def gram_ratios(grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``, its log-likelihood ratio of toxic to ordinary, from the counts of all grams."""
    classes = ("toxic", "ordinary")
    heads = grams.groupBy(head()).agg(
        *(F.sum(c).alias(f"{c}_total") for c in classes), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes)
    )
    joined = grams.withColumns({"head": head(), "tail": tail()}).join(heads, "head").join(shared_orders(grams), "tail")

    def likelihood(c: str) -> Column:
        seen = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * F.col("shared")
        return F.when(F.col(f"{c}_total") > 0, seen / F.col(f"{c}_total")).otherwise(F.col("shared"))

    ratios = joined.select("gram", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"))
    return staged(ratios.where("ratio != 0"), "toxicity-gram-ratios")


def word_value(ratio: float) -> float:
    """Log-likelihood ratio of the mixture to ordinary, for a word with this ratio of toxic to ordinary."""
    return math.log(1 - TOXIC_SHARE + TOXIC_SHARE * math.exp(min(ratio, 50.0)))


def text_ratios(docs: DataFrame, ratios: DataFrame, held: int = HELD_GRAMS) -> DataFrame:
    """``doc_id``, ``hash`` and ``ratio`` of every text.

    The ratio is the root of the mean value of its distinct words; 0 without words or if the mean is
    negative.  The root keeps texts with very many toxic words from stretching the scale for all others.
    Up to ``held`` grams are sent to all tasks, which rate their texts in one pass.  More are joined with
    the words of all texts, which gives the same ratios.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text")
    if ratios.count() > held:
        return staged(joined_text_ratios(rows, ratios), "toxicity-ratios")
    table = ratios.toArrow()
    grams, numbers = table["gram"].to_pylist(), np.asarray(table["ratio"], dtype=np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dict(zip(grams, numbers.tolist()))
        values: dict[str, float] = {}
        for batch in batches:
            found = []
            for text in batch.column(2):
                words = words_of(text.as_py())
                for word in words:
                    if word not in values:
                        values[word] = word_value(math.fsum(known.get(gram, 0.0) for gram in grams_of(word)))
                mean = math.fsum(map(values.__getitem__, words)) / max(len(words), 1)
                found.append(round(math.sqrt(max(mean, 0.0)), 9))
                if len(values) >= HELD_WORDS:
                    values.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["doc_id", "hash", "ratio"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return staged(rows.mapInArrow(run, f"doc_id {kind}, hash long, ratio double"), "toxicity-ratios")


def joined_text_ratios(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """What ``text_ratios`` returns, for models that may outgrow the memory of any one machine."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([[*words_of(text.as_py())] for text in batch.column(2)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), words], names=["doc_id", "hash", "words"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(word, gram) for word in batch.column(0).to_pylist() for gram in grams_of(word)]
            yield pa.RecordBatch.from_pylist([{"word": w, "gram": g} for w, g in pairs], pa.schema([("word", pa.string()), ("gram", pa.string())]))

    kind = rows.schema["doc_id"].dataType.simpleString()
    listed = rows.mapInArrow(split, f"doc_id {kind}, hash long, words array<string>")
    listed = staged(listed.withColumn("row", F.monotonically_increasing_id()), "toxicity-words")
    single = listed.select("row", F.explode("words").alias("word"))
    summed = single.select("word").distinct().mapInArrow(cut, "word string, gram string").join(ratios, "gram", "left").groupBy("word")
    total = F.least(F.coalesce(F.sum("ratio"), F.lit(0.0)), F.lit(50.0))
    values = summed.agg(F.log(1 - TOXIC_SHARE + TOXIC_SHARE * F.exp(total)).alias("value"))
    means = single.join(values, "word").groupBy("row").agg(F.avg("value").alias("mean"))
    ratio = F.sqrt(F.greatest(F.coalesce("mean", F.lit(0.0)), F.lit(0.0)))
    return listed.join(means, "row", "left").select("doc_id", "hash", F.round(ratio, 9).alias("ratio"))


def fit_curve(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve with equal weight for both classes, by Newton's method."""
    if len(set(labels.tolist())) < 2:
        return 0.0, 3.0 if len(labels) and labels[0] else -3.0
    scale = float(np.abs(ratios).std()) or 1.0
    x = np.column_stack([ratios / scale, np.ones(len(ratios))])
    weight = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.array([1e-4, 0.0])
        gradient = x.T @ (weight * (p - labels)) + pull * w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-9)
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(w[0] / scale), float(w[1])


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``hash`` of the text and ``score`` of every document.

    The classes are counted on every labelled document that is not held out, on some of which the curve
    is fitted.  ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are passed over.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    rated = text_ratios(docs, gram_ratios(count_grams(docs, known)))
    labelled = rated.join(known, "doc_id").select("ratio", "toxic", "doc_id")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    curve = [r for label in (0, 1) for r in labelled.where(F.col("toxic") == label).orderBy(*order).limit(CURVE_DOCS).collect()]
    slope, offset = fit_curve(np.array([r[0] for r in curve]), np.array([r[1] for r in curve]))
    exponent = F.greatest(F.least(slope * F.col("ratio") + offset, F.lit(50.0)), F.lit(-50.0))
    return rated.select("doc_id", "hash", (1 / (1 + F.exp(-exponent))).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every document.

    Null and empty texts get the score of a text that is no likelier under the toxic model.
    """
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    return score_texts(docs, labels).select("doc_id", held, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    key, code = free_name(docs, "_id"), free_name(docs, "_hash")
    toxic = score_texts(docs, labels).where(F.col("score") >= 0.5).select(F.col("doc_id").alias(key), F.col("hash").alias(code))
    return docs.join(toxic, F.col("doc_id").eqNullSafe(F.col(key)) & (F.xxhash64("text") == F.col(code)), "left_anti")
