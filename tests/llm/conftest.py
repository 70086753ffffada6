import random

import pytest

from daybook.llm import vocabulary

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_words int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: nulls, empty and very long texts, ties, copies and a clashing column name."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "eps#", "it's", "42", "漢字", "über", "x"]

    def prose(n):
        return " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))

    texts = [None, "", "   \n\t ", "one two", "ONE two", "a b c d e", "word " * 40, "x" * 20_000, "<|endoftext|> end", "  two  spaces \n"]
    texts += [prose(n) for n in (20, 60, 300, 6000)]
    base = prose(400).split(" ")
    for i in range(6):  # near copies: a few words changed each
        copy = list(base)
        for _ in range(6 * i):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    texts += [texts[-1], texts[-2].upper(), texts[11]]
    rows = [(3 * i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_COLUMNS)


@pytest.fixture(scope="session")
def json_vocabulary():
    return vocabulary.read_file(vocabulary.tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def rank_vocabulary():
    return vocabulary.read_file(vocabulary.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
