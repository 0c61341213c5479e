import os

import pytest
from tokenizers import Tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, print long, row string"


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from texts or (text, source) pairs, with two more columns named as inner ones are."""

    def make(texts, ids=None):
        rows = [t if isinstance(t, tuple) else (t, "a") for t in texts]
        return spark.createDataFrame(
            [(i if ids is None else ids[i], t, "en", s, None if t is None else len(t), 7, "x")
             for i, (t, s) in enumerate(rows)], DOCS).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Made-up texts: null, empty, blank, repeated, in several scripts, and a very long one."""
    long = " ".join(f"word{i * i % 9973}" for i in range(30_000))
    return [None, "", " \n\t", "a", "A", "a b c", "same text here for all\nof us", "same text here for all\nof us",
            "Été, où? Ça va… 100% «bien»", "<|endoftext|> 'tis don't éa İx ǅ", "x" * 5000, long, long + " end"]
