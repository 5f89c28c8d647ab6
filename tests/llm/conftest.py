"""Document tables made up for the tests, odd rows included."""

import os

import pytest

SCHEMA = "doc_id long, text string, source string, key string, id string, line int, target int, ids int"


@pytest.fixture(scope="session")
def frame(spark):
    """Make a documents table from (doc_id, text, source); further columns clash with names that operators use."""

    def make(rows):
        return spark.createDataFrame([(*r, "k", "i", 1, 2, 3) for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, repeated and very long texts, ties, null sources and ids."""
    long = " ".join(f"w{i % 977}" for i in range(120_000))
    return [
        (3, "the cat sat on the mat today", "b"),
        (1, "the cat\tsat on the  mat today", "b"),
        (2, "thecatsatonthemattoday", None),
        (4, None, "a"),
        (5, "", "a"),
        (6, " \n ", None),
        (7, long, "a"),
        (8, long, "b"),
        (9, "Été à l'école — 東京 😀", "c"),
        (9, "Été à l'école — 東京 😀", "c"),
        (None, "no id here but some words to read", "c"),
        (None, None, None),
    ]


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
