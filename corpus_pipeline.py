"""From raw documents to token ids: filter, de-duplicate, mix and encode.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockmart.llm import bpe, exact_dedup, mixing, quality, simhash
from blockmart.llm.queries import WORD_LEVEL_FILE, tokenizer_file
from blockmart.llm.stored import stored
from blockmart.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, bits=2)


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources at weights 5, 2, 1; a document that the mix takes twice comes twice."""
    return mixing.mix(docs, weights=(5, 2, 1), most_epochs=3)


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    return bpe.encode_texts(docs, tokenizer_file(WORD_LEVEL_FILE))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", different_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("mixing to target weights", mixed_documents),
    ("BPE encoding", encoded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
