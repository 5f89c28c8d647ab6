"""The training-data operators applied to whole tables with production settings, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmart.llm import alignment, bpe, exact_dedup, filter_audit, line_dedup, mixing, packing, quality, simhash, token_files, warc
from blockmart.llm.checksums import with_checksums
from blockmart.sources.tables import read_table
from blockmart.sources.workspace import run_folder

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
WORD_LEVEL_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
END_OF_PACKED_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place, length and checksum in the token files written of all documents."""
    documents = read_table(spark, root, "documents")
    return token_files.tokenised(documents, tokenizer_file(BYTE_LEVEL_FILE), END_OF_DOCUMENT)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = tokenizer_file(WORD_LEVEL_FILE)
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(documents, path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of texts that are equal without white space."""
    found = exact_dedup.exact_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, bits=2)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources at weights 5, 2, 1 takes of each document."""
    return mixing.mixing_plan(read_table(spark, root, "documents"), weights=(5, 2, 1), most_epochs=3)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is, by a classifier that learns from overlapping heuristics."""
    return quality.scored(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """What the WARC archives written of all pages say about each page's payload."""
    archives = warc.write_archives(read_table(spark, root, "pages"), run_folder(spark, "llm-warc"))
    found = warc.payloads(warc.read_archives(archives))
    return found.withColumnsRenamed({"record_id": "page_id"}).withColumns(
        {"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")}
    )


def lines_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The documents without lines that resemble an earlier line anywhere."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents, similarity=0.8, least_words=1)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes per language, at each step of every order of the filters."""
    failures = filter_audit.text_failures(read_table(spark, root, "documents"))
    return filter_audit.audit_filters(filter_audit.with_labels(failures, read_table(spark, root, "labels")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 token ids, with the piece's checksum."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(documents, tokenizer_file(WORD_LEVEL_FILE))
    ended = encoded.withColumn("ids", F.array_append("ids", F.lit(END_OF_PACKED_DOCUMENT)))
    pieces = packing.packed(ended, capacity=2048)
    return with_checksums(pieces).select(
        "doc.doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level tokenizer's tokens of each document align with the sentence-piece model's."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    texts = alignment.aligned(documents, tokenizer_file(BYTE_LEVEL_FILE), tokenizer_file(PIECE_FILE))
    return alignment.alignment_report(texts)
