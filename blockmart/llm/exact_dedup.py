"""Exact de-duplication: sorted runs of text digests merged in binomial rounds.

Every stored partition starts as one run: its digests with, for each, the best row and a count.
In each round the runs of 2**bits neighbouring partitions merge into one, so the copies of a text
meet in a tree: however many there are, a task merges at most one row per digest and run.  The
digests of a run are spread over all tasks, so no task ever holds a whole run.  A digest is
verified by the text's length and a second, independent hash before two entries merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockmart.llm.stored import look_up, stored, with_chunk

WHITE_SPACE = " \t\n\x0b\x0c\r"
IDENTITY = ["digest", "check"]


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    bare = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        normalised(F.col(text_col)).alias("bare"),
    )
    return bare.select(
        "id",
        "n_chars",
        F.unhex(F.sha2(F.col("bare"), 256)).alias("digest"),
        F.xxhash64("bare", F.char_length("bare")).alias("check"),
        F.monotonically_increasing_id().alias("row"),
    )


def merge_runs(rows: DataFrame, bits: int = 4) -> DataFrame:
    """One row per digest with ``best`` (longest original text, then smallest id) and ``group_size``.

    ``rows`` carry ``chunk``, the partition they were stored from.  Nulls among the ids come last.
    """
    rank = F.struct(
        (-F.col("n_chars")).alias("shorter"),
        F.col("id").isNull().alias("no_id"),
        F.col("id"),
        F.col("row"),
    )
    runs = rows.select("chunk", *IDENTITY, rank.alias("best"), F.lit(1).cast("long").alias("group_size"))
    chunks = (rows.agg(F.max("chunk")).first()[0] or 0) + 1
    while True:
        runs = runs.withColumn("chunk", F.shiftright("chunk", bits))
        runs = runs.groupBy("chunk", *IDENTITY).agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        chunks = -(-chunks // 2**bits)
        if chunks == 1:
            return runs.drop("chunk")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row whether it stays: ``id_col, keep_id, group_size, kept, text_sha256, n_chars``.

    Texts are equal when they are identical without ASCII white space.  Of equal texts the row with
    the most code points in its original text stays, then the one with the smallest id.  A null text
    counts as empty; rows without an id lose to rows with one; of fully repeated rows exactly one
    stays.  An empty table gives an empty result, and other columns of ``docs`` are not read.
    """
    rows = stored(with_chunk(_digests(docs, id_col, text_col)), "digests")
    groups = merge_runs(rows).where("group_size > 1")
    found = look_up(rows, groups, IDENTITY)
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("best").isNull() | (F.col("best.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "n_chars",
    )


def _row_key(id_col: Column, n_chars: Column, sha256: Column) -> Column:
    return F.concat_ws("/", id_col.cast("string"), n_chars.cast("string"), sha256)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    Rows are found again by id, length and text digest; of rows that repeat all three, one stays.
    """
    decided = exact_duplicates(docs, id_col, text_col)
    kept = decided.where("kept").select(_row_key(F.col(id_col), F.col("n_chars"), F.col("text_sha256")).alias("key"))
    text = F.col(text_col)
    length = F.char_length(F.coalesce(text, F.lit("")))
    keyed = docs.select(
        F.struct(*docs.columns).alias("doc"), text.alias("text"), _row_key(F.col(id_col), length, F.sha2(normalised(text), 256)).alias("key")
    )
    nth = F.row_number().over(Window.partitionBy("key").orderBy("text"))
    return keyed.join(kept, "key", "left_semi").withColumn("nth", nth).where("nth = 1").select("doc.*")
