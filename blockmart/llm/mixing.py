"""Mixing sources to target weights, in repeatable random order, cut at each source's budget.

Every row gets a hash-random key.  Token counts are summed per source and key range, the sums run
on from range to range, and only the one range in which a source's budget ends is summed row by
row.  What a row contributes then follows from its source's cut alone, so texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockmart.llm.stored import stored
from blockmart.operators.sizing import broadcast_if_small

WORD = "[^\\x20\\x09-\\x0D]+"
ROWS_PER_RANGE = 4096
MOST_BROADCAST_SOURCES = 100_000
SALTS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def _id(id_col: str) -> Column:
    return F.coalesce(F.col(id_col), F.lit(-(2**63)))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources in code-point order, null last, take the weights in turn, from the start again when they
    run out.  Together they share the total size; a target stops at ``most_epochs`` times its
    source's size and what is above goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    weighed = per_source.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
    # The sources that fill up first come first.  With all earlier ones full, the rest share what is
    # left at this rate; the highest such rate is the one at which everything is shared out.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return weighed.withColumn("rate", rate).select(
        "source",
        "source_size",
        F.least(F.col("most"), F.col("weight") * F.max("rate").over(everything)).alias("target"),
    )


def source_cuts(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """``source_targets`` with each source's whole ``epochs`` and where its last, partial one ends.

    A row belongs to the partial epoch if its key range is below ``cut_range``, or is that range and
    (key, id) is not above ``cut``.  The row on the edge belongs if at least half of it fits.
    """
    rows = sizes.count()
    bits = max(1, math.ceil(math.log2(max(2, rows / ROWS_PER_RANGE))))
    ranged = sizes.withColumn("range", F.shiftright("key", 64 - bits))
    targets = stored(source_targets(sizes, weights, most_epochs), "mix-targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    along = Window.partitionBy("source").orderBy("range")
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("here"))
    sums = sums.withColumn("upto", F.sum("here").over(along))
    same_source = F.col("s.source").eqNullSafe(F.col("b.source"))
    edge = (
        sums.alias("s")
        .join(budgets.alias("b"), same_source)
        .where("upto > rest and upto - here <= rest")
        .select("s.source", F.col("range").alias("cut_range"), (F.col("upto") - F.col("here")).alias("before"), "rest")
    )
    edge = edge.groupBy("source").agg(F.min_by(F.struct("cut_range", "before", "rest"), "cut_range").alias("e")).select("source", "e.*")
    within = Window.partitionBy("source").orderBy("key", "id")
    last = (
        ranged.alias("s")
        .join(edge.alias("b"), same_source & (F.col("range") == F.col("cut_range")))
        .select("s.source", "key", "id", "size", "before", "rest")
        .withColumn("upto", F.col("before") + F.sum("size").over(within))
        .withColumn("tied", F.sum("size").over(Window.partitionBy("source", "key", "id")))
        .where("upto - tied / 2 <= rest")
        .groupBy("source")
        .agg(F.max(F.struct("key", "id")).alias("cut"))
    )
    cuts = edge.select("source", "cut_range").alias("s").join(last.alias("b"), same_source, "left").select("s.*", "b.cut")
    found = budgets.alias("s").join(cuts.alias("b"), same_source, "left")
    return found.select("s.source", "source_size", "target", "epochs", "cut_range", "cut", F.lit(64 - bits).alias("shift"))


def _with_cut(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Give each row its source's cut; a table of very many sources is joined by salted keys instead."""
    hinted = broadcast_if_small(cuts, MOST_BROADCAST_SOURCES)
    same = F.col("of").eqNullSafe(F.col("source"))
    if hinted is not cuts:
        return rows.join(hinted, same)
    salted = cuts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = rows.withColumn("spread", F.pmod(F.col("key"), F.lit(SALTS)).cast("int"))
    return spread.join(salted, same & (F.col("spread") == F.col("salt")))


def _copies(most: int) -> Column:
    """How often, ``most`` times at most, the mix takes a row that carries ``key``, ``id`` and its source's cut."""
    place = F.expr("shiftright(key, shift)")
    before_cut = (place == F.col("cut_range")) & (F.struct("key", "id") <= F.col("cut"))
    inside = (place < F.col("cut_range")) | F.coalesce(before_cut, F.lit(False))
    return F.least(F.col("epochs") + F.coalesce(inside, F.lit(False)).cast("long"), F.lit(most).cast("long"))


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return stored(
        docs.select(
            _id(id_col).alias("id"),
            F.col(id_col).alias("given_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            _key(id_col, seed).alias("key"),
        ),
        "mix-sizes",
    )


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Per row of ``docs``: ``id_col, size, source_size, target, taken``, sizes counted in words.

    ``taken`` is the row's size times the copies the mix takes of it, ``most_epochs`` at most.  The
    order is a hash of the id and ``seed``, so reruns agree, and rows with equal ids share one fate.
    Null sources are a source of their own, null texts have size 0, an empty table gives no rows.
    """
    sizes = _sizes(docs, id_col, text_col, source_col, seed)
    cuts = stored(source_cuts(sizes, weights, most_epochs), "mix-cuts")
    rows = _with_cut(sizes.withColumnRenamed("source", "of"), cuts)
    return rows.select(
        F.col("given_id").alias(id_col), "size", "source_size", "target", (F.col("size") * _copies(most_epochs)).alias("taken")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed rows themselves, with the columns of ``docs``; a row taken twice comes twice."""
    sizes = _sizes(docs, id_col, text_col, source_col, seed)
    cuts = stored(source_cuts(sizes, weights, most_epochs), "mix-cuts")
    wanted = docs.select(
        F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("of"), _key(id_col, seed).alias("key"), _id(id_col).alias("id")
    )
    copies = _with_cut(wanted, cuts).withColumn("copies", _copies(most_epochs)).where("copies > 0")
    return copies.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")
