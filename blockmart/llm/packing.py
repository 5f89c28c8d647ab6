"""Packing token ids into training sequences of one length, most documents whole.

Documents longer than a sequence fill whole ones first.  The rests are counted by length, and a linear
program over that histogram finds patterns of lengths that fill sequences.  Each rest is then placed by
its rank among the rests of its length, so no task sees more than its own rows.  Rests that fit no
pattern are laid end to end and cut where a sequence ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockmart.llm.patterns import whole_patterns
from blockmart.llm.stored import stored, with_chunk

#: Up to this length every length is a class of its own; each further doubling has half as many classes.
EXACT_LENGTHS = 256
SLOTS_DDL = "slot_size int, first_rank long, next_rank long, per_sequence long, first_sequence long"
PLACE = ["row", "start", "length", "sequence_id", "offset"]


def rounded_up(length: Column, capacity: int) -> Column:
    """The class of a length: the next multiple of a step that doubles with the length."""
    step, size = 1, F.when(length <= EXACT_LENGTHS, length)
    while EXACT_LENGTHS * step < capacity:
        step *= 2
        size = size.when(length <= EXACT_LENGTHS * step, F.ceil(length / step) * step)
    return F.least(size, F.lit(capacity)).cast("int")


def _before(rows: DataFrame, amount: str, keys: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over all earlier rows with equal ``keys``, by chunk and row.

    Rows are summed within their chunk, and only one sum per chunk and key runs on across chunks.
    """
    sums = rows.groupBy("chunk", *keys).agg(F.sum(amount).alias("here"))
    across = Window.partitionBy(*keys).orderBy("chunk")
    sums = sums.select("chunk", *keys, (F.sum("here").over(across) - F.col("here")).alias("earlier"))
    within = Window.partitionBy("chunk", *keys).orderBy("row")
    placed = rows.withColumn("upto", F.sum(amount).over(within)).join(sums, ["chunk", *keys])
    return placed.withColumn("before", F.col("earlier") + F.col("upto") - F.col(amount)).drop("upto", "earlier")


def _slots(histogram: list, capacity: int) -> tuple[list[tuple], int]:
    """Which ranks of each length class go to which sequences, and the number of sequences filled."""
    sizes = np.array([size for size, _ in histogram], np.int64)
    patterns = whole_patterns(sizes, np.array([n for _, n in histogram], np.int64), capacity)
    taken, slots, sequences = np.zeros(len(sizes), np.int64), [], 0
    for pattern, uses in patterns:
        for i in np.flatnonzero(pattern):
            upto = taken[i] + pattern[i] * uses
            slots.append((int(sizes[i]), int(taken[i]), int(upto), int(pattern[i]), sequences))
            taken[i] = upto
        sequences += uses
    return slots, sequences


def placements(lengths: DataFrame, capacity: int) -> DataFrame:
    """Cut rows of ``chunk, row, n`` tokens into pieces: ``row, start, length, sequence_id, offset``."""
    spark = lengths.sparkSession
    rests = lengths.select("chunk", "row", F.floor(F.col("n") / capacity).alias("full"), (F.col("n") % capacity).alias("rest"))
    rests = rests.withColumn("slot_size", rounded_up(F.col("rest"), capacity))
    totals = rests.groupBy("slot_size").agg(F.count("*").alias("n"), F.sum("full").alias("full")).orderBy("slot_size").collect()
    slots, patterned = _slots([(r["slot_size"], r["n"]) for r in totals if r["slot_size"]], capacity)
    whole = sum(r["full"] for r in totals)

    full = _before(rests.where("full > 0").withColumn("all", F.lit(0)), "full", ["all"]).select(
        "row", "before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).alias("nth")
    )
    full = full.select(
        "row", (F.col("nth") * capacity).alias("start"), F.lit(capacity).cast("long").alias("length"),
        (F.lit(patterned) + F.col("before") + F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )

    ranked = _before(rests.where("rest > 0").withColumn("one", F.lit(1)), "one", ["slot_size"]).withColumnRenamed("before", "rank")
    # At most a few slots for each length below the capacity, however many rows there are.
    known = F.broadcast(spark.createDataFrame(slots, SLOTS_DDL)).withColumnRenamed("slot_size", "size")
    in_slot = (F.col("slot_size") == F.col("size")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("next_rank"))
    ranked = stored(
        ranked.join(known, in_slot, "left").select(
            "chunk", "row", "rest", (F.col("full") * capacity).alias("start"),
            (F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("per_sequence"))).alias("sequence_id"),
        ),
        "packing-ranks",
    )
    together = Window.partitionBy("sequence_id").orderBy(F.desc("rest"), "row")
    fitted = ranked.where("sequence_id is not null").select(
        "row", "start", F.col("rest").alias("length"), "sequence_id", (F.sum("rest").over(together) - F.col("rest")).alias("offset")
    )

    loose = _before(ranked.where("sequence_id is null").drop("sequence_id").withColumn("all", F.lit(0)), "rest", ["all"])
    ends = F.col("before") + F.col("rest")
    cut = loose.withColumn("nth", F.explode(F.sequence(F.floor(F.col("before") / capacity), F.floor((ends - 1) / capacity))))
    begins, stops = F.greatest("before", F.col("nth") * capacity), F.least(ends, (F.col("nth") + 1) * capacity)
    cut = cut.select(
        "row", (F.col("start") + begins - F.col("before")).alias("start"), (stops - begins).alias("length"),
        (F.lit(patterned + whole) + F.col("nth")).alias("sequence_id"), (begins % capacity).alias("offset"),
    )
    return full.select(PLACE).union(fitted.select(PLACE)).union(cut.select(PLACE))


def packed(docs: DataFrame, capacity: int = 2048, ids_col: str = "ids") -> DataFrame:
    """Cut the token ids of ``docs`` into pieces and pack them into sequences of ``capacity`` ids.

    One row per piece: ``doc``, a struct of the document's other columns, ``start`` (the document's ids
    before the piece), ``length``, ``sequence_id``, ``offset`` (the ids before it in its sequence),
    ``doc_tokens`` and the piece's ``ids``.  Every id lies in exactly one piece, and a sequence has no gaps
    before its end.  A document that fits in a sequence is cut only if it fits no pattern; one without
    ids has no piece.  Repeated rows are packed as often as they come; an empty table gives no rows.
    """
    others = [c for c in docs.columns if c != ids_col]
    given = docs.select(
        F.struct(*others).alias("doc"), F.col(ids_col).alias("ids"),
        F.greatest(F.size(ids_col), F.lit(0)).cast("long").alias("n"), F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(with_chunk(given), "packing-ids")
    places = placements(rows.where("n > 0").select("chunk", "row", "n"), capacity)
    pieces = places.join(rows.select("row", "doc", "n", F.col("ids").alias("all_ids")), "row")
    piece = F.slice("all_ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int"))
    return pieces.select("doc", "start", "length", "sequence_id", "offset", F.col("n").alias("doc_tokens"), piece.alias("ids"))
