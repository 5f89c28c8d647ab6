"""Audit of a chain of text filters: what every filter removes, in every order they could run in.

A row's failures are one mask.  Each mask stands for one wide integer with a 64-bit field per order
and step that says whether the mask is removed there.  Multiplying by counts and adding such integers
adds up all steps of all orders at once, and no field can overflow into the next.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.llm.stored import look_up, stored, with_chunk

WORD_BREAKS = "[\\x20\\x09-\\x0D]+"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id, part, failures`` per row: which of five filters a text fails, the first as the lowest bit.

    The filters: under 100 words; fewer than 80 different words in 100; more than 10 of 100 characters
    are A to Z; any of ``#$%&*|``; the same text under a smaller id.  A null text counts as empty and a
    null part as ''.  A row without an id is nobody's copy, and rows that share an id aren't copies.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        text.alias("text"),
        F.filter(F.split(text, WORD_BREAKS), lambda w: w != "").alias("words"),
    )
    n_words = F.size("words")
    failed = [
        n_words < 100,
        100 * F.size(F.array_distinct("words")) < 80 * n_words,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.char_length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))
    rows = stored(with_chunk(read.select("id", "part", bits.alias("bits"), F.unhex(F.sha2("text", 256)).alias("digest"))), "failures")
    originals = rows.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    repeated = F.coalesce(F.col("id") > F.col("original"), F.lit(False)).cast("int")
    found = look_up(rows, originals.drop("n"), ["digest"])
    return found.select("chunk", "id", "part", (F.col("bits") + repeated * (1 << len(failed))).alias("failures"))


def with_labels(failures: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``good`` and ``toxic``, 1 where any label of the row's id says so and 0 elsewhere."""
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return look_up(failures, marks, ["id"]).fillna(0, ["good", "toxic"])


class StepCounters:
    """Counts of rows per order and step, from counts per failure mask."""

    def __init__(self, filters: str):
        self.filters = filters
        self.orders = ["".join(o) for o in permutations(filters)]
        self.steps = np.array([[filters.index(f) for f in o] for o in self.orders])
        masks = np.arange(1 << len(filters))[:, None, None]
        fails = masks >> self.steps & 1
        earlier = np.cumsum(fails, axis=2) - fails
        self.removed = self._packed(fails * (earlier == 0))
        self.redundant = self._packed(fails * (earlier > 0))

    @staticmethod
    def _packed(fields: np.ndarray) -> list[int]:
        return [int.from_bytes(f.astype("<u8").tobytes(), "little") for f in fields]

    def _sum(self, integers: list[int], counts: list[int]) -> np.ndarray:
        total = sum(n * integer for n, integer in zip(counts, integers) if n)
        return np.frombuffer(total.to_bytes(8 * self.steps.size, "little"), "<u8").astype(np.int64).reshape(self.steps.shape)

    def audit(self, rows: list[int], good: list[int], toxic: list[int]) -> dict[str, np.ndarray]:
        """All measures per order and step; the arguments hold one count per mask."""
        removed = self._sum(self.removed, rows)
        alone = np.array([rows[1 << f] for f in range(len(self.filters))])
        shapley = np.bincount(self.steps.ravel(), removed.ravel(), len(self.filters)).astype(np.int64)
        found = (
            sum(rows) - np.cumsum(removed, axis=1), removed, self._sum(self.redundant, rows), alone[self.steps],
            self._sum(self.removed, good), self._sum(self.removed, toxic), shapley[self.steps],
        )
        return dict(zip(MEASURES, found))


def audit_filters(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, zeros included, with the counts of ``MEASURES``.

    ``failures`` has ``part, failures, good, toxic`` per row; bit i of ``failures`` belongs to the filter
    ``filters[i]``.  Rows are counted per part and mask before they are shuffled, so a part that holds most
    rows is no more work than any other.  ``shapley`` is what a filter removes, summed over all orders.
    An empty table gives no rows.
    """
    counts = failures.groupBy("part", "failures").agg(
        F.count("*").alias("n"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic")
    )

    def unpacked(table: pa.Table) -> pa.Table:
        counters = StepCounters(filters)
        per_mask = [[0] * (1 << len(filters)) for _ in range(3)]
        for mask, *numbers in zip(*(table.column(c).to_pylist() for c in ("failures", "n", "good", "toxic"))):
            for totals, n in zip(per_mask, numbers):
                totals[mask] = n
        found = counters.audit(*per_mask)
        n_orders, n_steps = factorial(len(filters)), len(filters)
        columns = {
            "part": [table.column("part")[0].as_py()] * (n_orders * n_steps),
            "filter_order": np.repeat(counters.orders, n_steps),
            "step": np.tile(np.arange(1, n_steps + 1, dtype=np.int32), n_orders),
        }
        return pa.table(columns | {m: v.ravel() for m, v in found.items()})

    return counts.groupBy("part").applyInArrow(unpacked, AUDIT_SCHEMA)
