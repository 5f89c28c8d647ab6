"""SimHash near-duplicates, found exactly with vantage-point trees over Hamming distance.

A tree node splits fingerprints by their distance to one of them.  Fingerprints within ``bits`` of
each other differ by at most ``bits`` in that distance, so only those just inside the boundary also
visit the other side; every close pair meets in at least one leaf and no other branch is searched.
The upper levels, grown on a bounded sample, deal the fingerprints to shards; the lower levels grow
inside each shard.  The sample decides how even the shards are, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockmart.llm.batches import small_batches
from blockmart.llm.components import components
from blockmart.llm.stored import look_up, stored, with_chunk

LEAF = 512
SAMPLE_PER_SHARD = 64
MOST_SHARDS = 4096
FINGERPRINTS_PER_SHARD = 20_000
BLOCK = 256
BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``shingle_words`` words; of the whole sequence if it is shorter."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)]


def fingerprint(hashes: list[int]) -> int:
    """The 64 bits that are set in more than half of ``hashes``, as a signed integer."""
    columns = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BIT_OF_BYTE for i in range(8)])
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(shingle_hashes(x.as_py() or b"", shingle_words)) for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])


def simhash(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` of every row; a text without words (or null) has fingerprint 0."""
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(lambda batches: _fingerprints(batches, shingle_words), f"id {id_type}, fingerprint long")


class Node:
    """An inner node of the upper tree, or a leaf with a shard's number."""

    def __init__(self, shard: int = -1, vantage: int = 0, radius: int = 0, inner: Node | None = None, outer: Node | None = None):
        self.shard, self.vantage, self.radius, self.inner, self.outer = shard, vantage, radius, inner, outer


def _split(values: np.ndarray, bits: int) -> tuple[np.uint64, int, np.ndarray, np.ndarray] | None:
    """Vantage point, radius and the two sides' masks, or None where a split would separate too little."""
    vantage = values[len(values) // 2]
    distance = np.bitwise_count(values ^ vantage)
    radius = int(np.median(distance))
    inner, outer = distance <= radius, distance > radius - bits
    if max(inner.sum(), outer.sum()) > 0.9 * len(values):
        return None
    return vantage, radius, inner, outer


def upper_tree(sample: np.ndarray, bits: int, per_leaf: int) -> tuple[Node, int]:
    """Split ``sample`` until a leaf holds at most ``per_leaf`` of it; returns the root and the number of leaves."""
    leaves = 0

    def grow(values: np.ndarray) -> Node:
        nonlocal leaves
        parts = _split(values, bits) if len(values) > per_leaf else None
        if parts is None:
            leaves += 1
            return Node(shard=leaves - 1)
        vantage, radius, inner, outer = parts
        return Node(vantage=int(vantage), radius=radius, inner=grow(values[inner]), outer=grow(values[outer]))

    return grow(sample), leaves


def shards_of(tree: Node, values: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that ``values`` belong to or visit, each with its values."""
    todo = [(tree, values)]
    while todo:
        node, here = todo.pop()
        if not len(here):
            continue
        if node.inner is None:
            yield node.shard, here
            continue
        distance = np.bitwise_count(here ^ np.uint64(node.vantage))
        todo.append((node.inner, here[distance <= node.radius]))
        todo.append((node.outer, here[distance > node.radius - bits]))


def _near(values: np.ndarray, others: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``values``, how many of ``others`` are within ``bits``."""
    found = np.zeros(len(values), dtype=np.int64)
    for i in range(0, len(others), BLOCK):
        found += (np.bitwise_count(values[:, None] ^ others[None, i : i + BLOCK]) <= bits).sum(axis=1)
    return found


def leaf_links(values: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is connected among distinct ``values``: fewer links than values."""
    links = []
    todo = values[_near(values, values, bits) > 1]
    while len(todo):
        root, frontier, todo = todo[0], todo[:1], todo[1:]
        while len(frontier) and len(todo):
            hit = _near(todo, frontier, bits) > 0
            frontier, todo = todo[hit], todo[~hit]
            links.append((np.full(len(frontier), root), frontier))
    return links


def near_links(values: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """As ``leaf_links``, growing the tree's lower levels over ``values`` first."""
    links, todo = [], [values]
    while todo:
        here = todo.pop()
        parts = _split(here, bits) if len(here) > LEAF else None
        if parts is None:
            links += leaf_links(here, bits)
        else:
            todo += [here[parts[2]], here[parts[3]]]
    return links


def hamming_links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """``a, b``: links that connect all distinct ``fingerprint`` values within ``bits`` of each other."""
    n = fingerprints.count()
    shards = min(MOST_SHARDS, max(1, n // FINGERPRINTS_PER_SHARD))
    share = min(1.0, 1.2 * shards * SAMPLE_PER_SHARD / max(1, n))
    sampled = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(2**30)) < int(share * 2**30)) if share < 1 else fingerprints
    sample = np.array([r[0] for r in sampled.limit(2 * MOST_SHARDS * SAMPLE_PER_SHARD).collect()], dtype=np.int64).view(np.uint64)
    tree, leaves = upper_tree(np.sort(sample), bits, SAMPLE_PER_SHARD if shards > 1 else len(sample))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, here in shards_of(tree, values, bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(here), shard, np.int32)), pa.array(here.view(np.int64))], ["shard", "value"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(shard["value"].to_numpy().view(np.uint64))
        pairs = near_links(values, bits)
        a, b = (np.concatenate([np.empty(0, np.uint64), *(p[i] for p in pairs)]).view(np.int64) for i in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    dealt = fingerprints.mapInArrow(deal, "shard int, value long")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long").distinct()


def as_digits(value: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, fingerprint, component_id`` of every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  Rows are
    linked when their fingerprints differ in at most ``bits`` bits, and ``component_id`` is the
    smallest id that links lead to.  Texts without words, null ones included, have fingerprint zero
    and are linked like any other.  Null ids never name a component that has another id.
    """
    with small_batches(docs.sparkSession):
        rows = stored(with_chunk(simhash(docs, shingle_words, id_col, text_col)), "fingerprints")
    groups = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")), "fingerprint-groups")
    roots = components(hamming_links(groups.select("fingerprint"), bits))
    linked = groups.join(roots, F.col("fingerprint") == F.col("node"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("component"))
    shared = linked.join(firsts, "root").select("fingerprint", "component")
    copies = groups.where("n > 1").join(roots, F.col("fingerprint") == F.col("node"), "left_anti")
    answers = stored(shared.union(copies.select("fingerprint", "first")), "components")
    found = look_up(rows, answers, ["fingerprint"])
    return found.select(
        F.col("id").alias(id_col),
        as_digits(F.col("fingerprint")).alias("fingerprint"),
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose id names their component, with all their columns: one of each group.

    Rows of a group that share that id stay together; rows without an id stay.
    """
    found = near_duplicates(docs, shingle_words, bits, id_col, text_col).where(F.col(id_col).isNotNull())
    found = found.select(F.col(id_col).alias("id"), "fingerprint", (F.col(id_col) == F.col("component_id")).alias("stays"))
    judged = found.groupBy("id").agg(F.bool_or("stays").alias("some"), F.bool_and("stays").alias("all"))
    judged = stored(judged.where("not all"), "judged-ids")
    wrapped = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"))
    kept = wrapped.join(judged.select("id"), "id", "left_anti").select("doc.*")
    mixed = judged.where("some").select("id")
    if mixed.isEmpty():
        return kept

    @F.pandas_udf("long")
    def own(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(shingle_hashes(t or b"", shingle_words)) for t in texts], dtype="int64")

    # Different texts share these ids, so their fingerprints tell which of them stay.
    text = F.col("doc").getField(text_col).cast("binary")
    unclear = wrapped.join(mixed, "id", "left_semi").withColumn("fingerprint", as_digits(own(text)))
    staying = found.where("stays").join(mixed, "id", "left_semi").select("id", "fingerprint").distinct()
    return kept.union(unclear.join(staying, ["id", "fingerprint"], "left_semi").select("doc.*"))
