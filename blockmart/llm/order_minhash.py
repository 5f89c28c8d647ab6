"""Order MinHash: fingerprints whose likeness follows the edit distance of texts.

The k-mers are runs of ``k`` words, numbered by occurrence so that repeats count.  A hash puts each on
a ring.  Every slot of the fingerprint starts at its own place on the ring, takes the next ``taken``
k-mers, puts them back into text order and hashes them together.  Two texts agree in a slot if they
share those k-mers in the same order.  Everything is a column expression on one row, without shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[^\\\\x20\\\\x09-\\\\x0D]+"
#: Low bits of a packed number hold a k-mer's place in the text, the others its hash.
PLACE_BITS = 31
PLACE = 2**PLACE_BITS - 1


def signature(df: DataFrame, text_col: str, name: str, k: int = 2, taken: int = 2, slots: int = 64) -> DataFrame:
    """``df`` with the array column ``name``: one 16-bit number per slot.

    Null counts as empty; all texts without words share one signature.  A text of fewer than ``k``
    words is a single k-mer.  Texts of up to 2**31 - 1 words are read whole.  Other columns stay as
    they are, but for those whose names start with ``__name_``.
    """
    words, packed, starts, ring, marks = (f"__{name}_{x}" for x in ("words", "packed", "starts", "ring", "marks"))
    mer = ", ".join(f"get({words}, i + {j})" for j in range(k))
    sentinels = ", ".join(f"{((j << 64) // slots - 2**63) | PLACE}L" if j else f"(-9223372036854775807L - 1L) | {PLACE}L" for j in range(slots))
    df = df.withColumn(words, F.expr(f"regexp_extract_all(coalesce({text_col}, ''), '{WORD}', 0)"))
    df = df.withColumn(
        packed,
        F.expr(f"sort_array(transform(sequence(0, greatest(size({words}) - {k}, 0)), i -> (xxhash64({mer}) & ~{PLACE}L) | i))"),
    ).drop(words)
    df = df.withColumn(
        starts,
        F.expr(
            f"filter(sequence(0, size({packed}) - 1), i -> i = 0 or shiftright({packed}[i], {PLACE_BITS}) != shiftright({packed}[i - 1], {PLACE_BITS}))"
        ),
    )
    df = df.withColumn(
        ring,
        F.expr(
            f"""sort_array(flatten(transform({starts}, (s, n) -> transform(
                slice({packed}, s + 1, coalesce(get({starts}, n + 1), size({packed})) - s),
                (v, nth) -> (xxhash64(shiftright(v, {PLACE_BITS}), nth) & ~{PLACE}L) | (v & {PLACE}L)))))"""
        ),
    ).drop(packed, starts)
    # Sorted in among the k-mers, slot n's start stands behind n other starts and all k-mers before it.
    df = df.withColumn(marks, F.expr(f"sort_array(concat({ring}, array({sentinels})))"))
    df = df.withColumn(marks, F.expr(f"filter(transform({marks}, (v, i) -> if((v & {PLACE}L) = {PLACE}L, i, -1)), i -> i >= 0)"))
    in_text_order = f"""sort_array(transform(sequence(0, {taken - 1}), t ->
        shiftleft({ring}[(p - n + t) % size({ring})] & {PLACE}L, {64 - PLACE_BITS}) | shiftrightunsigned({ring}[(p - n + t) % size({ring})], {PLACE_BITS})))"""
    hashed = f"int(xxhash64(transform({in_text_order}, x -> x & {2 ** (64 - PLACE_BITS) - 1}L)) & 65535)"
    return df.withColumn(name, F.expr(f"transform({marks}, (p, n) -> {hashed})")).drop(ring, marks)


def as_text(signature_col: str) -> Column:
    """The fingerprint as text: four hexadecimal digits per slot."""
    return F.expr(f"array_join(transform({signature_col}, x -> lpad(lower(hex(x)), 4, '0')), '')")


def likeness(a: str, b: str, taken: int = 2) -> Column:
    """From 0 to 1: the estimated share of k-mers that two texts have in common, in the same order."""
    same = F.expr(f"size(filter(zip_with({a}, {b}, (x, y) -> x = y), x -> x)) / size({a})")
    return F.pow(same, F.lit(1 / taken))
