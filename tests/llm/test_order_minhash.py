"""Order MinHash signatures against a plain Python version."""

import re
import struct

import pytest
import xxhash
from blockmart.llm import order_minhash
from pyspark.sql import functions as F

SLOTS = 64


def chained(parts, seed=42):
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def high_bits(number):
    """The upper 33 bits, signed, as the order on the ring uses them."""
    return (number - 2**64 if number >= 2**63 else number) >> 31


def brute_force(text, k=2, taken=2):
    words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    seen, ring = {}, []
    for place in range(max(len(words) - k, 0) + 1):
        mer = high_bits(chained(words[place : place + k]))
        nth = seen[mer] = seen.get(mer, -1) + 1
        ring.append((high_bits(chained([struct.pack("<q", mer), struct.pack("<i", nth)])), place))
    ring.sort()
    found = []
    for slot in range(SLOTS):
        start = (slot * 2**64 // SLOTS - 2**63) >> 31
        first = sum(mark <= start for mark, _ in ring)
        chosen = sorted((ring[(first + t) % len(ring)] for t in range(taken)), key=lambda x: x[1])
        found.append(chained(struct.pack("<q", mark % 2**33) for mark, _ in chosen) % 2**16)
    return found


def test_signatures_equal_brute_force(frame, odd_rows):
    rows = [*odd_rows, (20, "a b a b a b a", "a"), (21, " ".join(["w1"] * 50), "a"), (22, "one", "b")]
    signed = order_minhash.signature(frame(rows), "text", "marks")
    assert signed.columns == [*frame(rows).columns, "marks"]
    for row in signed.collect():
        assert row.marks == brute_force(row.text), row.doc_id


def test_likeness_is_that_of_the_printed_fingerprints(frame):
    words = [f"w{i}" for i in range(300)]
    df = frame([(i, " ".join(words[: 300 - 20 * i] + [f"v{i}"] * 20 * i), "a") for i in range(10)])
    signed = order_minhash.signature(df.withColumn("base", F.lit(" ".join(words))), "text", "a")
    signed = order_minhash.signature(signed, "base", "b").withColumn("like", order_minhash.likeness("a", "b"))
    for r in signed.select("like", order_minhash.as_text("a").alias("a"), order_minhash.as_text("b").alias("b")).collect():
        same = sum(r.a[i : i + 4] == r.b[i : i + 4] for i in range(0, 4 * SLOTS, 4))
        assert r.like == pytest.approx((same / SLOTS) ** 0.5)


def test_empty_table(frame):
    assert order_minhash.signature(frame([]), "text", "marks").count() == 0
