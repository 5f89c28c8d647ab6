import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blockmart.functions.hexcodec import (
    address_from_word,
    decimal_text_to_address,
    selector,
    uint256_text,
    uint_from_bytes,
    word,
)

EDGE_VALUES = [0, 1, 2**32 - 1, 2**32, 2**64 - 1, 2**64, 2**128, 2**255, 2**256 - 1, 10**77]


def test_uint256_matches_python_int(spark):
    random.seed(7)
    values = EDGE_VALUES + [random.getrandbits(random.randint(1, 256)) for _ in range(500)]
    df = spark.createDataFrame([(format(v, "064x"), str(v)) for v in values], "h string, want string")
    bad = df.select("want", uint256_text("h").alias("got")).where("got is null or got <> want").collect()
    assert bad == []


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=0, max_value=2**256 - 1))
def test_uint256_property(spark, value):
    got = spark.createDataFrame([(format(value, "X"),)], "h string").select(uint256_text("h")).first()[0]
    assert got == str(value)


def test_uint256_empty_and_null(spark):
    out = spark.createDataFrame([("",), (None,)], "h string").select(uint256_text("h").alias("v")).collect()
    assert [r.v for r in out] == [None, None]


def test_words_and_addresses(spark):
    data = "0x" + format(15000000, "064x") + format(2**200, "064x")
    topic = "0x000000000000000000000000AbCdEf0123456789abcdef0123456789ABCDEF01"
    r = spark.createDataFrame([(data, topic)], "d string, t string").select(
        word("d", 1).alias("w1"), word("d", 2).alias("w2"), address_from_word("t").alias("a")
    ).first()
    assert r.w1 == format(2**200, "064x")
    assert r.w2 is None
    assert r.a == "0xabcdef0123456789abcdef0123456789abcdef01"


def test_call_data_slices(spark):
    token = 2**70 + 3
    payload = bytes.fromhex("fb16a595") + bytes(76) + bytes.fromhex("11" * 20) + token.to_bytes(32, "big")
    r = spark.createDataFrame([(payload,)], "c binary").select(
        selector("c").alias("sel"), uint_from_bytes("c", 101, 32).alias("tok")
    ).first()
    assert r.sel == "fb16a595"
    assert r.tok == str(token)


def test_decimal_text_to_address(spark):
    big = 1675982343215847659540314539721014903445252
    r = spark.createDataFrame([(str(big),), ("12",), ("x1",)], "a string").select(
        decimal_text_to_address("a").alias("v")
    ).collect()
    assert [x.v for x in r] == ["0x" + format(big, "040x"), "0x" + "0" * 39 + "c", None]


def test_seed_cases(spark):
    """Displayed amount, hex, 1-based substring and lower-case address rendering."""
    from blockmart.functions.amounts import displayed_amount
    from blockmart.functions.hexcodec import address_from_bytes

    r = spark.createDataFrame(
        [(15000000, 7, bytes.fromhex("01010101"), "solidty", bytes.fromhex("ff" * 20))],
        "raw long, dec int, b binary, t string, a binary",
    ).select(
        displayed_amount("raw", "dec").alias("amount"),
        F.hex("b").alias("hex"),
        F.substring("t", 1, 2).alias("sub"),
        address_from_bytes("a", 1).alias("addr"),
    ).first()
    assert r.amount == 1.5
    assert r.hex == "01010101"
    assert r.sub == "so"
    assert r.addr == "0x" + "ff" * 20
