import datetime as dt
import math
from decimal import Decimal

from blockmart.operators import mints, prices
from tests.builders import ERC721_DDL, ERC1155_DDL, PRICES_DDL, T0, WETH, ZERO, addr, tx

TRACES_DDL = (
    "transaction_hash string, trace_address string, trace_type string, from_address string, "
    "to_address string, value decimal(38,0), status int"
)
TX_DDL = "hash string, from_address string, to_address string, value decimal(38,0)"
ETH = 10**18


def test_erc721_mint_net_of_refunds(spark):
    minter, shop = addr(0xA), addr(0xC)
    transfers = spark.createDataFrame([
        (shop, tx(1), 1, 100, T0, T0.date(), ZERO, minter, "1"),
        (shop, tx(1), 2, 100, T0, T0.date(), ZERO, minter, "2"),
        (shop, tx(9), 1, 100, T0, T0.date(), ZERO, minter, "3"),  # its transaction never landed
    ], ERC721_DDL)
    txs = spark.createDataFrame([(tx(1), minter.upper().replace("0X", "0x"), shop, Decimal(ETH))], TX_DDL)
    traces = spark.createDataFrame([
        (tx(1), "0", "call", shop, minter, Decimal(ETH // 8), 1),
        (tx(1), "1", "call", shop, minter, Decimal(3 * ETH // 8), 1),
        (tx(1), "1", "call", shop, minter, Decimal(3 * ETH // 8), 1),  # repeated trace row
        (tx(1), "2", "call", shop, minter, Decimal(ETH // 2), 0),  # failed refund
    ], TRACES_DDL)
    p = spark.createDataFrame([(T0, 2000.0, 18, WETH, "WETH", T0.date())], PRICES_DDL)
    out = mints.erc721_mints(transfers, txs, traces, p).collect()
    assert sorted(r.nft_token_id for r in out) == ["1", "2"]
    assert {r.eth_mint_price for r in out} == {0.25}
    assert {r.usd_mint_price for r in out} == {500.0}
    assert {(r.minter, r.erc_standard, int(r.quantity)) for r in out} == {(minter, "erc721", 1)}


def test_erc1155_mint_split_over_ids_not_quantity(spark):
    minter = addr(0xA)
    transfers = spark.createDataFrame([
        (addr(5), tx(1), 1, 100, T0, T0.date(), minter, ZERO, minter, "1", "1"),
        (addr(5), tx(1), 2, 100, T0, T0.date(), minter, ZERO, minter, "2", "9"),
    ], ERC1155_DDL)
    txs = spark.createDataFrame([(tx(1), minter, addr(5), Decimal(ETH))], TX_DDL)
    out = mints.erc1155_mints(transfers, txs, spark.createDataFrame([], PRICES_DDL)).collect()
    assert sorted((r.nft_token_id, int(r.quantity), r.eth_mint_price, r.usd_mint_price) for r in out) == [
        ("1", 1, 0.5, None), ("2", 9, 0.5, None)]


TICKS_DDL = "token_id string, ts timestamp, price double"
LIST_DDL = "id string, name string, symbol string, decimals int, address string, end_at timestamp"


def test_registry_cleaning(spark):
    big = 1675982343215847659540314539721014903445252
    listed = spark.createDataFrame([
        ("a", "A", "AAA", 18, "0xABCDEF0000000000000000000000000000000001", None),
        ("a", "A", "AAA", 18, "0xabcdef0000000000000000000000000000000001", None),
        ("b", "B", "BBB", 18, str(big), None),
        ("c", "C", "CCC", None, addr(3), None),
        ("d", "D", "DDD", 18, None, None),
    ], LIST_DDL)
    out = sorted((r.id, r.address) for r in prices.token_registry(listed).collect())
    assert out == [("a", "0xabcdef0000000000000000000000000000000001"), ("b", "0x" + format(big, "040x"))]


def test_tick_spreads_over_five_minutes_across_midnight(spark):
    t = dt.datetime(2024, 1, 1, 23, 58, 30, tzinfo=dt.timezone.utc)
    ticks = spark.createDataFrame([("w", t, 2000.0), ("w", t + dt.timedelta(seconds=20), 2100.0), ("x", t, 1.0)], TICKS_DDL)
    reg = spark.createDataFrame([("w", "Wrapped", "WETH", 18, WETH, None)], LIST_DDL)
    out = prices.minute_prices(ticks, reg).orderBy("minute").collect()
    assert [r.minute.strftime("%H:%M") for r in out] == ["23:58", "23:59", "00:00", "00:01", "00:02"]
    assert [r.dt.isoformat() for r in out] == ["2024-01-01"] * 2 + ["2024-01-02"] * 3
    assert {r.price for r in out} == {2100.0}


def test_end_time_and_active_days(spark):
    end = dt.datetime(2024, 1, 2, 23, 59, 59, tzinfo=dt.timezone.utc)
    reg = spark.createDataFrame([
        ("w", "W", "W", 18, addr(1), end),
        ("w", "W", "W", 18, addr(1), end - dt.timedelta(seconds=1)),
        ("v", "V", "V", 18, addr(2), None),
    ], LIST_DDL)
    days = prices.active_tokens(reg, "2024-01-01", "2024-01-05").collect()
    per = {}
    for r in days:
        per.setdefault(r.id, []).append(r.day.isoformat())
    assert sorted(per["w"]) == ["2024-01-01", "2024-01-02"]
    assert len(per["v"]) == 4
    ticks = spark.createDataFrame([
        ("w", dt.datetime(2024, 1, 2, 10, tzinfo=dt.timezone.utc), 1.0),
        ("w", dt.datetime(2024, 1, 3, 10, tzinfo=dt.timezone.utc), 1.0),
    ], TICKS_DDL)
    got = {r.dt.isoformat() for r in prices.minute_prices(ticks, reg.where("id = 'w'")).collect()}
    assert got == {"2024-01-02"}


def test_coverage_gaps_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 22, 0, tzinfo=dt.timezone.utc)
    offsets = [0, 5, 9, 25, 25, 31, 150, 151, 1600, 1612]  # minutes, across midnight
    ts = [base + dt.timedelta(minutes=m, seconds=7) for m in offsets]
    ticks = spark.createDataFrame([("f", t, 1.0) for t in ts] + [("g", base, 1.0)], TICKS_DDL)
    got = sorted((r.token_id, r.gap_start, r.gap_minutes) for r in prices.price_coverage_gaps(ticks).collect())
    uniq = sorted(set(ts))
    want = sorted(
        ("f", a.replace(tzinfo=None), (b - a).total_seconds() / 60)
        for a, b in zip(uniq, uniq[1:])
        if (b - a).total_seconds() > 600
    )
    assert got == want
    assert not math.isnan(got[0][2])


def test_legacy_refunds_and_standard(spark):
    minter, shop = addr(0xA), addr(0xC)
    transfers = spark.createDataFrame([
        (shop, tx(1), 1, 100, T0, T0.date(), ZERO, minter, "1"),
        (shop, tx(1), 2, 100, T0, T0.date(), ZERO, minter, "2"),
    ], ERC721_DDL)
    txs = spark.createDataFrame([(tx(1), minter, shop, Decimal(ETH))], TX_DDL)
    traces = spark.createDataFrame([
        (tx(1), "0", "call", shop, minter, Decimal(ETH // 8), 1),
        (tx(1), "1", "call", shop, minter, Decimal(3 * ETH // 8), 1),
    ], TRACES_DDL)
    p = spark.createDataFrame([], PRICES_DDL)
    assert {r.eth_mint_price for r in mints.erc721_mints(transfers, txs, traces, p).collect()} == {0.25}
    assert {r.eth_mint_price for r in mints.erc721_mints(transfers, txs, traces, p, legacy=True).collect()} == {0.75}
    e1155 = spark.createDataFrame([(addr(5), tx(1), 1, 100, T0, T0.date(), minter, ZERO, minter, "1", "1")], ERC1155_DDL)
    assert mints.erc1155_mints(e1155, txs, p, legacy=True).first().erc_standard == "erc_1155"


def test_mismatched_rows_are_null_safe(spark):
    from blockmart.operators.staging import mismatched_rows

    df = spark.createDataFrame([(None, 1), (1, 1), (None, None), (2, 3)], "actual int, expected int")
    assert sorted(mismatched_rows(df, "actual", "expected").collect(), key=str) == sorted([(None, 1), (2, 3)], key=str)


def test_freshness_flags_and_warns(spark):
    import warnings

    import pytest

    from blockmart.operators.staging import source_freshness, warn_if_stale

    fresh = spark.createDataFrame([(dt.datetime(2024, 4, 10, 12, tzinfo=dt.timezone.utc),)], "loaded_at timestamp")
    old = spark.createDataFrame([(dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc),)], "loaded_at timestamp")
    empty = spark.createDataFrame([], "loaded_at timestamp")
    report = source_freshness({"a": fresh, "b": old, "c": empty}, as_of="2024-04-11 00:00:00", max_age_hours=24)
    got = {r.source: (r.age_hours, r.fresh) for r in report.collect()}
    assert got == {"a": (12.0, True), "b": (72.0, False), "c": (None, False)}
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert sorted(warn_if_stale(report)) == ["b", "c"]
    assert caught
    with pytest.raises(RuntimeError):
        warn_if_stale(report, fail=True)


def test_contract_interfaces_from_bytecode(spark):
    from blockmart.config import ERC20_SELECTORS, ERC721_SELECTORS
    from blockmart.operators.staging import contract_interfaces

    # made-up bytecode: a prefix, then the selectors an interface needs
    erc20_code = "0x6080" + "".join("63" + s for s in ERC20_SELECTORS)
    erc721_code = "0x6080" + "".join("63" + s.upper() for s in ERC721_SELECTORS)
    ddl = "transaction_hash string, trace_type string, status int, to_address string, block_number bigint, output string"
    traces = spark.createDataFrame([
        (tx(1), "create", 1, addr(1).upper().replace("0X", "0x"), 5, erc20_code),
        (tx(2), "create", 1, addr(2), 6, erc721_code),
        (tx(3), "create", 0, addr(3), 7, erc20_code),
        (tx(4), "create", 1, addr(4), 8, None),
    ], ddl)
    got = {r.address: (r.is_erc20, r.is_erc721, r.is_erc1155) for r in contract_interfaces(traces).collect()}
    assert got == {addr(1): (True, False, False), addr(2): (False, True, False), addr(4): (False, False, False)}
