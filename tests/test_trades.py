import datetime as dt
from decimal import Decimal

import pytest

from blockmart.operators import trades
from tests.builders import (
    CALLS_DDL, ERC20_DDL, ERC721_DDL, ERC1155_DDL, FEE, PRICES_DDL, PUNK_DDL, PUNKS, T0, TX_DDL, USDC,
    WETH, ZERO, addr, call, tx,
)

TOKEN_BIG = 2**256 - 1


def _matches(spark, calls, txs=()):
    return trades.exchange_matches(
        spark.createDataFrame(calls, CALLS_DDL), spark.createDataFrame(list(txs), TX_DDL)
    )


def test_selector_table(spark):
    contract_in_data = bytes(76) + bytes.fromhex("aa" * 20) + (2**64).to_bytes(32, "big")
    token_in_args = bytes(64) + (7).to_bytes(32, "big")
    calls = [
        call(1, "fb16a595", contract_in_data),
        call(2, "96809f90", contract_in_data),
        call(3, "23b872dd", token_in_args),
        call(4, "f242432a", token_in_args),
        call(5, "68f0bcaa", token_in_args),
        call(6, "deadbeef", token_in_args),
        call(7, "23b872dd", token_in_args, success=False),
        call(8, "23b872dd", token_in_args, buy_fee=addr(99)),
        call(9, "23b872dd", token_in_args, buy_fee=addr(99), sell_fee=FEE),
    ]
    out = {r.tx_hash: r for r in _matches(spark, calls).collect()}
    assert sorted(out) == sorted(tx(n) for n in (1, 2, 3, 4, 5, 6, 9))
    assert (out[tx(1)].erc_standard, out[tx(1)].nft_contract_address, out[tx(1)].token_id) == (
        "erc721", "0x" + "aa" * 20, str(2**64))
    assert (out[tx(2)].erc_standard, out[tx(2)].token_id) == ("erc1155", str(2**64))
    assert (out[tx(3)].erc_standard, out[tx(3)].nft_contract_address, out[tx(3)].token_id) == ("erc721", addr(4), "7")
    assert (out[tx(4)].erc_standard, out[tx(4)].token_id) == ("erc1155", "7")
    assert (out[tx(5)].trade_type, out[tx(5)].erc_standard, out[tx(5)].token_id) == ("Bundle Trade", None, None)
    assert (out[tx(6)].trade_type, out[tx(6)].erc_standard, out[tx(6)].token_id) == ("Single Item Trade", None, None)
    assert out[tx(3)].currency_contract == WETH and out[tx(3)].original_currency_contract == ZERO


def test_repeated_call_counts_once_and_short_addrs(spark):
    args = bytes(64) + (7).to_bytes(32, "big")
    c = call(1, "23b872dd", args)
    other_version = (1,) + c[1:]
    short = list(call(2, "23b872dd", args))
    short[6] = short[6][:3]  # fee recipients missing: never kept
    out = _matches(spark, [c, other_version, tuple(short)]).collect()
    assert [r.tx_hash for r in out] == [tx(1)]


def test_exact_256_bit_token_ids(spark):
    args_a = bytes(64) + (2**64).to_bytes(32, "big")
    args_b = bytes(64) + TOKEN_BIG.to_bytes(32, "big")
    out = _matches(spark, [call(1, "23b872dd", args_a), call(2, "23b872dd", args_b)])
    assert sorted(r.token_id for r in out.collect()) == sorted([str(2**64), str(TOKEN_BIG)])


def _prices(spark, rows):
    return spark.createDataFrame(rows, PRICES_DDL)


def _empty(spark, ddl):
    return spark.createDataFrame([], ddl)


def test_pricing_and_missing_prices(spark):
    args = bytes(64) + (7).to_bytes(32, "big")
    calls = [
        call(1, "23b872dd", args, amount=3_000_000_000, currency=USDC),
        call(2, "23b872dd", args, amount=3_000_000_000, currency=USDC, t=T0 + dt.timedelta(hours=1)),
    ]
    m = _matches(spark, calls)
    prices = _prices(spark, [
        (T0, 1.0, 6, USDC, "USDC", T0.date()),
        (T0, 2000.0, 18, WETH, "WETH", T0.date()),
    ])
    aggs = spark.createDataFrame([], "contract_address string, name string")
    out = {r.tx_hash: r for r in trades.exchange_trades(
        m, _empty(spark, ERC721_DDL), _empty(spark, ERC1155_DDL), prices, aggs).collect()}
    assert out[tx(1)].currency_amount == 3000.0
    assert out[tx(1)].usd_amount == 3000.0
    assert out[tx(1)].eth_amount == 1.5
    assert (out[tx(2)].currency_amount, out[tx(2)].usd_amount, out[tx(2)].eth_amount) == (None, None, None)


def test_bundle_counts_both_standards_once(spark):
    args = bytes(64) + (7).to_bytes(32, "big")
    m = _matches(spark, [call(1, "68f0bcaa", args)])
    e721 = spark.createDataFrame([
        (addr(4), tx(1), 1, 100, T0, T0.date(), addr(8), addr(2), "1"),
        (addr(4), tx(1), 2, 100, T0, T0.date(), addr(8), addr(2), "2"),
        (addr(4), tx(1), 3, 100, T0, T0.date(), ZERO, addr(2), "3"),
    ], ERC721_DDL)
    e1155 = spark.createDataFrame([
        (addr(5), tx(1), 4, 100, T0, T0.date(), addr(8), addr(8), addr(2), "9", "1"),
    ], ERC1155_DDL)
    aggs = spark.createDataFrame([], "contract_address string, name string")
    out = trades.exchange_trades(m, e721, e1155, _empty(spark, PRICES_DDL), aggs).collect()
    assert len(out) == 1
    assert (out[0].number_of_items, out[0].trade_type) == (3, "Bundle Trade")


def test_aggregator_buyer(spark):
    payload = bytes(44) + bytes.fromhex("bb" * 20) + (7).to_bytes(32, "big")
    m = _matches(spark, [call(1, "23b872dd", payload)], [(tx(1), addr(2), addr(77), Decimal(0))])
    aggs = spark.createDataFrame([(addr(77).upper().replace("0X", "0x"), "Sweepr")], "contract_address string, name string")
    out = trades.exchange_trades(m, _empty(spark, ERC721_DDL), _empty(spark, ERC1155_DDL), _empty(spark, PRICES_DDL), aggs)
    r = out.first()
    assert (r.trade_type, r.buyer) == ("Aggregator Trade", "0x" + "bb" * 20)
    nft = trades.nft_trades(out, _empty_punks(spark), aggs).first()
    assert (nft.platform, nft.aggregator) == ("OpenSea", "Sweepr")


def _empty_punks(spark):
    return spark.createDataFrame(
        [],
        "tx_hash string, evt_index int, block_time timestamp, block_number bigint, dt date, nft_token_id string, "
        "buyer string, seller string, number_of_items bigint, trade_type string, eth_amount double, "
        "usd_amount double, aggregator string",
    )


@pytest.mark.parametrize("value, expected", [("0", 7.0), (str(3 * 10**18), 3.0)])
def test_punk_buyer_and_price_recovery(spark, value, expected):
    a, b = addr(0xA), addr(0xB)
    t_sale = T0
    events = spark.createDataFrame([
        ("bid", tx(10), 1, 90, t_sale - dt.timedelta(hours=2), D(t_sale), "42", b, None, str(5 * 10**18)),
        ("bid", tx(11), 1, 95, t_sale - dt.timedelta(hours=1), D(t_sale), "42", b, None, str(7 * 10**18)),
        ("bid", tx(12), 1, 105, t_sale + dt.timedelta(hours=1), D(t_sale), "42", b, None, str(9 * 10**18)),
        ("bid", tx(13), 1, 95, t_sale - dt.timedelta(hours=1), D(t_sale), "42", addr(0xC), None, str(50 * 10**18)),
        ("bought", tx(20), 5, 100, t_sale, D(t_sale), "42", a, ZERO, value),
    ], PUNK_DDL)
    erc20 = spark.createDataFrame([
        (PUNKS, tx(20), 4, 100, t_sale, D(t_sale), a, b, "1"),
    ], ERC20_DDL)
    prices = _prices(spark, [(t_sale, 2000.0, 18, WETH, "WETH", D(t_sale))])
    aggs = spark.createDataFrame([], "contract_address string, name string")
    out = trades.punk_trades(events, erc20, _empty(spark, TX_DDL), prices, aggs).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.buyer, r.seller, r.eth_amount, r.usd_amount) == (b, a, expected, expected * 2000.0)
    assert (r.number_of_items, r.trade_type) == (1, "Single Item Trade")


def test_two_punk_sales_in_one_block_stay_two_rows(spark):
    events = spark.createDataFrame([
        ("bought", tx(20), 5, 100, T0, D(T0), "1", addr(1), addr(2), str(10**18)),
        ("bought", tx(20), 6, 100, T0, D(T0), "2", addr(1), addr(3), str(10**18)),
    ], PUNK_DDL)
    aggs = spark.createDataFrame([], "contract_address string, name string")
    out = trades.punk_trades(events, _empty(spark, ERC20_DDL), _empty(spark, TX_DDL), _empty(spark, PRICES_DDL), aggs)
    got = out.collect()
    assert len(got) == 2
    assert {(r.number_of_items, r.trade_type) for r in got} == {(2, "Bundle Trade")}


def D(t):
    return t.date()


def test_legacy_switches(spark):
    contract_in_data = bytes(76) + bytes.fromhex("aa" * 20) + (5).to_bytes(32, "big")
    calls = spark.createDataFrame([call(2, "96809f90", contract_in_data)], CALLS_DDL)
    txs = spark.createDataFrame([], TX_DDL)
    assert trades.exchange_matches(calls, txs).first().erc_standard == "erc1155"
    assert trades.exchange_matches(calls, txs, legacy=True).first().erc_standard is None
    a, b = addr(0xA), addr(0xB)
    events = spark.createDataFrame([("bought", tx(20), 5, 100, T0, D(T0), "42", a, b, str(10**18))], PUNK_DDL)
    aggs = spark.createDataFrame([], "contract_address string, name string")
    fixed = trades.punk_trades(events, _empty(spark, ERC20_DDL), txs, _empty(spark, PRICES_DDL), aggs).first()
    old = trades.punk_trades(events, _empty(spark, ERC20_DDL), txs, _empty(spark, PRICES_DDL), aggs, legacy=True).first()
    assert (fixed.buyer, fixed.seller) == (b, a) and (old.buyer, old.seller) == (a, b)


def test_legacy_counts_and_same_block_sales(spark):
    args = bytes(64) + (7).to_bytes(32, "big")
    m = _matches(spark, [call(1, "68f0bcaa", args)])
    e721 = spark.createDataFrame([
        (addr(4), tx(1), 1, 100, T0, T0.date(), addr(8), addr(2), "1"),
        (addr(4), tx(1), 2, 100, T0, T0.date(), addr(8), addr(2), "2"),
    ], ERC721_DDL)
    e1155 = spark.createDataFrame([(addr(5), tx(1), 4, 100, T0, T0.date(), addr(8), addr(8), addr(2), "9", "1")], ERC1155_DDL)
    aggs = spark.createDataFrame([], "contract_address string, name string")
    old = trades.exchange_trades(m, e721, e1155, _empty(spark, PRICES_DDL), aggs, legacy=True).collect()
    assert sorted(r.number_of_items for r in old) == [1, 2]
    events = spark.createDataFrame([
        ("bought", tx(20), 5, 100, T0, D(T0), "1", addr(1), addr(2), str(10**18)),
        ("bought", tx(21), 6, 100, T0, D(T0), "1", addr(2), addr(3), str(2 * 10**18)),
    ], PUNK_DDL)
    txs = _empty(spark, TX_DDL)
    assert trades.punk_trades(events, _empty(spark, ERC20_DDL), txs, _empty(spark, PRICES_DDL), aggs).count() == 2
    old_punks = trades.punk_trades(events, _empty(spark, ERC20_DDL), txs, _empty(spark, PRICES_DDL), aggs, legacy=True)
    assert [r.tx_hash for r in old_punks.collect()] == [tx(20)]
