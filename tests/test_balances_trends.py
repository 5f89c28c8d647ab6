"""Balances, holder overlap, indices, cohorts, wash volume, metadata versions, valuations and match calls."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blockmart.config import DEFAULT
from blockmart.functions.hexcodec import strip_0x
from blockmart.operators import balances, decode, learning, metadata, trends, valuation
from blockmart.operators.market import collection_daily_stats
from blockmart.plans import jobs
from blockmart.sources.tables import Tables
from tests.builders import D0, ERC20_DDL, ERC1155_DDL, T0, TRADES_DDL, ZERO, addr, trade, tx


def test_balances_are_exact_beyond_any_spark_number(spark):
    huge = 2**256 - 1
    moves = [(1, 2, huge), (1, 2, huge), (2, 3, 1), (3, 3, 5), (4, 1, None), (2, 1, 10**9), (5, 6, 7), (6, 5, 7)]
    erc20 = [(addr(9), tx(i), 0, i, T0, D0, addr(a), addr(b), None if v is None else str(v)) for i, (a, b, v) in enumerate(moves)]
    erc1155 = [(addr(9), tx(50), 0, 50, T0, D0, addr(1), ZERO, addr(1), "7", "3")]
    found = balances.token_balances(spark.createDataFrame(erc20, ERC20_DDL), spark.createDataFrame(erc1155, ERC1155_DDL)).collect()
    want, last = defaultdict(int), {}
    for i, (a, b, v) in enumerate(moves):
        for who, sign in ((a, -1), (b, 1)):
            want[addr(who)] += sign * (v or 0)
            last[addr(who)] = i
    assert {r.address: (r.balance, r.last_block) for r in found if r.standard == "erc20"} == {a: (str(v), last[a]) for a, v in want.items()}
    assert {(r.token_id, r.address): r.balance for r in found if r.standard == "erc1155"} == {("7", ZERO): "-3", ("7", addr(1)): "3"}


def test_signed_text_carries_sums_near_the_largest_long(spark):
    cases = [[2**63 - 10**11] * 9, [-(2**63) + 10**11] * 9, [-1] + [0] * 7 + [1], [0] * 9, [5, -1] + [0] * 7]
    df = spark.createDataFrame([(c,) for c in cases], "limbs array<long>")
    texts = [r[0] for r in df.select(balances.signed_text(F.col("limbs"))).collect()]
    assert texts == [str(sum(x * 10 ** (9 * i) for i, x in enumerate(c))) for c in cases]


def sales(spark, prices, contract=None):
    """Sales of tokens at made-up prices: {token: [(days after a Monday, price), ...]}."""
    monday = T0.replace(day=4)
    made = [
        trade(100 * token + i, token, addr(i + 1), addr(i), price, monday + dt.timedelta(days=days), contract)
        for token, deals in prices.items() for i, (days, price) in enumerate(deals)
    ]
    return spark.createDataFrame(made, TRADES_DDL)


def test_index_follows_prices_and_not_the_mix_of_tokens(spark):
    prices = {1: [(0, 1.0), (7, 2.0), (8, 2.0), (14, 4.0)], 2: [(7, 200.0), (14, 400.0)], 3: [(28, 5.0), (35, 9.0)], 4: [(1, 3.0), (2, 9.0)]}
    found = {r.week: (r.pairs, r.price_index) for r in trends.repeat_sales_index(sales(spark, prices)).collect()}
    weeks = [dt.date(2024, 3, 4) + dt.timedelta(weeks=i) for i in (0, 1, 2, 4, 5)]
    assert [found[w][0] for w in weeks] == [1, 3, 2, 1, 1] and len(found) == 5
    assert [found[w][1] and round(found[w][1], 6) for w in weeks] == [100, 200, 400, None, None]


def test_index_levels_minimise_the_squared_error():
    pairs = [(1, 2, 2, 0.5), (2, 3, 1, 0.3), (1, 3, 4, 2.0), (3, 4, 1, -0.2), (2, 4, 3, 0.1)]
    levels = trends.index_levels(pairs)

    def error(at):
        return sum(n * (growth / n - at[b] + at[a]) ** 2 for a, b, n, growth in pairs)

    assert levels[1] == 0
    for week in (2, 3, 4):
        for step in (-1e-4, 1e-4):
            assert error(levels | {week: levels[week] + step}) > error(levels)


def test_cohorts_have_a_row_for_idle_months(spark):
    made = [(1, T0.replace(month=1)), (1, T0.replace(month=4)), (3, T0.replace(month=2))]
    rows = [trade(i, i, addr(who), None, 1.0, t) for i, (who, t) in enumerate(made)]
    found = {(r.cohort_month.month, r.month.month): (r.wallets, r.active, r.retention) for r in trends.trader_cohort_retention(spark.createDataFrame(rows, TRADES_DDL)).collect()}
    assert found == {
        (1, 1): (1, 1, 1.0), (1, 2): (1, 0, 0.0), (1, 3): (1, 0, 0.0), (1, 4): (1, 1, 1.0),
        (2, 2): (1, 1, 1.0), (2, 3): (1, 0, 0.0), (2, 4): (1, 0, 0.0),
    }
    assert trends.trader_cohort_retention(spark.createDataFrame([], TRADES_DDL)).isEmpty()


def test_wash_volume_agrees_with_the_daily_statistics(spark, root):
    trades = jobs.chain_data(spark, root).nft_trades
    daily = {tuple(r[:2]): r for r in collection_daily_stats(trades).collect()}
    found = {tuple(r[:2]): r for r in trends.collection_wash_volume(trades).collect()}
    assert found.keys() == daily.keys()
    for key, r in found.items():
        assert r.trades == daily[key].trade_count and (r.volume_eth or 0) == pytest.approx(daily[key].volume_eth or 0)
        assert r.wash_share is None or 0 <= r.wash_share <= 1


def test_a_missing_collection_has_a_daily_floor(spark):
    rows = [trade(1, 1, addr(1), addr(2), 3.0)]
    trades = spark.createDataFrame(rows, TRADES_DDL).withColumn("nft_contract_address", F.lit(None).cast("string"))
    assert collection_daily_stats(trades).first().floor_eth == 3.0


def test_metadata_versions_equal_runs_of_equal_content(spark, root):
    raw = Tables(spark, root).token_metadata
    syncs = defaultdict(dict)
    for r in raw.collect():
        content = (r.attributes, r.token_uri, r["name"])
        at = syncs[r.token_address.lower(), r.token_id]
        rank = lambda c: [(x is not None, x or "") for x in c]
        at[r.synced_at] = max(at.get(r.synced_at, content), content, key=rank)
    want = set()
    for token, found in syncs.items():
        runs = []
        for t in sorted(found):
            if runs and runs[-1][1] == found[t]:
                runs[-1][2] += 1
            else:
                runs.append([t, found[t], 1])
        for i, (t, (attributes, uri, name), n) in enumerate(runs):
            want.add((*token, i + 1, t, runs[i + 1][0] if i + 1 < len(runs) else None, name, uri, attributes, n))
    history = metadata.token_metadata_history(raw)
    assert {tuple(r) for r in history.collect()} == want and max(w[2] for w in want) > 1
    current = history.where("valid_to is null").select("contract_address", "token_id", "token_uri", "attributes")
    latest = metadata.latest_token_metadata(raw).select(*current.columns)
    assert Counter(map(tuple, current.collect())) == Counter(map(tuple, latest.collect()))


def test_land_values_beat_the_median_where_traits_set_the_price(spark):
    """Made-up lands whose price depends on one trait."""
    from blockmart.config import LAND_TRAIT_COLUMNS

    kinds = {"river": 1.0, "rock": 5.0, None: 20.0}
    lands = [(str(i), *([list(kinds)[i % 3]] * len(LAND_TRAIT_COLUMNS))) for i in range(300)]
    attributes = spark.createDataFrame(lands, "token_id string, " + ", ".join(f"{c} string" for c in LAND_TRAIT_COLUMNS))
    rarity = attributes.select("token_id", F.lit(-1.0).alias("rarity_score"))
    prices = {i: [(i % 20, kinds[lands[i][1]])] for i in range(240)}
    contract = addr(77)
    found = {r.token_id: r for r in valuation.land_valuations(attributes, rarity, sales(spark, prices, contract), contract, "2024-04-10").collect()}
    assert len(found) == 300 and found["0"].held_out_sales + found["0"].training_sales == 240
    assert found["0"].model_error < found["0"].median_error / 3
    assert [found[str(i)].traded for i in (239, 240)] == [True, False]
    assert found["297"].estimate_eth < found["298"].estimate_eth < found["299"].estimate_eth
    none = valuation.land_valuations(attributes, rarity, spark.createDataFrame([], TRADES_DDL), contract, "2024-04-10").first()
    assert none.estimate_eth is None and none.traded is False


def test_forecast_without_two_trading_days_in_a_row_is_the_last_floor(spark):
    floors = spark.createDataFrame([(addr(1), D0, 2.5, 3)], "nft_contract_address string, day date, floor_eth double, trade_count long")
    assert learning.floor_price_forecast(floors).first().forecast_floor_eth == 2.5


TRACES_DDL = "transaction_hash string, trace_address string, block_number long, trace_type string, status int, to_address string, input string, dt date"


def match_input(exchange, buy=b"\x01\x02\x03", sell=b"\x04" * 40, rest=""):
    words = [int(exchange, 16), *range(2, 15), *(10**30 + i for i in range(18)), *[1] * 8]
    sides = "".join(format(len(d), "064x") + d.hex() for d in (buy, sell))
    return "0xAB834BAB" + "".join(format(w, "064x") for w in words) + sides + rest


def test_match_calls_follow_the_layout_and_not_the_called_contract(spark):
    first, second = DEFAULT.exchanges
    inputs = [
        ("call", first, match_input(first)), ("call", addr(5), match_input(second, sell=b"")),  # 1: through a forwarding contract
        ("call", first, match_input(first, rest="00")), ("call", first, match_input(addr(6))), ("create", first, match_input(first)),
        ("call", first, match_input(first)[:-2]), ("call", first, match_input(first)[:2000]), ("call", first, "0xab834bab"), ("call", first, "0x"),
        ("call", first, match_input(first)[:2570] + "f" * 64 + match_input(first)[2634:]),
    ]
    rows = [(tx(i), "", 1, kind, 1, to, data, D0) for i, (kind, to, data) in enumerate(inputs)]
    blocks = spark.createDataFrame([(1, 0)], "number long, timestamp long")
    found = decode.decode_match_calls_from_traces(spark.createDataFrame(rows + rows[:1], TRACES_DDL), blocks).orderBy("call_tx_hash").collect()
    assert [(r.call_tx_hash, r.exchange_version, bytes(r.calldata_buy)) for r in found] == [(tx(0), 1, b"\x01\x02\x03"), (tx(1), 2, b"\x01\x02\x03")]
    assert found[0].addrs == [first, *map(addr, range(2, 15))] and found[0].uints == [str(10**30 + i) for i in range(18)]


def test_match_calls_equal_a_plain_parser(spark, root):
    raw = Tables(spark, root)
    want = set()
    for r in raw.chain_traces.where("trace_type = 'call'").select("transaction_hash", "trace_address", strip_0x("input").alias("data")).collect():
        data = bytes.fromhex(r.data) if r.data else b""
        head = 4 + 32 * 40
        if data[:4].hex() != "ab834bab" or len(data) < head + 64 or "0x" + data[16:36].hex() not in DEFAULT.exchanges:
            continue
        buy = int.from_bytes(data[head : head + 32])
        sell_at = head + 32 + buy
        if sell_at + 32 <= len(data) and sell_at + 32 + int.from_bytes(data[sell_at : sell_at + 32]) == len(data):
            want.add((r.transaction_hash.lower(), r.trace_address, data[head + 32 : sell_at]))
    found = jobs.decode_match_calls_from_traces(spark, root).collect()
    assert want and len(found) == len(want) and {(r.call_tx_hash, r.call_trace_address, bytes(r.calldata_buy)) for r in found} == want
