import datetime as dt
import math
import random

from pyspark.sql import functions as F

from blockmart.operators import labels, market
from tests.builders import MINTS_DDL, T0, TRADES_DDL, addr, mint, trade

CONTRACTS_DDL = "address string"


def test_exact_percentile_matches_spark_percentile(spark):
    random.seed(3)
    data = [(g, float(random.choice([random.randint(0, 20), random.random() * 10])))
            for g in range(12) for _ in range(random.randint(1, 30))]
    data += [(99, None), (5, None)]
    df = spark.createDataFrame(data, "g int, v double")
    for p in (0.0, 0.05, 0.5, 0.975, 1.0):
        mine = {r.g: r.x for r in market.exact_percentile(df, ["g"], "v", p, "x").collect()}
        ref = {r.g: r.x for r in df.groupBy("g").agg(F.percentile("v", p).alias("x")).collect() if r.x is not None}
        assert mine.keys() == ref.keys()
        for g in ref:
            assert math.isclose(mine[g], ref[g], rel_tol=1e-12, abs_tol=1e-12)


def test_daily_floor_example(spark):
    rows = [trade(i, i, addr(1), addr(2), eth) for i, eth in enumerate([1.0, 2.0, 10.0, None])]
    out = market.daily_floor_prices(spark.createDataFrame(rows, TRADES_DDL)).collect()
    assert len(out) == 1 and math.isclose(out[0].floor_eth, 1.1) and out[0].trade_count == 3


def test_latest_holdings_tie_breaks(spark):
    rows = [
        trade(5, 1, addr(1), addr(9), 1.0),
        trade(6, 1, addr(2), addr(9), 2.0),
        trade(6, 1, addr(3), addr(9), None),
        trade(4, 2, addr(4), addr(9), 1.0, t=T0 + dt.timedelta(seconds=1)),
    ]
    got = {r.nft_token_id: r.holder for r in market.latest_holdings(spark.createDataFrame(rows, TRADES_DDL)).collect()}
    assert got == {"1": addr(3), "2": addr(4)}


def test_smart_traders_net_flows(spark):
    a, b, c = addr(0xA), addr(0xB), addr(0xC)
    t = spark.createDataFrame([trade(1, 1, b, a, 3.0), trade(2, 1, c, b, 5.0)], TRADES_DDL)
    nets = {r.address: r.net for r in labels.net_cash_flows(t).collect()}
    assert nets == {a: 3.0, b: 2.0, c: -5.0} and sum(nets.values()) == 0
    out = labels.smart_traders(t, spark.createDataFrame([(a,)], CONTRACTS_DDL), k=1).collect()
    assert [(r.address, r.label, r.label_type) for r in out] == [(b, "Smart NFT Trader", "Smart Money")]


def test_whale_threshold_is_strict(spark):
    h = spark.createDataFrame(
        [(addr(1), "1", addr(0xA), T0, 1.0, 1_000_000.0), (addr(1), "2", addr(0xB), T0, 1.0, 1_000_001.0),
         (addr(1), "3", addr(0xC), T0, 1.0, 2_000_000.0)],
        "nft_contract_address string, nft_token_id string, holder string, block_time timestamp, "
        "eth_amount double, usd_amount double",
    )
    out = labels.nft_whales(h, spark.createDataFrame([(addr(0xC),)], CONTRACTS_DDL)).collect()
    assert [r.address for r in out] == [addr(0xB)]


def _sweeper_brute_force(trade_rows, as_of, buy_days=33, sell_days=30, min_buys=5):
    """Explicit pairs, written for clarity rather than scale."""
    cols = TRADES_DDL.split(", ")
    names = [c.split(" ")[0] for c in cols]
    ts = [dict(zip(names, r)) for r in trade_rows]
    buy_start = as_of - dt.timedelta(days=buy_days)
    sell_start = as_of - dt.timedelta(days=sell_days)
    by_day = {}
    for t in ts:
        if t["eth_amount"] is not None:
            by_day.setdefault((t["nft_contract_address"], t["dt"]), []).append(t["eth_amount"])

    def floor(vals):
        v = sorted(vals)
        pos = 0.05 * (len(v) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return v[lo] + (pos - lo) * (v[hi] - v[lo])

    floors = {k: floor(v) for k, v in by_day.items()}
    counts = {}
    for t in ts:
        if t["dt"] >= buy_start and t["eth_amount"] is not None:
            f = floors.get((t["nft_contract_address"], t["dt"]))
            if f is not None and t["eth_amount"] <= f:
                counts[(t["buyer"], t["dt"])] = counts.get((t["buyer"], t["dt"]), 0) + 1
    cands = {w for (w, _), n in counts.items() if n >= min_buys}
    profit = {}
    for w in cands:
        total = 0.0
        for b in ts:
            if b["buyer"] != w or b["dt"] < buy_start:
                continue
            sales = [s for s in ts if s["seller"] == w and s["dt"] >= sell_start
                     and s["nft_token_id"] is not None and s["nft_token_id"] == b["nft_token_id"]
                     and s["nft_contract_address"] == b["nft_contract_address"] and s["block_time"] > b["block_time"]]
            cost = b["eth_amount"] or 0.0
            if not sales:
                total += 0.0 - cost
            for s in sales:
                total += (s["eth_amount"] or 0.0) - cost
        profit[w] = total
    return sorted(w for w, p in profit.items() if p > 1e-9)


def test_sweepers_against_explicit_pairs(spark):
    random.seed(11)
    as_of = dt.date(2024, 4, 10)
    rows = []
    n = 0
    for day in range(40):
        t_day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        for _ in range(random.randint(3, 12)):
            n += 1
            tok = random.randint(1, 15)
            buyer = addr(random.choice([1, 1, 2, 3, 4]))
            seller = addr(random.choice([1, 2, 3, 5]))
            eth = random.choice([None, 0.5, 1.0, 1.0, 1.5, 2.0, 4.0])
            rows.append(trade(n, tok, buyer, seller, eth, t=t_day + dt.timedelta(minutes=random.randint(0, 3))))
    df = spark.createDataFrame(rows, TRADES_DDL)
    got = sorted(r.address for r in labels.smart_sweepers(df, as_of, min_buys=3).collect())
    assert got == _sweeper_brute_force(rows, as_of, min_buys=3)


def test_minters_roi_edge(spark):
    m1, m2 = addr(0xA), addr(0xB)
    mint_rows = [mint(1, 1, m1, 1.0, contract=addr(50)), mint(2, 2, m1, 1.0, contract=addr(51)),
                 mint(3, 1, m2, 1.0, contract=addr(52)), mint(4, 2, m2, 1.0, contract=addr(53))]
    trade_rows = [trade(10, 1, addr(9), m1, 6.0, contract=addr(50)), trade(11, 2, addr(9), m1, 6.0, contract=addr(51)),
                  trade(12, 1, addr(9), m2, 6.0, contract=addr(52)), trade(13, 2, addr(9), m2, 5.0, contract=addr(53))]
    out = labels.smart_minters(spark.createDataFrame(mint_rows, MINTS_DDL), spark.createDataFrame(trade_rows, TRADES_DDL))
    assert [r.address for r in out.collect()] == [m1]


def test_minter_pair_sums_against_explicit_pairs(spark):
    random.seed(5)
    mint_rows, trade_rows = [], []
    for i in range(60):
        mint_rows.append(mint(i, random.randint(1, 6), addr(random.randint(1, 4)), random.choice([0.0, 0.25, None]),
                              contract=addr(50 + random.randint(0, 3))))
    for i in range(80):
        trade_rows.append(trade(1000 + i, random.randint(1, 6), addr(9), addr(random.randint(1, 4)),
                                random.choice([None, 1.0, 2.5]), contract=addr(50 + random.randint(0, 3))))
    m = spark.createDataFrame(mint_rows, MINTS_DDL)
    t = spark.createDataFrame(trade_rows, TRADES_DDL)
    pairs = m.alias("m").join(
        t.alias("t"),
        (F.col("m.minter") == F.col("t.seller")) & (F.col("m.nft_contract_address") == F.col("t.nft_contract_address"))
        & (F.col("m.nft_token_id") == F.col("t.nft_token_id")),
    )
    ref = {r.address: (r.cost, r.profit, r.collections) for r in pairs.groupBy(F.col("m.minter").alias("address")).agg(
        F.sum("m.eth_mint_price").alias("cost"),
        F.sum(F.col("t.eth_amount") - F.col("m.eth_mint_price")).alias("profit"),
        F.count_distinct("m.nft_contract_address").alias("collections")).collect()}
    from blockmart.functions.timeutil import date_lit
    agg = labels._mint_sale_pairs(m, t, date_lit("2024-01-01"))
    zero = F.lit(0.0)
    mine = agg.groupBy("address").agg(
        F.sum(F.coalesce("m_sum", zero) * F.col("s_all")).alias("cost"),
        F.sum(F.col("m_n") * F.coalesce("s_sum", zero) - F.col("s_n") * F.coalesce("m_sum", zero)).alias("profit"),
        F.count_distinct("nft_contract_address").alias("collections"),
    )
    for r in mine.collect():
        c, p, n = ref[r.address]
        assert math.isclose(r.cost, c or 0.0, abs_tol=1e-9)
        assert math.isclose(r.profit, p or 0.0, abs_tol=1e-9)
        assert r.collections == n
