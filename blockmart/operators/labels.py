"""Wallet labels: whales and five kinds of smart money.

Labels are long-format ``(address, label, label_type)`` rows.  Rankings use
total orders (metric descending, then address ascending) so results are
repeatable.  Rules defined over buy/sale pairs are evaluated from per-token
aggregates and running sums, never by materialising the pairs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockmart.functions.timeutil import date_lit, days_before, utc_day
from blockmart.operators.market import daily_floor_prices, latest_by

LABEL_COLUMNS = ["address", "label", "label_type"]
SMART_MONEY = "Smart Money"


def _labelled(df: DataFrame, label: str, label_type: str) -> DataFrame:
    return df.select(
        "address", F.lit(label).alias("label"), F.lit(label_type).alias("label_type")
    )


def _top(df: DataFrame, metric: str, k: int) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(metric), F.asc("address")).limit(k)


def _without_contracts(df: DataFrame, contracts: DataFrame) -> DataFrame:
    return df.join(contracts.select("address"), "address", "left_anti")


def nft_whales(holdings: DataFrame, contracts: DataFrame, min_usd: float = 1_000_000.0) -> DataFrame:
    """Holders whose currently held NFTs cost strictly more than ``min_usd``; contracts excluded."""
    held = (
        holdings.where(F.col("holder").isNotNull())
        .groupBy(F.col("holder").alias("address"))
        .agg(F.sum("usd_amount").alias("usd"))
        .where(F.col("usd") > F.lit(float(min_usd)))
    )
    return _labelled(_without_contracts(held, contracts), "NFT Millionaire", "NFT Whale")


def net_cash_flows(trades: DataFrame) -> DataFrame:
    """``address, net``: ETH received selling minus ETH paid buying, over all trades.

    Unpriced trades add nothing; a wallet whose trades are all unpriced has a
    null net and ranks after every priced wallet.
    """
    legs = trades.select(
        F.inline(
            F.array(
                F.struct(F.col("seller").alias("address"), F.col("eth_amount").alias("flow")),
                F.struct(F.col("buyer").alias("address"), (-F.col("eth_amount")).alias("flow")),
            )
        )
    )
    return legs.where(F.col("address").isNotNull()).groupBy("address").agg(F.sum("flow").alias("net"))


def smart_traders(trades: DataFrame, contracts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` non-contract wallets with the highest net ETH cash flow, even if negative."""
    ranked = _top(_without_contracts(net_cash_flows(trades), contracts), "net", k)
    return _labelled(ranked, "Smart NFT Trader", SMART_MONEY)


def _acquisitions(trades: DataFrame, erc721: DataFrame, zero: str) -> DataFrame:
    purchases = trades.where(F.col("nft_token_id").isNotNull()).select(
        "nft_contract_address",
        "nft_token_id",
        F.col("buyer").alias("holder"),
        F.col("eth_amount").alias("cost"),
        "block_time",
        F.lit(1).alias("is_purchase"),
        "tx_hash",
    )
    mints = erc721.where(F.col("from_address") == zero).select(
        F.col("contract_address").alias("nft_contract_address"),
        F.col("token_id").alias("nft_token_id"),
        F.col("to_address").alias("holder"),
        F.lit(0.0).alias("cost"),
        F.col("evt_block_time").alias("block_time"),
        F.lit(0).alias("is_purchase"),
        F.col("evt_tx_hash").alias("tx_hash"),
    )
    return purchases.unionByName(mints)


def smart_holders(
    trades: DataFrame,
    erc721: DataFrame,
    contracts: DataFrame,
    zero: str,
    k: int = 100,
    floors: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` wallets with the largest unrealised gain at the floor on the tokens they hold.

    The holder of a token is its latest acquirer, by purchase or ERC-721 mint
    (cost 0); at equal times a purchase beats a mint.  A collection's floor is
    its daily floor on its latest trading day (null when that day had no
    priced trade); never-traded collections add nothing.  ``floors`` may pass
    precomputed :func:`~blockmart.operators.market.daily_floor_prices`.
    """
    floors = daily_floor_prices(trades) if floors is None else floors
    held = latest_by(
        _acquisitions(trades, erc721, zero),
        ["nft_contract_address", "nft_token_id"],
        [F.col("block_time"), F.col("is_purchase"), F.col("tx_hash")],
        ["holder", "cost"],
    )
    last_day = trades.groupBy("nft_contract_address").agg(F.max(utc_day("block_time")).alias("day"))
    last_floor = last_day.join(
        floors.select("nft_contract_address", "day", "floor_eth"),
        ["nft_contract_address", "day"],
        "left",
    ).select("nft_contract_address", "floor_eth")
    gains = (
        held.where(F.col("holder").isNotNull())
        .join(last_floor, "nft_contract_address", "left")
        .groupBy(F.col("holder").alias("address"))
        .agg(F.sum(F.col("floor_eth") - F.col("cost")).alias("gain"))
    )
    ranked = _top(_without_contracts(gains, contracts), "gain", k)
    return _labelled(ranked, "Smart NFT Holder", SMART_MONEY)


def smart_sweepers(
    trades: DataFrame,
    as_of: str | _dt.date = "2024-04-10",
    buy_days: int = 33,
    sell_days: int = 30,
    min_buys: int = 5,
    floors: DataFrame | None = None,
) -> DataFrame:
    """Wallets that bought ``min_buys`` or more items at or under the floor on one day, then resold at a profit.

    Every buy of a candidate in the buy window is paired with each later sale
    of that token by the wallet in the sell window (or with a sale of 0 when
    there is none).  The pair sum is computed per buy from a running sum of
    the later sales of its (wallet, token), ordered by time.
    """
    buy_start = date_lit(days_before(as_of, buy_days))
    sell_start = date_lit(days_before(as_of, sell_days))
    buys = trades.where((F.col("dt") >= buy_start) & F.col("buyer").isNotNull())
    floors = (daily_floor_prices(trades) if floors is None else floors).select(
        "nft_contract_address", "day", "floor_eth"
    )
    at_floor = (
        buys.withColumn("day", utc_day("block_time"))
        .join(floors, ["nft_contract_address", "day"])
        .where(F.col("eth_amount") <= F.col("floor_eth"))
    )
    candidates = (
        at_floor.groupBy("buyer", "day")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_buys)
        .select(F.col("buyer").alias("wallet"))
        .distinct()
    )
    cand_buys = buys.join(candidates, buys["buyer"] == candidates["wallet"], "left_semi").select(
        F.col("buyer").alias("wallet"),
        "nft_contract_address",
        "nft_token_id",
        "block_time",
        F.lit(0).alias("is_sale"),
        F.coalesce("eth_amount", F.lit(0.0)).alias("amount"),
    )
    sales = (
        trades.where((F.col("dt") >= sell_start) & F.col("nft_token_id").isNotNull() & F.col("block_time").isNotNull())
        .join(candidates, trades["seller"] == candidates["wallet"], "left_semi")
        .select(
            F.col("seller").alias("wallet"),
            "nft_contract_address",
            "nft_token_id",
            "block_time",
            F.lit(1).alias("is_sale"),
            F.coalesce("eth_amount", F.lit(0.0)).alias("amount"),
        )
    )
    # Descending time, buys before sales at equal times: the rows before a buy
    # are exactly the sales strictly later than it.
    later = (
        Window.partitionBy("wallet", "nft_contract_address", "nft_token_id")
        .orderBy(F.desc("block_time"), F.asc("is_sale"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    events = cand_buys.unionByName(sales)
    timed = F.col("block_time").isNotNull()  # nothing is later than a buy without a time
    per_buy = events.select(
        "wallet",
        "nft_token_id",
        "is_sale",
        "amount",
        F.coalesce(F.when(timed, F.sum(F.col("is_sale") * F.col("amount")).over(later)), F.lit(0.0)).alias("later_sum"),
        F.coalesce(F.when(timed, F.sum("is_sale").over(later)), F.lit(0)).alias("later_n"),
    ).where(F.col("is_sale") == 0)
    later_sum = F.when(F.col("nft_token_id").isNull(), F.lit(0.0)).otherwise(F.col("later_sum"))
    later_n = F.when(F.col("nft_token_id").isNull(), F.lit(0)).otherwise(F.col("later_n"))
    profit = later_sum - F.col("amount") * F.greatest(later_n, F.lit(1))
    winners = (
        per_buy.groupBy(F.col("wallet").alias("address"))
        .agg(F.sum(profit).alias("profit"))
        .where(F.col("profit") > 0)
    )
    return _labelled(winners, "Smart NFT Sweeper", SMART_MONEY)


def _mint_sale_pairs(mints: DataFrame, trades: DataFrame, start) -> DataFrame:
    """Per (minter, token): aggregates that give sums over all (mint, own sale) pairs."""
    m = (
        mints.where((F.col("dt") >= start) & F.col("minter").isNotNull())
        .groupBy(F.col("minter").alias("address"), "nft_contract_address", "nft_token_id")
        .agg(
            F.count("*").alias("m_all"),
            F.count("eth_mint_price").alias("m_n"),
            F.sum("eth_mint_price").alias("m_sum"),
        )
    )
    s = (
        trades.where((F.col("dt") >= start) & F.col("seller").isNotNull())
        .groupBy(F.col("seller").alias("address"), "nft_contract_address", "nft_token_id")
        .agg(
            F.count("*").alias("s_all"),
            F.count("eth_amount").alias("s_n"),
            F.sum("eth_amount").alias("s_sum"),
        )
    )
    return m.join(s, ["address", "nft_contract_address", "nft_token_id"])


def smart_minters(
    mints: DataFrame,
    trades: DataFrame,
    as_of: str | _dt.date = "2024-04-10",
    days: int = 60,
    min_collections: int = 2,
    min_roi: float = 5.0,
    k: int = 100,
) -> DataFrame:
    """Minters who resold their mints from several collections at a high return.

    Over all pairs of a mint and a sale of the same token by its minter (both
    in the window): cost = sum of mint prices, profit = sum of sale - mint.
    """
    pairs = _mint_sale_pairs(mints, trades, date_lit(days_before(as_of, days)))
    zero = F.lit(0.0)
    cost = F.coalesce(F.col("m_sum"), zero) * F.col("s_all")
    profit = F.col("m_n") * F.coalesce(F.col("s_sum"), zero) - F.col("s_n") * F.coalesce(F.col("m_sum"), zero)
    per = pairs.groupBy("address").agg(
        F.sum(cost).alias("cost"),
        F.sum(profit).alias("profit"),
        F.count_distinct("nft_contract_address").alias("collections"),
    )
    qualified = per.where(
        (F.col("collections") >= min_collections)
        & (
            ((F.col("cost") > 0) & (F.col("profit") / F.col("cost") >= F.lit(float(min_roi))))
            | ((F.col("cost") == 0) & (F.col("profit") > 0))
        )
    )
    return _labelled(_top(qualified, "profit", k), "Smart NFT Minter", SMART_MONEY)


def breakout_minters(
    breakouts: DataFrame,
    mints: DataFrame,
    trades: DataFrame,
    as_of: str | _dt.date = "2024-04-10",
    days: int = 60,
    min_collections: int = 2,
    k: int = 100,
) -> DataFrame:
    """Minters who sold tokens they minted in several breakout collections; profit = proceeds."""
    breakout_mints = mints.join(breakouts.select("nft_contract_address"), "nft_contract_address", "left_semi")
    pairs = _mint_sale_pairs(breakout_mints, trades, date_lit(days_before(as_of, days)))
    proceeds = F.col("m_all") * F.coalesce(F.col("s_sum"), F.lit(0.0))
    per = pairs.groupBy("address").agg(
        F.sum(proceeds).alias("profit"),
        F.count_distinct("nft_contract_address").alias("collections"),
    )
    qualified = per.where((F.col("collections") >= min_collections) & (F.col("profit") > 0))
    return _labelled(_top(qualified, "profit", k), "Smart NFT Golden Dog Minter", SMART_MONEY)


def wallet_labels(*label_frames: DataFrame) -> DataFrame:
    """All label rows in one long table; an address may carry several labels."""
    out = label_frames[0].select(*LABEL_COLUMNS)
    for f in label_frames[1:]:
        out = out.unionByName(f.select(*LABEL_COLUMNS))
    return out


def label_churn(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Labels that only one of two builds holds: ``change`` is 'entered' or 'left'."""
    key = ["address", "label"]
    left = previous.join(current, key, "left_anti").select(*LABEL_COLUMNS, F.lit("left").alias("change"))
    return current.join(previous, key, "left_anti").select(*LABEL_COLUMNS, F.lit("entered").alias("change")).union(left)
