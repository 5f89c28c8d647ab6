"""Market statistics over the trade and mint fact tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockmart.functions.timeutil import date_lit, days_before, utc_day
from blockmart.operators.sizing import broadcast_if_small
from blockmart.operators.staging import aggregator_names


def exact_percentile(df: DataFrame, group_cols: list[str], value_col: str, p: float, out: str, count: str | None = None) -> DataFrame:
    """Exact linearly interpolated percentile of ``value_col`` per group (nulls ignored).

    Same definition as Spark's ``percentile``: sort the n values, take
    position ``p * (n - 1)`` and interpolate between its neighbours.  Values
    are first counted per (group, value) with map-side combining, then ranked
    with a running sum, so no group's values are ever held in memory at once
    and a hot group only costs a spillable sort.  ``count`` names a column for
    the number of values.
    """
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("__c"))
    )
    running = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*group_cols)
    ranked = counted.select(
        *group_cols,
        value_col,
        "__c",
        F.sum("__c").over(running).alias("__end"),
        F.sum("__c").over(whole).alias("__n"),
    )
    pos = F.lit(float(p)) * (F.col("__n") - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    start = F.col("__end") - F.col("__c")

    def covers(rank: Column) -> Column:
        return (start <= rank) & (rank < F.col("__end"))

    picked = ranked.groupBy(*group_cols).agg(
        F.max(F.when(covers(lo), F.col(value_col))).alias("__lo_v"),
        F.max(F.when(covers(hi), F.col(value_col))).alias("__hi_v"),
        F.first(pos).alias("__pos"),
        F.first("__n").alias("__n"),
    )
    lo_r = F.floor("__pos")
    hi_r = F.ceil("__pos")
    value = F.when(lo_r == hi_r, F.col("__lo_v")).otherwise(
        (hi_r - F.col("__pos")) * F.col("__lo_v") + (F.col("__pos") - lo_r) * F.col("__hi_v")
    )
    return picked.select(*group_cols, value.alias(out), *([F.col("__n").alias(count)] if count else []))


def daily_floor_prices(trades: DataFrame, p: float = 0.05) -> DataFrame:
    """Per collection and UTC day: the exact ``p`` percentile of ETH prices and the trade count."""
    priced = trades.where(F.col("eth_amount").isNotNull()).select(
        "nft_contract_address", utc_day("block_time").alias("day"), "eth_amount"
    )
    return exact_percentile(priced, ["nft_contract_address", "day"], "eth_amount", p, "floor_eth", count="trade_count")


def approx_daily_floor(trades: DataFrame, p: float = 0.05, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily floor from a bounded-memory quantile sketch; counts stay exact."""
    priced = trades.where(F.col("eth_amount").isNotNull())
    return priced.groupBy("nft_contract_address", utc_day("block_time").alias("day")).agg(
        F.percentile_approx("eth_amount", p, accuracy).alias("floor_eth"),
        F.count("*").alias("trade_count"),
    )


def latest_by(df: DataFrame, keys: list[str], order: list[Column], fields: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one hash aggregate.

    ``order`` is compared left to right; a null compares below any value.
    """
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *fields)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{f}").alias(f) for f in fields])


def latest_holdings(trades: DataFrame) -> DataFrame:
    """Latest buyer and price of every traded token (ties: tx hash, buyer, then ETH amount, descending)."""
    rows = trades.where(F.col("nft_token_id").isNotNull())
    latest = latest_by(
        rows,
        ["nft_contract_address", "nft_token_id"],
        [F.col("block_time"), F.col("tx_hash"), F.col("buyer"), F.col("eth_amount")],
        ["buyer", "block_time", "eth_amount", "usd_amount"],
    )
    return latest.select(
        "nft_contract_address",
        "nft_token_id",
        F.col("buyer").alias("holder"),
        "block_time",
        "eth_amount",
        "usd_amount",
    )


def breakout_collections(
    mints: DataFrame,
    trades: DataFrame,
    as_of: str | _dt.date = "2024-04-10",
    days: int = 60,
    top: float = 0.975,
) -> DataFrame:
    """Free-mint collections at or above the ``top`` percentile of both volume and best daily floor.

    Thresholds are measured within the free collections traded in the window
    (``dt >= as_of - days``).  Both thresholds come from one global aggregate
    over one row per collection and are applied as literals.
    """
    start = date_lit(days_before(as_of, days))
    free = (
        mints.where(F.col("dt") >= start)
        .groupBy("nft_contract_address")
        .agg(F.sum("eth_mint_price").alias("spent"))
        .where(F.col("spent") == 0)
        .select("nft_contract_address")
    )
    window_trades = trades.where(F.col("dt") >= start).join(free, "nft_contract_address", "left_semi")
    volume = window_trades.groupBy("nft_contract_address").agg(F.sum("eth_amount").alias("volume"))
    floors = (
        daily_floor_prices(window_trades)
        .groupBy("nft_contract_address")
        .agg(F.max("floor_eth").alias("max_floor"))
    )
    stats = volume.join(floors, "nft_contract_address", "left")
    # two scalars from a one-row aggregate, applied as literals (no join)
    bounds = stats.agg(
        F.percentile("volume", top).alias("volume_threshold"),
        F.percentile("max_floor", top).alias("floor_threshold"),
    ).first()
    if bounds is None or bounds["volume_threshold"] is None or bounds["floor_threshold"] is None:
        return stats.where(F.lit(False)).select("nft_contract_address")
    return stats.where(
        (F.col("volume") >= F.lit(float(bounds["volume_threshold"])))
        & (F.col("max_floor") >= F.lit(float(bounds["floor_threshold"])))
    ).select("nft_contract_address")


def collection_daily_stats(trades: DataFrame) -> DataFrame:
    """Daily trades, items, ETH and USD volume, distinct buyers and sellers, and floor per collection."""
    stats = trades.groupBy("nft_contract_address", "dt").agg(
        F.count("*").alias("trade_count"),
        F.sum("number_of_items").alias("items"),
        F.sum("eth_amount").alias("volume_eth"),
        F.sum("usd_amount").alias("volume_usd"),
        F.count_distinct("buyer").alias("buyers"),
        F.count_distinct("seller").alias("sellers"),
    )
    floors = daily_floor_prices(trades).select(F.col("nft_contract_address").alias("collection"), "day", "floor_eth")
    same = F.col("nft_contract_address").eqNullSafe(F.col("collection")) & (F.col("dt") == F.col("day"))
    return stats.join(floors, same, "left").drop("collection", "day")


def approx_distinct_buyers(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per collection and day: exact trade count and HyperLogLog++ estimates of buyers and sellers."""
    return trades.groupBy("nft_contract_address", "dt").agg(
        F.count("*").alias("trade_count"),
        F.approx_count_distinct("buyer", rsd).alias("buyers"),
        F.approx_count_distinct("seller", rsd).alias("sellers"),
    )


def collection_mint_stats(mints: DataFrame) -> DataFrame:
    """Daily mints, quantity, distinct minters, ETH spent and free mints per collection."""
    return mints.groupBy("nft_contract_address", "dt").agg(
        F.count("*").alias("mints"),
        F.sum("quantity").cast("decimal(38,0)").alias("quantity"),
        F.count_distinct("minter").alias("minters"),
        F.sum("eth_mint_price").alias("eth_spent"),
        F.count(F.when(F.col("eth_mint_price") == 0, 1)).alias("free_mints"),
    )


def collection_top_buyers(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest buyers of each collection by ETH spent, ranked 1..k (ties by address)."""
    spent = (
        trades.where(F.col("eth_amount").isNotNull())
        .groupBy("nft_contract_address", "buyer")
        .agg(F.sum("eth_amount").alias("spent_eth"), F.count("*").alias("buys"))
    )
    w = Window.partitionBy("nft_contract_address").orderBy(F.desc("spent_eth"), F.asc("buyer"))
    return (
        spent.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("nft_contract_address", F.col("rank").cast("int").alias("rank"), "buyer", "spent_eth", "buys")
    )


def aggregator_share_daily(exchange: DataFrame, aggregators: DataFrame) -> DataFrame:
    """Share of each day's exchange trades routed through each aggregator name ('none' = direct)."""
    names = broadcast_if_small(
        aggregator_names(aggregators).select(F.col("contract_address").alias("tx_to"), F.col("name").alias("agg_name")),
        10_000,
    )
    tagged = exchange.join(names, "tx_to", "left").select(
        "dt", F.coalesce("agg_name", F.lit("none")).alias("aggregator"), "usd_amount"
    )
    per = tagged.groupBy("dt", "aggregator").agg(
        F.count("*").alias("trades"), F.sum("usd_amount").alias("volume_usd")
    )
    day = Window.partitionBy("dt")
    return per.select(
        "dt", "aggregator", "trades", "volume_usd", (F.col("trades") / F.sum("trades").over(day)).alias("share")
    )


def currency_mix_daily(trades: DataFrame) -> DataFrame:
    """Per day and payment currency: trades, amount in that currency, USD and ETH volume."""
    return trades.groupBy("dt", "original_currency_contract").agg(
        F.count("*").alias("trades"),
        F.sum("currency_amount").alias("amount"),
        F.sum("usd_amount").alias("volume_usd"),
        F.sum("eth_amount").alias("volume_eth"),
    )


def unpriced_trades(exchange: DataFrame, prices: DataFrame, weth: str) -> DataFrame:
    """Exchange trades missing a USD or ETH value, counted per day, currency and reason."""
    from blockmart.functions.timeutil import minute_floor

    missing = exchange.where(F.col("usd_amount").isNull() | F.col("eth_amount").isNull()).withColumn(
        "minute", minute_floor("block_time")
    )
    have = prices.select(
        F.col("contract_address").alias("currency_contract"), "minute", F.lit(True).alias("has_price")
    )
    have_weth = prices.where(F.col("contract_address") == weth).select(
        "minute", F.lit(True).alias("has_weth")
    )
    tagged = missing.join(have, ["currency_contract", "minute"], "left").join(have_weth, "minute", "left")
    reason = (
        F.when(F.col("has_price").isNull(), "no currency price")
        .when(F.col("has_weth").isNull(), "no weth price")
        .otherwise("other")
    )
    return tagged.groupBy("dt", "currency_contract", reason.alias("reason")).agg(F.count("*").alias("trades"))


def erc20_daily_volumes(erc20: DataFrame, token_dim: DataFrame) -> DataFrame:
    """Daily transfers, distinct senders and displayed amount per fungible token."""
    # Summed before the join: a token with most of the transfers is joined once a day.
    sums = erc20.groupBy("contract_address", "dt").agg(
        F.count("*").alias("transfers"),
        F.count_distinct("from_address").alias("senders"),
        F.sum(F.col("value").cast("double")).alias("raw_amount"),
    )
    amount = F.col("raw_amount") / F.pow(F.lit(10.0), F.col("decimals"))
    known = sums.join(token_dim.select("contract_address", "decimals"), "contract_address", "left")
    return known.select("contract_address", "dt", "transfers", "senders", amount.alias("amount"))
