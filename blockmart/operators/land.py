"""Marts of one collection with trait files (the LAND collection and its kodas).

Trait files are read as text.  :func:`land_attributes` types and flags them;
the other operators combine attributes, trait frequencies and the trade
fact table.  Every measure is aggregated at its own grain (token, trait,
buyer), so busy tokens are never over-weighted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockmart.config import LAND_TRAIT_COLUMNS
from blockmart.functions.timeutil import date_lit, days_before
from blockmart.operators.market import exact_percentile
from blockmart.operators.sizing import broadcast_if_small

LAND_TEXT_COLUMNS = [
    "token_id",
    "image",
    "category",
    "sediment",
    "environment",
    "artifact",
    "eastern",
    "southern",
    "western",
    "northern",
]
KODA_COLUMNS = ["head", "eyes", "core", "clothing", "weapon"]
TIER_COLUMNS = [
    "environment_tier",
    "sediment_tier",
    "eastern_tier",
    "southern_tier",
    "western_tier",
    "northern_tier",
]
MAX_LABELLED_WALLETS = 1_000_000
#: A cast alone would also read type suffixes such as the d of '5d'.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_to_int(c: Column | str) -> Column:
    """Trimmed text read as a number and truncated toward zero; empty or unreadable gives null."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double").try_cast("int"))


def land_attributes(lands: DataFrame, kodas: DataFrame) -> DataFrame:
    """Land traits left-joined to their koda's traits, with int tiers and never-null flags."""
    k = kodas.select(
        F.col("token_id").alias("koda_id"),
        F.col("image").alias("koda_image"),
        *[F.col(c).alias(f"koda_{c}") for c in KODA_COLUMNS],
    )
    joined = lands.join(k, lands["koda"] == k["koda_id"], "left")
    koda_number = text_to_int("koda_id")
    return joined.select(
        *LAND_TEXT_COLUMNS,
        "koda_id",
        "koda_image",
        "koda_head",
        "koda_eyes",
        "koda_core",
        "koda_clothing",
        "koda_weapon",
        *[text_to_int(c).alias(c) for c in TIER_COLUMNS],
        text_to_int("plot").alias("plot"),
        F.col("artifact").isNotNull().alias("has_artifact"),
        F.col("koda").isNotNull().alias("has_koda"),
        F.coalesce(koda_number.between(9901, 9999), F.lit(False)).alias("koda_is_mega"),
        F.col("koda_clothing").isNotNull().alias("koda_has_clothing"),
        F.col("koda_weapon").isNotNull().alias("koda_has_weapon"),
    )


def token_traits(attributes: DataFrame, trait_columns: tuple[str, ...] = LAND_TRAIT_COLUMNS) -> DataFrame:
    """Unpivot the trait columns into distinct non-null ``(token_id, trait_type, trait)`` rows."""
    long = attributes.select("token_id", *trait_columns).unpivot(
        "token_id", list(trait_columns), "trait_type", "trait"
    )
    return long.where(F.col("trait").isNotNull()).distinct()


def rarity_scores(traits: DataFrame) -> DataFrame:
    """Per token: the sum of ln(share of tokens with its value among tokens with that trait type).

    Frequencies are counted per value and per trait type and joined back, so
    no window is partitioned by the (few) trait types.
    """
    per_value = traits.groupBy("trait_type", "trait").agg(F.count_distinct("token_id").alias("n_value"))
    per_type = traits.groupBy("trait_type").agg(F.count_distinct("token_id").alias("n_type"))
    freq = per_value.join(per_type, "trait_type").select(
        "trait_type", "trait", (F.col("n_value") / F.col("n_type")).alias("f")
    )
    return (
        traits.join(freq, ["trait_type", "trait"])
        .groupBy("token_id")
        .agg(F.sum(F.log(F.col("f"))).alias("rarity_score"))
    )


def _collection_trades(trades: DataFrame, collection: str) -> DataFrame:
    return trades.where(
        (F.col("nft_contract_address") == collection) & F.col("nft_token_id").isNotNull()
    ).withColumnRenamed("nft_token_id", "token_id")


def land_summary(attributes: DataFrame, trades: DataFrame, collection: str) -> DataFrame:
    """One row: mean of per-token mean ETH prices and item counts, overall and split by ``has_koda``."""
    per_token = (
        _collection_trades(trades, collection).groupBy("token_id").agg(F.avg("eth_amount").alias("token_avg"))
    )
    tokens = attributes.select("token_id", "has_koda").join(per_token, "token_id", "left")
    koda = F.col("has_koda")
    return tokens.agg(
        F.round(F.avg("token_avg"), 2).alias("all_avg_eth_amount"),
        F.round(F.avg(F.when(koda, F.col("token_avg"))), 2).alias("koda_avg_eth_amount"),
        F.round(F.avg(F.when(~koda, F.col("token_avg"))), 2).alias("without_koda_avg_eth_amount"),
        F.count_distinct("token_id").alias("all_item"),
        F.count_distinct(F.when(koda, F.col("token_id"))).alias("koda_item"),
        F.count_distinct(F.when(~koda, F.col("token_id"))).alias("without_koda_item"),
    )


def _labelled(labels: DataFrame, label: str, role: str) -> DataFrame:
    return broadcast_if_small(
        labels.where(F.col("label") == label).select(F.col("address").alias(role)).distinct(),
        MAX_LABELLED_WALLETS,
    )


def land_flows(
    trades: DataFrame,
    labels: DataFrame,
    collection: str,
    as_of: str | _dt.date = "2024-04-10",
    days: int = 30,
    cohorts: dict[str, str] | None = None,
) -> DataFrame:
    """Daily USD inflow (bought) and outflow (minus sold) for everyone and for labelled cohorts.

    ``cohorts`` maps a column prefix to a label; by default ``smart_trader``
    follows 'Smart NFT Holder' wallets and ``whale`` 'NFT Millionaire' wallets.
    """
    cohorts = cohorts or {"smart_trader": "Smart NFT Holder", "whale": "NFT Millionaire"}
    window = trades.where(
        (F.col("nft_contract_address") == collection) & (F.col("dt") >= date_lit(days_before(as_of, days)))
    )
    flagged = window
    for prefix, label in cohorts.items():
        buyers = _labelled(labels, label, "buyer").withColumn(f"{prefix}_buys", F.lit(True))
        sellers = _labelled(labels, label, "seller").withColumn(f"{prefix}_sells", F.lit(True))
        flagged = flagged.join(buyers, "buyer", "left").join(sellers, "seller", "left")
    usd = F.col("usd_amount")
    aggs = [
        F.coalesce(F.sum(usd), F.lit(0.0)).alias("all_inflow_volume"),
        F.coalesce(-F.sum(usd), F.lit(0.0)).alias("all_outflow_volume"),
    ]
    for prefix in cohorts:
        aggs.append(F.coalesce(F.sum(F.when(F.col(f"{prefix}_buys"), usd)), F.lit(0.0)).alias(f"{prefix}_inflow_volume"))
        aggs.append(
            F.coalesce(-F.sum(F.when(F.col(f"{prefix}_sells"), usd)), F.lit(0.0)).alias(f"{prefix}_outflow_volume")
        )
    return flagged.groupBy("dt").agg(*aggs)


def land_token_stats(
    attributes: DataFrame, holdings: DataFrame, rarity: DataFrame, collection: str
) -> DataFrame:
    """Last sale price and rarity of every traded token, with its attributes (null when unknown)."""
    held = holdings.where(F.col("nft_contract_address") == collection).select(
        "nft_token_id", F.col("eth_amount").alias("latest_eth_amount")
    )
    attrs = attributes.select(
        "token_id", "category", "sediment", "environment", "artifact", "koda_id", "has_koda", "koda_is_mega", "plot"
    )
    scored = held.join(rarity.withColumnRenamed("token_id", "nft_token_id"), "nft_token_id", "left")
    return scored.join(attrs, scored["nft_token_id"] == attrs["token_id"], "left").select(
        "nft_token_id",
        "latest_eth_amount",
        "rarity_score",
        "token_id",
        "category",
        "sediment",
        "environment",
        "artifact",
        "koda_id",
        "has_koda",
        "koda_is_mega",
        "plot",
    )


def land_trait_stats(
    traits: DataFrame,
    trades: DataFrame,
    labels: DataFrame,
    collection: str,
    as_of: str | _dt.date = "2024-04-10",
    recent_days: int = 7,
    floor_lag_days: int = 2,
    p: float = 0.05,
) -> DataFrame:
    """Per trait: supply, recent and whale buyers, mean of per-token mean prices, and the floor on one day."""
    land = _collection_trades(trades, collection)
    keys = ["trait_type", "trait"]
    total = traits.groupBy(*keys).agg(F.count_distinct("token_id").alias("total"))
    whales = _labelled(labels, "NFT Millionaire", "buyer").withColumn("is_whale", F.lit(True))
    recent = (
        land.where((F.col("dt") >= date_lit(days_before(as_of, recent_days))) & F.col("buyer").isNotNull())
        .select("token_id", "buyer")
        .distinct()
        .join(whales, "buyer", "left")
    )
    buyers = (
        recent.join(traits, "token_id")
        .groupBy(*keys)
        .agg(
            F.count_distinct("buyer").alias("buyer_7d"),
            F.count_distinct(F.when(F.col("is_whale"), F.col("buyer"))).alias("whale_buyer_7d"),
        )
    )
    token_avg = land.groupBy("token_id").agg(F.avg("eth_amount").alias("token_avg"))
    avg = token_avg.join(traits, "token_id").groupBy(*keys).agg(F.avg("token_avg").alias("avg_eth"))
    floor_day = land.where(F.col("dt") == date_lit(days_before(as_of, floor_lag_days)))
    floor = exact_percentile(
        floor_day.select("token_id", "eth_amount").join(traits, "token_id"), keys, "eth_amount", p, "floor_price_eth"
    )
    zero = F.lit(0).cast("long")
    return (
        total.join(buyers, keys, "left")
        .join(avg, keys, "left")
        .join(floor, keys, "left")
        .select(
            "trait",
            "trait_type",
            "total",
            F.coalesce("buyer_7d", zero).alias("buyer_7d"),
            F.coalesce("whale_buyer_7d", zero).alias("whale_buyer_7d"),
            "avg_eth",
            "floor_price_eth",
        )
    )


def trait_floor_by_day(traits: DataFrame, trades: DataFrame, collection: str, p: float = 0.05) -> DataFrame:
    """Daily floor (exact ``p`` percentile of ETH price) and trade count per trait."""
    priced = _collection_trades(trades, collection).where(F.col("eth_amount").isNotNull())
    per_trait = priced.select("token_id", F.col("dt").alias("day"), "eth_amount").join(traits, "token_id")
    keys = ["trait_type", "trait", "day"]
    floors = exact_percentile(per_trait, keys, "eth_amount", p, "floor_eth")
    counts = per_trait.groupBy(*keys).agg(F.count("*").alias("trade_count"))
    return floors.join(counts, keys)
