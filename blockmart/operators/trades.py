"""NFT sales: exchange order matches, punk-market sales and the one trade fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockmart.config import (
    DEFAULT,
    SELECTOR_BUNDLE,
    SELECTOR_ERC721_SAFE,
    SELECTOR_ERC1155_SAFE,
    SELECTOR_ERC1155_TRANSFER,
    SELECTOR_TRANSFER_FROM,
    ChainConfig,
)
from blockmart.functions.amounts import wei_to_eth
from blockmart.functions.hexcodec import address_from_bytes, selector, uint_from_bytes
from blockmart.functions.timeutil import minute_floor
from blockmart.operators.sizing import broadcast_if_small
from blockmart.operators.staging import aggregator_names

MAX_AGGREGATORS = 10_000

NFT_TRADE_COLUMNS = [
    "platform",
    "tx_hash",
    "block_time",
    "dt",
    "nft_contract_address",
    "nft_token_id",
    "erc_standard",
    "number_of_items",
    "trade_type",
    "aggregator",
    "buyer",
    "seller",
    "currency_contract",
    "original_currency_contract",
    "currency_amount",
    "usd_amount",
    "eth_amount",
]


def _addr(i: int) -> Column:
    return F.lower(F.get(F.col("addrs"), i))


def transaction_parties(transactions: DataFrame) -> DataFrame:
    """``tx_hash, tx_from, tx_to``: one row per transaction hash, lower case."""
    return transactions.select(
        F.lower("hash").alias("tx_hash"),
        F.lower("from_address").alias("tx_from"),
        F.lower("to_address").alias("tx_to"),
    ).dropDuplicates(["tx_hash"])


def exchange_matches(
    calls: DataFrame, transactions: DataFrame, config: ChainConfig = DEFAULT, legacy: bool = False
) -> DataFrame:
    """Successful order-match calls paying the exchange fee wallet, decoded into sales.

    A call landed under both exchange versions counts once.  The first four
    bytes of the buy call data say where the NFT contract and token ID sit.
    Transaction sender and recipient come from the landed transactions.
    ``legacy=True`` leaves the ``96809f90`` selector without a standard, as
    the classic SQL formulation did.
    """
    return decode_match_calls(calls, config, legacy).drop("call_trace_address").join(
        transaction_parties(transactions), "tx_hash", "left"
    )


def decode_match_calls(calls: DataFrame, config: ChainConfig = DEFAULT, legacy: bool = False) -> DataFrame:
    """The valid, de-duplicated order-match calls decoded into sales (no transaction columns)."""
    fee = config.fee_wallet
    kept = calls.where(F.col("call_success") & ((_addr(3) == fee) | (_addr(10) == fee))).dropDuplicates(
        ["call_tx_hash", "call_trace_address"]
    )
    sel = selector("calldata_buy")
    in_data = sel.isin(SELECTOR_ERC721_SAFE, SELECTOR_ERC1155_SAFE)
    in_args = sel.isin(SELECTOR_TRANSFER_FROM, SELECTOR_ERC1155_TRANSFER)
    erc1155_selectors = [SELECTOR_ERC1155_TRANSFER] if legacy else [SELECTOR_ERC1155_SAFE, SELECTOR_ERC1155_TRANSFER]
    standard = (
        F.when(sel.isin(SELECTOR_ERC721_SAFE, SELECTOR_TRANSFER_FROM), "erc721")
        .when(sel.isin(*erc1155_selectors), "erc1155")
    )
    contract = F.when(in_data, address_from_bytes("calldata_buy", 81)).otherwise(_addr(4))
    token = (
        F.when(in_data, uint_from_bytes("calldata_buy", 101, 32))
        .when(in_args, uint_from_bytes("calldata_buy", 69, 32))
    )
    currency = _addr(6)
    decoded = kept.select(
        F.lower("call_tx_hash").alias("tx_hash"),
        F.col("call_block_number").alias("block_number"),
        F.col("call_block_time").alias("block_time"),
        "dt",
        _addr(0).alias("exchange_contract_address"),
        _addr(1).alias("buyer"),
        address_from_bytes("calldata_buy", 49).alias("buyer_when_aggr"),
        _addr(8).alias("seller"),
        currency.alias("original_currency_contract"),
        F.when(currency == config.zero, F.lit(config.weth)).otherwise(currency).alias("currency_contract"),
        F.get(F.col("uints"), 4).try_cast("double").alias("raw_amount"),
        F.when(sel == SELECTOR_BUNDLE, "Bundle Trade").otherwise("Single Item Trade").alias("trade_type"),
        standard.alias("erc_standard"),
        contract.alias("nft_contract_address"),
        token.alias("token_id"),
        "call_trace_address",
    )
    return decoded


def _nft_transfer_counts(matches: DataFrame, erc721: DataFrame, erc1155: DataFrame, zero: str, legacy: bool = False):
    """Non-mint NFT transfers of matched transactions, counted per (tx, token) and per tx.

    With ``legacy`` the per-transaction count has one row per standard (rows
    that are equal collapse), as the classic formulation's distinct union did.
    """
    moves = erc721.where(F.col("from_address") != zero).select(
        "evt_tx_hash", "token_id", F.lit(1).alias("is721"), F.lit(0).alias("is1155")
    ).unionByName(
        erc1155.where(F.col("from_address") != zero).select(
            "evt_tx_hash", "token_id", F.lit(0).alias("is721"), F.lit(1).alias("is1155")
        )
    )
    matched_tx = matches.select(F.col("tx_hash").alias("evt_tx_hash")).distinct()
    moves = moves.join(matched_tx, "evt_tx_hash", "left_semi")
    per_token = moves.groupBy("evt_tx_hash", "token_id").agg(
        F.sum("is721").alias("n721"), F.sum("is1155").alias("n1155")
    )
    if legacy:
        per_tx = (
            moves.groupBy("evt_tx_hash")
            .agg(F.sum("is721").alias("c721"), F.sum("is1155").alias("c1155"))
            .select("evt_tx_hash", F.explode(F.array("c721", "c1155")).alias("ntx"))
            .where(F.col("ntx") > 0)
            .distinct()
        )
    else:
        per_tx = moves.groupBy("evt_tx_hash").agg(F.count("*").alias("ntx"))
    return per_token, per_tx


def price_lookup(prices: DataFrame) -> DataFrame:
    """Minute prices keyed for joins: ``p_contract, p_minute, p_price, p_decimals``."""
    return prices.select(
        F.col("contract_address").alias("p_contract"),
        F.col("minute").alias("p_minute"),
        F.col("price").alias("p_price"),
        F.col("decimals").alias("p_decimals"),
    )


def weth_prices(prices: DataFrame, config: ChainConfig = DEFAULT) -> DataFrame:
    """``w_minute, w_price``: the minute prices of the chain's WETH contract."""
    return prices.where(F.col("contract_address") == config.weth).select(
        F.col("minute").alias("w_minute"), F.col("price").alias("w_price")
    )


def exchange_trades(
    matches: DataFrame,
    erc721: DataFrame,
    erc1155: DataFrame,
    prices: DataFrame,
    aggregators: DataFrame,
    config: ChainConfig = DEFAULT,
    legacy: bool = False,
) -> DataFrame:
    """Classify, count and price exchange sales; credit aggregator buys to the real buyer.

    ``legacy=True`` counts a transaction's transfers per standard, so a bundle
    mixing both standards in unequal numbers yields one row per count.
    """
    per_token, per_tx = _nft_transfer_counts(matches, erc721, erc1155, config.zero, legacy)
    aggs = broadcast_if_small(
        aggregators.select(F.lower("contract_address").alias("tx_to"), F.lit(True).alias("is_aggr")).distinct(),
        MAX_AGGREGATORS,
    )
    m = (
        matches.join(per_token.withColumnRenamed("evt_tx_hash", "tx_hash"), ["tx_hash", "token_id"], "left")
        .join(per_tx.withColumnRenamed("evt_tx_hash", "tx_hash"), "tx_hash", "left")
        .join(aggs, "tx_to", "left")
    )
    n721 = F.coalesce("n721", F.lit(0).cast("long"))
    n1155 = F.coalesce("n1155", F.lit(0).cast("long"))
    ntx = F.coalesce("ntx", F.lit(0).cast("long"))
    aggregated = F.coalesce("is_aggr", F.lit(False))
    classified = m.select(
        "*",
        F.when(n1155 >= 1, "erc1155").when(n721 >= 1, "erc721").otherwise(F.col("erc_standard")).alias("std"),
        F.when(~aggregated & (n721 > 1), n721)
        .when(~aggregated & (n1155 > 1), n1155)
        .when(F.col("trade_type") == "Single Item Trade", F.lit(1).cast("long"))
        .otherwise(ntx)
        .alias("number_of_items"),
        F.when(aggregated, "Aggregator Trade")
        .when((n721 == 1) | (n1155 == 1), "Single Item Trade")
        .when((n721 > 1) | (n1155 > 1), "Bundle Trade")
        .otherwise(F.col("trade_type"))
        .alias("kind"),
        F.when(aggregated, F.col("buyer_when_aggr")).otherwise(F.col("buyer")).alias("real_buyer"),
        minute_floor("block_time").alias("minute"),
    )
    px = price_lookup(prices)
    weth = weth_prices(prices, config)
    priced = classified.join(
        px, (F.col("currency_contract") == px["p_contract"]) & (F.col("minute") == px["p_minute"]), "left"
    ).join(weth, F.col("minute") == weth["w_minute"], "left")
    currency_amount = F.col("raw_amount") / F.pow(F.lit(10.0), F.col("p_decimals"))
    usd = currency_amount * F.col("p_price")
    return priced.select(
        "tx_hash",
        "block_time",
        "dt",
        "nft_contract_address",
        F.col("token_id").alias("nft_token_id"),
        F.col("std").alias("erc_standard"),
        "number_of_items",
        F.col("kind").alias("trade_type"),
        F.col("real_buyer").alias("buyer"),
        "seller",
        "currency_contract",
        "original_currency_contract",
        currency_amount.alias("currency_amount"),
        usd.alias("usd_amount"),
        (usd / F.col("w_price")).alias("eth_amount"),
        "tx_from",
        "tx_to",
    )


def punk_trades(
    punk_events: DataFrame,
    erc20: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    aggregators: DataFrame,
    config: ChainConfig = DEFAULT,
    legacy: bool = False,
) -> DataFrame:
    """Punk-market sales, recovering the buyer and price the sale event leaves out.

    A zero recipient is replaced by the recipient of the market's token
    transfer from the same seller in the same transaction.  A zero price is
    replaced by that buyer's latest bid on the punk at or before the sale (an
    as-of match: bids and sales are merged per (punk, bidder) and ordered by
    time, bids before sales, so the last bid seen is the one in force).
    ``legacy=True`` reports the sender as buyer and the recipient as seller
    and keeps one sale per (punk, block time), as the classic SQL formulation did.
    """
    sales = punk_events.where(F.col("event") == "bought")
    if legacy:
        first = F.min(F.struct("evt_index", *[c for c in sales.columns if c != "evt_index"])).alias("s")
        sales = sales.groupBy("token_id", "evt_block_time").agg(first).select("s.*")
    fallback = (
        erc20.where(F.col("contract_address") == config.punk_market)
        .groupBy(F.col("evt_tx_hash"), F.col("from_address"))
        .agg(F.min_by("to_address", "evt_index").alias("fallback_to"))
    )
    sales = sales.join(fallback, ["evt_tx_hash", "from_address"], "left").select(
        "evt_tx_hash",
        "evt_index",
        "evt_block_number",
        "evt_block_time",
        "dt",
        "token_id",
        F.col("from_address").alias("seller"),
        F.when(F.col("to_address") == config.zero, F.col("fallback_to"))
        .otherwise(F.col("to_address"))
        .alias("buyer"),
        "value",
    )
    unpriced = sales.where(
        (F.coalesce(F.col("value"), F.lit("0")) == "0")
        & F.col("buyer").isNotNull()
        & F.col("evt_block_time").isNotNull()
    )
    bids = punk_events.where((F.col("event") == "bid") & F.col("evt_block_time").isNotNull()).select(
        "token_id",
        F.col("from_address").alias("bidder"),
        F.col("evt_block_time").alias("t"),
        F.lit(0).alias("kind"),
        F.col("value").alias("bid_value"),
        F.lit(None).cast("string").alias("evt_tx_hash"),
        F.lit(None).cast("int").alias("evt_index"),
    )
    probes = unpriced.select(
        "token_id",
        F.col("buyer").alias("bidder"),
        F.col("evt_block_time").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("bid_value"),
        "evt_tx_hash",
        "evt_index",
    )
    w = (
        Window.partitionBy("token_id", "bidder")
        .orderBy("t", "kind", F.length("bid_value"), "bid_value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    recovered = (
        bids.unionByName(probes)
        .select("kind", "evt_tx_hash", "evt_index", F.last("bid_value", ignorenulls=True).over(w).alias("bid"))
        .where(F.col("kind") == 1)
        .drop("kind")
    )
    items = sales.groupBy("evt_tx_hash").agg(F.count_distinct("token_id").alias("number_of_items"))
    parties = transaction_parties(transactions).select(F.col("tx_hash").alias("evt_tx_hash"), "tx_to")
    names = broadcast_if_small(
        aggregator_names(aggregators).select(F.col("contract_address").alias("tx_to"), F.col("name").alias("aggregator")),
        MAX_AGGREGATORS,
    )
    weth = weth_prices(prices, config)
    out = (
        sales.join(recovered, ["evt_tx_hash", "evt_index"], "left")
        .join(items, "evt_tx_hash", "left")
        .join(parties, "evt_tx_hash", "left")
        .join(names, "tx_to", "left")
        .withColumn("minute", minute_floor("evt_block_time"))
        .join(weth, F.col("minute") == weth["w_minute"], "left")
    )
    priced_value = F.coalesce(F.col("value"), F.lit("0")) != "0"
    eth = F.when(priced_value, wei_to_eth("value")).otherwise(F.coalesce(wei_to_eth("bid"), F.lit(0.0)))
    return out.select(
        F.col("evt_tx_hash").alias("tx_hash"),
        "evt_index",
        F.col("evt_block_time").alias("block_time"),
        F.col("evt_block_number").alias("block_number"),
        "dt",
        F.col("token_id").alias("nft_token_id"),
        F.col("seller" if legacy else "buyer").alias("buyer"),
        F.col("buyer" if legacy else "seller").alias("seller"),
        "number_of_items",
        F.when(F.col("number_of_items") > 1, "Bundle Trade").otherwise("Single Item Trade").alias("trade_type"),
        eth.alias("eth_amount"),
        (eth * F.col("w_price")).alias("usd_amount"),
        "aggregator",
    )


def nft_trades(
    exchange: DataFrame, punks: DataFrame, aggregators: DataFrame, config: ChainConfig = DEFAULT
) -> DataFrame:
    """One trade fact table: exchange sales ('OpenSea') and punk-market sales, not de-duplicated."""
    names = broadcast_if_small(
        aggregator_names(aggregators).select(F.col("contract_address").alias("tx_to"), F.col("name").alias("aggregator")),
        MAX_AGGREGATORS,
    )
    ex = exchange.join(names, "tx_to", "left").select(
        F.lit("OpenSea").alias("platform"),
        "tx_hash",
        "block_time",
        "dt",
        "nft_contract_address",
        "nft_token_id",
        "erc_standard",
        "number_of_items",
        "trade_type",
        "aggregator",
        "buyer",
        "seller",
        "currency_contract",
        "original_currency_contract",
        "currency_amount",
        "usd_amount",
        "eth_amount",
    )
    pk = punks.select(
        F.lit("LarvaLabs Contract").alias("platform"),
        "tx_hash",
        "block_time",
        "dt",
        F.lit(config.punk_market).alias("nft_contract_address"),
        "nft_token_id",
        F.lit("erc20").alias("erc_standard"),
        "number_of_items",
        "trade_type",
        "aggregator",
        "buyer",
        "seller",
        F.lit(config.weth).alias("currency_contract"),
        F.lit(config.zero).alias("original_currency_contract"),
        F.col("eth_amount").alias("currency_amount"),
        "usd_amount",
        "eth_amount",
    )
    return ex.unionByName(pk)
