"""Mints: what each minted token cost its minter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.config import DEFAULT, ChainConfig
from blockmart.functions.amounts import wei_to_eth
from blockmart.functions.timeutil import minute_floor
from blockmart.operators.trades import weth_prices

MINT_COLUMNS = [
    "tx_hash",
    "nft_contract_address",
    "nft_token_id",
    "quantity",
    "evt_block_time",
    "dt",
    "minter",
    "eth_mint_price",
    "usd_mint_price",
    "erc_standard",
]


def _transactions(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        F.lower("hash").alias("evt_tx_hash"),
        F.lower("from_address").alias("tx_from"),
        F.lower("to_address").alias("tx_to"),
        F.col("value").cast("decimal(38,0)").alias("tx_value"),
    ).dropDuplicates(["evt_tx_hash"])


def _usd(df: DataFrame, prices: DataFrame, config: ChainConfig) -> DataFrame:
    weth = weth_prices(prices, config)
    return df.withColumn("minute", minute_floor("evt_block_time")).join(
        weth, F.col("minute") == weth["w_minute"], "left"
    )


def erc721_mints(
    erc721: DataFrame,
    transactions: DataFrame,
    traces: DataFrame,
    prices: DataFrame,
    config: ChainConfig = DEFAULT,
    legacy: bool = False,
) -> DataFrame:
    """Mint cost per ERC-721 token: the transaction's value net of refunds, split over its token IDs.

    Refunds (successful calls from the transaction's recipient back to its
    sender) are summed per transaction before joining, so several refunds
    never multiply the payment.  ``legacy=True`` counts the payment once per
    refund trace, as the classic SQL formulation's join did.
    """
    mints = erc721.where(F.col("from_address") == config.zero)
    txs = _transactions(transactions).join(mints.select("evt_tx_hash").distinct(), "evt_tx_hash", "left_semi")
    joined = mints.join(txs, "evt_tx_hash")
    refund_traces = (
        traces.where((F.col("status") == 1) & (F.col("trace_type") == "call"))
        .select(
            F.lower("transaction_hash").alias("evt_tx_hash"),
            "trace_address",
            F.lower("from_address").alias("r_from"),
            F.lower("to_address").alias("r_to"),
            F.col("value").cast("decimal(38,0)").alias("r_value"),
        )
        .dropDuplicates(["evt_tx_hash", "trace_address"])
    )
    refunds = (
        refund_traces.join(txs, "evt_tx_hash")
        .where((F.col("r_from") == F.col("tx_to")) & (F.col("r_to") == F.col("tx_from")))
        .groupBy("evt_tx_hash")
        .agg(F.sum("r_value").alias("refunds"), F.count("*").alias("n_refunds"))
    )
    per_tx = mints.groupBy("evt_tx_hash").agg(F.count_distinct("token_id").alias("n_tokens"))
    costed = joined.join(refunds, "evt_tx_hash", "left").join(per_tx, "evt_tx_hash")
    paid = F.col("tx_value")
    if legacy:
        paid = paid * F.greatest(F.coalesce(F.col("n_refunds"), F.lit(1)), F.lit(1)).cast("decimal(38,0)")
    net = paid - F.coalesce(F.col("refunds"), F.lit(0).cast("decimal(38,0)"))
    eth = wei_to_eth(net) / F.col("n_tokens")
    out = _usd(costed.withColumn("eth_mint_price", eth), prices, config)
    return out.select(
        F.col("evt_tx_hash").alias("tx_hash"),
        F.col("contract_address").alias("nft_contract_address"),
        F.col("token_id").alias("nft_token_id"),
        F.lit(1).cast("decimal(38,0)").alias("quantity"),
        "evt_block_time",
        "dt",
        F.col("to_address").alias("minter"),
        "eth_mint_price",
        (F.col("eth_mint_price") * F.col("w_price")).alias("usd_mint_price"),
        F.lit("erc721").alias("erc_standard"),
    ).dropDuplicates(["tx_hash", "nft_contract_address", "nft_token_id"])


def erc1155_mints(
    erc1155: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    config: ChainConfig = DEFAULT,
    legacy: bool = False,
) -> DataFrame:
    """Mint cost per ERC-1155 mint event: the transaction's value split over its token IDs.

    ``legacy=True`` tags the rows ``erc_1155``, as the classic mint table did.
    """
    mints = erc1155.where(F.col("from_address") == config.zero)
    txs = _transactions(transactions)
    per_tx = mints.groupBy("evt_tx_hash").agg(F.count_distinct("token_id").alias("n_tokens"))
    joined = mints.join(txs, "evt_tx_hash").join(per_tx, "evt_tx_hash")
    eth = wei_to_eth("tx_value") / F.col("n_tokens")
    out = _usd(joined.withColumn("eth_mint_price", eth), prices, config)
    return out.select(
        F.col("evt_tx_hash").alias("tx_hash"),
        "evt_index",
        F.col("contract_address").alias("nft_contract_address"),
        F.col("token_id").alias("nft_token_id"),
        F.col("value").try_cast("decimal(38,0)").alias("quantity"),
        "evt_block_time",
        "dt",
        F.col("to_address").alias("minter"),
        "eth_mint_price",
        (F.col("eth_mint_price") * F.col("w_price")).alias("usd_mint_price"),
        F.lit("erc_1155" if legacy else "erc1155").alias("erc_standard"),
    )


def punk_assignments(punk_events: DataFrame, config: ChainConfig = DEFAULT) -> DataFrame:
    """Punk-market ``Assign`` events as free mints of the punk collection."""
    return punk_events.where(F.col("event") == "assign").select(
        F.col("evt_tx_hash").alias("tx_hash"),
        F.lit(config.punk_market).alias("nft_contract_address"),
        F.col("token_id").alias("nft_token_id"),
        F.lit(1).cast("decimal(38,0)").alias("quantity"),
        "evt_block_time",
        "dt",
        F.col("to_address").alias("minter"),
        F.lit(0.0).alias("eth_mint_price"),
        F.lit(0.0).alias("usd_mint_price"),
        F.lit("erc20").alias("erc_standard"),
    )


def nft_mints(erc721: DataFrame, erc1155: DataFrame, assigns: DataFrame) -> DataFrame:
    """One mint fact table: ERC-721, ERC-1155 and punk assignments, not de-duplicated."""
    return (
        erc721.select(*MINT_COLUMNS)
        .unionByName(erc1155.select(*MINT_COLUMNS))
        .unionByName(assigns.select(*MINT_COLUMNS))
    )
