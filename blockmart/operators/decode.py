"""Decoding of event logs into typed event tables.

Each decoder filters on topic 0 first (before any shuffle), keeps one row per
``(transaction_hash, log_index)`` and attaches the block time.  Indexed
addresses are the last 20 bytes of a topic; integers are exact decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockmart.config import (
    DEFAULT,
    PUNK_ASSIGN_TOPIC,
    PUNK_BID_ENTERED_TOPIC,
    PUNK_BOUGHT_TOPIC,
    TRANSFER_SINGLE_TOPIC,
    TRANSFER_TOPIC,
    ChainConfig,
)
from blockmart.functions.hexcodec import (
    small_uint,
    strip_0x,
    topic_address,
    topic_uint,
    uint256_text,
    uint256_word,
    word,
)
from blockmart.operators.staging import attach_block_time

ENVELOPE = ["contract_address", "evt_tx_hash", "evt_index", "evt_block_number", "evt_block_time", "dt"]


def _topic0() -> Column:
    return F.lower(F.get(F.col("topics"), 0))


def _events(logs: DataFrame, condition: Column, blocks: DataFrame | None) -> DataFrame:
    """Logs matching ``condition``, one row per log identity, hex fields lower-cased, with block time.

    With ``blocks=None`` the logs are already staged (:func:`stage_event_logs`):
    distinct, lower-cased and carrying ``block_time``.
    """
    if blocks is None:
        return logs.where(condition).select(
            F.col("transaction_hash").alias("evt_tx_hash"),
            F.col("log_index").alias("evt_index"),
            F.col("block_number").alias("evt_block_number"),
            F.col("address").alias("contract_address"),
            "topics",
            "data",
            "dt",
            F.col("block_time").alias("evt_block_time"),
        )
    distinct = (
        logs.where(condition)
        .select(
            F.lower("transaction_hash").alias("evt_tx_hash"),
            F.col("log_index").alias("evt_index"),
            F.col("block_number").alias("evt_block_number"),
            F.lower("address").alias("contract_address"),
            F.transform("topics", lambda t: F.lower(t)).alias("topics"),
            F.lower("data").alias("data"),
            "dt",
        )
        .dropDuplicates(["evt_tx_hash", "evt_index"])
    )
    return attach_block_time(distinct, blocks, "evt_block_number").withColumnRenamed("block_time", "evt_block_time")


EVENT_TOPICS = (
    TRANSFER_TOPIC,
    TRANSFER_SINGLE_TOPIC,
    PUNK_BOUGHT_TOPIC,
    PUNK_BID_ENTERED_TOPIC,
    PUNK_ASSIGN_TOPIC,
)


def stage_event_logs(logs: DataFrame, blocks: DataFrame, topics: tuple[str, ...] = EVENT_TOPICS) -> DataFrame:
    """The logs of the decoded events, staged once for every decoder.

    Filters on topic 0 before the shuffle, keeps one row per log identity,
    lower-cases hex fields and attaches the block time, so the decoders read
    one small staged frame instead of each rescanning and re-shuffling logs.
    """
    ev = _events(logs, _topic0().isin(*topics), blocks)
    return ev.select(
        F.col("evt_tx_hash").alias("transaction_hash"),
        F.col("evt_index").alias("log_index"),
        F.col("evt_block_number").alias("block_number"),
        F.col("contract_address").alias("address"),
        "topics",
        "data",
        "dt",
        F.col("evt_block_time").alias("block_time"),
    )


def decode_erc721_transfers(logs: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """ERC-721 ``Transfer`` (four topics): sender, recipient and token ID.

    ``logs`` are landed logs with ``blocks``, or staged event logs with ``blocks=None``.
    """
    ev = _events(logs, (_topic0() == TRANSFER_TOPIC) & (F.size("topics") == 4), blocks)
    return ev.select(
        *ENVELOPE,
        topic_address("topics", 1).alias("from_address"),
        topic_address("topics", 2).alias("to_address"),
        topic_uint("topics", 3).alias("token_id"),
    )


def decode_erc20_transfers(logs: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """ERC-20 style ``Transfer`` (three topics), the punk market's included: value as exact text."""
    ev = _events(logs, (_topic0() == TRANSFER_TOPIC) & (F.size("topics") == 3), blocks)
    return ev.select(
        *ENVELOPE,
        topic_address("topics", 1).alias("from_address"),
        topic_address("topics", 2).alias("to_address"),
        uint256_word("data", 0).alias("value"),
    )


def decode_erc1155_transfers(logs: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """ERC-1155 ``TransferSingle``: operator, sender, recipient, token ID and amount."""
    ev = _events(logs, (_topic0() == TRANSFER_SINGLE_TOPIC) & (F.size("topics") == 4), blocks)
    return ev.select(
        *ENVELOPE,
        topic_address("topics", 1).alias("operator"),
        topic_address("topics", 2).alias("from_address"),
        topic_address("topics", 3).alias("to_address"),
        uint256_word("data", 0).alias("token_id"),
        uint256_word("data", 1).alias("value"),
    )


def decode_punk_events(logs: DataFrame, blocks: DataFrame | None, config: ChainConfig = DEFAULT) -> DataFrame:
    """Punk-market ``PunkBought`` ('bought'), ``PunkBidEntered`` ('bid') and ``Assign`` ('assign')."""
    t0 = _topic0()
    ev = _events(
        logs,
        (F.lower("address") == config.punk_market)
        & t0.isin(PUNK_BOUGHT_TOPIC, PUNK_BID_ENTERED_TOPIC, PUNK_ASSIGN_TOPIC),
        blocks,
    )
    topic = F.get(F.col("topics"), 0)
    kind = (
        F.when(topic == PUNK_BOUGHT_TOPIC, "bought")
        .when(topic == PUNK_BID_ENTERED_TOPIC, "bid")
        .otherwise("assign")
    )
    ev = ev.withColumn("event", kind)
    is_assign = F.col("event") == "assign"
    data_value = uint256_word("data", 0)
    ev = ev.select(
        "*",
        F.when(is_assign, data_value).otherwise(topic_uint("topics", 1)).alias("token_id"),
        F.when(~is_assign, topic_address("topics", 2)).alias("from_address"),
        F.when(F.col("event") == "bought", topic_address("topics", 3))
        .when(is_assign, topic_address("topics", 1))
        .alias("to_address"),
        F.when(~is_assign, data_value).alias("value"),
    )
    return ev.select(
        "event",
        "evt_tx_hash",
        "evt_index",
        "evt_block_number",
        "evt_block_time",
        "dt",
        "token_id",
        "from_address",
        "to_address",
        "value",
    )


def token_transfers(logs: DataFrame) -> DataFrame:
    """All ``Transfer`` logs as token transfers: fungible values (3 topics) or token IDs (4 topics)."""
    ev = (
        logs.where((_topic0() == TRANSFER_TOPIC) & F.size("topics").isin(3, 4))
        .select(
            F.lower("transaction_hash").alias("evt_tx_hash"),
            F.col("log_index").alias("evt_index"),
            F.col("block_number").alias("evt_block_number"),
            F.lower("address").alias("contract_address"),
            F.transform("topics", lambda t: F.lower(t)).alias("topics"),
            F.lower("data").alias("data"),
            "dt",
        )
        .dropDuplicates(["evt_tx_hash", "evt_index"])
    )
    value = F.when(F.size("topics") == 3, uint256_word("data", 0)).otherwise(topic_uint("topics", 3))
    return ev.select(
        F.col("contract_address").alias("token_address"),
        topic_address("topics", 1).alias("from_address"),
        topic_address("topics", 2).alias("to_address"),
        value.alias("value"),
        F.col("evt_tx_hash").alias("transaction_hash"),
        F.col("evt_index").alias("log_index"),
        F.col("evt_block_number").alias("block_number"),
        "dt",
    )


def uint256_token_ids(logs: DataFrame) -> DataFrame:
    """Every distinct 256-bit token-ID word of NFT transfer events, with its exact decimal value."""
    t0 = _topic0()
    words = logs.where(
        ((t0 == TRANSFER_TOPIC) & (F.size("topics") == 4)) | (t0 == TRANSFER_SINGLE_TOPIC)
    ).select(
        F.when(t0 == TRANSFER_TOPIC, F.lower(strip_0x(F.get(F.col("topics"), 3))))
        .otherwise(F.lower(word("data", 0)))
        .alias("word")
    )
    distinct = words.where(F.col("word").isNotNull()).distinct()
    return distinct.select(
        "word",
        uint256_text("word").alias("token_id"),
        (F.substring(F.lpad("word", 64, "0"), 1, 48) != F.lit("0" * 48)).alias("over_64_bits"),
    )


MATCH_SELECTOR = "ab834bab"  # atomicMatch_ of the order-matching exchange
MATCH_ADDRESSES = 14
MATCH_UINTS = 18
MATCH_FLAGS = 8  # fee method, side, kind and how-to-call of both orders
MATCH_HEAD = MATCH_ADDRESSES + MATCH_UINTS + MATCH_FLAGS


def decode_match_calls_from_traces(
    traces: DataFrame,
    blocks: DataFrame,
    transactions: DataFrame | None = None,
    config: ChainConfig = DEFAULT,
) -> DataFrame:
    """Order-match calls decoded from trace inputs into the exchange call table shape.

    The call arguments are 32-byte words: fourteen addresses, eighteen unsigned integers (exact decimal
    text) and eight flag words; then the buy side's and the sell side's call data, each as a length word
    and that many bytes.  Inputs of any other length are no match calls.  The first address names the
    exchange, whatever contract was called: a forwarding contract passes on the same input.  A call
    succeeds when its trace did and, if its transaction landed, the transaction did too (a reverted
    transaction reverts every call).
    """
    versions = F.create_map(
        *[x for i, a in enumerate(config.exchanges) for x in (F.lit(a), F.lit(i + 1))]
    )

    def arg_word(i: int) -> Column:
        return F.substring("args", 1 + 64 * i, 64)

    def length_at(digit: Column) -> Column:
        """Hex digits of the byte string whose length word starts at a digit; null if it can't fit."""
        length = small_uint(F.substr("args", digit.cast("int"), F.lit(64)))
        return F.when(length <= F.length("args"), 2 * length)

    calls = (
        traces.where((F.col("trace_type") == "call") & (F.lower(F.substring("input", 1, 10)) == "0x" + MATCH_SELECTOR))
        .select(
            F.lower("transaction_hash").alias("call_tx_hash"),
            F.col("trace_address").alias("call_trace_address"),
            F.col("block_number").alias("call_block_number"),
            (F.col("status") == 1).alias("call_success"),
            # A generated column is computed once; a plain one again wherever the filters below use it.
            F.explode(F.array(F.substring(F.lower("input"), 11, 1 << 30))).alias("args"),
            "dt",
        )
        .withColumn("exchange", F.concat(F.lit("0x"), F.substring("args", 25, 40)))
        .where(F.col("exchange").isin(*config.exchanges))
        .withColumn("buy_digits", length_at(F.lit(1 + 64 * MATCH_HEAD)))
        .withColumn("sell_digits", length_at(F.lit(1 + 64 * (MATCH_HEAD + 1)) + F.col("buy_digits")))
        .where(F.length("args") == 64 * (MATCH_HEAD + 2) + F.col("buy_digits") + F.col("sell_digits"))
        .dropDuplicates(["call_tx_hash", "call_trace_address"])
    )
    buy = F.substr("args", F.lit(1 + 64 * (MATCH_HEAD + 1)), F.col("buy_digits").cast("int"))
    decoded = calls.select(
        F.element_at(versions, F.col("exchange")).alias("exchange_version"),
        "call_tx_hash",
        "call_trace_address",
        "call_block_number",
        "call_success",
        F.array(*[F.concat(F.lit("0x"), F.substring(arg_word(i), 25, 40)) for i in range(MATCH_ADDRESSES)]).alias("addrs"),
        F.array(*[uint256_text(arg_word(MATCH_ADDRESSES + i)) for i in range(MATCH_UINTS)]).alias("uints"),
        F.unhex(buy).alias("calldata_buy"),
        "dt",
    )
    if transactions is not None:
        receipts = transactions.groupBy(F.lower("hash").alias("call_tx_hash")).agg(
            F.min("receipt_status").alias("receipt_status")
        )
        decoded = decoded.join(receipts, "call_tx_hash", "left").withColumn(
            "call_success", F.col("call_success") & (F.coalesce("receipt_status", F.lit(1)) == 1)
        )
    timed = attach_block_time(decoded, blocks, "call_block_number").withColumnRenamed("block_time", "call_block_time")
    return timed.select(
        "exchange_version",
        "call_tx_hash",
        "call_trace_address",
        "call_block_number",
        "call_block_time",
        "call_success",
        "addrs",
        "uints",
        "calldata_buy",
        "dt",
    )
