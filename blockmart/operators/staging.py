"""Staging of landed chain exports: typed, de-duplicated, lower-cased tables.

Landed exports repeat rows (re-exports, retries) and mix address case.  Every
staged table has one row per natural key and lower-case addresses, so later
joins never multiply rows and never miss on case.  Repeated rows are identical
apart from case and load time, so keeping any one copy is deterministic.
"""

from __future__ import annotations

import datetime as _dt
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.functions.timeutil import from_unix, unix_day, utc_day, utc_timestamp_lit


def block_times(blocks: DataFrame) -> DataFrame:
    """One row per block number with its UTC timestamp: ``number, block_time``."""
    return (
        blocks.groupBy("number")
        .agg(F.min("timestamp").alias("timestamp"))
        .select("number", from_unix("timestamp").alias("block_time"))
    )


def stage_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction hash; block time as a UTC timestamp and ``dt`` its day."""
    return (
        transactions.select(
            F.lower("hash").alias("hash"),
            "block_number",
            from_unix("block_timestamp").alias("block_time"),
            F.lower("from_address").alias("from_address"),
            F.lower("to_address").alias("to_address"),
            F.col("value").cast("decimal(38,0)").alias("value"),
            "receipt_status",
            unix_day("block_timestamp").alias("dt"),
        )
        .dropDuplicates(["hash"])
    )


def transactions_upsert(transactions: DataFrame) -> DataFrame:
    """Merge result of landed transaction batches keyed by hash: the latest load wins.

    Equivalent to applying the batches in ``loaded_at`` order, each replacing
    older copies of its hashes, whatever way the rows were cut into batches.
    """
    latest = F.max_by(
        F.struct(
            "block_number",
            "block_timestamp",
            F.lower("from_address").alias("from_address"),
            F.lower("to_address").alias("to_address"),
            F.col("value").cast("decimal(38,0)").alias("value"),
            "receipt_status",
        ),
        "loaded_at",
    )
    merged = transactions.groupBy(F.lower("hash").alias("hash")).agg(
        latest.alias("r"), F.max("loaded_at").alias("loaded_at")
    )
    return merged.select(
        "hash",
        F.col("r.block_number").alias("block_number"),
        from_unix("r.block_timestamp").alias("block_time"),
        F.col("r.from_address").alias("from_address"),
        F.col("r.to_address").alias("to_address"),
        F.col("r.value").alias("value"),
        F.col("r.receipt_status").alias("receipt_status"),
        unix_day("r.block_timestamp").alias("dt"),
        "loaded_at",
    )


def distinct_logs(logs: DataFrame) -> DataFrame:
    """One row per ``(transaction_hash, log_index)`` with lower-case hex fields."""
    return logs.select(
        F.lower("transaction_hash").alias("transaction_hash"),
        "log_index",
        "block_number",
        F.lower("address").alias("address"),
        F.transform("topics", lambda t: F.lower(t)).alias("topics"),
        F.lower("data").alias("data"),
        "dt",
    ).dropDuplicates(["transaction_hash", "log_index"])


def attach_block_time(df: DataFrame, blocks: DataFrame, number_col: str = "block_number") -> DataFrame:
    """Left join block timestamps onto rows carrying a block number (null when unknown)."""
    times = block_times(blocks).withColumnRenamed("number", "__block")
    return df.join(times, df[number_col] == times["__block"], "left").drop("__block")


def stage_logs(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per log with its block time from the blocks export."""
    staged = attach_block_time(distinct_logs(logs), blocks)
    return staged.select(
        "transaction_hash", "log_index", "block_number", "block_time", "address", "topics", "data", "dt"
    )


def stage_traces(traces: DataFrame) -> DataFrame:
    """One row per ``(transaction_hash, trace_address)``; failed traces are kept."""
    return traces.select(
        F.lower("transaction_hash").alias("transaction_hash"),
        "trace_address",
        "block_number",
        "trace_type",
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        F.col("value").cast("decimal(38,0)").alias("value"),
        "status",
        "dt",
    ).dropDuplicates(["transaction_hash", "trace_address"])


def daily_block_ranges(blocks: DataFrame) -> DataFrame:
    """First and last block number of each UTC day that has blocks."""
    return (
        blocks.select("number", unix_day("timestamp").alias("day"))
        .groupBy("day")
        .agg(
            F.min("number").alias("first_block"),
            F.max("number").alias("last_block"),
            F.count_distinct("number").alias("block_count"),
        )
    )


def block_transaction_count_check(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Blocks whose declared transaction count differs from the landed transactions."""
    expected = blocks.groupBy("number").agg(F.max("transaction_count").alias("expected"))
    actual = (
        transactions.select("block_number", F.lower("hash").alias("hash"))
        .groupBy("block_number")
        .agg(F.count_distinct("hash").alias("actual"))
    )
    joined = expected.join(actual, expected["number"] == actual["block_number"], "left")
    actual_count = F.coalesce(F.col("actual"), F.lit(0).cast("long"))
    return joined.where(~F.col("expected").eqNullSafe(actual_count)).select(
        "number", "expected", actual_count.alias("actual")
    )


def logs_without_transaction(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct logs whose transaction hash matches no landed transaction (case-insensitive)."""
    hashes = transactions.select(F.lower("hash").alias("transaction_hash"))
    keyed = logs.select(
        F.lower("transaction_hash").alias("transaction_hash"), "log_index", "block_number", "dt"
    ).dropDuplicates(["transaction_hash", "log_index"])
    return keyed.join(hashes, "transaction_hash", "left_anti")


def logs_with_transaction(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """The complement of :func:`logs_without_transaction` over distinct logs."""
    hashes = transactions.select(F.lower("hash").alias("transaction_hash"))
    return distinct_logs(logs).join(hashes, "transaction_hash", "left_semi")


def created_contracts(traces: DataFrame) -> DataFrame:
    """Addresses created by successful creation traces, with their first creation."""
    first = F.min(
        F.struct(
            "block_number",
            F.lower("transaction_hash").alias("transaction_hash"),
            F.lower("from_address").alias("creator"),
            "dt",
        )
    )
    return (
        traces.where((F.col("trace_type") == "create") & (F.col("status") == 1))
        .groupBy(F.lower("to_address").alias("address"))
        .agg(first.alias("c"))
        .where(F.col("address").isNotNull())
        .select("address", "c.creator", "c.block_number", "c.dt")
    )


def token_dimension(token_contracts: DataFrame) -> DataFrame:
    """One row per lower-cased token contract; the all-lower-case spelling wins."""
    pick = F.max(
        F.struct(
            (F.col("contract_address") == F.lower("contract_address")).alias("is_lower"),
            "name",
            "symbol",
            "decimals",
            "standard",
        )
    )
    name = F.regexp_replace("t.name", r"^\s+|\s+$", "")
    return (
        token_contracts.groupBy(F.lower("contract_address").alias("contract_address"))
        .agg(pick.alias("t"))
        .select(
            "contract_address",
            F.when(F.length(name) > 0, name).alias("name"),
            F.col("t.symbol").alias("symbol"),
            F.col("t.decimals").alias("decimals"),
            F.col("t.standard").alias("standard"),
        )
    )


def nft_collections(token_dim: DataFrame) -> DataFrame:
    """The NFT collection dimension: token contracts of standard erc721 or erc1155."""
    return token_dim.where(F.col("standard").isin("erc721", "erc1155")).select(
        "contract_address", "name", "symbol", "standard"
    )


def aggregator_names(aggregators: DataFrame) -> DataFrame:
    """Aggregator dimension keyed by lower-case contract address."""
    return aggregators.groupBy(F.lower("contract_address").alias("contract_address")).agg(
        F.min("name").alias("name")
    )


def source_freshness(
    sources: dict[str, DataFrame],
    as_of: str | _dt.datetime = "2024-04-11 00:00:00",
    max_age_hours: float = 24.0,
) -> DataFrame:
    """Latest ``loaded_at`` per named source, its age at ``as_of`` in hours, and a freshness flag."""
    frames = [
        df.agg(F.max("loaded_at").alias("latest_loaded_at")).select(
            F.lit(name).alias("source"), "latest_loaded_at"
        )
        for name, df in sources.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = (F.unix_micros(utc_timestamp_lit(as_of)) - F.unix_micros("latest_loaded_at")) / F.lit(3.6e9)
    return out.select(
        "source",
        "latest_loaded_at",
        age.alias("age_hours"),
        F.coalesce(age <= F.lit(float(max_age_hours)), F.lit(False)).alias("fresh"),
    )


def warn_if_stale(freshness: DataFrame, fail: bool = False) -> list[str]:
    """Warn (or raise with ``fail=True``) naming every source that is not fresh; returns their names.

    ``freshness`` is a :func:`source_freshness` result: one small row per source.
    """
    stale = [r["source"] for r in freshness.where(~F.col("fresh")).select("source").collect()]
    if stale:
        message = "stale sources: " + ", ".join(sorted(stale))
        if fail:
            raise RuntimeError(message)
        warnings.warn(message, stacklevel=2)
    return stale


def late_arrivals(sources: dict[str, tuple[DataFrame, list[str]]], late_after_days: int = 1) -> DataFrame:
    """Per source and day: distinct rows, distinct late rows and the greatest delay in hours.

    ``sources`` maps a name to ``(frame, key columns)``.  A row is late when the
    UTC date of ``loaded_at`` is more than ``late_after_days`` after its ``dt``.
    """
    parts = []
    for name, (df, keys) in sources.items():
        parts.append(
            late_flags(df, keys, late_after_days)
            .groupBy("dt")
            .agg(
                F.count("*").alias("total"),
                F.sum(F.col("is_late").cast("long")).alias("late"),
                F.max("delay_hours").alias("max_delay_hours"),
            )
            .select(F.lit(name).alias("source"), "dt", "total", "late", "max_delay_hours")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_flags(df: DataFrame, keys: list[str], late_after_days: int = 1) -> DataFrame:
    """Distinct rows by ``keys`` with ``is_late`` and ``delay_hours`` (loaded_at minus dt midnight)."""
    first = df.groupBy(*keys).agg(F.min(F.struct("loaded_at", "dt")).alias("r"))
    loaded = F.col("r.loaded_at")
    day = F.col("r.dt")
    delay = (F.unix_micros(loaded) - F.unix_date(day).cast("long") * F.lit(86_400_000_000)) / F.lit(3.6e9)
    return first.select(
        *keys,
        day.alias("dt"),
        loaded.alias("loaded_at"),
        (F.datediff(utc_day(loaded), day) > late_after_days).alias("is_late"),
        delay.alias("delay_hours"),
    )


def mismatched_rows(df: DataFrame, actual: str, expected: str) -> DataFrame:
    """Rows where two columns differ, comparing nulls as values (a null on one side is a mismatch)."""
    return df.where(~F.col(actual).eqNullSafe(F.col(expected)))


def contract_interfaces(traces: DataFrame) -> DataFrame:
    """Created contracts with token-interface flags read from their deployed bytecode.

    A contract implements an interface when every function selector of that
    interface occurs in its bytecode (the ``output`` of its creation trace).
    """
    from blockmart.config import ERC20_SELECTORS, ERC721_SELECTORS, ERC1155_SELECTORS

    code = F.lower(F.col("code"))

    def has_all(selectors: tuple[str, ...]):
        cond = F.lit(True)
        for sel in selectors:
            cond = cond & (F.instr(code, sel) > 0)
        return F.coalesce(cond, F.lit(False))

    created = (
        traces.where((F.col("trace_type") == "create") & (F.col("status") == 1))
        .groupBy(F.lower("to_address").alias("address"))
        .agg(F.min(F.struct("block_number", F.lower("transaction_hash").alias("tx"), F.col("output").alias("code"))).alias("c"))
        .where(F.col("address").isNotNull())
        .select("address", F.col("c.block_number").alias("block_number"), F.col("c.code").alias("code"))
    )
    return created.select(
        "address",
        "block_number",
        has_all(ERC20_SELECTORS).alias("is_erc20"),
        has_all(ERC721_SELECTORS).alias("is_erc721"),
        has_all(ERC1155_SELECTORS).alias("is_erc1155"),
    )
