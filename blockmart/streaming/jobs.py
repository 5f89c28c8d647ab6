"""Streaming builds of ERC-721 transfers, minute prices and exchange match volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockmart.config import DEFAULT, ChainConfig
from blockmart.operators import decode, prices, trades
from blockmart.sources.schemas import landed_schema
from blockmart.sources.sinks import DayPartitionedTable, upsert_by_key

ERC721_COLUMNS = [
    "contract_address",
    "evt_tx_hash",
    "evt_index",
    "evt_block_number",
    "evt_block_time",
    "dt",
    "from_address",
    "to_address",
    "token_id",
]
PRICE_COLUMNS = ["minute", "price", "decimals", "contract_address", "symbol", "dt"]


def read_landed_stream(
    spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one landed table found in ``folder``.

    The table is ``<table>.parquet``, a file or a folder of part files, or one
    such file or folder per landed batch: ``<table>_1.parquet`` and so on.
    """
    reader = spark.readStream.schema(landed_schema(table))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{table}.parquet,{table}_[0-9]*.parquet}}")


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def insert_new(table: DayPartitionedTable, rows: DataFrame, key: list[str], beside: DayPartitionedTable | None = None) -> None:
    """Append the rows whose key is not stored yet, nor in ``beside`` (only the touched days are read)."""
    rows = rows.dropDuplicates(key)
    days = [r[0] for r in rows.select(table.partition_col).distinct().collect()]
    if not days:
        return
    table.ensure(rows.schema)
    cols = table.columns()
    stored = table.read().where(F.col(table.partition_col).isin(days)).select(*key)
    if beside:
        stored = stored.union(beside.read().where(F.col(beside.partition_col).isin(days)).select(*key))
    fresh = rows.join(stored, key, "left_anti").select(*cols).checkpoint(eager=True)
    fresh.write.insertInto(table.name)


def stream_erc721_transfers(
    spark: SparkSession,
    logs_folder: str,
    blocks: DataFrame,
    table: DayPartitionedTable,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode ERC-721 transfers from the log stream into an append-only table, exactly once.

    Rows already stored (same transaction hash and log index) are skipped, so
    repeats, late rows and micro-batches replayed after a restart never add
    a second copy.  Block times come from the static blocks table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_new(table, decode.decode_erc721_transfers(batch, blocks).select(*ERC721_COLUMNS), ["evt_tx_hash", "evt_index"])

    return _run(read_landed_stream(spark, logs_folder, "chain_logs", files_per_trigger), handle, checkpoint)


def stream_minute_prices(
    spark: SparkSession,
    ticks_folder: str,
    registry: DataFrame,
    table: DayPartitionedTable,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert minute prices as ticks arrive: per (contract, minute) the tick with the latest time wins.

    The stored ``tick_ts`` decides: a later-arriving tick with a larger time
    replaces the row, one with a smaller time does not, whatever the arrival order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = prices.minute_prices(batch, registry, with_tick_time=True)
        upsert_by_key(table, candidates, ["contract_address", "minute"], ["tick_ts", "price"], key_fixes_day=True)

    return _run(read_landed_stream(spark, ticks_folder, "price_ticks", files_per_trigger), handle, checkpoint)


def stream_match_volume(
    spark: SparkSession,
    calls_folder: str,
    matches: DayPartitionedTable,
    volume: DayPartitionedTable,
    checkpoint: str,
    config: ChainConfig = DEFAULT,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running daily match count and native-currency volume per collection from the call stream.

    Valid matches are stored once per call (insert-if-absent); each batch then
    recomputes the days it touched from the stored matches and replaces those
    days of the volume table, so replays and late calls stay exact.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = trades.decode_match_calls(batch, config).select(
            F.col("tx_hash").alias("call_tx_hash"),
            "call_trace_address",
            "dt",
            "nft_contract_address",
            "original_currency_contract",
            "raw_amount",
        )
        insert_new(matches, decoded, ["call_tx_hash", "call_trace_address"])
        days = [r[0] for r in decoded.select("dt").distinct().collect()]
        if days:
            volume.replace_days(match_volume(matches.read().where(F.col("dt").isin(days)), config), days)

    stream = read_landed_stream(spark, calls_folder, "match_calls", files_per_trigger)
    return _run(stream, handle, checkpoint)


def match_volume(matches: DataFrame, config: ChainConfig = DEFAULT) -> DataFrame:
    """Per day and collection: valid matches and the ETH volume of those paid in the native currency."""
    native = F.col("original_currency_contract") == config.zero
    return matches.groupBy("dt", "nft_contract_address").agg(
        F.count("*").alias("matches"),
        F.coalesce(F.sum(F.when(native, F.col("raw_amount") / F.lit(1e18))), F.lit(0.0)).alias("eth_volume"),
    )


def earliest_load(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the one with the smallest ``loaded_at``."""
    first = F.min_by(F.struct(*rows.columns), "loaded_at").alias("first_row")
    return rows.groupBy(*[F.col(k).alias(f"key_{k}") for k in keys]).agg(first).select("first_row.*")


def stream_late_arrivals(
    spark: SparkSession,
    folder: str,
    source: str,
    keys: list[str],
    main: DayPartitionedTable,
    late: DayPartitionedTable,
    checkpoint: str,
    late_after_days: int = 1,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Route one landed table's rows by lateness: on-time rows to ``main``, late rows to ``late``.

    A row is late when the UTC day of ``loaded_at`` is more than
    ``late_after_days`` after its ``dt``.  Rows are stored once per key, in the
    table that they reached first; of copies in one batch the earliest load counts.  Both tables exist
    afterwards, even if empty.
    """
    for table in (main, late):
        table.ensure(landed_schema(source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        distinct = earliest_load(batch, keys)
        day_gap = F.datediff(
            F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")), F.col("dt")
        )
        on_time = ~F.coalesce(day_gap > late_after_days, F.lit(False))
        insert_new(main, distinct.where(on_time), keys, beside=late)
        insert_new(late, distinct.where(~on_time), keys, beside=main)

    return _run(read_landed_stream(spark, folder, source, files_per_trigger), handle, checkpoint)


def late_arrival_stats(tables: dict[str, tuple[DayPartitionedTable, DayPartitionedTable]]) -> DataFrame:
    """Per source and day: distinct rows, late rows and the greatest load delay in hours."""
    parts = []
    for name, (main, late) in tables.items():
        rows = main.read().select("dt", "loaded_at", F.lit(False).alias("is_late")).unionByName(
            late.read().select("dt", "loaded_at", F.lit(True).alias("is_late"))
        )
        delay = (F.unix_micros("loaded_at") - F.unix_date("dt").cast("long") * F.lit(86_400_000_000)) / F.lit(3.6e9)
        parts.append(
            rows.groupBy("dt")
            .agg(
                F.count("*").alias("total"),
                F.count(F.when(F.col("is_late"), 1)).alias("late"),
                F.max(delay).alias("max_delay_hours"),
            )
            .select(F.lit(name).alias("source"), "dt", "total", "late", "max_delay_hours")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
