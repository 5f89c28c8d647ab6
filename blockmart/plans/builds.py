"""Stored builds: the tables a daily run writes, restartable per model and per day.

Every builder writes into a caller-given folder through
:class:`~blockmart.sources.sinks.DayPartitionedTable`, so a rerun of a day
replaces only that day and a stopped build resumes with the days it had not
finished.  Table names in the session catalog are derived from the folder,
so several builds can live side by side.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmart.operators import prices, staging
from blockmart.operators.labels import LABEL_COLUMNS
from blockmart.operators.mints import MINT_COLUMNS
from blockmart.operators.trades import NFT_TRADE_COLUMNS
from blockmart.plans.pipeline import ChainData
from blockmart.sources.sinks import DayPartitionedTable, build_days, day_range, upsert_by_key

PRICE_EXPORT_COLUMNS = ["minute", "price", "decimals", "contract_address", "symbol", "dt"]


def table_for(
    spark: SparkSession, model: str, folder: str, fmt: str = "parquet", partition_col: str = "dt", **options: str
) -> DayPartitionedTable:
    """The day-partitioned table of ``model`` stored in ``folder``."""
    digest = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return DayPartitionedTable(spark, f"{model}_{digest}", folder, partition_col, fmt, options or None)


def _days_of(df: DataFrame, col: str = "dt") -> list[_dt.date]:
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def build_model(
    spark: SparkSession,
    model: str,
    frame: DataFrame,
    folder: str,
    days: list[_dt.date] | None = None,
    run_id: str | None = None,
    chunk_days: int = 31,
) -> DayPartitionedTable:
    """Write ``frame`` day by day (in chunks) into ``folder``; days default to those ``frame`` has.

    The day filter of each chunk reaches the scans of ``frame``'s inputs, so a
    chunk recomputes only its own days.
    """
    table = table_for(spark, model, folder)
    days = _days_of(frame) if days is None else days
    build_days(
        table,
        lambda chunk: frame.where(F.col("dt").isin(chunk)),
        days,
        run_id or model,
        chunk_days,
    )
    return table


def build_nft_trades(data: ChainData, folder: str, days: list[_dt.date] | None = None, run_id: str | None = None):
    return build_model(data.spark, "nft_trades", data.nft_trades.select(*NFT_TRADE_COLUMNS), folder, days, run_id)


def build_nft_mints(data: ChainData, folder: str, days: list[_dt.date] | None = None, run_id: str | None = None):
    return build_model(data.spark, "nft_mints", data.nft_mints.select(*MINT_COLUMNS), folder, days, run_id)


def backfill_trades(
    data: ChainData,
    table: DayPartitionedTable,
    start: str | _dt.date,
    end: str | _dt.date,
    trades: DataFrame | None = None,
) -> list[_dt.date]:
    """Recompute the trade table for ``[start, end)``: only those days are replaced, empty ones cleared."""
    window = day_range(start, end)
    frame = (trades if trades is not None else data.nft_trades).select(*NFT_TRADE_COLUMNS)
    table.replace_days(frame.where(F.col("dt").isin(window)), window)
    return window


def refresh_days(table: DayPartitionedTable, fresh: DataFrame) -> DataFrame:
    """Make the stored rows equal ``fresh``, rewriting only days that differ: ``dt, trades, changed``.

    A day's rows are compared as a multiset, null equal to null.  ``trades`` counts its fresh rows and
    ``changed`` those without an equal stored row.  A second run finds no difference and writes nothing.
    """
    table.ensure(fresh.schema)
    columns, day = table.columns(), table.partition_col
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = table.read(columns).select(*columns, one.alias("stored"), none.alias("new")).union(
        fresh.select(*columns, none.alias("stored"), one.alias("new"))
    )
    rows = sides.groupBy(*columns).agg(F.sum("stored").alias("stored"), F.sum("new").alias("new"))
    added = F.greatest(F.col("new") - F.col("stored"), none)
    report = (
        rows.groupBy(day)
        .agg(F.sum("new").alias("trades"), F.sum(added).alias("changed"), F.count(F.when(F.col("new") != F.col("stored"), 1)).alias("differ"))
        .where("differ > 0")
        .select(day, "trades", "changed")
        .collect()
    )
    if report:
        table.replace_days(fresh, [r[0] for r in report])
    return table.spark.createDataFrame([tuple(r) for r in report], f"{day} date, trades long, changed long")


def export_daily_prices(
    spark: SparkSession,
    ticks: DataFrame,
    registry: DataFrame,
    folder: str,
    start: str | _dt.date,
    end: str | _dt.date,
) -> DayPartitionedTable:
    """Write the minute prices of ``[start, end)`` as CSV with a header, one folder per day.

    Ticks from four minutes before the window count, so each day's first
    minutes are filled.  Rerunning a window replaces exactly its days.
    """
    window = day_range(start, end)
    rows = prices.minute_prices(prices.ticks_for_days(ticks, start, end), registry).where(
        F.col("dt").isin(window)
    )
    table = table_for(spark, "minute_prices_csv", folder, fmt="csv", header="true")
    table.replace_days(rows.select(*PRICE_EXPORT_COLUMNS), window)
    return table


def rebuild_labels(spark: SparkSession, labels: DataFrame, folder: str) -> DataFrame:
    """Replace the whole label table in ``folder`` and return its stored rows."""
    labels.select(*LABEL_COLUMNS).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(*LABEL_COLUMNS)


def build_staged(spark: SparkSession, model: str, frame: DataFrame, folder: str) -> DayPartitionedTable:
    """Write a staged table partitioned by ``dt``, replacing the days it holds."""
    table = table_for(spark, model, folder)
    table.replace_present(frame)
    return table


def quarantine_logs(
    spark: SparkSession, logs: DataFrame, transactions: DataFrame, staged_folder: str, quarantine_folder: str
) -> tuple[DayPartitionedTable, DayPartitionedTable]:
    """Split distinct logs into those whose transaction landed (staged) and the rest (quarantined)."""
    matched = staging.logs_with_transaction(logs, transactions)
    orphans = staging.logs_without_transaction(logs, transactions)
    return (
        build_staged(spark, "staged_logs", matched, staged_folder),
        build_staged(spark, "quarantined_logs", orphans, quarantine_folder),
    )


def upsert_transactions(spark: SparkSession, batch: DataFrame, folder: str) -> DayPartitionedTable:
    """Merge a batch of landed transactions into the staged table by hash (the latest load wins)."""
    table = table_for(spark, "transactions_merged", folder)
    upsert_by_key(table, staging.transactions_upsert(batch), ["hash"], ["loaded_at"])
    return table
