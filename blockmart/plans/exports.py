"""Daily JSON exports of the landed chain data, and staging from them.

An export holds one folder per entity and day, ``ENTITY/block_date=YYYY-MM-DD``, with one JSON object
per line, in files compressed by gzip.  Staged tables can be built again from these files alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmart.operators import decode, staging
from blockmart.plans import builds
from blockmart.sources.files import LANDING_PARTITION, read_landing
from blockmart.sources.schemas import landed_schema
from blockmart.sources.sinks import DayPartitionedTable, day_range
from blockmart.sources.tables import Tables

#: Microseconds, which the default format cuts off.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "compression": "gzip"}
LANDED_AS = {"blocks": "chain_blocks", "transactions": "chain_transactions", "logs": "chain_logs", "traces": "chain_traces"}


def _once_a_day(df: DataFrame, hash_col: str, *others: str) -> DataFrame:
    """One copy per day of each item; hashes are compared without case."""
    return df.withColumn("item_hash", F.lower(hash_col)).dropDuplicates(["dt", "item_hash", *others]).drop("item_hash")


def export_items(raw: Tables) -> dict[str, DataFrame]:
    """The items of each exported entity, with their day in ``dt``.

    Logs count only if their transaction landed; both lie in one block and so in one day.
    """
    landed = raw.chain_transactions.select(F.lower("hash").alias("landed_hash"), F.col("dt").alias("landed_day"))
    logs = _once_a_day(raw.chain_logs, "transaction_hash", "log_index")
    logs = logs.join(landed, (F.lower("transaction_hash") == F.col("landed_hash")) & (F.col("dt") == F.col("landed_day")), "left_semi")
    created = raw.chain_traces.where((F.col("trace_type") == "create") & (F.col("status") == 1) & F.col("to_address").isNotNull())
    return {
        "blocks": _once_a_day(raw.chain_blocks, "hash"),
        "transactions": _once_a_day(raw.chain_transactions, "hash"),
        "logs": logs,
        "token_transfers": decode.token_transfers(logs),
        "traces": _once_a_day(raw.chain_traces, "transaction_hash", "trace_address"),
        "contracts": created.select(F.lower("to_address").alias("address"), "dt").distinct(),
    }


def export_table(spark: SparkSession, folder: str, entity: str) -> DayPartitionedTable:
    """The exported files of one entity below ``folder``."""
    path = f"{folder.rstrip('/')}/{entity}"
    return builds.table_for(spark, f"export_{entity}", path, fmt="json", partition_col=LANDING_PARTITION, **JSON_OPTIONS)


def export_chain(spark: SparkSession, raw: Tables, folder: str, days: list[_dt.date]) -> DataFrame:
    """Write the items of ``days`` below ``folder`` and count them: ``entity, dt, items``.

    Exactly these days are replaced: days without items are cleared, all others are left alone.
    """
    counts = []
    for entity, items in export_items(raw).items():
        table = export_table(spark, folder, entity)
        table.replace_days(items.withColumn(LANDING_PARTITION, F.col("dt")), days)
        day = F.col(LANDING_PARTITION)
        written = table.read().where(day.isin(days)).groupBy(day.alias("dt")).agg(F.count("*").alias("items"))
        counts.append(written.select(F.lit(entity).alias("entity"), "dt", "items"))
    found = counts[0]
    for c in counts[1:]:
        found = found.union(c)
    return found


def stage_export(
    spark: SparkSession, exported: str, folder: str, start: str | _dt.date, end: str | _dt.date
) -> dict[str, DayPartitionedTable]:
    """Stage the transactions, logs and traces of ``[start, end)`` from exported JSON below ``folder``."""
    window, days = (start, end), day_range(start, end)

    def landed(entity: str) -> DataFrame:
        return read_landing(spark, exported, entity, window, landed_schema(LANDED_AS[entity])).drop(LANDING_PARTITION)

    frames = {
        "transactions": staging.stage_transactions(landed("transactions")),
        "logs": staging.stage_logs(landed("logs"), landed("blocks")),
        "traces": staging.stage_traces(landed("traces")),
    }
    tables = {}
    for entity, frame in frames.items():
        tables[entity] = builds.table_for(spark, f"staged_{entity}", f"{folder.rstrip('/')}/{entity}")
        tables[entity].replace_days(frame, days)
    return tables
