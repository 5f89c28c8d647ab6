"""Landing files and exports: daily JSON exports, price CSVs, trait CSVs and small seeds.

Every reader takes an explicit schema (no inference), and every writer
partitions by day with dynamic partition overwrite, so rewriting one day
replaces only that day's folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockmart.functions.timeutil import date_lit
from blockmart.operators.sizing import broadcast_if_small
from blockmart.sources.schemas import landed_schema

LANDING_PARTITION = "block_date"
PRICE_CSV_DDL = "minute timestamp, price double, decimals int, contract_address string, symbol string, dt date"
LAND_CSV_DDL = (
    "token_id string, image string, category string, sediment string, environment string, artifact string, "
    "eastern string, southern string, western string, northern string, koda string, plot string, "
    "environment_tier string, sediment_tier string, eastern_tier string, southern_tier string, "
    "western_tier string, northern_tier string"
)
KODA_CSV_DDL = "token_id string, image string, head string, eyes string, core string, clothing string, weapon string"
AGGREGATOR_CSV_DDL = "contract_address string, name string"


def _window(df: DataFrame, column: str, window: tuple[str | _dt.date, str | _dt.date] | None) -> DataFrame:
    if window is None:
        return df
    start, end = window
    return df.where((F.col(column) >= date_lit(start)) & (F.col(column) < date_lit(end)))


def read_landing(
    spark: SparkSession,
    root: str,
    entity: str,
    window: tuple[str | _dt.date, str | _dt.date] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Daily JSON exports of one chain entity under ``root/<entity>/block_date=YYYY-MM-DD``.

    The ``[start, end)`` window filters the partition column, so only those
    days' folders are listed and read.
    """
    schema = schema or landed_schema(entity)
    full = StructType(list(schema.fields) + [StructType.fromDDL(f"{LANDING_PARTITION} date").fields[0]])
    df = spark.read.schema(full).json(f"{root.rstrip('/')}/{entity}")
    return _window(df, LANDING_PARTITION, window)


def write_landing(df: DataFrame, root: str, entity: str, day_column: str = "dt") -> None:
    """Write an entity's rows as daily JSON folders; a rerun replaces only the days it contains."""
    (
        df.withColumn(LANDING_PARTITION, F.col(day_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LANDING_PARTITION)
        .json(f"{root.rstrip('/')}/{entity}")
    )


def write_prices(df: DataFrame, root: str) -> None:
    """Minute prices as CSV with a header, one folder per ``dt``; rewritten days are replaced."""
    (
        df.select(*[c.split(" ")[0] for c in PRICE_CSV_DDL.split(", ")])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .partitionBy("dt")
        .csv(root)
    )


def read_prices(
    spark: SparkSession, root: str, window: tuple[str | _dt.date, str | _dt.date] | None = None
) -> DataFrame:
    """Read exported minute prices, pruned to the ``[start, end)`` window of days."""
    df = spark.read.schema(StructType.fromDDL(PRICE_CSV_DDL)).option("header", "true").csv(root)
    return _window(df, "dt", window)


def read_metadata_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """An external CSV with a header, every column read as declared (trait files: all text)."""
    return spark.read.schema(StructType.fromDDL(ddl)).option("header", "true").csv(path)


def read_lands(spark: SparkSession, path: str) -> DataFrame:
    return read_metadata_csv(spark, path, LAND_CSV_DDL)


def read_kodas(spark: SparkSession, path: str) -> DataFrame:
    return read_metadata_csv(spark, path, KODA_CSV_DDL)


def read_aggregators(spark: SparkSession, path: str, max_rows: int = 10_000) -> DataFrame:
    """The aggregator seed (address and name), broadcast when it is proven small."""
    df = read_metadata_csv(spark, path, AGGREGATOR_CSV_DDL).select(
        F.lower("contract_address").alias("contract_address"), "name"
    )
    return broadcast_if_small(df, max_rows)


def read_catalog_table(
    spark: SparkSession,
    name: str,
    window: tuple[str | _dt.date, str | _dt.date] | None = None,
    day_column: str = "dt",
) -> DataFrame:
    """A catalog table limited to a ``[start, end)`` day window (partition pruning on ``day_column``)."""
    return _window(spark.table(name), day_column, window)


def write_table(df: DataFrame, path: str, num_files: int | None = None, partition_by: str | None = None) -> None:
    """Rebuild a Parquet table at ``path``; optionally ``num_files`` output files (per partition)."""
    out = df
    if num_files:
        out = out.repartition(num_files, partition_by) if partition_by else out.repartition(num_files)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def register_views(frames: dict[str, DataFrame]) -> None:
    """Expose results to SQL under their names without storing them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
