"""Landed tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmart.config import PUNK_BID_ENTERED_TOPIC
from blockmart.functions.timeutil import date_lit, utc_timestamp_lit
from blockmart.sources.schemas import LANDED_DDL, landed_schema

CHAIN_TABLES = (
    "chain_blocks",
    "chain_transactions",
    "chain_logs",
    "chain_traces",
    "match_calls",
    "token_metadata",
    "price_ticks",
    "token_list",
    "token_contracts",
    "aggregator_contracts",
    "land_traits",
    "koda_traits",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def folder_state(spark: SparkSession, root: str) -> tuple:
    """Changes whenever a table below ``root`` gains, loses or replaces files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    total = store.getContentSummary(path)
    tables = [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in store.listStatus(path)]
    return total.getLength(), total.getFileCount(), tuple(sorted(tables))


class Tables:
    """Attribute access to the landed tables of one root folder (``tables.chain_logs``).

    Rows can be limited in three ways, each applied to the tables that have the column: ``until`` keeps
    what had happened by the end of a day, ``loaded_before`` what had landed by a time, and ``window``
    the days ``[start, end)``.  A window keeps all earlier punk bids, since they price later sales, and
    all blocks, which hold the bids' times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        until: str | _dt.date | None = None,
        loaded_before: str | _dt.datetime | None = None,
        window: tuple[str | _dt.date, str | _dt.date] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.until, self.loaded_before, self.window = until, loaded_before, window
        self._cache: dict[str, DataFrame] = {}

    def _limited(self, name: str, df: DataFrame) -> DataFrame:
        if "dt" in df.columns and self.until is not None:
            df = df.where(F.col("dt") <= date_lit(self.until))
        if "loaded_at" in df.columns and self.loaded_before is not None:
            df = df.where(F.col("loaded_at") < utc_timestamp_lit(self.loaded_before))
        if "dt" in df.columns and self.window is not None and name != "chain_blocks":
            start, end = map(date_lit, self.window)
            kept = F.col("dt") >= start
            if name == "chain_logs":
                kept = kept | (F.lower(F.get("topics", F.lit(0))) == PUNK_BID_ENTERED_TOPIC)
            df = df.where(kept & (F.col("dt") < end))
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in CHAIN_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            reader = self.spark.read.schema(landed_schema(name)) if name in LANDED_DDL else self.spark.read
            self._cache[name] = self._limited(name, reader.parquet(table_path(self.root, name)))
        return self._cache[name]
