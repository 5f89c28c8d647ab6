"""Date-partitioned tables with day-level replacement, restartable builds and key upserts.

A :class:`DayPartitionedTable` is a Parquet (or CSV) folder partitioned by a
date column and registered in the session catalog by path.  Writes go through
Spark's commit protocol with dynamic partition overwrite, so a job replaces
exactly the days present in its output and a stopped job leaves no partial
day.  Days of a window that no longer have rows are cleared with a static
partition overwrite of no rows.  Nothing here deletes files itself.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockmart.operators.market import latest_by

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextlib.contextmanager
def _dynamic_overwrite(spark: SparkSession):
    previous = spark.conf.get(_OVERWRITE_MODE, "static")
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def day_range(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """The days of the half-open window ``[start, end)``."""
    s = start if isinstance(start, _dt.date) else _dt.date.fromisoformat(start)
    e = end if isinstance(end, _dt.date) else _dt.date.fromisoformat(end)
    return [s + _dt.timedelta(days=i) for i in range((e - s).days)]


class DayPartitionedTable:
    """A folder of files partitioned by a date column, exposed as a catalog table."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        partition_col: str = "dt",
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.name = _ident(name)
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.fmt = fmt
        self.options = options or {}

    # --- catalog ------------------------------------------------------------------
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def ensure(self, schema: StructType) -> None:
        """Register the table over its folder (creating the definition only when missing)."""
        if self.exists():
            return
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != self.partition_col
        )
        part_type = schema[self.partition_col].dataType.simpleString()
        opts = ""
        if self.options:
            opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in self.options.items()) + ")"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}, `{self.partition_col}` {part_type}) "
            f"USING {self.fmt}{opts} PARTITIONED BY (`{self.partition_col}`) LOCATION '{self.path}'"
        )
        try:
            self.spark.catalog.recoverPartitions(self.name)
        except Exception:
            pass  # a new table: its folder appears with the first write

    def columns(self) -> list[str]:
        return self.spark.table(self.name).columns

    def read(self, column_order: list[str] | None = None) -> DataFrame:
        """The stored rows.  The file listing is refreshed first: streaming micro-batches
        write through their own session, whose writes the caller's cached listing misses."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df.select(*column_order) if column_order else df

    # --- writes -------------------------------------------------------------------
    def replace_days(self, df: DataFrame, days: Iterable[_dt.date]) -> None:
        """Make the stored rows of ``days`` exactly the rows of ``df`` on those days.

        Days present in ``df`` are replaced by one dynamic-overwrite job; days
        of ``days`` without rows in ``df`` are emptied.  Other days are untouched.
        ``df`` is computed once, and its days a second time only if some are stored already.
        """
        days = sorted(set(days))
        self.ensure(df.schema)
        part = F.col(self.partition_col)
        rows = df.where(part.isin(days)).select(*self.columns())
        stored = {r[0] for r in self.read().where(part.isin(days)).select(part).distinct().collect()}
        present = {r[0] for r in rows.where(part.isin(stored)).select(part).distinct().collect()} if stored else set()
        # cluster rows by day so each day is written by few tasks; adaptive
        # execution splits a day that is too large for one task
        with _dynamic_overwrite(self.spark):
            rows.hint("rebalance", self.partition_col).write.insertInto(self.name, overwrite=True)
        empty = sorted(stored - present)
        if empty:
            data_cols = [c for c in self.columns() if c != self.partition_col]
            view = f"__empty_{self.name}"
            rows.where(F.lit(False)).select(*data_cols).createOrReplaceTempView(view)
            with _dynamic_overwrite(self.spark):
                for d in empty:
                    self.spark.sql(
                        f"INSERT OVERWRITE TABLE {self.name} PARTITION (`{self.partition_col}` = DATE'{d.isoformat()}') "
                        f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {view}"
                    )
            self.spark.catalog.dropTempView(view)

    def replace_present(self, df: DataFrame) -> None:
        """Replace exactly the days that ``df`` has rows on, computing ``df`` once."""
        self.ensure(df.schema)
        rows = df.where(F.col(self.partition_col).isNotNull()).select(*self.columns())
        with _dynamic_overwrite(self.spark):
            rows.hint("rebalance", self.partition_col).write.insertInto(self.name, overwrite=True)

    def replace_all(self, df: DataFrame) -> None:
        """Rebuild the whole table from ``df``."""
        self.ensure(df.schema)
        df.select(*self.columns()).write.insertInto(self.name, overwrite=True)


class ProgressLog:
    """Days finished by a build, appended after each committed chunk (a hidden folder of the table)."""

    SCHEMA = "run_id string, day date, finished_at timestamp"

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.path = table_path.rstrip("/") + "/_progress"

    def finished(self, run_id: str) -> set[_dt.date]:
        try:
            df = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except Exception:
            return set()
        return {r[0] for r in df.where(F.col("run_id") == run_id).select("day").distinct().collect()}

    def record(self, run_id: str, days: list[_dt.date]) -> None:
        rows = [(run_id, d) for d in days]
        (
            self.spark.createDataFrame(rows, "run_id string, day date")
            .withColumn("finished_at", F.current_timestamp())
            .coalesce(1)
            .write.mode("append")
            .parquet(self.path)
        )


def build_days(
    table: DayPartitionedTable,
    compute: Callable[[list[_dt.date]], DataFrame],
    days: list[_dt.date],
    run_id: str,
    chunk_days: int = 7,
) -> list[_dt.date]:
    """Build ``days`` of ``table`` in chunks; a restart with the same ``run_id`` skips finished days.

    ``compute(chunk)`` returns the rows of those days.  Each chunk is committed
    (replacing exactly its days) before it is logged as finished, so a stop
    between or during chunks loses at most the unfinished chunk.  Returns the
    days built by this call.
    """
    log = ProgressLog(table.spark, table.path)
    done = log.finished(run_id)
    todo = [d for d in sorted(days) if d not in done]
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i : i + chunk_days]
        table.replace_days(compute(chunk), chunk)
        log.record(run_id, chunk)
    return todo


def upsert_by_key(
    table: DayPartitionedTable,
    batch: DataFrame,
    key: list[str],
    order: list[str],
    key_fixes_day: bool = False,
) -> None:
    """Merge a batch into ``table``: per key the row with the greatest ``order`` wins.

    Only the days the batch touches are rewritten, and those on which its keys
    are stored so far: a key that moves to another day leaves one row.  Where a key
    can't move, ``key_fixes_day`` saves looking for it in the whole table.  The
    merged rows are checkpointed before the overwrite, so the job never reads
    the files it replaces.  Re-applying a batch changes nothing.
    """
    days = {r[0] for r in batch.select(table.partition_col).distinct().collect()}
    if not days:
        return
    table.ensure(batch.schema)
    cols = table.columns()
    if table.partition_col not in key and not key_fixes_day:
        moved = table.read().select(table.partition_col, *key).join(batch.select(*key), key, "left_semi")
        days |= {r[0] for r in moved.select(table.partition_col).distinct().collect()}
    days = sorted(days)
    existing = table.read().where(F.col(table.partition_col).isin(days)).select(*cols)
    merged = latest_by(
        existing.unionByName(batch.select(*cols)),
        key,
        [F.col(c) for c in order],
        [c for c in cols if c not in key],
    ).select(*cols)
    table.replace_days(merged.checkpoint(eager=True), days)
