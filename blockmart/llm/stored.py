"""Written intermediates and lookups that spread hot keys."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmart.sources.workspace import run_folder


@contextlib.contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries run inside give back the disk of their shuffles when they end, not when the JVM next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later uses read the stored rows instead of computing them again, also after an executor is lost.
    """
    path = run_folder(df.sparkSession, f"llm-{purpose}")
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_chunk(df: DataFrame) -> DataFrame:
    """Add ``chunk``, the number of the partition that held the row; fixed only once the rows are stored."""
    return df.withColumn("chunk", F.spark_partition_id())


def look_up(rows: DataFrame, answers: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join one answer per key to ``rows``, which carry ``chunk``, however hot a key is.

    Each (chunk, key) asks once and hands the answer to its own rows, so the rows of a hot key are
    never brought together: they stay spread over as many tasks as there are chunks.
    """
    asked = rows.select("chunk", *keys).distinct().join(answers, keys)
    return rows.join(asked, ["chunk", *keys], "left")
