"""How many rows go to Python at once."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import SparkSession

FEW_ROWS = 512


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Whole texts and their ids are long rows: jobs run inside send few of them to Python at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(FEW_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
