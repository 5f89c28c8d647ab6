"""Checksums of token ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_checksums(rows: DataFrame, ids_col: str = "ids", sum_col: str = "ids_crc32") -> DataFrame:
    """Replace ``ids_col`` by the CRC-32 of its ids as little-endian unsigned 32-bit integers; null counts as empty."""
    kept = [c for c in rows.columns if c not in (ids_col, sum_col)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            offsets = lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(sums, pa.int64())], [*kept, sum_col])

    schema = rows.select(*kept, F.lit(None).cast("long").alias(sum_col)).schema
    return rows.select(*kept, F.coalesce(F.col(ids_col).cast("array<int>"), F.array().cast("array<int>")).alias(ids_col)).mapInArrow(summed, schema)
