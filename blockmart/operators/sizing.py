"""Size-checked broadcast hints.

A side is broadcast only after counting that it has at most ``max_rows``
rows; the count reads at most ``max_rows + 1`` rows.  Above the bound the
frame is returned unchanged and Spark plans a shuffle join (with adaptive
execution still free to re-plan at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
