"""Token amounts: raw integer units to displayed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockmart.config import WEI_PER_ETH
from blockmart.functions.hexcodec import col_


def displayed_amount(raw: Column | str, decimals: Column | str | int) -> Column:
    """``raw / 10^decimals`` as a double (raw may be decimal text or a number)."""
    d = F.lit(decimals) if isinstance(decimals, int) else col_(decimals)
    return col_(raw).cast("double") / F.pow(F.lit(10.0), d)


def wei_to_eth(raw: Column | str) -> Column:
    """Wei (decimal text or number) as ETH, a double."""
    return col_(raw).cast("double") / F.lit(float(WEI_PER_ETH))
