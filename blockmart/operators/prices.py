"""Token registry and the per-minute USD price table.

The price feed delivers about one tick per five minutes per token.  Each tick
is copied to the minute it falls in and the four following minutes, so every
minute within five minutes after a tick has a price; longer gaps stay empty.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.functions.hexcodec import decimal_text_to_address
from blockmart.functions.timeutil import (
    SECONDS_PER_DAY,
    date_lit,
    minute_floor,
    to_date,
    utc_day,
)
from blockmart.operators.sizing import broadcast_if_small

TICK_SPREAD_MINUTES = 5


def token_registry(token_list: DataFrame) -> DataFrame:
    """Complete token-list entries with hex addresses; exact repeats count once."""
    complete = token_list.where(
        F.col("id").isNotNull()
        & F.col("name").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("decimals").isNotNull()
        & F.col("address").isNotNull()
    )
    is_hex = F.lower(F.substring("address", 1, 2)) == "0x"
    address = F.when(is_hex, F.lower("address")).otherwise(decimal_text_to_address("address"))
    return complete.select(
        "id", "name", "symbol", "decimals", address.alias("address"), "end_at"
    ).distinct()


def _listed_through(end_at) -> F.Column:
    """Last UTC day whose final second (23:59:59) is at or before ``end_at``."""
    return F.date_from_unix_date(
        F.floor((F.unix_seconds(end_at) - F.lit(SECONDS_PER_DAY - 1)) / SECONDS_PER_DAY).cast("int")
    )


def active_tokens(
    registry: DataFrame,
    start: str | _dt.date = "2024-01-01",
    end: str | _dt.date = "2024-04-11",
) -> DataFrame:
    """Registry tokens priced on each day of ``[start, end)``, honouring each token's end time."""
    last_window_day = to_date(end) - _dt.timedelta(days=1)
    last = F.least(
        F.coalesce(_listed_through(F.col("end_at")), date_lit(last_window_day)),
        date_lit(last_window_day),
    )
    rows = registry.select("id", "address", last.alias("last_day")).where(
        F.col("last_day") >= date_lit(start)
    )
    return (
        rows.select(
            F.explode(F.sequence(date_lit(start), F.col("last_day"))).alias("day"), "id", "address"
        )
        .distinct()
    )


def minute_prices(
    ticks: DataFrame,
    registry: DataFrame,
    spread_minutes: int = TICK_SPREAD_MINUTES,
    max_registry_rows: int = 100_000,
    with_tick_time: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Per ``(contract_address, minute)`` the price of the latest tick covering that minute.

    ``registry`` is a :func:`token_registry` result.  It is broadcast when it
    holds at most ``max_registry_rows`` rows and shuffled otherwise.  With
    ``with_tick_time`` the time of the chosen tick is kept as ``tick_ts``.
    """
    reg = registry.select(
        F.col("id").alias("token_id"), "address", "symbol", "decimals", "end_at"
    ).distinct()
    reg = broadcast_if_small(reg, max_registry_rows)
    listed = ticks.join(reg, "token_id").where(
        F.col("end_at").isNull()
        | (
            F.unix_seconds("end_at")
            >= F.unix_date(utc_day("ts")).cast("long") * SECONDS_PER_DAY + (SECONDS_PER_DAY - 1)
        )
    )
    spread = listed.select(
        F.col("address").alias("contract_address"),
        F.explode(F.sequence(F.lit(0), F.lit(spread_minutes - 1))).alias("k"),
        "ts",
        "price",
        "decimals",
        "symbol",
    ).select(
        "contract_address",
        F.timestamp_seconds(F.unix_seconds(minute_floor("ts")) + F.col("k") * 60).alias("minute"),
        F.struct("ts", "price", "decimals", "symbol").alias("tick"),
    )
    if keys is not None:
        spread = spread.join(keys, ["contract_address", "minute"], "left_semi")
    latest = spread.groupBy("contract_address", "minute").agg(F.max("tick").alias("tick"))
    extra = [F.col("tick.ts").alias("tick_ts")] if with_tick_time else []
    return latest.select(
        "minute",
        F.col("tick.price").alias("price"),
        F.col("tick.decimals").alias("decimals"),
        "contract_address",
        F.col("tick.symbol").alias("symbol"),
        utc_day("minute").alias("dt"),
        *extra,
    )


def minute_prices_at(
    ticks: DataFrame,
    registry: DataFrame,
    needed: DataFrame,
    spread_minutes: int = TICK_SPREAD_MINUTES,
    max_registry_rows: int = 100_000,
) -> DataFrame:
    """:func:`minute_prices` rows for the ``(contract_address, minute)`` keys of ``needed`` only.

    Each key gets exactly the row the full table has.  Tick copies are
    semi-joined to the keys before the per-minute aggregate, so pricing
    trades never shuffles or stores the whole minute table.
    """
    keys = needed.select("contract_address", "minute").where(
        F.col("contract_address").isNotNull() & F.col("minute").isNotNull()
    )
    return minute_prices(ticks, registry, spread_minutes, max_registry_rows, keys=keys)


def ticks_for_days(
    ticks: DataFrame, start: str | _dt.date, end: str | _dt.date, spread_minutes: int = TICK_SPREAD_MINUTES
) -> DataFrame:
    """Ticks that can cover a minute of ``[start, end)``: from ``spread - 1`` minutes before ``start``."""
    lo = F.timestamp_seconds(
        F.unix_date(date_lit(start)).cast("long") * SECONDS_PER_DAY - 60 * spread_minutes
    )
    hi = F.timestamp_seconds(F.unix_date(date_lit(end)).cast("long") * SECONDS_PER_DAY)
    return ticks.where((F.col("ts") >= lo) & (F.col("ts") < hi))


def price_coverage_gaps(ticks: DataFrame, max_gap_minutes: float = 10.0) -> DataFrame:
    """Consecutive ticks of a feed more than ``max_gap_minutes`` apart.

    Ticks are ordered within ``(feed, day)`` and the day boundaries are
    stitched with a second, per-feed pass over one row per day, so a busy
    feed never lands in a single task.
    """
    from pyspark.sql import Window

    limit_us = int(max_gap_minutes * 60_000_000)
    distinct = ticks.select("token_id", "ts").distinct().withColumn("day", utc_day("ts"))
    w = Window.partitionBy("token_id", "day").orderBy("ts")
    within = (
        distinct.select("token_id", "ts", F.lag("ts").over(w).alias("prev"))
        .where(F.col("prev").isNotNull())
        .select("token_id", F.col("prev").alias("gap_start"), F.col("ts").alias("gap_end"))
    )
    days = distinct.groupBy("token_id", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    wd = Window.partitionBy("token_id").orderBy("day")
    across = (
        days.select("token_id", "first", F.lag("last").over(wd).alias("prev_last"))
        .where(F.col("prev_last").isNotNull())
        .select("token_id", F.col("prev_last").alias("gap_start"), F.col("first").alias("gap_end"))
    )
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        within.unionByName(across)
        .where(gap_us > F.lit(limit_us))
        .select("token_id", "gap_start", "gap_end", (gap_us / F.lit(60_000_000.0)).alias("gap_minutes"))
    )
