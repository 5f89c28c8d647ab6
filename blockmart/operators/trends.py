"""How the market develops: a price index from repeat sales, trader cohorts and wash-traded volume."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockmart.functions.timeutil import utc_day
from blockmart.operators.wallets import SECONDS_PER_DAY

TOKEN = ["nft_contract_address", "nft_token_id"]
INDEX_DDL = "week date, pairs long, price_index double"


def repeat_sales(trades: DataFrame) -> DataFrame:
    """Per pair of weeks: ``earlier, later, pairs, growth``, from neighbouring sales of the same token.

    ``growth`` sums the log ratio of the later to the earlier price.  Only priced sales of single items
    count, and only neighbouring sales that lie in different weeks (Monday to Sunday, UTC).
    """
    timed = F.col("nft_contract_address").isNotNull() & F.col("nft_token_id").isNotNull() & F.col("block_time").isNotNull()
    sales = trades.where(timed & (F.col("number_of_items") == 1) & (F.col("eth_amount") > 0)).select(
        *TOKEN, "block_time", "tx_hash", "eth_amount",
        F.date_sub(F.next_day(utc_day("block_time"), "Mon"), 7).alias("later"),
    )
    before = Window.partitionBy(*TOKEN).orderBy("block_time", "tx_hash", "eth_amount")
    pairs = sales.select(
        "later", F.lag("later").over(before).alias("earlier"),
        (F.log("eth_amount") - F.log(F.lag("eth_amount").over(before))).alias("growth"),
    )
    return pairs.where("earlier <> later").groupBy("earlier", "later").agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth"))


def _eliminated(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a positive definite system row by row; its size is a number of weeks."""
    rows = np.column_stack((matrix, right))
    for i in range(len(rows)):
        rows[i] /= rows[i, i]
        others = np.flatnonzero(rows[:, i])
        others = others[others != i]
        rows[others] -= rows[others, i, None] * rows[i]
    return rows[:, -1]


def index_levels(pairs: list[tuple[object, object, int, float]]) -> dict[object, float | None]:
    """The least-squares level of each week, 0 in the earliest; None for weeks that no pairs link to it."""
    weeks = sorted({w for earlier, later, *_ in pairs for w in (earlier, later)})
    around: dict[object, set] = {w: set() for w in weeks}
    for earlier, later, *_ in pairs:
        around[earlier].add(later)
        around[later].add(earlier)
    linked, waiting = {*weeks[:1]}, weeks[:1]
    while waiting:
        fresh = around[waiting.pop()] - linked
        linked |= fresh
        waiting.extend(fresh)
    place = {w: i for i, w in enumerate(w for w in weeks[1:] if w in linked)}
    matrix, right = np.zeros((len(place),) * 2), np.zeros(len(place))
    for earlier, later, n, growth in pairs:
        i, j = place.get(earlier), place.get(later)
        if j is not None:
            matrix[j, j] += n
            right[j] += growth
        if i is not None:
            matrix[i, i] += n
            right[i] -= growth
        if i is not None and j is not None:
            matrix[i, j] -= n
            matrix[j, i] -= n
    levels = _eliminated(matrix, right) if place else right
    return {w: 0.0 if w == weeks[0] else float(levels[place[w]]) if w in place else None for w in weeks}


def repeat_sales_index(trades: DataFrame) -> DataFrame:
    """Weekly price index from repeat sales, 100 in the earliest week: ``week, pairs, price_index``.

    Spark sums all pairs of sales per pair of weeks; only that table, whose size is bounded by the
    number of weeks squared, is solved on the driver.
    """
    found = [tuple(r) for r in repeat_sales(trades).collect()]
    levels = index_levels(found)
    counts = {w: sum(n for earlier, later, n, _ in found if w in (earlier, later)) for w in levels}
    rows = [(w, counts[w], None if level is None else 100 * math.exp(level)) for w, level in levels.items()]
    return trades.sparkSession.createDataFrame(rows, INDEX_DDL)


def trader_cohort_retention(trades: DataFrame) -> DataFrame:
    """Share of each first-trade month's wallets that trade in each later month, idle months included.

    Returns ``cohort_month, month, wallets, active, retention`` for every month from the cohort's own to
    the latest month with trades.
    """
    seen = trades.select(F.trunc("dt", "month").alias("month"), F.explode(F.array("buyer", "seller")).alias("wallet"))
    months = seen.where("wallet is not null and month is not null").groupBy("wallet").agg(F.collect_set("month").alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active"))
        .checkpoint()
    )
    # From here on there is one row per pair of months.
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("wallets"))
    last = active.agg(F.max("month")).first()[0]
    grid = cohorts.withColumn("month", F.explode(F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))))
    counted = grid.join(active, ["cohort_month", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0).cast("long")))
    return counted.select("cohort_month", "month", "wallets", "active", (F.col("active") / F.col("wallets")).alias("retention"))


def wash_candidates(trades: DataFrame, days: int = 7) -> DataFrame:
    """``trades`` with ``is_wash``: sold from A to B and back from B to A within ``days`` days, either leg.

    The sales of a token between two wallets are read in time order with the nearest sale the other way
    before and after each, so no pairs are built, however often two wallets trade.
    """
    pair = [*TOKEN, F.least("buyer", "seller"), F.greatest("buyer", "seller")]
    span = F.lit(int(days * SECONDS_PER_DAY * 1_000_000))
    forward = F.col("buyer") > F.col("seller")
    at = F.unix_micros("block_time")
    # Sales at the same microsecond are no round trip, so both frames leave the current time out.
    before = Window.partitionBy(*pair).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*pair).orderBy(at).rangeBetween(1, Window.unboundedFollowing)
    near = F.lit(False)
    for way in (forward, ~forward):
        last, following = F.max(F.when(way, at)).over(before), F.min(F.when(way, at)).over(after)
        near = near | (~way & F.coalesce((at - last <= span) | (following - at <= span), F.lit(False)))
    known = F.col("buyer") != F.col("seller")
    for c in (*TOKEN, "block_time"):
        known = known & F.col(c).isNotNull()
    return trades.withColumn("is_wash", F.coalesce(known, F.lit(False)) & F.coalesce(near, F.lit(False)))


def collection_wash_volume(trades: DataFrame) -> DataFrame:
    """Daily trades and ETH volume per collection and how much of them is in round trips.

    Returns ``nft_contract_address, dt, trades, wash_trades, volume_eth, wash_eth, wash_share``.
    """
    wash = F.col("is_wash")
    totals = wash_candidates(trades).groupBy("nft_contract_address", "dt").agg(
        F.count("*").alias("trades"), F.count(F.when(wash, 1)).alias("wash_trades"), F.sum("eth_amount").alias("volume_eth"),
        F.coalesce(F.sum(F.when(wash, F.col("eth_amount"))), F.lit(0.0)).alias("wash_eth"),
    )
    share = F.when(F.col("volume_eth") != 0, F.least(F.col("wash_eth") / F.col("volume_eth"), F.lit(1.0)))
    return totals.withColumn("wash_share", share)
