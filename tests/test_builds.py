import datetime as dt

from pyspark.sql import functions as F

from blockmart.operators.trades import NFT_TRADE_COLUMNS
from blockmart.plans import builds
from blockmart.plans.daily import MODELS, Model, daily_model_build
from blockmart.plans.pipeline import ChainData
from tests.conftest import rows


def test_backfill_replaces_only_the_window_and_is_idempotent(spark, small_root, scratch):
    data = ChainData(spark, small_root)
    table = builds.build_nft_trades(data, scratch + "/trades")
    before = rows(table.read(NFT_TRADE_COLUMNS))
    window = (dt.date(2024, 3, 1), dt.date(2024, 3, 8))
    # a changed recomputation of the window: only window rows may change, and a
    # window day with no rows must end up empty
    changed = data.nft_trades.withColumn("eth_amount", F.col("eth_amount") * 2).where(F.col("dt") != window[0])
    builds.backfill_trades(data, table, *window, trades=changed)
    after = rows(table.read(NFT_TRADE_COLUMNS))
    dt_pos = NFT_TRADE_COLUMNS.index("dt")
    outside = [r for r in before if not (window[0] <= r[dt_pos] < window[1])]
    assert [r for r in after if not (window[0] <= r[dt_pos] < window[1])] == outside
    assert not [r for r in after if r[dt_pos] == window[0]]
    builds.backfill_trades(data, table, *window, trades=changed)
    assert rows(table.read(NFT_TRADE_COLUMNS)) == after
    builds.backfill_trades(data, table, *window)
    assert rows(table.read(NFT_TRADE_COLUMNS)) == before


def test_staged_table_round_trip(spark, small_root, scratch):
    data = ChainData(spark, small_root)
    frame = data.transactions
    table = builds.build_staged(spark, "staged_tx", frame, scratch + "/staged")
    assert rows(table.read(frame.columns)) == rows(frame)


def test_daily_build_resumes_after_a_stop(spark, small_root, scratch):
    folder = scratch + "/daily"
    first = daily_model_build(ChainData(spark, small_root), folder, "run", MODELS[:3]).collect()
    assert [r.status for r in first] == ["built"] * 3
    second = {r.model: r for r in daily_model_build(ChainData(spark, small_root), folder, "run", MODELS[:6]).collect()}
    assert [second[m.name].status for m in MODELS[:6]] == ["already built"] * 3 + ["built"] * 3
    assert second["staged_transactions"].rows == first[0].rows


def test_daily_build_computes_a_model_once(spark, small_root, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    days = spark.sql("select date '2024-03-01' as dt, 1 as n union all select date '2024-03-02', 2").mapInArrow(counted, "dt date, n int")
    report = daily_model_build(ChainData(spark, small_root), scratch + "/once", "run", [Model("made_up", lambda _: days)]).collect()
    assert [r.rows for r in report] == [2] and computed.value == 2
