"""Edge cases of the jobs: folders of part files, nothing late, long chains, odd text, missing times."""

import datetime as dt
import os

from blockmart.operators import land, market, metadata
from blockmart.plans import builds, jobs
from blockmart.sources.schemas import landed_schema
from blockmart.sources.sinks import upsert_by_key
from blockmart.sources.workspace import run_folder

DAY = dt.date(2024, 1, 2)


def land_logs(spark, path, rows, mode="append"):
    """Logs made up for the test, as (hash, index, load day) on ``DAY``."""
    landed = [(h, i, 1, "0xa", ["0xt"], "0x", DAY, dt.datetime(2024, 1, loaded)) for h, i, loaded in rows]
    names = ["transaction_hash", "log_index", "block_number", "address", "topics", "data", "dt", "loaded_at"]
    schema = landed_schema("chain_logs")
    frame = spark.createDataFrame([tuple(dict(zip(names, r, strict=True)).get(f.name) for f in schema.fields) for r in landed], schema)
    frame.coalesce(1).write.mode(mode).parquet(path)


def late_stats(spark, root):
    from blockmart.streaming import jobs as streams

    run = run_folder(spark, "late-test")
    main, late = (builds.table_for(spark, f"late_test_{x}", f"{run}/{x}") for x in ("main", "late"))
    streams.stream_late_arrivals(spark, root, "chain_logs", ["transaction_hash", "log_index"], main, late, f"{run}/state", files_per_trigger=1).awaitTermination()
    return [(r.total, r.late) for r in streams.late_arrival_stats({"chain_logs": (main, late)}).collect()]


def test_streams_read_folders_of_part_files_and_nothing_late(spark, scratch):
    land_logs(spark, f"{scratch}/chain_logs.parquet", [("0x1", 0, 2), ("0x2", 1, 2)])
    land_logs(spark, f"{scratch}/chain_logs_old.parquet", [("0x9", 0, 2)])
    assert late_stats(spark, scratch) == [(2, 0)]


def test_a_log_that_lands_again_late_counts_once(spark, scratch):
    land_logs(spark, f"{scratch}/chain_logs.parquet", [("0x1", 0, 2)])
    land_logs(spark, f"{scratch}/chain_logs.parquet", [("0x1", 0, 9), ("0x2", 0, 9)])
    assert sum(total for total, _ in late_stats(spark, scratch)) == 2


def test_new_files_are_seen_by_the_next_call(spark, scratch, small_root):
    for name in ("chain_blocks", "chain_transactions", "price_ticks"):
        os.symlink(f"{small_root}/{name}.parquet", f"{scratch}/{name}.parquet")
    land_logs(spark, f"{scratch}/chain_logs.parquet", [("0x1", 0, 2)])
    before = jobs.chain_data(spark, scratch)
    assert jobs.chain_data(spark, scratch) is before
    land_logs(spark, f"{scratch}/chain_logs.parquet", [("0x2", 0, 2)])
    assert jobs.chain_data(spark, scratch) is not before
    assert jobs.chain_data(spark, scratch).raw.chain_logs.count() == 2


def test_a_key_that_moves_to_another_day_leaves_one_row(spark):
    table = builds.table_for(spark, "moving_keys", f"{run_folder(spark, 'moving')}/t")
    schema = "hash string, loaded int, dt date"
    upsert_by_key(table, spark.createDataFrame([("a", 1, DAY), ("b", 1, DAY)], schema), ["hash"], ["loaded"])
    upsert_by_key(table, spark.createDataFrame([("a", 2, DAY + dt.timedelta(3))], schema), ["hash"], ["loaded"])
    assert sorted((r.hash, r.dt.day) for r in table.read().collect()) == [("a", 5), ("b", 2)]


def test_only_decimal_text_is_a_number(spark):
    texts = ["5d", "7f", " 3.0", "", "n/a", "1e1", "-2.9", None, "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(land.text_to_int("t")).collect()] == [None, None, 3, None, None, 10, -2, None, None]


def test_attributes_are_checked_one_by_one(spark):
    texts = ['[{"trait_type":"a","value":1}, 7]', '{"trait_type":"a","value":"x"}', '[{"trait_type":5,"value":"x"}]', '[{"trait_type":"b","value":null}]', "oops", None]
    latest = spark.createDataFrame([("0x", str(i), t) for i, t in enumerate(texts)], "contract_address string, token_id string, attributes string")
    assert [tuple(r) for r in metadata.metadata_traits(latest).collect()] == [("0x", "0", "a", "1")]


def test_trades_without_a_collection_have_a_floor(spark):
    at = dt.datetime(2024, 1, 2, 12)
    trades = spark.createDataFrame([(None, at, 1.0), (None, at, 3.0), ("0x", at, 2.0)], "nft_contract_address string, block_time timestamp, eth_amount double")
    assert {(r.nft_contract_address, r.trade_count) for r in market.daily_floor_prices(trades).collect()} == {(None, 2), ("0x", 1)}
