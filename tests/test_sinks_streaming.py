import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blockmart.operators import decode
from blockmart.sources.sinks import DayPartitionedTable, build_days, upsert_by_key
from blockmart.streaming import jobs as streams
from tests.conftest import rows

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
DDL = "k string, v long, dt date"


def _table(spark, scratch, name):
    return DayPartitionedTable(spark, f"{name}_{abs(hash(scratch)) % 10**8}", os.path.join(scratch, name))


def test_replace_days_touches_only_its_days(spark, scratch):
    t = _table(spark, scratch, "days")
    t.replace_days(spark.createDataFrame([("a", 1, D1), ("b", 2, D2), ("c", 3, D3)], DDL), [D1, D2, D3])
    window_rows = spark.createDataFrame([("b", 20, D2)], DDL)
    t.replace_days(window_rows, [D1, D2])
    assert rows(t.read(), "k", "v", "dt") == [("b", 20, D2), ("c", 3, D3)]
    t.replace_days(window_rows, [D1, D2])
    assert rows(t.read(), "k", "v", "dt") == [("b", 20, D2), ("c", 3, D3)]


def test_days_of_a_new_table_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    data = spark.createDataFrame([("a", 1, D1), ("b", 2, D2)], DDL).mapInArrow(counted, DDL)
    t = _table(spark, scratch, "once")
    t.replace_days(data, [D1, D2, D3])
    assert computed.value == 2 and rows(t.read(), "k", "v", "dt") == [("a", 1, D1), ("b", 2, D2)]


def test_build_days_resumes_unfinished_days(spark, scratch):
    t = _table(spark, scratch, "resume")
    calls = []
    data = spark.createDataFrame([("a", 1, D1), ("b", 2, D2), ("c", 3, D3)], DDL)

    def compute(chunk):
        calls.append(list(chunk))
        if D3 in chunk and len(calls) == 2:
            raise RuntimeError("stopped")
        return data.where(F.col("dt").isin(chunk))

    with pytest.raises(RuntimeError):
        build_days(t, compute, [D1, D2, D3], "run-1", chunk_days=2)
    built = build_days(t, compute, [D1, D2, D3], "run-1", chunk_days=2)
    assert built == [D3]
    assert rows(t.read(), "k", "v", "dt") == [("a", 1, D1), ("b", 2, D2), ("c", 3, D3)]


def test_upsert_is_idempotent_and_batch_independent(spark, scratch):
    ddl = "k string, v long, ts long, dt date"
    batch = [("a", 1, 5, D1), ("a", 2, 7, D1), ("b", 3, 1, D2), ("b", 4, 0, D2), ("c", 5, 2, D3)]
    whole = _table(spark, scratch, "whole")
    upsert_by_key(whole, spark.createDataFrame(batch, ddl), ["k"], ["ts"])
    split = _table(spark, scratch, "split")
    for part in (batch[3:], batch[:2], batch[2:3], batch[:2]):
        upsert_by_key(split, spark.createDataFrame(part, ddl), ["k"], ["ts"])
    want = [("a", 2, 7, D1), ("b", 3, 1, D2), ("c", 5, 2, D3)]
    assert rows(whole.read(), "k", "v", "ts", "dt") == want
    assert rows(split.read(), "k", "v", "ts", "dt") == want


def test_erc721_stream_is_exactly_once_across_restarts(spark, small_root, scratch):
    logs = pq.read_table(os.path.join(small_root, "chain_logs.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    n = logs.num_rows
    pq.write_table(logs.slice(0, n // 2), os.path.join(landing, "chain_logs_1.parquet"))
    pq.write_table(logs.slice(n // 3, n - n // 3), os.path.join(landing, "chain_logs_2.parquet"))
    blocks = spark.read.parquet(os.path.join(small_root, "chain_blocks.parquet"))
    table = _table(spark, scratch, "erc721_stream")
    checkpoint = os.path.join(scratch, "ckpt")
    streams.stream_erc721_transfers(spark, landing, blocks, table, checkpoint, files_per_trigger=1).awaitTermination()
    # a later file repeats rows already stored (a re-export); then the stream restarts
    pq.write_table(pa.concat_tables([logs.slice(n - n // 3), logs.slice(0, n // 4)]), os.path.join(landing, "chain_logs_3.parquet"))
    streams.stream_erc721_transfers(spark, landing, blocks, table, checkpoint).awaitTermination()
    want = decode.decode_erc721_transfers(spark.read.parquet(os.path.join(small_root, "chain_logs.parquet")), blocks)
    assert rows(table.read(streams.ERC721_COLUMNS)) == rows(want.select(*streams.ERC721_COLUMNS))


def test_minute_price_stream_ignores_arrival_order(spark, scratch):
    landing = os.path.join(scratch, "ticks")
    os.makedirs(landing)
    t = dt.datetime(2024, 1, 1, 10, 0, 30, tzinfo=dt.timezone.utc)
    schema = pa.schema([("token_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC")), ("price", pa.float64())])
    later = pa.table({"token_id": ["w"], "ts": [t + dt.timedelta(minutes=2)], "price": [2.0]}, schema=schema)
    earlier = pa.table({"token_id": ["w"], "ts": [t], "price": [1.0]}, schema=schema)
    pq.write_table(later, os.path.join(landing, "price_ticks_1.parquet"))
    reg = spark.createDataFrame([("w", "W", "WETH", 18, "0x" + "e" * 40, None)],
                                "id string, name string, symbol string, decimals int, address string, end_at timestamp")
    table = _table(spark, scratch, "prices_stream")
    ckpt = os.path.join(scratch, "pckpt")
    streams.stream_minute_prices(spark, landing, reg, table, ckpt).awaitTermination()
    pq.write_table(earlier, os.path.join(landing, "price_ticks_2.parquet"))
    streams.stream_minute_prices(spark, landing, reg, table, ckpt).awaitTermination()
    got = sorted((r.minute.strftime("%H:%M"), r.price) for r in table.read().collect())
    assert got == [("10:00", 1.0), ("10:01", 1.0), ("10:02", 2.0), ("10:03", 2.0), ("10:04", 2.0),
                   ("10:05", 2.0), ("10:06", 2.0)]
