"""Plan-shape checks: pruning and pushdown reach the scans, no row-at-a-time Python, no cartesian joins."""

import re

import pytest

from blockmart.operators import decode
from blockmart.plans.pipeline import ChainData
from blockmart.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def lazy(spark, small_root):
    return ChainData(spark, small_root, materialize=False)


def test_log_scan_prunes_columns_and_filters_before_the_shuffle(lazy):
    plan = _plan(lazy.event_logs)
    log_scan = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*DataFilters: \[([^\n]*)chain_logs", plan)
    assert log_scan, plan
    columns, filters = log_scan[0]
    assert "loaded_at" not in columns
    assert "topics" in filters and "0xddf252ad" in filters
    block_scan = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*chain_blocks[^\n]*PushedFilters: \[([^\]]*)\]", plan)
    assert block_scan and block_scan[0][0].count("#") == 2 and "IsNotNull(number)" in block_scan[0][1]


@pytest.mark.parametrize("name", ["nft_trades", "breakout_collections", "latest_holdings"])
def test_no_cartesian_joins_and_no_row_python(lazy, name):
    plan = _plan(getattr(lazy, name))
    assert "CartesianProduct" not in plan
    # a semi join on a constant key becomes an existence check against one row; that is allowed
    assert not re.search(r"BroadcastNestedLoopJoin Build\w+, (Inner|Cross|LeftOuter|RightOuter|FullOuter)", plan)
    assert "BatchEvalPython" not in plan


def test_match_call_inputs_are_lowered_once(spark, small_root):
    raw = Tables(spark, small_root)
    plan = decode.decode_match_calls_from_traces(raw.chain_traces, raw.chain_blocks, raw.chain_transactions)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("lower(input") == 1
