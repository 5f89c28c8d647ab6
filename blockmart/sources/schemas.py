"""Fixed schemas of the landed tables, for readers that must not infer (streams, landing files)."""

from __future__ import annotations

from pyspark.sql.types import StructType

LANDED_DDL = {
    "chain_blocks": "number bigint, hash string, parent_hash string, timestamp bigint, miner string, "
    "transaction_count int, dt date",
    "chain_transactions": "hash string, nonce bigint, block_number bigint, block_timestamp bigint, "
    "transaction_index int, from_address string, to_address string, value decimal(38,0), gas bigint, "
    "gas_price bigint, input string, receipt_status int, dt date, loaded_at timestamp",
    "chain_logs": "transaction_hash string, log_index int, block_number bigint, address string, "
    "topics array<string>, data string, dt date, loaded_at timestamp",
    "chain_traces": "transaction_hash string, trace_address string, block_number bigint, trace_type string, "
    "call_type string, from_address string, to_address string, value decimal(38,0), input string, "
    "output string, status int, error string, dt date",
    "match_calls": "exchange_version int, call_tx_hash string, call_trace_address string, "
    "call_block_number bigint, call_block_time timestamp, call_success boolean, addrs array<string>, "
    "uints array<string>, calldata_buy binary, dt date",
    "price_ticks": "token_id string, ts timestamp, price double",
    "token_list": "id string, name string, symbol string, decimals int, address string, end_at timestamp",
}


def landed_schema(name: str) -> StructType:
    return StructType.fromDDL(LANDED_DDL[name])
