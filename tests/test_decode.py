import datetime as dt

from blockmart.config import DEFAULT, PUNK_ASSIGN_TOPIC, PUNK_BOUGHT_TOPIC, TRANSFER_SINGLE_TOPIC, TRANSFER_TOPIC
from blockmart.operators import decode
from tests.builders import addr, tx

LOGS_DDL = (
    "transaction_hash string, log_index int, block_number bigint, address string, topics array<string>, "
    "data string, dt date, loaded_at timestamp"
)
BLOCKS_DDL = "number bigint, hash string, parent_hash string, timestamp bigint, miner string, transaction_count int, dt date"
D = dt.date(2024, 3, 1)
L = dt.datetime(2024, 3, 1, 1, tzinfo=dt.timezone.utc)


def word(n: int) -> str:
    return format(n, "064x")


def topic_addr(n: int) -> str:
    return "0x" + "0" * 24 + format(n, "040x")


def _logs(spark, rows):
    return spark.createDataFrame(rows, LOGS_DDL)


def _blocks(spark):
    return spark.createDataFrame([(100, "0xb", "0xa", 1709251200, "0xm", 1, D), (100, "0xb", "0xa", 1709251200, "0xm", 1, D)], BLOCKS_DDL)


def test_erc721_decoding_with_odd_rows(spark):
    big = 2**255 + 7
    row = (tx(1), 3, 100, "0xABCDEF0000000000000000000000000000000001",
           [TRANSFER_TOPIC.upper().replace("0X", "0x"), topic_addr(1).upper().replace("0X", "0x"), topic_addr(2), "0x" + word(big)], "0x", D, L)
    repeated = row
    unknown_block = (tx(2), 0, 999, addr(5), [TRANSFER_TOPIC, topic_addr(0), topic_addr(3), "0x" + word(1)], "0x", D, L)
    three_topics = (tx(3), 0, 100, addr(5), [TRANSFER_TOPIC, topic_addr(1), topic_addr(2)], "0x" + word(10), D, L)
    other_event = (tx(4), 0, 100, addr(5), ["0x" + "ab" * 32, topic_addr(1), topic_addr(2), "0x" + word(1)], "0x", D, L)
    out = {(r.evt_tx_hash, r.evt_index): r for r in decode.decode_erc721_transfers(
        _logs(spark, [row, repeated, unknown_block, three_topics, other_event]), _blocks(spark)).collect()}
    assert sorted(out) == [(tx(1), 3), (tx(2), 0)]
    r = out[(tx(1), 3)]
    assert (r.contract_address, r.from_address, r.to_address, r.token_id) == (
        "0xabcdef0000000000000000000000000000000001", addr(1), addr(2), str(big))
    assert r.evt_block_time == dt.datetime(2024, 3, 1, 0, 0)
    assert out[(tx(2), 0)].evt_block_time is None and out[(tx(2), 0)].from_address == DEFAULT.zero


def test_erc20_erc1155_and_token_transfers(spark):
    rows = [
        (tx(1), 0, 100, addr(7), [TRANSFER_TOPIC, topic_addr(1), topic_addr(2)], "0x" + word(15000000), D, L),
        (tx(1), 1, 100, addr(7), [TRANSFER_TOPIC, topic_addr(1), topic_addr(2)], "0x", D, L),
        (tx(1), 2, 100, addr(8), [TRANSFER_SINGLE_TOPIC, topic_addr(9), DEFAULT.zero.replace("0x", "0x" + "0" * 24), topic_addr(2)],
         "0x" + word(2**70) + word(3), D, L),
        (tx(1), 3, 100, addr(8), [TRANSFER_TOPIC, topic_addr(1)], "0x", D, L),
        (tx(1), 4, 100, addr(9), [TRANSFER_TOPIC, topic_addr(1), topic_addr(2), "0x" + word(5)], "0x", D, L),
    ]
    logs = _logs(spark, rows)
    erc20 = {r.evt_index: r.value for r in decode.decode_erc20_transfers(logs, _blocks(spark)).collect()}
    assert erc20 == {0: "15000000", 1: None}
    e1155 = decode.decode_erc1155_transfers(logs, _blocks(spark)).first()
    assert (e1155.operator, e1155.from_address, e1155.token_id, e1155.value) == (addr(9), DEFAULT.zero, str(2**70), "3")
    tt = {r.log_index: (r.token_address, r.value) for r in decode.token_transfers(logs).collect()}
    assert tt == {0: (addr(7), "15000000"), 1: (addr(7), None), 4: (addr(9), "5")}
    words = {r.word: (r.token_id, r.over_64_bits) for r in decode.uint256_token_ids(logs).collect()}
    assert words == {word(2**70): (str(2**70), True), word(5): ("5", False)}


def test_punk_events(spark):
    market = DEFAULT.punk_market
    rows = [
        (tx(1), 0, 100, market.upper().replace("0X", "0x"), [PUNK_BOUGHT_TOPIC, "0x" + word(42), topic_addr(1), topic_addr(2)],
         "0x" + word(10**18), D, L),
        (tx(1), 1, 100, market, [PUNK_ASSIGN_TOPIC, topic_addr(3)], "0x" + word(7), D, L),
        (tx(1), 2, 100, addr(4), [PUNK_ASSIGN_TOPIC, topic_addr(3)], "0x" + word(8), D, L),
    ]
    out = {r.event: r for r in decode.decode_punk_events(_logs(spark, rows), _blocks(spark)).collect()}
    assert set(out) == {"bought", "assign"}
    b, a = out["bought"], out["assign"]
    assert (b.token_id, b.from_address, b.to_address, b.value) == ("42", addr(1), addr(2), str(10**18))
    assert (a.token_id, a.from_address, a.to_address, a.value) == ("7", None, addr(3), None)


def test_staged_event_logs_give_the_same_decoding(spark):
    rows = [
        (tx(1), 0, 100, addr(7), [TRANSFER_TOPIC, topic_addr(1), topic_addr(2), "0x" + word(2**80)], "0x", D, L),
        (tx(1), 0, 100, addr(7), [TRANSFER_TOPIC, topic_addr(1), topic_addr(2), "0x" + word(2**80)], "0x", D, L),
        (tx(2), 1, 999, addr(7), [TRANSFER_TOPIC, topic_addr(3), topic_addr(4), "0x" + word(9)], "0x", D, L),
    ]
    logs, blocks = _logs(spark, rows), _blocks(spark)
    direct = sorted(decode.decode_erc721_transfers(logs, blocks).collect())
    staged = sorted(decode.decode_erc721_transfers(decode.stage_event_logs(logs, blocks), None).collect())
    assert direct == staged and len(direct) == 2
