"""Small hand-built frames in the shapes the operators read.

All addresses, hashes and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from blockmart.config import DEFAULT

ZERO = DEFAULT.zero
WETH = DEFAULT.weth
FEE = DEFAULT.fee_wallet
PUNKS = DEFAULT.punk_market
USDC = "0x2a741d839e88a5f8ce58a12d553a9cccb2c1c618"


def addr(n: int) -> str:
    return "0x" + format(n, "040x")


def tx(n: int) -> str:
    return "0x" + format(n, "064x")


T0 = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
D0 = dt.date(2024, 3, 1)

CALLS_DDL = (
    "exchange_version int, call_tx_hash string, call_trace_address string, call_block_number bigint, "
    "call_block_time timestamp, call_success boolean, addrs array<string>, uints array<string>, "
    "calldata_buy binary, dt date"
)
TX_DDL = "hash string, from_address string, to_address string, value decimal(38,0)"
ERC721_DDL = (
    "contract_address string, evt_tx_hash string, evt_index int, evt_block_number bigint, "
    "evt_block_time timestamp, dt date, from_address string, to_address string, token_id string"
)
ERC1155_DDL = (
    "contract_address string, evt_tx_hash string, evt_index int, evt_block_number bigint, "
    "evt_block_time timestamp, dt date, operator string, from_address string, to_address string, "
    "token_id string, value string"
)
ERC20_DDL = (
    "contract_address string, evt_tx_hash string, evt_index int, evt_block_number bigint, "
    "evt_block_time timestamp, dt date, from_address string, to_address string, value string"
)
PUNK_DDL = (
    "event string, evt_tx_hash string, evt_index int, evt_block_number bigint, evt_block_time timestamp, "
    "dt date, token_id string, from_address string, to_address string, value string"
)
PRICES_DDL = "minute timestamp, price double, decimals int, contract_address string, symbol string, dt date"
TRADES_DDL = (
    "platform string, tx_hash string, block_time timestamp, dt date, nft_contract_address string, "
    "nft_token_id string, erc_standard string, number_of_items bigint, trade_type string, aggregator string, "
    "buyer string, seller string, currency_contract string, original_currency_contract string, "
    "currency_amount double, usd_amount double, eth_amount double"
)
MINTS_DDL = (
    "tx_hash string, nft_contract_address string, nft_token_id string, quantity decimal(38,0), "
    "evt_block_time timestamp, dt date, minter string, eth_mint_price double, usd_mint_price double, "
    "erc_standard string"
)


def addrs(exchange=1, buyer=2, buy_fee=FEE, target=4, currency=ZERO, seller=8, sell_fee=None):
    a = [addr(exchange), addr(buyer), addr(0), buy_fee, addr(target), addr(0), currency, addr(0), addr(seller)]
    a += [addr(0), sell_fee or addr(0), addr(0), addr(0), addr(0)]
    return a


def uints(amount: int):
    return ["0"] * 4 + [str(amount)] + ["0"] * 13


def call(tx_n, selector_hex, body=b"", amount=10**18, success=True, t=T0, **kw):
    data = bytes.fromhex(selector_hex) + body
    return (2, tx(tx_n), "", 100, t, success, addrs(**kw), uints(amount), data, t.date())


def trade(tx_n, token, buyer, seller, eth, t=T0, contract=None, usd=None):
    contract = contract or addr(500)
    return (
        "OpenSea", tx(tx_n), t, t.date(), contract, None if token is None else str(token), "erc721", 1,
        "Single Item Trade", None, buyer, seller, WETH, ZERO, eth, usd if usd is not None else
        (None if eth is None else eth * 2000.0), eth,
    )


def mint(tx_n, token, minter, eth, t=T0, contract=None, standard="erc721"):
    contract = contract or addr(500)
    usd = None if eth is None else eth * 2000.0
    return (tx(tx_n), contract, str(token), Decimal(1), t, t.date(), minter, eth, usd, standard)
