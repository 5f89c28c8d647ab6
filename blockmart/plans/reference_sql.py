"""DuckDB reference SQL for the jobs, written independently of the Spark code.

Each constant computes one job's result over the landed tables registered as
views under their own names.  The tests run them in DuckDB and compare with
the Spark jobs.  256-bit words are decoded exactly with DuckDB's BIGNUM
(sixteen additions per hex digit); token-list entries whose address is given
as a decimal integer are left out of the price CTEs, because DuckDB cannot
render such integers as hex (trades never pay in those tokens).
"""

from __future__ import annotations

from blockmart.config import (
    DEFAULT,
    PUNK_ASSIGN_TOPIC,
    PUNK_BID_ENTERED_TOPIC,
    PUNK_BOUGHT_TOPIC,
    TRANSFER_SINGLE_TOPIC,
    TRANSFER_TOPIC,
)

ZERO = DEFAULT.zero
WETH = DEFAULT.weth
FEE = DEFAULT.fee_wallet
PUNKS = DEFAULT.punk_market
LAND = DEFAULT.land_collection


def _uint(hex_expr: str) -> str:
    """Exact decimal text of hex digits (no 0x); null for null or empty input."""
    acc16 = "+".join(["acc"] * 16)
    return (
        f"CASE WHEN ({hex_expr}) IS NULL OR ({hex_expr}) = '' THEN NULL ELSE "
        f"list_reduce(list_transform(string_split(lower({hex_expr}), ''), "
        f"lambda ch: ('0x' || ch)::INTEGER::BIGNUM), lambda acc, d: {acc16} + d)::VARCHAR END"
    )


def _word(data: str, i: int) -> str:
    return f"CASE WHEN length({data}) >= {2 + 64 * (i + 1)} THEN substr({data}, {3 + 64 * i}, 64) END"


def _addr(topic: str) -> str:
    return f"CASE WHEN {topic} IS NOT NULL THEN '0x' || lower(right({topic}, 40)) END"


def _day(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({epoch_seconds}) / 86400) AS INTEGER))"


def _minute(ts: str) -> str:
    return f"to_timestamp(floor(epoch({ts}) / 60) * 60)"


BLOCKS = "blocks AS (SELECT number, to_timestamp(min(timestamp)) AS block_time FROM chain_blocks GROUP BY number)"


def _events(condition: str) -> str:
    return (
        "SELECT DISTINCT ON (lower(transaction_hash), log_index) lower(transaction_hash) AS evt_tx_hash, "
        "log_index AS evt_index, block_number AS evt_block_number, lower(address) AS contract_address, "
        "list_transform(topics, lambda t: lower(t)) AS topics, lower(data) AS data, dt "
        f"FROM chain_logs WHERE {condition}"
    )


ERC721 = f"""erc721 AS (
  SELECT e.contract_address, e.evt_tx_hash, e.evt_index, e.evt_block_number, b.block_time AS evt_block_time, e.dt,
         {_addr("e.topics[2]")} AS from_address, {_addr("e.topics[3]")} AS to_address,
         {_uint("substr(e.topics[4], 3)")} AS token_id
  FROM ({_events(f"lower(topics[1]) = '{TRANSFER_TOPIC}' AND len(topics) = 4")}) e
  LEFT JOIN blocks b ON b.number = e.evt_block_number)"""

ERC20 = f"""erc20 AS (
  SELECT e.contract_address, e.evt_tx_hash, e.evt_index, e.evt_block_number, b.block_time AS evt_block_time, e.dt,
         {_addr("e.topics[2]")} AS from_address, {_addr("e.topics[3]")} AS to_address,
         {_uint(_word("e.data", 0))} AS value
  FROM ({_events(f"lower(topics[1]) = '{TRANSFER_TOPIC}' AND len(topics) = 3")}) e
  LEFT JOIN blocks b ON b.number = e.evt_block_number)"""

ERC1155 = f"""erc1155 AS (
  SELECT e.contract_address, e.evt_tx_hash, e.evt_index, e.evt_block_number, b.block_time AS evt_block_time, e.dt,
         {_addr("e.topics[2]")} AS operator, {_addr("e.topics[3]")} AS from_address, {_addr("e.topics[4]")} AS to_address,
         {_uint(_word("e.data", 0))} AS token_id, {_uint(_word("e.data", 1))} AS value
  FROM ({_events(f"lower(topics[1]) = '{TRANSFER_SINGLE_TOPIC}' AND len(topics) = 4")}) e
  LEFT JOIN blocks b ON b.number = e.evt_block_number)"""

PUNK = f"""punk AS (
  SELECT CASE e.topics[1] WHEN '{PUNK_BOUGHT_TOPIC}' THEN 'bought' WHEN '{PUNK_BID_ENTERED_TOPIC}' THEN 'bid' ELSE 'assign' END AS event,
         e.evt_tx_hash, e.evt_index, e.evt_block_number, b.block_time AS evt_block_time, e.dt,
         CASE WHEN e.topics[1] = '{PUNK_ASSIGN_TOPIC}' THEN {_uint(_word("e.data", 0))} ELSE {_uint("substr(e.topics[2], 3)")} END AS token_id,
         CASE WHEN e.topics[1] <> '{PUNK_ASSIGN_TOPIC}' THEN {_addr("e.topics[3]")} END AS from_address,
         CASE WHEN e.topics[1] = '{PUNK_BOUGHT_TOPIC}' THEN {_addr("e.topics[4]")}
              WHEN e.topics[1] = '{PUNK_ASSIGN_TOPIC}' THEN {_addr("e.topics[2]")} END AS to_address,
         CASE WHEN e.topics[1] <> '{PUNK_ASSIGN_TOPIC}' THEN {_uint(_word("e.data", 0))} END AS value
  FROM ({_events(f"lower(address) = '{PUNKS}' AND lower(topics[1]) IN ('{PUNK_BOUGHT_TOPIC}', '{PUNK_BID_ENTERED_TOPIC}', '{PUNK_ASSIGN_TOPIC}')")}) e
  LEFT JOIN blocks b ON b.number = e.evt_block_number)"""

TXS = """txs AS (
  SELECT DISTINCT ON (lower(hash)) lower(hash) AS tx_hash, lower(from_address) AS tx_from, lower(to_address) AS tx_to,
         CAST(value AS DECIMAL(38,0)) AS tx_value
  FROM chain_transactions)"""

PRICES = f"""registry AS (
  SELECT DISTINCT id, lower(address) AS address, symbol, decimals, end_at FROM token_list
  WHERE id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND decimals IS NOT NULL
    AND address IS NOT NULL AND lower(address) LIKE '0x%'),
candidates AS (
  SELECT r.address AS contract_address, to_timestamp(floor(epoch(t.ts) / 60) * 60 + k.k * 60) AS minute,
         t.ts, t.price, r.decimals, r.symbol
  FROM price_ticks t JOIN registry r ON r.id = t.token_id CROSS JOIN range(5) AS k(k)
  WHERE r.end_at IS NULL OR epoch(r.end_at) >= floor(epoch(t.ts) / 86400) * 86400 + 86399),
prices AS (
  SELECT contract_address, minute, max({{'ts': ts, 'price': price, 'decimals': decimals, 'symbol': symbol}}) AS best
  FROM candidates GROUP BY contract_address, minute),
px AS (SELECT contract_address, minute, best.price AS price, best.decimals AS decimals FROM prices),
weth AS (SELECT minute, price FROM px WHERE contract_address = '{WETH}')"""

MATCHES = f"""calls AS (
  SELECT DISTINCT ON (call_tx_hash, call_trace_address) *, lower(hex(calldata_buy)) AS hx
  FROM match_calls
  WHERE call_success AND (lower(addrs[4]) = '{FEE}' OR lower(addrs[11]) = '{FEE}')),
decoded AS (
  SELECT lower(call_tx_hash) AS tx_hash, call_block_number AS block_number, call_block_time AS block_time, dt,
         lower(addrs[1]) AS exchange_contract_address, lower(addrs[2]) AS buyer,
         '0x' || substr(hx, 97, 40) AS buyer_when_aggr, lower(addrs[9]) AS seller,
         lower(addrs[7]) AS original_currency_contract,
         CASE WHEN lower(addrs[7]) = '{ZERO}' THEN '{WETH}' ELSE lower(addrs[7]) END AS currency_contract,
         TRY_CAST(uints[5] AS DOUBLE) AS raw_amount,
         CASE WHEN substr(hx, 1, 8) = '68f0bcaa' THEN 'Bundle Trade' ELSE 'Single Item Trade' END AS trade_type,
         CASE WHEN substr(hx, 1, 8) IN ('fb16a595', '23b872dd') THEN 'erc721'
              WHEN substr(hx, 1, 8) IN ('96809f90', 'f242432a') THEN 'erc1155' END AS erc_standard,
         CASE WHEN substr(hx, 1, 8) IN ('fb16a595', '96809f90') THEN '0x' || substr(hx, 161, 40)
              ELSE lower(addrs[5]) END AS nft_contract_address,
         CASE WHEN substr(hx, 1, 8) IN ('fb16a595', '96809f90') THEN {_uint("substr(hx, 201, 64)")}
              WHEN substr(hx, 1, 8) IN ('23b872dd', 'f242432a') THEN {_uint("substr(hx, 137, 64)")} END AS token_id
  FROM calls),
matches AS (SELECT d.*, t.tx_from, t.tx_to FROM decoded d LEFT JOIN txs t USING (tx_hash))"""

EXCHANGE = f"""moves AS (
  SELECT evt_tx_hash, token_id, 1 AS is721, 0 AS is1155 FROM erc721 WHERE from_address <> '{ZERO}'
  UNION ALL SELECT evt_tx_hash, token_id, 0, 1 FROM erc1155 WHERE from_address <> '{ZERO}'),
per_token AS (SELECT evt_tx_hash, token_id, sum(is721) AS n721, sum(is1155) AS n1155 FROM moves GROUP BY ALL),
per_tx AS (SELECT evt_tx_hash, count(*) AS ntx FROM moves GROUP BY ALL),
aggs AS (SELECT DISTINCT lower(contract_address) AS a FROM aggregator_contracts),
counted AS (
  SELECT m.*, coalesce(pt.n721, 0) AS n721, coalesce(pt.n1155, 0) AS n1155, coalesce(x.ntx, 0) AS ntx,
         (ag.a IS NOT NULL) AS aggregated, {_minute("m.block_time")} AS minute
  FROM matches m
  LEFT JOIN per_token pt ON pt.evt_tx_hash = m.tx_hash AND pt.token_id = m.token_id
  LEFT JOIN per_tx x ON x.evt_tx_hash = m.tx_hash
  LEFT JOIN aggs ag ON ag.a = m.tx_to),
exchange AS (
  SELECT c.tx_hash, c.block_time, c.dt, c.nft_contract_address, c.token_id AS nft_token_id,
         CASE WHEN n1155 >= 1 THEN 'erc1155' WHEN n721 >= 1 THEN 'erc721' ELSE c.erc_standard END AS erc_standard,
         CASE WHEN NOT aggregated AND n721 > 1 THEN n721 WHEN NOT aggregated AND n1155 > 1 THEN n1155
              WHEN c.trade_type = 'Single Item Trade' THEN 1 ELSE ntx END AS number_of_items,
         CASE WHEN aggregated THEN 'Aggregator Trade' WHEN n721 = 1 OR n1155 = 1 THEN 'Single Item Trade'
              WHEN n721 > 1 OR n1155 > 1 THEN 'Bundle Trade' ELSE c.trade_type END AS trade_type,
         CASE WHEN aggregated THEN c.buyer_when_aggr ELSE c.buyer END AS buyer,
         c.seller, c.currency_contract, c.original_currency_contract,
         c.raw_amount / pow(10, p.decimals) AS currency_amount,
         c.raw_amount / pow(10, p.decimals) * p.price AS usd_amount,
         c.raw_amount / pow(10, p.decimals) * p.price / w.price AS eth_amount,
         c.tx_from, c.tx_to
  FROM counted c
  LEFT JOIN px p ON p.contract_address = c.currency_contract AND p.minute = c.minute
  LEFT JOIN weth w ON w.minute = c.minute)"""

PUNK_TRADES = f"""fallback AS (
  SELECT evt_tx_hash, from_address, arg_min(to_address, evt_index) AS fallback_to
  FROM erc20 WHERE contract_address = '{PUNKS}' GROUP BY ALL),
sales AS (
  SELECT p.*, p.from_address AS seller,
         CASE WHEN p.to_address = '{ZERO}' THEN f.fallback_to ELSE p.to_address END AS buyer
  FROM punk p LEFT JOIN fallback f USING (evt_tx_hash, from_address) WHERE p.event = 'bought'),
bids AS (SELECT token_id, from_address AS bidder, evt_block_time, value FROM punk WHERE event = 'bid'),
best_bid AS (
  SELECT evt_tx_hash, evt_index, bid FROM (
    SELECT s.evt_tx_hash, s.evt_index, b.value AS bid,
           row_number() OVER (PARTITION BY s.evt_tx_hash, s.evt_index
                              ORDER BY b.evt_block_time DESC, length(b.value) DESC, b.value DESC) AS rn
    FROM sales s JOIN bids b ON b.token_id = s.token_id AND b.bidder = s.buyer AND b.evt_block_time <= s.evt_block_time
    WHERE coalesce(s.value, '0') = '0')
  WHERE rn = 1),
items AS (SELECT evt_tx_hash, count(DISTINCT token_id) AS number_of_items FROM sales GROUP BY ALL),
named AS (SELECT lower(contract_address) AS a, name FROM aggregator_contracts),
punk_trades AS (
  SELECT s.evt_tx_hash AS tx_hash, s.evt_index, s.evt_block_time AS block_time, s.evt_block_number AS block_number, s.dt,
         s.token_id AS nft_token_id, s.buyer, s.seller, i.number_of_items,
         CASE WHEN i.number_of_items > 1 THEN 'Bundle Trade' ELSE 'Single Item Trade' END AS trade_type,
         CASE WHEN TRY_CAST(s.value AS DECIMAL(38,0)) > 0 THEN CAST(s.value AS DOUBLE) / 1e18
              ELSE coalesce(CAST(bb.bid AS DOUBLE) / 1e18, 0.0) END AS eth_amount,
         (CASE WHEN TRY_CAST(s.value AS DECIMAL(38,0)) > 0 THEN CAST(s.value AS DOUBLE) / 1e18
               ELSE coalesce(CAST(bb.bid AS DOUBLE) / 1e18, 0.0) END) * w.price AS usd_amount,
         n.name AS aggregator
  FROM sales s
  LEFT JOIN best_bid bb USING (evt_tx_hash, evt_index)
  LEFT JOIN items i USING (evt_tx_hash)
  LEFT JOIN txs t ON t.tx_hash = s.evt_tx_hash
  LEFT JOIN named n ON n.a = t.tx_to
  LEFT JOIN weth w ON w.minute = {_minute("s.evt_block_time")})"""

NFT_TRADES = f"""nft_trades AS (
  SELECT 'OpenSea' AS platform, e.tx_hash, e.block_time, e.dt, e.nft_contract_address, e.nft_token_id, e.erc_standard,
         e.number_of_items, e.trade_type, n.name AS aggregator, e.buyer, e.seller, e.currency_contract,
         e.original_currency_contract, e.currency_amount, e.usd_amount, e.eth_amount
  FROM exchange e LEFT JOIN named n ON n.a = e.tx_to
  UNION ALL
  SELECT 'LarvaLabs Contract', tx_hash, block_time, dt, '{PUNKS}', nft_token_id, 'erc20', number_of_items, trade_type,
         aggregator, buyer, seller, '{WETH}', '{ZERO}', eth_amount, usd_amount, eth_amount
  FROM punk_trades)"""

TRADE_CTES = ",\n".join([BLOCKS, ERC721, ERC1155, ERC20, PUNK, TXS, PRICES, MATCHES, EXCHANGE, PUNK_TRADES, NFT_TRADES])

MINTS = f"""mint721 AS (
  SELECT m.*, t.tx_from, t.tx_to, t.tx_value FROM erc721 m JOIN txs t ON t.tx_hash = m.evt_tx_hash
  WHERE m.from_address = '{ZERO}'),
refunds AS (
  SELECT r.tx, sum(r.value) AS refunds FROM (
    SELECT DISTINCT ON (lower(transaction_hash), trace_address) lower(transaction_hash) AS tx,
           lower(from_address) AS f, lower(to_address) AS t, CAST(value AS DECIMAL(38,0)) AS value
    FROM chain_traces WHERE status = 1 AND trace_type = 'call') r
  JOIN txs x ON x.tx_hash = r.tx AND r.f = x.tx_to AND r.t = x.tx_from
  GROUP BY r.tx),
n721 AS (SELECT evt_tx_hash, count(DISTINCT token_id) AS n FROM erc721 WHERE from_address = '{ZERO}' GROUP BY ALL),
erc721_mints AS (
  SELECT DISTINCT ON (m.evt_tx_hash, m.contract_address, m.token_id)
         m.evt_tx_hash AS tx_hash, m.contract_address AS nft_contract_address, m.token_id AS nft_token_id,
         CAST(1 AS DECIMAL(38,0)) AS quantity, m.evt_block_time, m.dt, m.to_address AS minter,
         CAST(m.tx_value - coalesce(r.refunds, 0) AS DOUBLE) / 1e18 / n.n AS eth_mint_price,
         CAST(m.tx_value - coalesce(r.refunds, 0) AS DOUBLE) / 1e18 / n.n * w.price AS usd_mint_price,
         'erc721' AS erc_standard
  FROM mint721 m JOIN n721 n USING (evt_tx_hash) LEFT JOIN refunds r ON r.tx = m.evt_tx_hash
  LEFT JOIN weth w ON w.minute = {_minute("m.evt_block_time")}),
n1155 AS (SELECT evt_tx_hash, count(DISTINCT token_id) AS n FROM erc1155 WHERE from_address = '{ZERO}' GROUP BY ALL),
erc1155_mints AS (
  SELECT m.evt_tx_hash AS tx_hash, m.evt_index, m.contract_address AS nft_contract_address, m.token_id AS nft_token_id,
         TRY_CAST(m.value AS DECIMAL(38,0)) AS quantity, m.evt_block_time, m.dt, m.to_address AS minter,
         CAST(t.tx_value AS DOUBLE) / 1e18 / n.n AS eth_mint_price,
         CAST(t.tx_value AS DOUBLE) / 1e18 / n.n * w.price AS usd_mint_price, 'erc1155' AS erc_standard
  FROM erc1155 m JOIN txs t ON t.tx_hash = m.evt_tx_hash JOIN n1155 n USING (evt_tx_hash)
  LEFT JOIN weth w ON w.minute = {_minute("m.evt_block_time")}
  WHERE m.from_address = '{ZERO}'),
nft_mints AS (
  SELECT tx_hash, nft_contract_address, nft_token_id, quantity, evt_block_time, dt, minter, eth_mint_price,
         usd_mint_price, erc_standard FROM erc721_mints
  UNION ALL SELECT tx_hash, nft_contract_address, nft_token_id, quantity, evt_block_time, dt, minter, eth_mint_price,
         usd_mint_price, erc_standard FROM erc1155_mints
  UNION ALL SELECT evt_tx_hash, '{PUNKS}', token_id, CAST(1 AS DECIMAL(38,0)), evt_block_time, dt, to_address, 0.0, 0.0,
         'erc20' FROM punk WHERE event = 'assign')"""

MARKET = f"""floors AS (
  SELECT nft_contract_address, {_day("epoch(block_time)")} AS day,
         quantile_cont(eth_amount, 0.05) AS floor_eth, count(*) AS trade_count
  FROM nft_trades WHERE eth_amount IS NOT NULL GROUP BY ALL),
holdings AS (
  SELECT nft_contract_address, nft_token_id, buyer AS holder, block_time, eth_amount, usd_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY nft_contract_address, nft_token_id
                                 ORDER BY block_time DESC, tx_hash DESC, buyer DESC NULLS LAST, eth_amount DESC NULLS LAST) AS rn
    FROM nft_trades WHERE nft_token_id IS NOT NULL)
  WHERE rn = 1),
contracts AS (
  SELECT DISTINCT lower(to_address) AS address FROM chain_traces
  WHERE trace_type = 'create' AND status = 1 AND to_address IS NOT NULL)"""

ALL_CTES = ",\n".join([TRADE_CTES, MINTS, MARKET])


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


DECODE_ERC721_TRANSFERS_SQL = _with(",\n".join([BLOCKS, ERC721]), "SELECT * FROM erc721")
DECODE_ERC20_TRANSFERS_SQL = _with(",\n".join([BLOCKS, ERC20]), "SELECT * FROM erc20")
DECODE_ERC1155_TRANSFERS_SQL = _with(",\n".join([BLOCKS, ERC1155]), "SELECT * FROM erc1155")
DECODE_PUNK_EVENTS_SQL = _with(",\n".join([BLOCKS, PUNK]), "SELECT * FROM punk")
EXCHANGE_MATCHES_SQL = _with(",\n".join([TXS, MATCHES]), "SELECT * FROM matches")
EXCHANGE_TRADES_SQL = _with(TRADE_CTES, "SELECT * FROM exchange")
PUNK_TRADES_SQL = _with(TRADE_CTES, "SELECT * FROM punk_trades")
NFT_TRADES_SQL = _with(TRADE_CTES, "SELECT * FROM nft_trades")
ERC721_MINTS_SQL = _with(ALL_CTES, "SELECT * FROM erc721_mints")
ERC1155_MINTS_SQL = _with(ALL_CTES, "SELECT * FROM erc1155_mints")
NFT_MINTS_SQL = _with(ALL_CTES, "SELECT * FROM nft_mints")
DAILY_FLOOR_PRICES_SQL = _with(ALL_CTES, "SELECT * FROM floors")
LATEST_HOLDINGS_SQL = _with(ALL_CTES, "SELECT * FROM holdings")
NFT_WHALES_SQL = _with(
    ALL_CTES,
    """SELECT holder AS address, 'NFT Millionaire' AS label, 'NFT Whale' AS label_type FROM holdings
WHERE holder IS NOT NULL AND holder NOT IN (SELECT address FROM contracts)
GROUP BY holder HAVING sum(usd_amount) > 1000000""",
)
SMART_TRADERS_SQL = _with(
    ALL_CTES,
    """SELECT address, 'Smart NFT Trader' AS label, 'Smart Money' AS label_type FROM (
  SELECT address, sum(flow) AS net FROM (
    SELECT seller AS address, eth_amount AS flow FROM nft_trades
    UNION ALL SELECT buyer, -eth_amount FROM nft_trades) legs
  WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM contracts)
  GROUP BY address ORDER BY net DESC NULLS LAST, address LIMIT 100)""",
)
COLLECTION_DAILY_STATS_SQL = _with(
    ALL_CTES,
    """SELECT t.nft_contract_address, t.dt, count(*) AS trade_count, sum(number_of_items) AS items,
       sum(eth_amount) AS volume_eth, sum(usd_amount) AS volume_usd, count(DISTINCT buyer) AS buyers,
       count(DISTINCT seller) AS sellers, any_value(f.floor_eth) AS floor_eth
FROM nft_trades t LEFT JOIN floors f ON f.nft_contract_address = t.nft_contract_address AND f.day = t.dt
GROUP BY t.nft_contract_address, t.dt""",
)
WALLET_REALIZED_PNL_SQL = _with(
    ALL_CTES,
    """SELECT wallet, nft_contract_address, count(*) FILTER (WHERE is_buy) AS buys, count(*) FILTER (WHERE NOT is_buy) AS sells,
       coalesce(sum(eth_amount) FILTER (WHERE is_buy), 0) AS spent_eth,
       coalesce(sum(eth_amount) FILTER (WHERE NOT is_buy), 0) AS received_eth,
       coalesce(sum(eth_amount) FILTER (WHERE NOT is_buy), 0) - coalesce(sum(eth_amount) FILTER (WHERE is_buy), 0) AS net_eth
FROM (SELECT buyer AS wallet, nft_contract_address, eth_amount, true AS is_buy FROM nft_trades
      UNION ALL SELECT seller, nft_contract_address, eth_amount, false FROM nft_trades) legs
WHERE wallet IS NOT NULL GROUP BY ALL""",
)
SMART_MINTERS_SQL = _with(
    ALL_CTES,
    """SELECT address, 'Smart NFT Minter' AS label, 'Smart Money' AS label_type FROM (
  SELECT m.minter AS address, sum(m.eth_mint_price) AS cost, sum(t.eth_amount - m.eth_mint_price) AS profit,
         count(DISTINCT m.nft_contract_address) AS collections
  FROM nft_mints m JOIN nft_trades t ON t.seller = m.minter AND t.nft_contract_address = m.nft_contract_address
       AND t.nft_token_id = m.nft_token_id
  WHERE m.dt >= DATE '2024-02-10' AND t.dt >= DATE '2024-02-10'
  GROUP BY m.minter)
WHERE collections >= 2 AND ((cost > 0 AND profit / cost >= 5) OR (cost = 0 AND profit > 0))
ORDER BY profit DESC NULLS LAST, address LIMIT 100""",
)
DAILY_BLOCK_RANGES_SQL = f"""SELECT {_day("timestamp")} AS day, min(number) AS first_block, max(number) AS last_block,
       count(DISTINCT number) AS block_count
FROM chain_blocks GROUP BY 1"""
BLOCK_TRANSACTION_COUNT_CHECK_SQL = """SELECT b.number, b.expected, coalesce(t.actual, 0) AS actual
FROM (SELECT number, max(transaction_count) AS expected FROM chain_blocks GROUP BY number) b
LEFT JOIN (SELECT block_number, count(DISTINCT lower(hash)) AS actual FROM chain_transactions GROUP BY block_number) t
  ON t.block_number = b.number
WHERE b.expected IS DISTINCT FROM coalesce(t.actual, 0)"""
LOGS_WITHOUT_TRANSACTION_SQL = """SELECT DISTINCT lower(transaction_hash) AS transaction_hash, log_index, block_number, dt
FROM chain_logs l
WHERE lower(transaction_hash) NOT IN (SELECT lower(hash) FROM chain_transactions)"""
CREATED_CONTRACTS_SQL = """SELECT address, c.creator, c.block_number, c.dt FROM (
  SELECT lower(to_address) AS address,
         min({'block_number': block_number, 'transaction_hash': lower(transaction_hash),
              'creator': lower(from_address), 'dt': dt}) AS c
  FROM chain_traces WHERE trace_type = 'create' AND status = 1 AND to_address IS NOT NULL GROUP BY 1)"""
TOKEN_DIMENSION_SQL = """SELECT contract_address,
       CASE WHEN length(regexp_replace(t.name, '^\\s+|\\s+$', '', 'g')) > 0
            THEN regexp_replace(t.name, '^\\s+|\\s+$', '', 'g') END AS name,
       t.symbol, t.decimals, t.standard
FROM (SELECT lower(contract_address) AS contract_address,
             max({'is_lower': contract_address = lower(contract_address), 'name': name, 'symbol': symbol,
                  'decimals': decimals, 'standard': standard}) AS t
      FROM token_contracts GROUP BY 1)"""
STAGE_TRANSACTIONS_SQL = f"""SELECT DISTINCT ON (lower(hash)) lower(hash) AS hash, block_number,
       to_timestamp(block_timestamp) AS block_time, lower(from_address) AS from_address, lower(to_address) AS to_address,
       CAST(value AS DECIMAL(38,0)) AS value, receipt_status, {_day("block_timestamp")} AS dt
FROM chain_transactions"""
LATEST_TOKEN_METADATA_SQL = """SELECT contract_address, token_id, name, contract_type, token_uri, attributes, synced_at, sync_count FROM (
  SELECT lower(token_address) AS contract_address, token_id, name, contract_type, token_uri, attributes, synced_at,
         count(*) OVER (PARTITION BY lower(token_address), token_id) AS sync_count,
         row_number() OVER (PARTITION BY lower(token_address), token_id
                            ORDER BY synced_at DESC, attributes DESC NULLS LAST, token_uri DESC NULLS LAST) AS rn
  FROM token_metadata)
WHERE rn = 1"""
PRICE_COVERAGE_GAPS_SQL = """SELECT token_id, prev AS gap_start, ts AS gap_end, (epoch(ts) - epoch(prev)) / 60.0 AS gap_minutes FROM (
  SELECT token_id, ts, lag(ts) OVER (PARTITION BY token_id ORDER BY ts) AS prev
  FROM (SELECT DISTINCT token_id, ts FROM price_ticks))
WHERE prev IS NOT NULL AND epoch(ts) - epoch(prev) > 600"""
CURRENT_OWNERS_SQL = _with(
    ",\n".join([BLOCKS, ERC721]),
    """SELECT contract_address, token_id, arg_max(to_address, (evt_block_number, evt_index)) AS owner,
       max(evt_block_number) AS acquired_block, count(*) AS transfers
FROM erc721 GROUP BY contract_address, token_id""",
)

LABEL_CTES = f"""{ALL_CTES},
whale_labels AS (
  SELECT holder AS address, 'NFT Millionaire' AS label, 'NFT Whale' AS label_type FROM holdings
  WHERE holder IS NOT NULL AND holder NOT IN (SELECT address FROM contracts)
  GROUP BY holder HAVING sum(usd_amount) > 1000000),
trader_labels AS (
  SELECT address, 'Smart NFT Trader' AS label, 'Smart Money' AS label_type FROM (
    SELECT address, sum(flow) AS net FROM (
      SELECT seller AS address, eth_amount AS flow FROM nft_trades
      UNION ALL SELECT buyer, -eth_amount FROM nft_trades) legs
    WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM contracts)
    GROUP BY address ORDER BY net DESC NULLS LAST, address LIMIT 100)),
acquisitions AS (
  SELECT nft_contract_address, nft_token_id, buyer AS holder, eth_amount AS cost, block_time, 1 AS is_purchase, tx_hash
  FROM nft_trades WHERE nft_token_id IS NOT NULL
  UNION ALL SELECT contract_address, token_id, to_address, 0.0, evt_block_time, 0, evt_tx_hash
  FROM erc721 WHERE from_address = '{ZERO}'),
held AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nft_contract_address, nft_token_id
                                                ORDER BY block_time DESC NULLS LAST, is_purchase DESC, tx_hash DESC) AS rn
                 FROM acquisitions) WHERE rn = 1),
last_floor AS (
  SELECT l.nft_contract_address, f.floor_eth
  FROM (SELECT nft_contract_address, max({_day('epoch(block_time)')}) AS day FROM nft_trades GROUP BY ALL) l
  LEFT JOIN floors f ON f.nft_contract_address = l.nft_contract_address AND f.day = l.day),
holder_labels AS (
  SELECT address, 'Smart NFT Holder' AS label, 'Smart Money' AS label_type FROM (
    SELECT h.holder AS address, sum(f.floor_eth - h.cost) AS gain
    FROM held h LEFT JOIN last_floor f USING (nft_contract_address)
    WHERE h.holder IS NOT NULL AND h.holder NOT IN (SELECT address FROM contracts)
    GROUP BY h.holder ORDER BY gain DESC NULLS LAST, address LIMIT 100)),
candidates_sw AS (
  SELECT DISTINCT buyer AS wallet FROM (
    SELECT t.buyer, t.dt FROM nft_trades t
    JOIN floors f ON f.nft_contract_address = t.nft_contract_address AND f.day = t.dt
    WHERE t.dt >= DATE '2024-03-08' AND t.buyer IS NOT NULL AND t.eth_amount <= f.floor_eth
    GROUP BY t.buyer, t.dt HAVING count(*) >= 5)),
sweeper_labels AS (
  SELECT b.buyer AS address, 'Smart NFT Sweeper' AS label, 'Smart Money' AS label_type
  FROM nft_trades b
  LEFT JOIN nft_trades s ON s.seller = b.buyer AND s.nft_contract_address = b.nft_contract_address
       AND s.nft_token_id = b.nft_token_id AND s.block_time > b.block_time AND s.dt >= DATE '2024-03-11'
  WHERE b.dt >= DATE '2024-03-08' AND b.buyer IN (SELECT wallet FROM candidates_sw)
  GROUP BY b.buyer HAVING sum(coalesce(s.eth_amount, 0) - coalesce(b.eth_amount, 0)) > 0),
minter_labels AS (
  SELECT address, 'Smart NFT Minter' AS label, 'Smart Money' AS label_type FROM (
    SELECT m.minter AS address, sum(m.eth_mint_price) AS cost, sum(t.eth_amount - m.eth_mint_price) AS profit,
           count(DISTINCT m.nft_contract_address) AS collections
    FROM nft_mints m JOIN nft_trades t ON t.seller = m.minter AND t.nft_contract_address = m.nft_contract_address
         AND t.nft_token_id = m.nft_token_id
    WHERE m.dt >= DATE '2024-02-10' AND t.dt >= DATE '2024-02-10'
    GROUP BY m.minter)
  WHERE collections >= 2 AND ((cost > 0 AND profit / cost >= 5) OR (cost = 0 AND profit > 0))
  ORDER BY profit DESC NULLS LAST, address LIMIT 100),
free AS (SELECT nft_contract_address FROM nft_mints WHERE dt >= DATE '2024-02-10' GROUP BY ALL HAVING sum(eth_mint_price) = 0),
window_trades AS (
  SELECT * FROM nft_trades WHERE dt >= DATE '2024-02-10' AND nft_contract_address IN (SELECT nft_contract_address FROM free)),
breakout_stats AS (
  SELECT v.nft_contract_address, v.volume, fl.max_floor
  FROM (SELECT nft_contract_address, sum(eth_amount) AS volume FROM window_trades GROUP BY ALL) v
  LEFT JOIN (SELECT nft_contract_address, max(f) AS max_floor FROM (
               SELECT nft_contract_address, dt, quantile_cont(eth_amount, 0.05) AS f FROM window_trades
               WHERE eth_amount IS NOT NULL GROUP BY ALL) GROUP BY ALL) fl USING (nft_contract_address)),
breakouts AS (
  SELECT nft_contract_address FROM breakout_stats,
       (SELECT quantile_cont(volume, 0.975) AS vt, quantile_cont(max_floor, 0.975) AS ft FROM breakout_stats) th
  WHERE volume >= vt AND max_floor >= ft),
breakout_minter_labels AS (
  SELECT address, 'Smart NFT Golden Dog Minter' AS label, 'Smart Money' AS label_type FROM (
    SELECT m.minter AS address, sum(t.eth_amount) AS profit, count(DISTINCT m.nft_contract_address) AS collections
    FROM nft_mints m JOIN nft_trades t ON t.seller = m.minter AND t.nft_contract_address = m.nft_contract_address
         AND t.nft_token_id = m.nft_token_id
    WHERE m.dt >= DATE '2024-02-10' AND t.dt >= DATE '2024-02-10'
      AND m.nft_contract_address IN (SELECT nft_contract_address FROM breakouts)
    GROUP BY m.minter)
  WHERE collections >= 2 AND profit > 0 ORDER BY profit DESC, address LIMIT 100)"""

SMART_HOLDERS_SQL = _with(LABEL_CTES, "SELECT * FROM holder_labels")
SMART_SWEEPERS_SQL = _with(LABEL_CTES, "SELECT * FROM sweeper_labels")
BREAKOUT_COLLECTIONS_SQL = _with(LABEL_CTES, "SELECT * FROM breakouts")
BREAKOUT_MINTERS_SQL = _with(LABEL_CTES, "SELECT * FROM breakout_minter_labels")
WALLET_LABELS_SQL = _with(
    LABEL_CTES,
    """SELECT * FROM whale_labels UNION ALL SELECT * FROM trader_labels UNION ALL SELECT * FROM holder_labels
UNION ALL SELECT * FROM sweeper_labels UNION ALL SELECT * FROM minter_labels UNION ALL SELECT * FROM breakout_minter_labels""",
)

LAND_CTES = f"""{LABEL_CTES},
lands_typed AS (
  SELECT l.token_id, l.image, l.category, l.sediment, l.environment, l.artifact, l.eastern, l.southern, l.western,
         l.northern, k.token_id AS koda_id, k.image AS koda_image, k.head AS koda_head, k.eyes AS koda_eyes,
         k.core AS koda_core, k.clothing AS koda_clothing, k.weapon AS koda_weapon,
         CAST(trunc(TRY_CAST(trim(l.environment_tier) AS DOUBLE)) AS INTEGER) AS environment_tier,
         CAST(trunc(TRY_CAST(trim(l.sediment_tier) AS DOUBLE)) AS INTEGER) AS sediment_tier,
         CAST(trunc(TRY_CAST(trim(l.eastern_tier) AS DOUBLE)) AS INTEGER) AS eastern_tier,
         CAST(trunc(TRY_CAST(trim(l.southern_tier) AS DOUBLE)) AS INTEGER) AS southern_tier,
         CAST(trunc(TRY_CAST(trim(l.western_tier) AS DOUBLE)) AS INTEGER) AS western_tier,
         CAST(trunc(TRY_CAST(trim(l.northern_tier) AS DOUBLE)) AS INTEGER) AS northern_tier,
         CAST(trunc(TRY_CAST(trim(l.plot) AS DOUBLE)) AS INTEGER) AS plot,
         l.artifact IS NOT NULL AS has_artifact, l.koda IS NOT NULL AS has_koda,
         coalesce(TRY_CAST(trim(k.token_id) AS DOUBLE) BETWEEN 9901 AND 9999, false) AS koda_is_mega,
         k.clothing IS NOT NULL AS koda_has_clothing, k.weapon IS NOT NULL AS koda_has_weapon
  FROM land_traits l LEFT JOIN koda_traits k ON k.token_id = l.koda),
traits AS (
  SELECT DISTINCT token_id, trait_type, trait FROM (
    UNPIVOT (SELECT token_id, category, artifact, sediment, environment, eastern, southern, western, northern,
                    koda_core, koda_head, koda_eyes, koda_clothing, koda_weapon FROM lands_typed)
    ON category, artifact, sediment, environment, eastern, southern, western, northern,
       koda_core, koda_head, koda_eyes, koda_clothing, koda_weapon
    INTO NAME trait_type VALUE trait)
  WHERE trait IS NOT NULL),
rarity AS (
  SELECT t.token_id, sum(ln(v.n * 1.0 / ty.n)) AS rarity_score
  FROM traits t
  JOIN (SELECT trait_type, trait, count(DISTINCT token_id) AS n FROM traits GROUP BY ALL) v USING (trait_type, trait)
  JOIN (SELECT trait_type, count(DISTINCT token_id) AS n FROM traits GROUP BY ALL) ty USING (trait_type)
  GROUP BY t.token_id),
land_trades AS (
  SELECT nft_token_id AS token_id, buyer, seller, dt, eth_amount, usd_amount FROM nft_trades
  WHERE nft_contract_address = '{LAND}' AND nft_token_id IS NOT NULL)"""

LAND_ATTRIBUTES_SQL = _with(LAND_CTES, "SELECT * FROM lands_typed")
TOKEN_TRAITS_SQL = _with(LAND_CTES, "SELECT * FROM traits")
RARITY_SCORES_SQL = _with(LAND_CTES, "SELECT * FROM rarity")
LAND_SUMMARY_SQL = _with(
    LAND_CTES,
    """SELECT round(avg(m), 2) AS all_avg_eth_amount, round(avg(m) FILTER (WHERE has_koda), 2) AS koda_avg_eth_amount,
       round(avg(m) FILTER (WHERE NOT has_koda), 2) AS without_koda_avg_eth_amount,
       count(DISTINCT token_id) AS all_item, count(DISTINCT token_id) FILTER (WHERE has_koda) AS koda_item,
       count(DISTINCT token_id) FILTER (WHERE NOT has_koda) AS without_koda_item
FROM (SELECT a.token_id, a.has_koda, t.m FROM lands_typed a
      LEFT JOIN (SELECT token_id, avg(eth_amount) AS m FROM land_trades GROUP BY ALL) t USING (token_id))""",
)
LAND_FLOWS_SQL = _with(
    LAND_CTES,
    """SELECT t.dt,
       coalesce(sum(t.usd_amount), 0) AS all_inflow_volume, coalesce(-sum(t.usd_amount), 0) AS all_outflow_volume,
       coalesce(sum(t.usd_amount) FILTER (WHERE t.buyer IN (SELECT address FROM holder_labels)), 0) AS smart_trader_inflow_volume,
       coalesce(-sum(t.usd_amount) FILTER (WHERE t.seller IN (SELECT address FROM holder_labels)), 0) AS smart_trader_outflow_volume,
       coalesce(sum(t.usd_amount) FILTER (WHERE t.buyer IN (SELECT address FROM whale_labels)), 0) AS whale_inflow_volume,
       coalesce(-sum(t.usd_amount) FILTER (WHERE t.seller IN (SELECT address FROM whale_labels)), 0) AS whale_outflow_volume
FROM nft_trades t WHERE t.nft_contract_address = '{LAND}' AND t.dt >= DATE '2024-03-11' GROUP BY t.dt""".replace(
        "{LAND}", LAND
    ),
)
LAND_TOKEN_STATS_SQL = _with(
    LAND_CTES,
    f"""SELECT h.nft_token_id, h.eth_amount AS latest_eth_amount, r.rarity_score, a.token_id, a.category, a.sediment,
       a.environment, a.artifact, a.koda_id, a.has_koda, a.koda_is_mega, a.plot
FROM holdings h LEFT JOIN rarity r ON r.token_id = h.nft_token_id LEFT JOIN lands_typed a ON a.token_id = h.nft_token_id
WHERE h.nft_contract_address = '{LAND}'""",
)
LAND_TRAIT_STATS_SQL = _with(
    LAND_CTES,
    """SELECT tt.trait, tt.trait_type, tt.total, coalesce(b.buyer_7d, 0) AS buyer_7d,
       coalesce(b.whale_buyer_7d, 0) AS whale_buyer_7d, a.avg_eth, f.floor_price_eth
FROM (SELECT trait_type, trait, count(DISTINCT token_id) AS total FROM traits GROUP BY ALL) tt
LEFT JOIN (SELECT x.trait_type, x.trait, count(DISTINCT l.buyer) AS buyer_7d,
                  count(DISTINCT l.buyer) FILTER (WHERE l.buyer IN (SELECT address FROM whale_labels)) AS whale_buyer_7d
           FROM land_trades l JOIN traits x USING (token_id) WHERE l.dt >= DATE '2024-04-03' GROUP BY ALL) b
  USING (trait_type, trait)
LEFT JOIN (SELECT x.trait_type, x.trait, avg(m.m) AS avg_eth
           FROM (SELECT token_id, avg(eth_amount) AS m FROM land_trades GROUP BY ALL) m JOIN traits x USING (token_id)
           GROUP BY ALL) a USING (trait_type, trait)
LEFT JOIN (SELECT x.trait_type, x.trait, quantile_cont(l.eth_amount, 0.05) AS floor_price_eth
           FROM land_trades l JOIN traits x USING (token_id) WHERE l.dt = DATE '2024-04-08' AND l.eth_amount IS NOT NULL
           GROUP BY ALL) f USING (trait_type, trait)""",
)
TRAIT_FLOOR_BY_DAY_SQL = _with(
    LAND_CTES,
    """SELECT x.trait_type, x.trait, l.dt AS day, quantile_cont(l.eth_amount, 0.05) AS floor_eth, count(*) AS trade_count
FROM land_trades l JOIN traits x USING (token_id) WHERE l.eth_amount IS NOT NULL GROUP BY ALL""",
)
WALLET_ACTIVITY_SQL = _with(
    ALL_CTES,
    """SELECT address, count(*) FILTER (WHERE kind = 'buy') AS buys, count(*) FILTER (WHERE kind = 'sell') AS sells,
       count(*) FILTER (WHERE kind = 'mint') AS mints, min(t) AS first_seen, max(t) AS last_seen
FROM (SELECT buyer AS address, 'buy' AS kind, block_time AS t FROM nft_trades
      UNION ALL SELECT seller, 'sell', block_time FROM nft_trades
      UNION ALL SELECT minter, 'mint', evt_block_time FROM nft_mints) e
WHERE address IS NOT NULL GROUP BY address""",
)
COLLECTION_TOP_BUYERS_SQL = _with(
    ALL_CTES,
    """SELECT nft_contract_address, CAST(rank AS INTEGER) AS rank, buyer, spent_eth, buys FROM (
  SELECT nft_contract_address, buyer, sum(eth_amount) AS spent_eth, count(*) AS buys,
         row_number() OVER (PARTITION BY nft_contract_address ORDER BY sum(eth_amount) DESC, buyer) AS rank
  FROM nft_trades WHERE eth_amount IS NOT NULL GROUP BY nft_contract_address, buyer)
WHERE rank <= 10""",
)
COLLECTION_MINT_STATS_SQL = _with(
    ALL_CTES,
    """SELECT nft_contract_address, dt, count(*) AS mints, CAST(sum(quantity) AS DECIMAL(38,0)) AS quantity,
       count(DISTINCT minter) AS minters, sum(eth_mint_price) AS eth_spent,
       count(*) FILTER (WHERE eth_mint_price = 0) AS free_mints
FROM nft_mints GROUP BY ALL""",
)
CURRENCY_MIX_DAILY_SQL = _with(
    ALL_CTES,
    """SELECT dt, original_currency_contract, count(*) AS trades, sum(currency_amount) AS amount,
       sum(usd_amount) AS volume_usd, sum(eth_amount) AS volume_eth
FROM nft_trades GROUP BY ALL""",
)
AGGREGATOR_SHARE_DAILY_SQL = _with(
    ALL_CTES,
    """SELECT dt, aggregator, trades, volume_usd, trades * 1.0 / sum(trades) OVER (PARTITION BY dt) AS share FROM (
  SELECT e.dt, coalesce(n.name, 'none') AS aggregator, count(*) AS trades, sum(e.usd_amount) AS volume_usd
  FROM exchange e LEFT JOIN named n ON n.a = e.tx_to GROUP BY ALL)""",
)
ERC20_DAILY_VOLUMES_SQL = _with(
    ",\n".join([BLOCKS, ERC20]),
    """SELECT e.contract_address, e.dt, count(*) AS transfers, count(DISTINCT e.from_address) AS senders,
       sum(CAST(e.value AS DOUBLE) / pow(10, d.decimals)) AS amount
FROM erc20 e LEFT JOIN (""" + TOKEN_DIMENSION_SQL + """) d USING (contract_address)
GROUP BY ALL""",
)
HOLDING_PERIODS_SQL = _with(
    ALL_CTES,
    """SELECT s.tx_hash AS sale_tx_hash, s.nft_contract_address, s.nft_token_id, s.seller, p.block_time AS bought_at,
       s.block_time AS sold_at, (epoch(s.block_time) - epoch(p.block_time)) / 86400.0 AS held_days,
       s.eth_amount - p.eth_amount AS gain_eth
FROM nft_trades s
JOIN LATERAL (SELECT * FROM nft_trades p WHERE p.nft_contract_address = s.nft_contract_address
              AND p.nft_token_id = s.nft_token_id AND p.buyer = s.seller AND p.block_time < s.block_time
              ORDER BY p.block_time DESC, p.tx_hash DESC LIMIT 1) p ON true
WHERE s.nft_token_id IS NOT NULL""",
)
ROUND_TRIP_TRADES_SQL = _with(
    ALL_CTES,
    """SELECT f.tx_hash AS first_tx_hash, b.tx_hash AS back_tx_hash, f.nft_contract_address, f.nft_token_id,
       f.seller AS wallet_a, f.buyer AS wallet_b, f.eth_amount AS first_eth, b.eth_amount AS back_eth
FROM nft_trades f JOIN nft_trades b
  ON b.nft_contract_address = f.nft_contract_address AND b.nft_token_id = f.nft_token_id
 AND b.seller = f.buyer AND b.buyer = f.seller AND b.block_time > f.block_time
 AND b.block_time <= f.block_time + INTERVAL 7 DAY
WHERE f.nft_token_id IS NOT NULL AND f.buyer <> f.seller""",
)
METADATA_TRAIT_RARITY_SQL = _with(
    "latest AS (" + LATEST_TOKEN_METADATA_SQL + """),
mtraits AS (
  SELECT DISTINCT contract_address, token_id, json_extract_string(j, 'trait_type') AS trait_type,
         json_extract_string(j, 'value') AS value
  FROM (SELECT contract_address, token_id, unnest(from_json(attributes, '["json"]')) AS j
        FROM latest WHERE json_valid(attributes) AND json_type(attributes) = 'ARRAY')
  WHERE json_type(json_extract(j, 'trait_type')) = 'VARCHAR'
    AND json_extract(j, 'value') IS NOT NULL AND json_type(json_extract(j, 'value')) <> 'NULL')""",
    """SELECT t.contract_address, t.token_id, count(*) AS traits, sum(ln(v.n * 1.0 / ty.n)) AS rarity_score
FROM mtraits t
JOIN (SELECT contract_address, trait_type, value, count(DISTINCT token_id) AS n FROM mtraits GROUP BY ALL) v
  USING (contract_address, trait_type, value)
JOIN (SELECT contract_address, trait_type, count(DISTINCT token_id) AS n FROM mtraits GROUP BY ALL) ty
  USING (contract_address, trait_type)
GROUP BY t.contract_address, t.token_id""",
)
NFT_COLLECTIONS_SQL = "SELECT contract_address, name, symbol, standard FROM (" + TOKEN_DIMENSION_SQL + ") WHERE standard IN ('erc721', 'erc1155')"
NFT_TOKEN_METADATA_SQL = """SELECT lower(token_address) AS contract_address, token_id, amount, token_hash, block_number_minted,
       contract_type, name, symbol, token_uri, attributes, synced_at FROM token_metadata"""


REFERENCE_SQL = {
    "land_attributes": LAND_ATTRIBUTES_SQL,
    "token_traits": TOKEN_TRAITS_SQL,
    "rarity_scores": RARITY_SCORES_SQL,
    "land_summary": LAND_SUMMARY_SQL,
    "land_flows": LAND_FLOWS_SQL,
    "land_token_stats": LAND_TOKEN_STATS_SQL,
    "land_trait_stats": LAND_TRAIT_STATS_SQL,
    "trait_floor_by_day": TRAIT_FLOOR_BY_DAY_SQL,
    "wallet_activity": WALLET_ACTIVITY_SQL,
    "collection_top_buyers": COLLECTION_TOP_BUYERS_SQL,
    "collection_mint_stats": COLLECTION_MINT_STATS_SQL,
    "currency_mix_daily": CURRENCY_MIX_DAILY_SQL,
    "aggregator_share_daily": AGGREGATOR_SHARE_DAILY_SQL,
    "erc20_daily_volumes": ERC20_DAILY_VOLUMES_SQL,
    "holding_periods": HOLDING_PERIODS_SQL,
    "round_trip_trades": ROUND_TRIP_TRADES_SQL,
    "metadata_trait_rarity": METADATA_TRAIT_RARITY_SQL,
    "nft_collections": NFT_COLLECTIONS_SQL,
    "nft_token_metadata": NFT_TOKEN_METADATA_SQL,
    "smart_holders": SMART_HOLDERS_SQL,
    "smart_sweepers": SMART_SWEEPERS_SQL,
    "breakout_collections": BREAKOUT_COLLECTIONS_SQL,
    "breakout_minters": BREAKOUT_MINTERS_SQL,
    "wallet_labels": WALLET_LABELS_SQL,
    "decode_erc721_transfers": DECODE_ERC721_TRANSFERS_SQL,
    "decode_erc20_transfers": DECODE_ERC20_TRANSFERS_SQL,
    "decode_erc1155_transfers": DECODE_ERC1155_TRANSFERS_SQL,
    "decode_punk_events": DECODE_PUNK_EVENTS_SQL,
    "exchange_matches": EXCHANGE_MATCHES_SQL,
    "exchange_trades": EXCHANGE_TRADES_SQL,
    "punk_trades": PUNK_TRADES_SQL,
    "nft_trades": NFT_TRADES_SQL,
    "erc721_mints": ERC721_MINTS_SQL,
    "erc1155_mints": ERC1155_MINTS_SQL,
    "nft_mints": NFT_MINTS_SQL,
    "daily_floor_prices": DAILY_FLOOR_PRICES_SQL,
    "latest_holdings": LATEST_HOLDINGS_SQL,
    "nft_whales": NFT_WHALES_SQL,
    "smart_traders": SMART_TRADERS_SQL,
    "smart_minters": SMART_MINTERS_SQL,
    "collection_daily_stats": COLLECTION_DAILY_STATS_SQL,
    "wallet_realized_pnl": WALLET_REALIZED_PNL_SQL,
    "daily_block_ranges": DAILY_BLOCK_RANGES_SQL,
    "block_transaction_count_check": BLOCK_TRANSACTION_COUNT_CHECK_SQL,
    "logs_without_transaction": LOGS_WITHOUT_TRANSACTION_SQL,
    "created_contracts": CREATED_CONTRACTS_SQL,
    "token_dimension": TOKEN_DIMENSION_SQL,
    "stage_transactions": STAGE_TRANSACTIONS_SQL,
    "latest_token_metadata": LATEST_TOKEN_METADATA_SQL,
    "price_coverage_gaps": PRICE_COVERAGE_GAPS_SQL,
    "current_owners": CURRENT_OWNERS_SQL,
}
