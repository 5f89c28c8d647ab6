"""Jobs: one function per published result, each taking ``(spark, root)``.

``root`` is the folder holding the landed tables (one Parquet dataset per
table name).  Each job returns a lazy DataFrame; callers write or collect it.
Within one Spark application, jobs over the same root share the checkpointed
intermediates of one :class:`ChainData` (minute prices, decoded transfers,
trades, mints), just as the daily build stores them once for every mart.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmart.functions.timeutil import utc_day
from blockmart.operators import balances, decode, labels, land, market, metadata, prices, staging, trends, wallets
from blockmart.operators.mints import MINT_COLUMNS
from blockmart.operators.trades import NFT_TRADE_COLUMNS
from blockmart.plans import builds, exports
from blockmart.plans.pipeline import ChainData
from blockmart.sources.sinks import DayPartitionedTable, day_range
from blockmart.sources.tables import Tables, folder_state
from blockmart.sources.workspace import checkpoint_root, run_folder
from blockmart.streaming import jobs as streams

_SHARED: dict[tuple[str, str], tuple[tuple, ChainData]] = {}

#: A tick also prices the four minutes after its own, which may lie on the next day.
LAST_MINUTE = "INTERVAL 4 MINUTES"

BACKFILL_COLUMNS = [
    "platform", "tx_hash", "block_time", "dt", "nft_contract_address", "nft_token_id",
    "buyer", "seller", "eth_amount", "usd_amount",
]


def forget_shared(spark: SparkSession) -> None:
    """Drop this application's shared intermediates (for example after new files land)."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _SHARED if k[0] == app]:
        del _SHARED[key]


def chain_data(spark: SparkSession, root: str) -> ChainData:
    """The shared :class:`ChainData` of this application and root folder, anew once files there change."""
    key = (spark.sparkContext.applicationId, root)
    state = folder_state(spark, root)
    if key not in _SHARED or _SHARED[key][0] != state:
        _SHARED[key] = (state, ChainData(spark, root))
    return _SHARED[key][1]


def run_of(spark: SparkSession, root: str, *parameters: object) -> str:
    """Names a build by its landed files and parameters: only a repeat of the same build resumes it."""
    return hashlib.sha1(repr((folder_state(spark, root), parameters)).encode()).hexdigest()


# --- staging and data quality ----------------------------------------------------


STAGED_TRANSACTION_COLUMNS = [
    "hash", "block_number", "block_time", "from_address", "to_address", "value", "receipt_status", "dt",
]
STAGED_LOG_COLUMNS = [
    "transaction_hash", "log_index", "block_number", "block_time", "address", "topics", "data", "dt",
]
STAGED_TRACE_COLUMNS = [
    "transaction_hash", "trace_address", "block_number", "trace_type", "from_address", "to_address",
    "value", "status", "dt",
]


def stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Stage landed transactions into a day-partitioned table and return its rows."""
    frame = staging.stage_transactions(chain_data(spark, root).raw.chain_transactions)
    table = builds.build_staged(spark, "staged_transactions", frame, run_folder(spark, "staged_transactions"))
    return table.read(STAGED_TRANSACTION_COLUMNS)


def stage_logs(spark: SparkSession, root: str) -> DataFrame:
    """Stage landed logs (with block times) into a day-partitioned table and return its rows."""
    raw = chain_data(spark, root).raw
    frame = staging.stage_logs(raw.chain_logs, raw.chain_blocks)
    table = builds.build_staged(spark, "staged_logs", frame, run_folder(spark, "staged_logs"))
    return table.read(STAGED_LOG_COLUMNS)


def stage_traces(spark: SparkSession, root: str) -> DataFrame:
    """Stage landed traces into a day-partitioned table and return its rows."""
    frame = staging.stage_traces(chain_data(spark, root).raw.chain_traces)
    table = builds.build_staged(spark, "staged_traces", frame, run_folder(spark, "staged_traces"))
    return table.read(STAGED_TRACE_COLUMNS)


def transactions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed transactions into a staged table keyed by hash and return its rows."""
    raw = chain_data(spark, root).raw.chain_transactions
    table = builds.upsert_transactions(spark, raw, run_folder(spark, "transactions_upsert"))
    return table.read(STAGED_TRANSACTION_COLUMNS + ["loaded_at"])


def daily_block_ranges(spark: SparkSession, root: str) -> DataFrame:
    return staging.daily_block_ranges(chain_data(spark, root).raw.chain_blocks)


def block_transaction_count_check(spark: SparkSession, root: str) -> DataFrame:
    raw = chain_data(spark, root).raw
    return staging.block_transaction_count_check(raw.chain_blocks, raw.chain_transactions)


def logs_without_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine logs whose transaction did not land; matched logs go to the staged table."""
    raw = chain_data(spark, root).raw
    run = run_folder(spark, "log_quarantine")
    _, quarantined = builds.quarantine_logs(spark, raw.chain_logs, raw.chain_transactions, f"{run}/staged", f"{run}/quarantine")
    return quarantined.read(["transaction_hash", "log_index", "block_number", "dt"])


def created_contracts(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).contracts


def contract_interfaces(spark: SparkSession, root: str) -> DataFrame:
    """Created contracts flagged as ERC-20, ERC-721 or ERC-1155 from their bytecode."""
    return staging.contract_interfaces(chain_data(spark, root).raw.chain_traces)


def token_dimension(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).token_dim


def nft_collections(spark: SparkSession, root: str) -> DataFrame:
    return staging.nft_collections(chain_data(spark, root).token_dim)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest load time and age per landed source; warns when a source is stale."""
    raw = chain_data(spark, root).raw
    report = staging.source_freshness({"chain_transactions": raw.chain_transactions, "chain_logs": raw.chain_logs})
    staging.warn_if_stale(report)
    return report


LATE_SOURCES = {
    "chain_logs": ["transaction_hash", "log_index"],
    "chain_transactions": ["hash"],
}


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Stream both landed tables, routing late rows to side tables, and report lateness per day."""
    run = run_folder(spark, "late_arrivals")
    tables = {}
    for source, keys in LATE_SOURCES.items():
        main = builds.table_for(spark, f"{source}_on_time", f"{run}/{source}/main")
        late = builds.table_for(spark, f"{source}_late", f"{run}/{source}/late")
        streams.stream_late_arrivals(
            spark, root, source, keys, main, late, f"{run}/{source}/checkpoint"
        ).awaitTermination()
        tables[source] = (main, late)
    return streams.late_arrival_stats(tables)


# --- decoding ----------------------------------------------------------------------


def decode_erc721_transfers(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).erc721


def decode_erc20_transfers(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).erc20


def decode_erc1155_transfers(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).erc1155


def decode_punk_events(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).punk_events


def decode_match_calls_from_traces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Decode order-match calls from traces into one call table per exchange version; return all their rows."""
    d = chain_data(spark, root)
    folder = folder or run_folder(spark, "decoded_match_calls")
    calls = decode.decode_match_calls_from_traces(d.raw.chain_traces, d.raw.chain_blocks, d.raw.chain_transactions, d.config)
    calls = calls.checkpoint()
    stored = []
    for version in range(1, len(d.config.exchanges) + 1):
        frame = calls.where(F.col("exchange_version") == version)
        table = builds.build_staged(spark, f"match_calls_v{version}", frame, f"{folder}/version={version}")
        stored.append(table.read(calls.columns))
    return stored[0].union(stored[1])


def token_transfers(spark: SparkSession, root: str) -> DataFrame:
    return decode.token_transfers(chain_data(spark, root).raw.chain_logs)


def uint256_token_ids(spark: SparkSession, root: str) -> DataFrame:
    return decode.uint256_token_ids(chain_data(spark, root).raw.chain_logs)


# --- prices ------------------------------------------------------------------------


def token_registry(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).registry


def active_tokens(spark: SparkSession, root: str) -> DataFrame:
    return prices.active_tokens(chain_data(spark, root).registry)


def minute_prices(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).minute_prices


def price_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_coverage_gaps(chain_data(spark, root).raw.price_ticks)


# --- trades and mints --------------------------------------------------------------


def exchange_matches(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).exchange_matches


def exchange_trades(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).exchange_trades


def punk_trades(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).punk_trades


def windowed_data(spark: SparkSession, root: str, start: str | None, end: str | None) -> ChainData:
    """The shared data of ``root``, or that of ``[start, end)`` alone, whose filter reaches the scans."""
    if start is None or end is None:
        return chain_data(spark, root)
    return ChainData(spark, root, tables=Tables(spark, root, window=(start, end)))


def nft_trades(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None, folder: str | None = None
) -> DataFrame:
    """Build the day-partitioned trade table in ``folder`` and return its rows.

    With a window only the days ``[start, end)`` are computed and replaced.  Calling a stopped build again
    goes on with the unfinished days; once new files land, the same call builds all its days anew.
    """
    d = windowed_data(spark, root, start, end)
    days = day_range(start, end) if start and end else None
    table = builds.build_nft_trades(d, folder or run_folder(spark, "nft_trades"), days, run_of(spark, root, start, end))
    return table.read(NFT_TRADE_COLUMNS)


def backfill_trades_window(
    spark: SparkSession, root: str, start: str = "2024-03-01", end: str = "2024-03-08", folder: str | None = None
) -> DataFrame:
    """Recompute ``[start, end)`` of the trade table in ``folder``; return the window's stored rows.

    Only the window's days are read, and earlier punk bids; all other stored days stay as they are.
    """
    table = builds.table_for(spark, "nft_trades", folder or run_folder(spark, "nft_trades"))
    window = builds.backfill_trades(windowed_data(spark, root, start, end), table, start, end)
    return table.read(BACKFILL_COLUMNS).where(F.col("dt").isin(window))


def late_data_refresh(
    spark: SparkSession, root: str, last_run: str = "2024-04-01 00:00:00", folder: str | None = None
) -> DataFrame:
    """Bring the trade table in ``folder`` up to date with late rows; report the days that changed.

    An empty folder first gets the table as it was at ``last_run``, without rows that landed later.
    Returns ``dt, trades, changed``.
    """
    table = builds.table_for(spark, "nft_trades", folder or run_folder(spark, "late_data_refresh"))
    fresh = chain_data(spark, root).nft_trades.select(*NFT_TRADE_COLUMNS)
    table.ensure(fresh.schema)
    if table.read().isEmpty():
        then = ChainData(spark, root, tables=Tables(spark, root, loaded_before=last_run))
        builds.refresh_days(table, then.nft_trades.select(*NFT_TRADE_COLUMNS))
    return builds.refresh_days(table, fresh)


def daily_chain_export(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None, folder: str | None = None
) -> DataFrame:
    """Export the landed chain data of ``[start, end)`` as daily JSON, stage it from there, and count the items.

    The default window holds every day with blocks, transactions, logs or traces.  ``folder`` gets the
    exports in ``export`` and the staged tables in ``staged``.  Returns ``entity, dt, items``.
    """
    folder = folder or run_folder(spark, "daily_chain_export")
    raw = Tables(spark, root)
    if start is None or end is None:
        days = [raw.__getattr__(t).agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")) for t in exports.LANDED_AS.values()]
        bounds = days[0].union(days[1]).union(days[2]).union(days[3]).agg(F.min("lo"), F.date_add(F.max("hi"), 1)).first()
        start, end = start or bounds[0], end or bounds[1]
    raw = Tables(spark, root, window=(start, end))
    counts = exports.export_chain(spark, raw, f"{folder}/export", day_range(start, end))
    exports.stage_export(spark, f"{folder}/export", f"{folder}/staged", start, end)
    return counts


def erc721_mints(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).erc721_mints


def erc1155_mints(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).erc1155_mints


def nft_mints(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None, folder: str | None = None
) -> DataFrame:
    """Build the day-partitioned mint table in ``folder`` and return its rows; windows as in ``nft_trades``."""
    d = windowed_data(spark, root, start, end)
    days = day_range(start, end) if start and end else None
    table = builds.build_nft_mints(d, folder or run_folder(spark, "nft_mints"), days, run_of(spark, root, start, end))
    return table.read(MINT_COLUMNS)


# --- market statistics -------------------------------------------------------------


def daily_floor_prices(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).daily_floors


def approx_daily_floor(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_daily_floor(chain_data(spark, root).nft_trades)


def latest_holdings(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).latest_holdings


def breakout_collections(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).breakout_collections


def collection_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.collection_daily_stats(chain_data(spark, root).nft_trades)


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_distinct_buyers(chain_data(spark, root).nft_trades)


def collection_mint_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.collection_mint_stats(chain_data(spark, root).nft_mints)


def collection_top_buyers(spark: SparkSession, root: str) -> DataFrame:
    return market.collection_top_buyers(chain_data(spark, root).nft_trades)


def aggregator_share_daily(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return market.aggregator_share_daily(d.exchange_trades, d.raw.aggregator_contracts)


def currency_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    return market.currency_mix_daily(chain_data(spark, root).nft_trades)


def unpriced_trades(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return market.unpriced_trades(d.exchange_trades, d.trade_prices, d.config.weth)


def erc20_daily_volumes(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return market.erc20_daily_volumes(d.erc20, d.token_dim)


# --- wallet labels -----------------------------------------------------------------


def nft_whales(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).nft_whales


def smart_traders(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).smart_traders


def smart_holders(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).smart_holders


def smart_sweepers(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).smart_sweepers


def smart_minters(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).smart_minters


def breakout_minters(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).breakout_minters


def labels_as_of(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The wallet labels of ``day``, from what had happened by its end."""
    return ChainData(spark, root, as_of=day, tables=Tables(spark, root, until=day)).wallet_labels


def wallet_labels(spark: SparkSession, root: str, as_of: str | None = None, folder: str | None = None) -> DataFrame:
    """Rebuild the wallet label table in ``folder`` whole, by default from all data, and return its rows."""
    found = chain_data(spark, root).wallet_labels if as_of is None else labels_as_of(spark, root, as_of)
    return builds.rebuild_labels(spark, found, folder or run_folder(spark, "wallet_labels"))


def label_churn(spark: SparkSession, root: str, previous: str = "2024-04-03", current: str = "2024-04-10") -> DataFrame:
    """Wallets that carry a label on only one of two days: ``address, label, label_type, change``."""
    return labels.label_churn(labels_as_of(spark, root, previous), labels_as_of(spark, root, current))


def daily_price_export(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Export minute prices as daily CSV folders for ``[start, end)`` (default: every day with ticks)."""
    d = chain_data(spark, root)
    ticks = d.raw.price_ticks
    if start is None or end is None:
        bounds = ticks.agg(F.min("ts").alias("lo"), (F.max("ts") + F.expr(LAST_MINUTE)).alias("hi")).select(
            utc_day("lo").alias("lo"), F.date_add(utc_day("hi"), 1).alias("hi")
        ).first()
        start, end = start or bounds["lo"], end or bounds["hi"]
    table = builds.export_daily_prices(spark, ticks, d.registry, run_folder(spark, "price_export"), start, end)
    return table.read(builds.PRICE_EXPORT_COLUMNS)



# --- the trait-file collection -------------------------------------------------------


def land_attributes(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).land_attributes


def token_traits(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).token_traits


def rarity_scores(spark: SparkSession, root: str) -> DataFrame:
    return chain_data(spark, root).rarity_scores


def land_summary(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return land.land_summary(d.land_attributes, d.nft_trades, d.config.land_collection)


def land_flows(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return land.land_flows(d.nft_trades, d.wallet_labels, d.config.land_collection, d.as_of)


def land_token_stats(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return land.land_token_stats(d.land_attributes, d.latest_holdings, d.rarity_scores, d.config.land_collection)


def land_trait_stats(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return land.land_trait_stats(d.token_traits, d.nft_trades, d.wallet_labels, d.config.land_collection, d.as_of)


def trait_floor_by_day(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return land.trait_floor_by_day(d.token_traits, d.nft_trades, d.config.land_collection)


# --- token metadata ------------------------------------------------------------------


def nft_token_metadata(spark: SparkSession, root: str) -> DataFrame:
    return metadata.nft_token_metadata(chain_data(spark, root).raw.token_metadata)


def latest_token_metadata(spark: SparkSession, root: str) -> DataFrame:
    return metadata.latest_token_metadata(chain_data(spark, root).raw.token_metadata)


def token_metadata_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each token's metadata with the time it was valid."""
    return metadata.token_metadata_history(chain_data(spark, root).raw.token_metadata)


def metadata_trait_rarity(spark: SparkSession, root: str) -> DataFrame:
    return metadata.metadata_trait_rarity(metadata.latest_token_metadata(chain_data(spark, root).raw.token_metadata))


# --- wallets ---------------------------------------------------------------------------


def wallet_activity(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return wallets.wallet_activity(d.nft_trades, d.nft_mints)


def wallet_realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    return wallets.wallet_realized_pnl(chain_data(spark, root).nft_trades)


def holding_periods(spark: SparkSession, root: str) -> DataFrame:
    return wallets.holding_periods(chain_data(spark, root).nft_trades)


def round_trip_trades(spark: SparkSession, root: str) -> DataFrame:
    return wallets.round_trip_trades(chain_data(spark, root).nft_trades)


def current_owners(spark: SparkSession, root: str) -> DataFrame:
    return wallets.current_owners(chain_data(spark, root).erc721)


def collection_holder_counts(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return wallets.collection_holder_counts(wallets.current_owners(d.erc721), d.config.zero)


def mint_flip_returns(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    return wallets.mint_flip_returns(d.nft_mints, d.nft_trades)


def wallet_link_components(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    checkpoint_root(spark)
    edges = wallets.gift_edges(d.erc721, d.exchange_matches, d.punk_events, d.config.zero)
    return wallets.wallet_link_components(edges)


def token_balances(spark: SparkSession, root: str) -> DataFrame:
    """Exact balance of every wallet in every fungible and multi-token asset."""
    d = chain_data(spark, root)
    return balances.token_balances(d.erc20, d.erc1155)


def wallet_net_worth(spark: SparkSession, root: str) -> DataFrame:
    """What each wallet holds in USD, at the latest prices and floors."""
    d = chain_data(spark, root)
    held = balances.token_balances(d.erc20, d.erc1155)
    return balances.wallet_net_worth(
        held, wallets.current_owners(d.erc721), d.daily_floors, d.minute_prices, d.config.weth, d.config.zero
    )


def collection_holder_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many holders each two NFT collections share."""
    d = chain_data(spark, root)
    return balances.collection_holder_overlap(wallets.current_owners(d.erc721), d.config.zero)


# --- trends --------------------------------------------------------------------------------


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Weekly price index from repeat sales of the same tokens."""
    return trends.repeat_sales_index(chain_data(spark, root).nft_trades)


def trader_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-trade month's wallets that trade in each later month."""
    return trends.trader_cohort_retention(chain_data(spark, root).nft_trades)


def collection_wash_volume(spark: SparkSession, root: str) -> DataFrame:
    """Share of each collection's daily volume that is in round trips between two wallets."""
    return trends.collection_wash_volume(chain_data(spark, root).nft_trades)


# --- learned scores ----------------------------------------------------------------------


def wallet_label_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score every wallet for the Smart Money labels from its trading features."""
    from blockmart.operators import learning

    d = chain_data(spark, root)
    return learning.wallet_label_classifier(learning.wallet_features(d.nft_trades, d.nft_mints), d.wallet_labels)


def floor_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each collection's next-day floor from its recent daily floors."""
    from blockmart.operators import learning

    return learning.floor_price_forecast(market.daily_floor_prices(chain_data(spark, root).nft_trades))


def land_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Estimate what every LAND token would sell for, traded or not."""
    from blockmart.operators import valuation

    d = chain_data(spark, root)
    return valuation.land_valuations(d.land_attributes, d.rarity_scores, d.nft_trades, d.config.land_collection, d.as_of)


# --- the daily build ---------------------------------------------------------------------


def daily_model_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole daily build into a new folder and return its per-model report."""
    from blockmart.plans.daily import daily_model_build as build

    return build(ChainData(spark, root), run_folder(spark, "daily_model_build"), run_id="daily")


# --- streaming -------------------------------------------------------------------------


def _table_name(prefix: str, folder: str) -> str:
    return f"{prefix}_{folder.rstrip('/').rsplit('/', 1)[-1]}"


def stream_erc721_transfers(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    run = run_folder(spark, "stream_erc721_transfers")
    table = DayPartitionedTable(spark, _table_name("erc721_stream", run), f"{run}/table")
    streams.stream_erc721_transfers(spark, root, d.raw.chain_blocks, table, f"{run}/checkpoint").awaitTermination()
    return table.read(streams.ERC721_COLUMNS)


def stream_minute_prices(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    run = run_folder(spark, "stream_minute_prices")
    table = DayPartitionedTable(spark, _table_name("minute_price_stream", run), f"{run}/table")
    streams.stream_minute_prices(spark, root, d.registry, table, f"{run}/checkpoint").awaitTermination()
    return table.read(streams.PRICE_COLUMNS)


def stream_match_volume(spark: SparkSession, root: str) -> DataFrame:
    d = chain_data(spark, root)
    run = run_folder(spark, "stream_match_volume")
    name = run.rstrip("/").rsplit("/", 1)[-1]
    matches = DayPartitionedTable(spark, f"valid_matches_{name}", f"{run}/matches")
    volume = DayPartitionedTable(spark, f"match_volume_{name}", f"{run}/volume")
    streams.stream_match_volume(spark, root, matches, volume, f"{run}/checkpoint", d.config).awaitTermination()
    return volume.read(["dt", "nft_contract_address", "matches", "eth_volume"])
