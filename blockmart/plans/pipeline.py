"""The derived-table graph over one folder of landed tables.

:class:`ChainData` builds each derived frame at most once per instance
(decoded events, minute prices, trades, mints, labels ...), wiring the
operators the same way the daily build does.  Frames are lazy: nothing runs
until a job writes or collects a result, and Catalyst prunes whatever a
result does not need.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blockmart.config import DEFAULT, ChainConfig
from blockmart.operators import decode, labels, land, market, mints, prices, staging, trades
from blockmart.sources.tables import Tables
from blockmart.sources.workspace import checkpoint_root

AS_OF = _dt.date(2024, 4, 10)


class ChainData:
    """Landed tables of ``root`` and everything derived from them.

    ``tables`` limits the landed rows that count, for example to a window of days.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        config: ChainConfig = DEFAULT,
        as_of: _dt.date | str = AS_OF,
        materialize: bool = True,
        tables: Tables | None = None,
    ):
        self.spark = spark
        self.root = root
        self.config = config
        self.as_of = as_of
        self.materialize = materialize
        self.raw = tables or Tables(spark, root)

    def _shared(self, df: DataFrame) -> DataFrame:
        """Write a frame that several results read to the checkpoint folder, cutting its lineage.

        Later stages then read the stored rows instead of recomputing them, and
        a lost executor costs a re-read rather than a recomputation from the
        landed files.
        """
        if not self.materialize:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    # --- staging and dimensions -------------------------------------------------
    @cached_property
    def transactions(self) -> DataFrame:
        return staging.stage_transactions(self.raw.chain_transactions)

    @cached_property
    def traces(self) -> DataFrame:
        return staging.stage_traces(self.raw.chain_traces)

    @cached_property
    def contracts(self) -> DataFrame:
        return staging.created_contracts(self.raw.chain_traces)

    @cached_property
    def token_dim(self) -> DataFrame:
        return staging.token_dimension(self.raw.token_contracts)

    @cached_property
    def aggregators(self) -> DataFrame:
        return staging.aggregator_names(self.raw.aggregator_contracts)

    # --- decoded events ---------------------------------------------------------
    @cached_property
    def event_logs(self) -> DataFrame:
        """Logs of the decoded events, staged once (distinct, lower-cased, with block time)."""
        return self._shared(decode.stage_event_logs(self.raw.chain_logs, self.raw.chain_blocks))

    @cached_property
    def erc721(self) -> DataFrame:
        return self._shared(decode.decode_erc721_transfers(self.event_logs, None))

    @cached_property
    def erc1155(self) -> DataFrame:
        return decode.decode_erc1155_transfers(self.event_logs, None)

    @cached_property
    def erc20(self) -> DataFrame:
        return decode.decode_erc20_transfers(self.event_logs, None)

    @cached_property
    def punk_events(self) -> DataFrame:
        return decode.decode_punk_events(self.event_logs, None, self.config)

    # --- prices -----------------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return prices.token_registry(self.raw.token_list)

    @cached_property
    def minute_prices(self) -> DataFrame:
        return self._shared(prices.minute_prices(self.raw.price_ticks, self.registry))

    @cached_property
    def price_keys(self) -> DataFrame:
        """The (contract, minute) keys that trades and mints are priced at."""
        from pyspark.sql import functions as F

        from blockmart.functions.timeutil import minute_floor

        calls = self.match_calls
        weth = F.lit(self.config.weth)
        mint_times = (
            self.erc721.where(F.col("from_address") == self.config.zero).select("evt_block_time")
            .unionByName(self.erc1155.where(F.col("from_address") == self.config.zero).select("evt_block_time"))
        )
        return (
            calls.select(F.col("currency_contract").alias("contract_address"), minute_floor("block_time").alias("minute"))
            .unionByName(calls.select(weth.alias("contract_address"), minute_floor("block_time").alias("minute")))
            .unionByName(
                self.punk_events.where(F.col("event") == "bought").select(
                    weth.alias("contract_address"), minute_floor("evt_block_time").alias("minute")
                )
            )
            .unionByName(mint_times.select(weth.alias("contract_address"), minute_floor("evt_block_time").alias("minute")))
        )

    @cached_property
    def trade_prices(self) -> DataFrame:
        """Minute prices at the keys trades and mints need (the same rows :attr:`minute_prices` has there)."""
        return self._shared(prices.minute_prices_at(self.raw.price_ticks, self.registry, self.price_keys))

    # --- trades and mints -------------------------------------------------------
    @cached_property
    def match_calls(self) -> DataFrame:
        """Valid, de-duplicated order-match calls decoded into sales (read by pricing and trades)."""
        return self._shared(trades.decode_match_calls(self.raw.match_calls, self.config))

    @cached_property
    def exchange_matches(self) -> DataFrame:
        return self.match_calls.drop("call_trace_address").join(
            trades.transaction_parties(self.raw.chain_transactions), "tx_hash", "left"
        )

    @cached_property
    def exchange_trades(self) -> DataFrame:
        return trades.exchange_trades(
            self.exchange_matches,
            self.erc721,
            self.erc1155,
            self.trade_prices,
            self.raw.aggregator_contracts,
            self.config,
        )

    @cached_property
    def punk_trades(self) -> DataFrame:
        return trades.punk_trades(
            self.punk_events,
            self.erc20,
            self.raw.chain_transactions,
            self.trade_prices,
            self.raw.aggregator_contracts,
            self.config,
        )

    @cached_property
    def nft_trades(self) -> DataFrame:
        return self._shared(
            trades.nft_trades(self.exchange_trades, self.punk_trades, self.raw.aggregator_contracts, self.config)
        )

    @cached_property
    def erc721_mints(self) -> DataFrame:
        return mints.erc721_mints(
            self.erc721, self.raw.chain_transactions, self.raw.chain_traces, self.trade_prices, self.config
        )

    @cached_property
    def erc1155_mints(self) -> DataFrame:
        return mints.erc1155_mints(self.erc1155, self.raw.chain_transactions, self.trade_prices, self.config)

    @cached_property
    def nft_mints(self) -> DataFrame:
        return self._shared(
            mints.nft_mints(
                self.erc721_mints, self.erc1155_mints, mints.punk_assignments(self.punk_events, self.config)
            )
        )

    # --- market and labels ------------------------------------------------------
    @cached_property
    def daily_floors(self) -> DataFrame:
        return self._shared(market.daily_floor_prices(self.nft_trades))

    @cached_property
    def latest_holdings(self) -> DataFrame:
        return market.latest_holdings(self.nft_trades)

    @cached_property
    def breakout_collections(self) -> DataFrame:
        return market.breakout_collections(self.nft_mints, self.nft_trades, self.as_of)

    @cached_property
    def nft_whales(self) -> DataFrame:
        return labels.nft_whales(self.latest_holdings, self.contracts)

    @cached_property
    def smart_traders(self) -> DataFrame:
        return labels.smart_traders(self.nft_trades, self.contracts)

    @cached_property
    def smart_holders(self) -> DataFrame:
        return labels.smart_holders(
            self.nft_trades, self.erc721, self.contracts, self.config.zero, floors=self.daily_floors
        )

    @cached_property
    def smart_sweepers(self) -> DataFrame:
        return labels.smart_sweepers(self.nft_trades, self.as_of, floors=self.daily_floors)

    @cached_property
    def smart_minters(self) -> DataFrame:
        return labels.smart_minters(self.nft_mints, self.nft_trades, self.as_of)

    @cached_property
    def breakout_minters(self) -> DataFrame:
        return labels.breakout_minters(self.breakout_collections, self.nft_mints, self.nft_trades, self.as_of)

    @cached_property
    def wallet_labels(self) -> DataFrame:
        return self._shared(labels.wallet_labels(
            self.nft_whales,
            self.smart_traders,
            self.smart_holders,
            self.smart_sweepers,
            self.smart_minters,
            self.breakout_minters,
        ))

    # --- the trait-file collection ---------------------------------------------
    @cached_property
    def land_attributes(self) -> DataFrame:
        return land.land_attributes(self.raw.land_traits, self.raw.koda_traits)

    @cached_property
    def token_traits(self) -> DataFrame:
        return land.token_traits(self.land_attributes)

    @cached_property
    def rarity_scores(self) -> DataFrame:
        return land.rarity_scores(self.token_traits)
