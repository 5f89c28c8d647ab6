"""The daily model build: landed exports to staged tables, decoded events, prices, trades,
mints, labels and collection marts, restartable per model.

Models run in dependency order.  Each is written once to its own folder and
its dependents then read the stored rows instead of recomputing them.  A
model log records finished models per run, so rerunning a stopped build with
the same ``run_id`` skips what is done and resumes at the first unfinished
model (and within it per chunk of days, if days are written in chunks).
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmart.operators import land, market, metadata, staging
from blockmart.plans import builds
from blockmart.plans.pipeline import ChainData

MODEL_LOG_SCHEMA = "run_id string, model string, finished_at timestamp"


@dataclass(frozen=True)
class Model:
    name: str
    build: Callable[[ChainData], DataFrame]
    partitioned: bool = True
    attribute: str | None = None  # the ChainData frame this model stands in for downstream


MODELS = [
    Model("staged_transactions", lambda d: staging.stage_transactions(d.raw.chain_transactions), attribute="transactions"),
    Model("staged_traces", lambda d: staging.stage_traces(d.raw.chain_traces), attribute="traces"),
    Model("staged_logs", lambda d: staging.stage_logs(d.raw.chain_logs, d.raw.chain_blocks)),
    Model("erc721_transfers", lambda d: d.erc721, attribute="erc721"),
    Model("erc1155_transfers", lambda d: d.erc1155, attribute="erc1155"),
    Model("erc20_transfers", lambda d: d.erc20, attribute="erc20"),
    Model("punk_events", lambda d: d.punk_events, attribute="punk_events"),
    Model("minute_prices", lambda d: d.minute_prices, attribute="minute_prices"),
    Model("nft_trades", lambda d: d.nft_trades, attribute="nft_trades"),
    Model("nft_mints", lambda d: d.nft_mints, attribute="nft_mints"),
    Model("wallet_labels", lambda d: d.wallet_labels, partitioned=False, attribute="wallet_labels"),
    Model("collection_daily_stats", lambda d: market.collection_daily_stats(d.nft_trades)),
    Model("collection_mint_stats", lambda d: market.collection_mint_stats(d.nft_mints)),
    Model("token_metadata_latest", lambda d: metadata.latest_token_metadata(d.raw.token_metadata), partitioned=False),
    Model("land_attributes", lambda d: d.land_attributes, partitioned=False, attribute="land_attributes"),
    Model(
        "land_token_stats",
        lambda d: land.land_token_stats(d.land_attributes, d.latest_holdings, d.rarity_scores, d.config.land_collection),
        partitioned=False,
    ),
    Model(
        "land_trait_stats",
        lambda d: land.land_trait_stats(d.token_traits, d.nft_trades, d.wallet_labels, d.config.land_collection, d.as_of),
        partitioned=False,
    ),
    Model(
        "land_flows",
        lambda d: land.land_flows(d.nft_trades, d.wallet_labels, d.config.land_collection, d.as_of),
    ),
]


class ModelLog:
    """Finished models per run, appended after each model is written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = folder.rstrip("/") + "/_models"

    def finished(self, run_id: str) -> set[str]:
        try:
            df = self.spark.read.schema(MODEL_LOG_SCHEMA).parquet(self.path)
        except Exception:
            return set()
        return {r[0] for r in df.where(F.col("run_id") == run_id).select("model").distinct().collect()}

    def record(self, run_id: str, model: str) -> None:
        (
            self.spark.createDataFrame([(run_id, model)], "run_id string, model string")
            .withColumn("finished_at", F.current_timestamp())
            .coalesce(1)
            .write.mode("append")
            .parquet(self.path)
        )


def daily_model_build(
    data: ChainData,
    folder: str,
    run_id: str | None = None,
    models: list[Model] | None = None,
    chunk_days: int | None = None,
) -> DataFrame:
    """Build every model into ``folder/<model>``; return one report row per model.

    The build restarts per model.  A model is computed and written in one job, unless
    ``chunk_days`` is given: then its days are computed first and written in chunks of so many.
    """
    spark = data.spark
    run_id = run_id or _dt.date.today().isoformat()
    log = ModelLog(spark, folder)
    done = log.finished(run_id)
    report = []
    for model in models or MODELS:
        target = f"{folder.rstrip('/')}/{model.name}"
        started = time.perf_counter()
        if model.name in done:
            stored = _read(spark, model, target)
            status = "already built"
        else:
            frame = model.build(data)
            if model.partitioned and chunk_days is None:
                stored = builds.build_staged(spark, model.name, frame, target).read(frame.columns)
            elif model.partitioned:
                table = builds.build_model(
                    spark, model.name, frame, target, run_id=f"{run_id}/{model.name}", chunk_days=chunk_days
                )
                stored = table.read(frame.columns)
            else:
                frame.write.mode("overwrite").parquet(target)
                stored = spark.read.parquet(target).select(*frame.columns)
            log.record(run_id, model.name)
            status = "built"
        if model.attribute:
            data.__dict__[model.attribute] = stored
        report.append((model.name, status, stored.count(), round(time.perf_counter() - started, 3)))
    return spark.createDataFrame(report, "model string, status string, rows long, seconds double")


def _read(spark: SparkSession, model: Model, target: str) -> DataFrame:
    if model.partitioned:
        return builds.table_for(spark, model.name, target).read()
    return spark.read.parquet(target)
