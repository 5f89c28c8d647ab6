"""What tokens of a trait-file collection would sell for, from their traits and past sales."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.config import LAND_TRAIT_COLUMNS
from blockmart.functions.timeutil import date_lit
from blockmart.operators.learning import holdout_flag

OUTPUT = [
    "token_id", "traded", "last_eth_amount", "estimate_eth", "rarity_score", "training_sales", "held_out_sales", "model_error", "median_error",
]


def land_valuations(
    attributes: DataFrame, rarity: DataFrame, trades: DataFrame, collection: str, as_of: str | _dt.date, test_share_pct: int = 20
) -> DataFrame:
    """An estimate in ETH for every token, traded or not, on the day ``as_of``.

    A ridge regression explains the log price of past sales by the token's traits, its rarity and the day
    of the sale.  The sales of some tokens, chosen by a hash of their ID, are held out: ``model_error`` and
    ``median_error`` are the mean absolute log errors on them of the model and of the plain median of the
    other sales.  Without sales to learn from, estimates and errors are null.
    """
    sales = trades.where(
        (F.col("nft_contract_address") == collection) & (F.col("number_of_items") == 1) & (F.col("eth_amount") > 0)
    ).select(F.col("nft_token_id").alias("token_id"), "dt", "block_time", "tx_hash", "eth_amount")
    kept = attributes.select("token_id", *(F.coalesce(F.nullif(c, F.lit("")), F.lit("none")).alias(c) for c in LAND_TRAIT_COLUMNS))
    tokens = kept.join(rarity, "token_id", "left").fillna(0.0, ["rarity_score"])
    last = sales.groupBy("token_id").agg(F.max_by("eth_amount", F.struct("block_time", "tx_hash", "eth_amount")).alias("last_eth_amount"))
    known = tokens.join(last, "token_id", "left").withColumn("traded", F.col("last_eth_amount").isNotNull())

    sold = sales.join(tokens, "token_id").withColumns(
        {
            "days_ago": F.datediff(date_lit(as_of), "dt").cast("double"),
            "price": F.log("eth_amount"),
            "held_out": holdout_flag("token_id", test_share_pct),
        }
    ).checkpoint()
    training = sold.where(~F.col("held_out"))
    if training.isEmpty():
        nothing = {c: F.lit(None).cast("double") for c in ("estimate_eth", "model_error", "median_error")}
        none = {c: F.lit(0).cast("long") for c in ("training_sales", "held_out_sales")}
        return known.withColumns(nothing | none).select(OUTPUT)

    indexed, encoded = ([f"{c}_{kind}" for c in LAND_TRAIT_COLUMNS] for kind in ("index", "vector"))
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=list(LAND_TRAIT_COLUMNS), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded),
            VectorAssembler(inputCols=[*encoded, "rarity_score", "days_ago"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="price", predictionCol="log_estimate", regParam=0.1),
        ]
    ).fit(training)
    median = training.agg(F.median("price")).first()[0]
    tested = model.transform(sold.where("held_out")).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("log_estimate") - F.col("price"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("price"))).alias("median"),
    ).first()
    valued = model.transform(known.withColumn("days_ago", F.lit(0.0)))
    return valued.withColumns(
        {
            "estimate_eth": F.exp("log_estimate"),
            "training_sales": F.lit(training.count()).cast("long"),
            "held_out_sales": F.lit(tested["n"]).cast("long"),
            "model_error": F.lit(tested["model"]).cast("double"),
            "median_error": F.lit(tested["median"]).cast("double"),
        }
    ).select(OUTPUT)
