"""Learned scores on top of the rule-based marts, with Spark MLlib.

* :func:`wallet_label_classifier` scores every wallet for the Smart Money
  labels from its trading features, so wallets that behave like labelled ones
  can be flagged outside the rules' windows.
* :func:`floor_price_forecast` forecasts each collection's next-day floor
  from its recent floors with a linear model fitted on all collections.

Features are built with DataFrame aggregates and windows; fitting and scoring
run as MLlib stages over the distributed frames.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WALLET_FEATURES = [
    "buys",
    "sells",
    "mints",
    "spent_eth",
    "received_eth",
    "net_eth",
    "collections",
    "active_days",
    "free_mints",
]
FLOOR_FEATURES = ["floor_eth", "floor_mean_3", "floor_mean_7", "trade_count"]


def holdout_flag(key: str, test_share_pct: int = 20) -> F.Column:
    """A stable train/test assignment from a hash of ``key`` (``True`` = held out)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < test_share_pct


def wallet_features(trades: DataFrame, mints: DataFrame) -> DataFrame:
    """One row per wallet seen buying, selling or minting, with its trading features."""
    legs = trades.select(
        "nft_contract_address",
        "dt",
        F.inline(
            F.array(
                F.struct(F.col("buyer").alias("address"), F.lit(1).alias("is_buy"), "eth_amount"),
                F.struct(F.col("seller").alias("address"), F.lit(0).alias("is_buy"), "eth_amount"),
            )
        ),
    ).where(F.col("address").isNotNull())
    buy = F.col("is_buy") == 1
    traded = legs.groupBy("address").agg(
        F.count(F.when(buy, 1)).alias("buys"),
        F.count(F.when(~buy, 1)).alias("sells"),
        F.coalesce(F.sum(F.when(buy, F.col("eth_amount"))), F.lit(0.0)).alias("spent_eth"),
        F.coalesce(F.sum(F.when(~buy, F.col("eth_amount"))), F.lit(0.0)).alias("received_eth"),
        F.count_distinct("nft_contract_address").alias("collections"),
        F.count_distinct("dt").alias("active_days"),
    )
    minted = (
        mints.where(F.col("minter").isNotNull())
        .groupBy(F.col("minter").alias("address"))
        .agg(F.count("*").alias("mints"), F.count(F.when(F.col("eth_mint_price") == 0, 1)).alias("free_mints"))
    )
    zero = F.lit(0).cast("long")
    return traded.join(minted, "address", "full").select(
        "address",
        F.coalesce("buys", zero).alias("buys"),
        F.coalesce("sells", zero).alias("sells"),
        F.coalesce("mints", zero).alias("mints"),
        F.coalesce("spent_eth", F.lit(0.0)).alias("spent_eth"),
        F.coalesce("received_eth", F.lit(0.0)).alias("received_eth"),
        (F.coalesce("received_eth", F.lit(0.0)) - F.coalesce("spent_eth", F.lit(0.0))).alias("net_eth"),
        F.coalesce("collections", zero).alias("collections"),
        F.coalesce("active_days", zero).alias("active_days"),
        F.coalesce("free_mints", zero).alias("free_mints"),
    )


def wallet_label_classifier(
    features: DataFrame, labels: DataFrame, label_type: str = "Smart Money", test_share_pct: int = 20
) -> DataFrame:
    """Fit a logistic regression on the training wallets and score every wallet.

    Returns ``address, labelled, score, predicted, held_out``; ``score`` is the
    probability of carrying a ``label_type`` label.  Held-out wallets (a hash
    of the address) are scored but never trained on.
    """
    members = labels.where(F.col("label_type") == label_type).select("address").distinct()
    data = (
        features.join(members.withColumn("member", F.lit(1.0)), "address", "left")
        .withColumn("labelled", F.coalesce("member", F.lit(0.0)))
        .withColumn("held_out", holdout_flag("address", test_share_pct))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=WALLET_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="labelled", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "address",
        F.col("labelled").cast("int").alias("labelled"),
        F.get(vector_to_array("probability"), 1).alias("score"),
        F.col("prediction").cast("int").alias("predicted"),
        "held_out",
    )


def floor_features(floors: DataFrame) -> DataFrame:
    """Per collection and trading day: the floor, its 3- and 7-day trailing means, and the next floor."""
    w = Window.partitionBy("nft_contract_address").orderBy("day")
    return floors.select(
        "nft_contract_address",
        "day",
        "floor_eth",
        F.col("trade_count").cast("double").alias("trade_count"),
        F.avg("floor_eth").over(w.rowsBetween(-2, 0)).alias("floor_mean_3"),
        F.avg("floor_eth").over(w.rowsBetween(-6, 0)).alias("floor_mean_7"),
        F.lead("floor_eth").over(w).alias("next_floor"),
        F.lead("day").over(w).alias("next_day"),
    )


def floor_price_forecast(floors: DataFrame) -> DataFrame:
    """Next-day floor per collection from a linear model over recent floors.

    Fitted on every (collection, day) whose next trading day is the next calendar day;
    applied to each collection's latest day.  Where no collection traded on two days in a row, the last
    floor is the forecast.  Returns
    ``nft_contract_address, last_day, last_floor_eth, forecast_day, forecast_floor_eth``.
    """
    feats = floor_features(floors)
    assembler = VectorAssembler(inputCols=FLOOR_FEATURES, outputCol="features")
    train = assembler.transform(feats.where(F.col("next_floor").isNotNull() & (F.datediff("next_day", "day") == 1)))
    latest = feats.where(F.col("next_day").isNull())
    if train.isEmpty():
        scored = latest.withColumn("prediction", F.col("floor_eth"))
    else:
        model = LinearRegression(featuresCol="features", labelCol="next_floor", regParam=0.01).fit(train)
        scored = model.transform(assembler.transform(latest))
    return scored.select(
        "nft_contract_address",
        F.col("day").alias("last_day"),
        F.col("floor_eth").alias("last_floor_eth"),
        F.date_add("day", 1).alias("forecast_day"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_floor_eth"),
    )
