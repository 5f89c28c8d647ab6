"""Token metadata from the metadata service dump: dimension, latest sync and trait rarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockmart.operators.market import latest_by

METADATA_COLUMNS = [
    "token_id",
    "amount",
    "token_hash",
    "block_number_minted",
    "contract_type",
    "name",
    "symbol",
    "token_uri",
    "attributes",
    "synced_at",
]


def nft_token_metadata(metadata: DataFrame) -> DataFrame:
    """Every metadata row as delivered (resyncs included), with the token contract lower-cased."""
    return metadata.select(F.lower("token_address").alias("contract_address"), *METADATA_COLUMNS)


def latest_token_metadata(metadata: DataFrame) -> DataFrame:
    """The most recent sync of each token (ties: attributes, then URI, descending) and its sync count."""
    keyed = metadata.withColumn("contract_address", F.lower("token_address"))
    latest = latest_by(
        keyed,
        ["contract_address", "token_id"],
        [F.col("synced_at"), F.col("attributes"), F.col("token_uri")],
        ["name", "contract_type", "token_uri", "attributes", "synced_at"],
    )
    counts = keyed.groupBy("contract_address", "token_id").agg(F.count("*").alias("sync_count"))
    return latest.join(counts, ["contract_address", "token_id"]).select(
        "contract_address",
        "token_id",
        "name",
        "contract_type",
        "token_uri",
        "attributes",
        "synced_at",
        "sync_count",
    )


def token_metadata_history(metadata: DataFrame) -> DataFrame:
    """Every version of each token's metadata with the time it was valid.

    A version is a run of syncs with the same name, URI and attributes; ``valid_to`` is where the next one
    begins, null for the current one.  Of syncs at the same time only the greatest by attributes, URI and
    name counts, nulls last.
    """
    content = ["attributes", "token_uri", "name"]
    token = ["contract_address", "token_id"]
    syncs = metadata.groupBy(F.lower("token_address").alias("contract_address"), "token_id", "synced_at").agg(
        F.max(F.struct(*content)).alias("content")
    )
    in_time = Window.partitionBy(*token).orderBy("synced_at")
    fresh = ~F.col("content").eqNullSafe(F.lag("content").over(in_time))
    numbered = syncs.withColumn("fresh", fresh.cast("int")).withColumn("version", F.sum("fresh").over(in_time).cast("int"))
    versions = numbered.groupBy(*token, "version").agg(
        F.min("synced_at").alias("valid_from"), F.min_by("content", "synced_at").alias("content"), F.count("*").alias("syncs")
    )
    until = F.lead("valid_from").over(Window.partitionBy(*token).orderBy("version"))
    return versions.select(
        *token, "version", "valid_from", until.alias("valid_to"), "content.name", "content.token_uri", "content.attributes", "syncs"
    )


def metadata_traits(latest: DataFrame) -> DataFrame:
    """Distinct ``(contract_address, token_id, trait_type, value)`` from the attributes JSON arrays.

    Null or unparsable attributes, and any that are not an array, give no rows;
    elements without a string trait type or without a value are skipped.
    """
    parsed = latest.select("contract_address", "token_id", F.expr("try_parse_json(attributes)").alias("all")).where(
        "schema_of_variant(all) like 'ARRAY%'"
    )
    elements = parsed.select("contract_address", "token_id", F.explode(F.expr("cast(all as array<variant>)")).alias("a"))
    named = elements.where("schema_of_variant(try_variant_get(a, '$.trait_type', 'variant')) = 'STRING'")
    return (
        named.select(
            "contract_address",
            "token_id",
            F.expr("try_variant_get(a, '$.trait_type', 'string')").alias("trait_type"),
            F.expr("try_variant_get(a, '$.value', 'string')").alias("value"),
        )
        .where(F.col("trait_type").isNotNull() & F.col("value").isNotNull())
        .distinct()
    )


def metadata_trait_rarity(latest: DataFrame) -> DataFrame:
    """Per token: number of traits and the sum of ln(value share within its collection and trait type)."""
    traits = metadata_traits(latest)
    per_value = traits.groupBy("contract_address", "trait_type", "value").agg(
        F.count_distinct("token_id").alias("n_value")
    )
    per_type = traits.groupBy("contract_address", "trait_type").agg(F.count_distinct("token_id").alias("n_type"))
    freq = per_value.join(per_type, ["contract_address", "trait_type"]).select(
        "contract_address", "trait_type", "value", (F.col("n_value") / F.col("n_type")).alias("f")
    )
    return (
        traits.join(freq, ["contract_address", "trait_type", "value"])
        .groupBy("contract_address", "token_id")
        .agg(F.count("*").alias("traits"), F.sum(F.log("f")).alias("rarity_score"))
    )
