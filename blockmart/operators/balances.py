"""Exact balances of fungible and multi-token assets from their transfers.

Raw amounts reach 256 bits, more than any Spark number holds.  Each amount is split into limbs of nine
decimal digits; the limbs are summed as longs, partly before the shuffle, and carried once per balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMB_DIGITS = 9
LIMBS = 9  # 81 digits hold any 256-bit amount; sums of nine billion of them still fit
LIMB = 10**LIMB_DIGITS


def _limbs(value: Column) -> list[Column]:
    """The limbs of unsigned decimal text, lowest first; null counts as zero."""
    digits = F.lpad(F.coalesce(value, F.lit("0")), LIMBS * LIMB_DIGITS, "0")
    return [F.substring(digits, 1 + LIMB_DIGITS * (LIMBS - 1 - i), LIMB_DIGITS).cast("long") for i in range(LIMBS)]


def signed_text(limbs: Column) -> Column:
    """Decimal text of the number whose signed, uncarried limbs are in an array, lowest first."""

    def carried(carry: Column, limb: Column) -> Column:
        total = carry + limb
        return F.round((total - F.pmod(total, F.lit(LIMB))) / F.lit(LIMB)).cast("long")

    def step(done: Column, limb: Column) -> Column:
        digit = F.pmod(done["carry"] + limb, F.lit(LIMB))
        text = F.concat(F.lpad(digit.cast("string"), LIMB_DIGITS, "0"), done["text"])
        return F.struct(carried(done["carry"], limb).alias("carry"), text.alias("text"))

    nothing = F.struct(F.lit(0).cast("long").alias("carry"), F.lit("").alias("text"))
    negative = F.aggregate(limbs, F.lit(0).cast("long"), carried) < 0
    size = F.aggregate(F.transform(limbs, lambda x: F.when(negative, -x).otherwise(x)), nothing, step)
    digits = F.regexp_replace(F.concat(size["carry"].cast("string"), size["text"]), "^0+(?=.)", "")
    return F.when(negative, F.concat(F.lit("-"), digits)).otherwise(digits)


def token_balances(erc20: DataFrame, erc1155: DataFrame) -> DataFrame:
    """Balance of every address in every asset it ever sent or received.

    Returns ``standard, contract_address, token_id, address, balance, last_block``; ``balance`` is exact
    signed text, negative where the history starts after the address was funded.  The zero address
    counts like any other, so the balances of one asset add up to nothing.
    """
    columns = ["contract_address", "from_address", "to_address", "value", "evt_block_number"]
    transfers = erc20.select(F.lit("erc20").alias("standard"), F.lit(None).cast("string").alias("token_id"), *columns).unionByName(
        erc1155.select(F.lit("erc1155").alias("standard"), "token_id", *columns)
    )
    limbs = transfers.select(
        "standard", "contract_address", "token_id", "from_address", "to_address", "evt_block_number",
        *[limb.alias(f"limb{i}") for i, limb in enumerate(_limbs(F.col("value")))],
    )
    sides = F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(1).cast("long").alias("sign")),
        F.struct(F.col("from_address").alias("address"), F.lit(-1).cast("long").alias("sign")),
    )
    legs = limbs.select("*", F.inline(sides)).where(F.col("address").isNotNull())
    sums = legs.groupBy("standard", "contract_address", "token_id", "address").agg(
        *[F.sum(F.col(f"limb{i}") * F.col("sign")).alias(f"limb{i}") for i in range(LIMBS)],
        F.max("evt_block_number").alias("last_block"),
    )
    return sums.select(
        "standard", "contract_address", "token_id", "address",
        signed_text(F.array(*[f"limb{i}" for i in range(LIMBS)])).alias("balance"),
        "last_block",
    )


def latest_prices(minute_prices: DataFrame) -> DataFrame:
    """``contract_address, price, decimals`` of each token's latest minute."""
    latest = F.max_by(F.struct("price", "decimals"), F.struct("minute", "price", "decimals")).alias("p")
    return minute_prices.groupBy("contract_address").agg(latest).select("contract_address", "p.*")


def wallet_net_worth(
    balances: DataFrame, owners: DataFrame, floors: DataFrame, minute_prices: DataFrame, weth: str, zero: str
) -> DataFrame:
    """What each address holds in USD: fungible tokens at their latest price, NFTs at their latest floor.

    Returns ``address, token_usd, nfts, nft_usd, total_usd`` for every address but the zero address with
    a priced token or an NFT; NFTs of collections without a floor are counted but add nothing.
    """
    prices = latest_prices(minute_prices)
    held = balances.where((F.col("standard") == "erc20") & ~F.col("balance").rlike("^(-|0$)"))
    priced = held.join(prices.where("decimals is not null and price is not null"), "contract_address")
    tokens = priced.groupBy("address").agg(
        F.sum(F.col("balance").cast("double") / F.pow(F.lit(10.0), F.col("decimals")) * F.col("price")).alias("token_usd")
    )
    rate = prices.where(F.col("contract_address") == weth).select("price").first()
    latest = floors.where("floor_eth is not null").groupBy(F.col("nft_contract_address").alias("contract_address"))
    latest = latest.agg(F.max_by("floor_eth", "day").alias("floor_eth"))
    # Counted per owner and collection first, so a popular collection is joined once per owner.
    counted = owners.groupBy("contract_address", F.col("owner").alias("address")).agg(F.count("*").alias("n"))
    worth = F.col("n") * F.col("floor_eth") * F.lit(rate["price"] if rate else None).cast("double")
    nfts = counted.join(latest, "contract_address", "left").groupBy("address").agg(
        F.sum("n").alias("nfts"), F.coalesce(F.sum(worth), F.lit(0.0)).alias("nft_usd")
    )
    both = tokens.join(nfts, "address", "full").where(F.col("address") != zero)
    both = both.select("address", *(F.coalesce(c, F.lit(z)).alias(c) for c, z in (("token_usd", 0.0), ("nfts", 0), ("nft_usd", 0.0))))
    return both.withColumn("nfts", F.col("nfts").cast("long")).withColumn("total_usd", F.col("token_usd") + F.col("nft_usd"))


def collection_holder_overlap(owners: DataFrame, zero: str, collections_at_once: int = 256) -> DataFrame:
    """How many holders each two collections share: only pairs with a common holder have a row.

    Returns ``collection_a, collection_b, shared, holders_a, holders_b, jaccard``.  A wallet in very many
    collections has them dealt over blocks, and each two blocks meet on their own, so its pairs are
    spread over many tasks; pairs are counted before they are shuffled.
    """
    held = owners.where(F.col("owner") != zero).select(F.col("contract_address").alias("collection"), "owner").distinct()
    held = held.checkpoint()
    holders = held.groupBy("collection").agg(F.count("*").alias("holders"))
    blocks = held.groupBy("owner").agg(F.ceil(F.count("*") / collections_at_once).cast("int").alias("blocks"))
    # Wallets in one collection share nothing; the others deal their collections over the blocks.
    dealt = held.join(blocks, "owner").withColumn("own", F.pmod(F.xxhash64("collection"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("owner", F.col("own").alias("i"), others.alias("j"), F.col("collection").alias("a")).where("i <= j")
    second = dealt.select("owner", others.alias("i"), F.col("own").alias("j"), F.col("collection").alias("b")).where("i <= j")
    pairs = first.join(second, ["owner", "i", "j"]).where("a < b or (i < j and a > b)")
    shared = pairs.groupBy(F.least("a", "b").alias("collection_a"), F.greatest("a", "b").alias("collection_b")).agg(
        F.count("*").alias("shared")
    )
    for side in ("a", "b"):
        shared = shared.join(holders.withColumnsRenamed({"collection": f"collection_{side}", "holders": f"holders_{side}"}), f"collection_{side}")
    return shared.select(
        "collection_a", "collection_b", "shared", "holders_a", "holders_b",
        (F.col("shared") / (F.col("holders_a") + F.col("holders_b") - F.col("shared"))).alias("jaccard"),
    )

