import datetime as dt
import math
import random

from blockmart.operators import land
from tests.builders import  TRADES_DDL, addr, trade

LAND_DDL = (
    "token_id string, image string, category string, sediment string, environment string, artifact string, "
    "eastern string, southern string, western string, northern string, koda string, plot string, "
    "environment_tier string, sediment_tier string, eastern_tier string, southern_tier string, "
    "western_tier string, northern_tier string"
)
KODA_DDL = "token_id string, image string, head string, eyes string, core string, clothing string, weapon string"


def _land(tid, koda=None, tier="1", plot="5", sediment="Clay", artifact=None):
    return (str(tid), "img", "Cat", sediment, "Env", artifact, "e", "s", "w", "n", koda, plot, tier, tier, tier, tier, tier, tier)


def test_land_attributes_typing_and_flags(spark):
    lands = spark.createDataFrame([
        _land(0, koda="9950", tier="3.0", artifact="Relic"),
        _land(1, koda="77", tier=" 2", plot="n/a"),
        _land(2, koda="404", tier="", plot="-2.7"),
        _land(3, tier=None),
    ], LAND_DDL)
    kodas = spark.createDataFrame([("9950", "k", "h", "e", "c", None, "axe"), ("77", "k", "h", "e", "c", "robe", None)], KODA_DDL)
    out = {r.token_id: r for r in land.land_attributes(lands, kodas).collect()}
    assert (out["0"].environment_tier, out["0"].koda_is_mega, out["0"].has_artifact, out["0"].koda_has_weapon) == (3, True, True, True)
    assert (out["1"].environment_tier, out["1"].plot, out["1"].koda_has_clothing, out["1"].koda_is_mega) == (2, None, True, False)
    assert (out["2"].has_koda, out["2"].koda_id, out["2"].environment_tier, out["2"].plot) == (True, None, None, -2)
    assert (out["3"].has_koda, out["3"].koda_is_mega, out["3"].koda_has_weapon) == (False, False, False)


def test_rarity_example(spark):
    lands = spark.createDataFrame(
        [_land(i, sediment=s) for i, s in enumerate(["a", "a", "a", "b", None])], LAND_DDL
    )
    kodas = spark.createDataFrame([], KODA_DDL)
    traits = land.token_traits(land.land_attributes(lands, kodas), ("sediment",))
    scores = {r.token_id: r.rarity_score for r in land.rarity_scores(traits).collect()}
    assert set(scores) == {"0", "1", "2", "3"}
    assert math.isclose(scores["0"], math.log(0.75)) and math.isclose(scores["3"], math.log(0.25))


def test_traits_keep_exact_text(spark):
    lands = spark.createDataFrame([_land(0, sediment="Rustfield"), _land(1, sediment="Rustfield ")], LAND_DDL)
    traits = land.token_traits(land.land_attributes(lands, spark.createDataFrame([], KODA_DDL)), ("sediment",))
    assert sorted(r.trait for r in traits.collect()) == ["Rustfield", "Rustfield "]


def test_land_summary_example(spark):
    coll = addr(77)
    lands = spark.createDataFrame([_land(0, koda="1"), _land(1), _land(2)], LAND_DDL)
    attrs = land.land_attributes(lands, spark.createDataFrame([], KODA_DDL))
    trades = spark.createDataFrame([
        trade(1, 0, addr(1), addr(2), 1.0, contract=coll), trade(2, 0, addr(1), addr(2), 3.0, contract=coll),
        trade(3, 1, addr(1), addr(2), 8.0, contract=coll),
    ], TRADES_DDL)
    r = land.land_summary(attrs, trades, coll).first()
    assert (r.all_avg_eth_amount, r.koda_avg_eth_amount, r.without_koda_avg_eth_amount) == (5.0, 2.0, 8.0)
    assert (r.all_item, r.koda_item, r.without_koda_item) == (3, 1, 2)


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}
