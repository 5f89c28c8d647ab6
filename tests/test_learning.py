import datetime as dt
import random

from blockmart.operators import learning
from tests.builders import addr


def test_classifier_beats_majority_on_held_out_wallets(spark):
    random.seed(2)
    rows, labels = [], []
    for i in range(600):
        smart = random.random() < 0.3
        sells = random.randint(8, 20) if smart else random.randint(0, 4)
        received = sells * (3.0 if smart else 0.5) + random.random()
        rows.append((addr(i), random.randint(1, 10), sells, random.randint(0, 3), 5.0, received, received - 5.0,
                     random.randint(1, 5), random.randint(1, 30), random.randint(0, 2)))
        if smart:
            labels.append((addr(i), "Smart NFT Trader", "Smart Money"))
    feats = spark.createDataFrame(
        rows,
        "address string, buys long, sells long, mints long, spent_eth double, received_eth double, net_eth double, "
        "collections long, active_days long, free_mints long",
    )
    lab = spark.createDataFrame(labels, "address string, label string, label_type string")
    out = learning.wallet_label_classifier(feats, lab)
    assert out.count() == 600
    test = out.where("held_out").select("labelled", "predicted").collect()
    accuracy = sum(r.labelled == r.predicted for r in test) / len(test)
    majority = max(sum(r.labelled for r in test), sum(1 - r.labelled for r in test)) / len(test)
    assert len(test) > 60 and accuracy > majority + 0.1

def test_floor_forecast_follows_a_trend(spark):
    base = dt.date(2024, 1, 1)
    rows = [(addr(c), base + dt.timedelta(days=d), 1.0 + c + 0.1 * d, 10) for c in range(3) for d in range(30)]
    floors = spark.createDataFrame(rows, "nft_contract_address string, day date, floor_eth double, trade_count long")
    out = {r.nft_contract_address: r for r in learning.floor_price_forecast(floors).collect()}
    assert set(out) == {addr(0), addr(1), addr(2)}
    for c in range(3):
        r = out[addr(c)]
        assert r.forecast_day == base + dt.timedelta(days=30)
        assert abs(r.forecast_floor_eth - (1.0 + c + 3.0)) < 0.3

