import datetime as dt
import os

from pyspark.sql import functions as F

from blockmart.sources import files
from tests.conftest import rows


def test_landing_round_trip_replaces_only_rewritten_days(spark, scratch):
    root = os.path.join(scratch, "landing")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    blocks = spark.createDataFrame(
        [(1, "0xa", "0x0", 10, "0xm", 1, d1), (2, "0xb", "0xa", 20, "0xm", 0, d2)],
        "number bigint, hash string, parent_hash string, timestamp bigint, miner string, transaction_count int, dt date",
    )
    files.write_landing(blocks, root, "chain_blocks")
    files.write_landing(blocks.where(F.col("dt") == d2).withColumn("miner", F.lit("0xn")), root, "chain_blocks")
    back = files.read_landing(spark, root, "chain_blocks")
    assert rows(back, "number", "miner") == [(1, "0xm"), (2, "0xn")]
    assert rows(files.read_landing(spark, root, "chain_blocks", ("2024-01-02", "2024-01-03")), "number") == [(2,)]


def test_price_csv_round_trip(spark, scratch):
    root = os.path.join(scratch, "prices")
    t = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    p = spark.createDataFrame(
        [(t, 2000.5, 18, "0xw", "WETH", t.date()), (t + dt.timedelta(minutes=1), 2001.0, 18, "0xw", "WETH", dt.date(2024, 1, 2))],
        files.PRICE_CSV_DDL,
    )
    files.write_prices(p, root)
    assert rows(files.read_prices(spark, root)) == rows(p)
    assert rows(files.read_prices(spark, root, ("2024-01-02", "2024-01-03")), "price") == [(2001.0,)]


def test_seed_and_trait_csvs(spark, scratch):
    path = os.path.join(scratch, "aggregators.csv")
    with open(path, "w") as f:
        f.write("contract_address,name\n0xAB,Sweepr\n")
    assert rows(files.read_aggregators(spark, path)) == [("0xab", "Sweepr")]
    lands = os.path.join(scratch, "lands.csv")
    header = ",".join(c.split(" ")[0] for c in files.LAND_CSV_DDL.split(", "))
    with open(lands, "w") as f:
        f.write(header + "\n0,img,Cat,Clay,Env,,e,s,w,n,,n/a,3.0, 2,,1,1,1\n")
    r = files.read_lands(spark, lands).first()
    assert (r.token_id, r.plot, r.environment_tier, r.sediment_tier) == ("0", "n/a", "3.0", " 2")


def test_write_table_and_views(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.range(10).withColumn("dt", F.lit(dt.date(2024, 1, 1)))
    files.write_table(df, path, num_files=2)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 2
    files.register_views({"ten_rows": spark.read.parquet(path)})
    assert spark.sql("SELECT count(*) FROM ten_rows").first()[0] == 10


def test_kodas_csv_and_windowed_catalog_read(spark, scratch):
    kodas = os.path.join(scratch, "kodas.csv")
    with open(kodas, "w") as f:
        f.write("token_id,image,head,eyes,core,clothing,weapon\n9901,k,h,e,c,,axe\n")
    r = files.read_kodas(spark, kodas).first()
    assert (r.token_id, r.clothing, r.weapon) == ("9901", None, "axe")
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    spark.createDataFrame([(i, d) for i, d in enumerate(days)], "v long, dt date").createOrReplaceTempView("five_days")
    got = files.read_catalog_table(spark, "five_days", ("2024-01-02", "2024-01-04"))
    assert rows(got, "v") == [(1,), (2,)]
