"""Windowed and resumed builds, late data, label churn and JSON exports."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blockmart.operators import staging
from blockmart.operators.trades import NFT_TRADE_COLUMNS
from blockmart.plans import builds, exports, jobs
from blockmart.sources.files import read_landing
from blockmart.sources.schemas import landed_schema
from blockmart.sources.tables import Tables
from tests.conftest import rows

LAST_RUN = "2024-04-01 00:00:00"


def test_a_window_of_trades_equals_those_days_of_the_whole_table(spark, root, scratch):
    start, end = "2024-03-01", "2024-03-15"
    everything = jobs.chain_data(spark, root).nft_trades.select(*NFT_TRADE_COLUMNS)
    want = rows(everything.where((F.col("dt") >= start) & (F.col("dt") < end)))
    table = jobs.nft_trades(spark, root, start, end, scratch + "/trades")
    assert want and rows(table) == want
    scans = jobs.windowed_data(spark, root, start, end).raw.match_calls._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(dt,2024-03-01)" in scans and "LessThan(dt,2024-03-15)" in scans


def test_the_same_build_again_keeps_its_days(spark, small_root, scratch):
    folder = scratch + "/trades"
    first = rows(jobs.nft_trades(spark, small_root, folder=folder))
    table = builds.table_for(spark, "nft_trades", folder)
    day = table.read().agg(F.min("dt")).first()[0]
    table.replace_days(spark.createDataFrame([], table.read().schema), [day])
    # Finished days aren't built again by the same run, but by one with other parameters.
    assert len(rows(jobs.nft_trades(spark, small_root, folder=folder))) < len(first)
    jobs.nft_trades(spark, small_root, day.isoformat(), (day + dt.timedelta(days=1)).isoformat(), folder)
    assert rows(table.read(NFT_TRADE_COLUMNS)) == first


def test_refresh_rewrites_only_days_that_differ(spark, scratch):
    """The rows are made up: day 1 repeats a row, day 2 loses one, day 3 is new and day 4 stays."""
    days = {i: dt.date(2024, 1, i) for i in range(1, 6)}
    ddl = "name string, price double, dt date"
    old = [("a", 1.0, days[1]), ("b", None, days[2]), ("c", 2.0, days[2]), ("d", 4.0, days[4]), ("e", 5.0, days[5])]
    new = [("a", 1.0, days[1]), ("a", 1.0, days[1]), ("b", None, days[2]), ("x", 3.0, days[3]), ("d", 4.0, days[4])]
    table = builds.table_for(spark, "refreshed", scratch + "/table")
    assert builds.refresh_days(table, spark.createDataFrame(old, ddl)).count() == 4
    kept = table.read().where(F.col("dt") == days[4]).select(F.input_file_name()).first()[0]
    fresh = spark.createDataFrame(new, ddl)
    assert rows(builds.refresh_days(table, fresh)) == [(days[1], 2, 1), (days[2], 1, 0), (days[3], 1, 1), (days[5], 0, 0)]
    assert Counter(map(tuple, table.read(["name", "price", "dt"]).collect())) == Counter(new)
    assert table.read().where(F.col("dt") == days[4]).select(F.input_file_name()).first()[0] == kept
    assert builds.refresh_days(table, fresh).isEmpty()


def test_late_data_brings_the_stored_trades_up_to_date(spark, root, scratch):
    report = jobs.late_data_refresh(spark, root, LAST_RUN, scratch + "/trades")
    after = jobs.chain_data(spark, root).nft_trades.select(*NFT_TRADE_COLUMNS)
    stored = builds.table_for(spark, "nft_trades", scratch + "/trades").read(NFT_TRADE_COLUMNS)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, after.collect()))
    then = jobs.ChainData(spark, root, tables=Tables(spark, root, loaded_before=LAST_RUN)).nft_trades.select(*NFT_TRADE_COLUMNS)
    before, now = (Counter(map(tuple, df.collect())) for df in (then, after))
    day = NFT_TRADE_COLUMNS.index("dt")
    want = {}
    for d in {r[day] for r in (before - now) + (now - before)}:
        want[d] = (sum(n for r, n in now.items() if r[day] == d), sum(n for r, n in (now - before).items() if r[day] == d))
    assert want and {r.dt: (r.trades, r.changed) for r in report.collect()} == want
    assert jobs.late_data_refresh(spark, root, LAST_RUN, scratch + "/trades").isEmpty()
    assert jobs.late_data_refresh(spark, root, "2030-01-01 00:00:00").isEmpty()


def test_label_churn_is_symmetric(spark, root):
    forth = jobs.label_churn(spark, root, "2024-03-20", "2024-04-10")
    back = jobs.label_churn(spark, root, "2024-04-10", "2024-03-20")
    swapped = F.when(F.col("change") == "left", "entered").otherwise("left")
    assert forth.count() > 0 and rows(back) == rows(forth.withColumn("change", swapped))
    sizes = {d: Counter(r.label for r in jobs.labels_as_of(spark, root, d).collect()) for d in ("2024-03-20", "2024-04-10")}
    net = Counter()
    for r in forth.collect():
        net[r.label] += 1 if r.change == "entered" else -1
    for label in set(sizes["2024-03-20"]) | set(sizes["2024-04-10"]):
        assert sizes["2024-04-10"][label] - sizes["2024-03-20"][label] == net[label]


@pytest.fixture(scope="module")
def exported(spark, small_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("export"))
    return folder, jobs.daily_chain_export(spark, small_root, folder=folder)


def test_exported_json_holds_the_landed_values(spark, small_root, exported):
    folder, counts = exported
    raw = Tables(spark, small_root)
    for entity, table in exports.LANDED_AS.items():
        back = read_landing(spark, f"{folder}/export", entity, schema=landed_schema(table)).drop("block_date")
        want = exports.export_items(raw)[entity].select(*back.columns)
        assert Counter(map(str, back.collect())) == Counter(map(str, want.collect()))
    items = {(r.entity, r.dt): r.items for r in counts.collect()}
    orphans = staging.logs_without_transaction(raw.chain_logs, raw.chain_transactions).count()
    logs = staging.distinct_logs(raw.chain_logs).count() - orphans
    assert orphans and sum(n for (entity, _), n in items.items() if entity == "logs") == logs
    assert {entity for entity, _ in items} >= {*exports.LANDED_AS, "token_transfers"} and min(items.values()) > 0


def test_tables_staged_from_json_equal_those_from_the_landed_files(spark, small_root, exported):
    folder, _ = exported
    raw = Tables(spark, small_root)
    for entity, want in {"transactions": staging.stage_transactions(raw.chain_transactions), "traces": staging.stage_traces(raw.chain_traces)}.items():
        staged = builds.table_for(spark, f"staged_{entity}", f"{folder}/staged/{entity}").read(want.columns)
        assert Counter(map(str, staged.collect())) == Counter(map(str, want.collect()))


def test_exporting_a_window_again_leaves_other_days_alone(spark, small_root, scratch):
    raw = Tables(spark, small_root)
    first, second = sorted(r[0] for r in raw.chain_transactions.select("dt").distinct().collect())[:2]
    exports.export_chain(spark, raw, scratch, [first, second])
    table = exports.export_table(spark, scratch, "transactions")
    before = rows(table.read().select("hash", "block_date"))
    assert {d for _, d in before} == {first, second}
    # Now the second day has nothing: it is cleared, and the first isn't touched.
    exports.export_chain(spark, Tables(spark, small_root, until="2023-01-01"), scratch, [second])
    assert rows(table.read().select("hash", "block_date")) == [r for r in before if r[1] == first]


def test_large_integers_nulls_and_unicode_survive_json(spark, scratch):
    """The row is made up."""
    value = "9" * 38
    row = spark.sql(
        f"select 'Ünï — 東京 😀' as name, cast(null as string) as nothing, cast({value} as decimal(38,0)) as value, "
        "timestamp '2024-01-02 03:04:05.123456' as loaded_at, array('0xAB', null) as topics, date '2024-01-02' as dt"
    )
    exports.export_table(spark, scratch, "rows").replace_days(row.withColumn("block_date", F.col("dt")), [dt.date(2024, 1, 2)])
    back = read_landing(spark, scratch, "rows", schema=row.schema).drop("block_date")
    assert back.collect() == row.collect()
