"""Each job against independently written DuckDB SQL over the sf0.01 tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from blockmart.plans import jobs
from blockmart.plans.reference_sql import REFERENCE_SQL
from blockmart.sources.tables import CHAIN_TABLES


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CHAIN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    return str(v)


def _key(row):
    return tuple((x is None, "" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x))) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, root, duck, name):
    got_df = getattr(jobs, name)(spark, root)
    cols = got_df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    rel = duck.sql(REFERENCE_SQL[name])
    want = sorted((tuple(_norm(v) for v in r) for r in rel.select(*cols).fetchall()), key=_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows against {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{name}: {len(bad)} rows differ, first {bad[0]}"
