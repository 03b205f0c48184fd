"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from timeledger import catalog, reference_sql

SCALES = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for scale in SCALES:
        if not os.path.isdir(os.path.join(data_root, scale)):
            continue
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in glob.glob(os.path.join(data_root, scale, "*.parquet")):
            name = os.path.basename(f)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
        cons[scale] = con
    return cons


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_query_matches_reference_sql(spark, data_root, duck, scale, name):
    if scale not in duck:
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    base = os.path.join(data_root, scale)
    got = _rows(getattr(catalog, name)(spark, base).collect())
    want = _rows(duck[scale].sql(reference_sql.ALL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
