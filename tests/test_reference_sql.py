"""Every query with reference SQL gives the same rows as that SQL run in DuckDB."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from aerobook.operators import checkin
from aerobook.plans import jobs
from aerobook.plans.sql_texts import reference_sql
from aerobook.sources.tables import read_table

TABLES = ["pnr_rows", "airport_lines", "checkin_requests", "timetable", "profiles", "tickets"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _spark_query(spark, name, folder):
    if name == "checkin_hourly_stream":
        return checkin.checkin_hourly_counts(read_table(spark, folder, "checkin_requests"))
    return getattr(jobs, name)(spark, folder)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, folder, duck, name):
    got = _spark_query(spark, name, folder)
    sql = reference_sql()[name]
    expected = duck.sql(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall()
    assert _bag(got.collect()) == _bag(expected)
