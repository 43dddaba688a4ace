"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from wardline.session import local_session
from wardline.sources.schema import TABLE_ORDER


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4)
    # Tests use their own checkpoint folder only when the session names none.
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-test-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="wardline-out-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*TABLE_ORDER, "discharge", "nurse_term"]:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(v):
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def normal_rows(rows) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return normal_rows(df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return normal_rows(con.execute(sql).fetchall())
