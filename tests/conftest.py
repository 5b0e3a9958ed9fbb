"""Shared fixtures: one local session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from clearway.session import build_session

#: After the last manifest arrival of the test tables.
AUDIT_DATE = "2025-01-31"

INPUT_TABLES = ["manifest", "shipment_params", "tariff", "senders", "tariff_pages",
                "translations", "trade_stats_raw"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="clearway-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="clearway-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    """Value normalized for comparing results of two engines."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(records, digits: int = 9) -> list[tuple]:
    return sorted((tuple(norm(v, digits) for v in r) for r in records), key=sort_key)
