"""Every query with reference SQL gives the same rows as DuckDB on that SQL.

Runs on the smallest scale and on the odd tables (nulls, repeats, repeated
keys).  Doubles are compared to 9 decimal places.
"""

from __future__ import annotations

import inspect
import os

import pytest

from clearway import streaming
from clearway.plans import jobs
from clearway.plans.reference_sql import oracle_queries

from conftest import AUDIT_DATE, duck, rows_of

QUERIES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    result = con.execute(oracle_queries()[name])
    expected_cols = [d[0] for d in result.description]
    expected = rows_of(result.fetchall())
    job = getattr(jobs, name, None) or getattr(streaming, name)
    dated = "as_of" in inspect.signature(job).parameters
    df = job(spark, folder, AUDIT_DATE) if dated else job(spark, folder)
    assert df.columns == expected_cols
    assert rows_of(df.collect()) == expected
