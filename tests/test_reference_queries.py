"""Every query with a DuckDB restatement returns the same rows as that statement.

Runs on the small adversarial tables (nulls, repeated rows, repeated keys) and
on the smallest scale.
"""

from __future__ import annotations

import pytest

import compare
from claimflow.operators import reference_sql
from claimflow.plans import catalog, jobs

FOLDERS = ("odd", "sf0.001")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} missing")
    return str(path), compare.duck(str(path))


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = getattr(catalog, name)(spark, path)
    cols = df.columns
    got = compare.rows_of_spark(df, cols)
    want = compare.rows_of_duck(con, reference_sql.BY_QUERY[name], cols)
    only_spark, only_duck = compare.diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)


@pytest.mark.parametrize("name", sorted(reference_sql.JOB_QUERIES))
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = getattr(jobs, name)(spark, path)
    cols = df.columns
    got = compare.rows_of_spark(df, cols)
    want = compare.rows_of_duck(con, reference_sql.JOB_QUERIES[name], cols)
    only_spark, only_duck = compare.diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
