"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
from compare import data_dir, diff, duckdb_rows, same_rows

from ringwatch.jobs import graph_jobs, quality_jobs, reference_sql, scoring_jobs, signal_jobs, stream_jobs

MODULES = (graph_jobs, signal_jobs, scoring_jobs, quality_jobs, stream_jobs)
SQL = reference_sql()


def job(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if f is not None and f.__module__ == m.__name__:
            return f
    raise KeyError(name)


def test_every_sql_file_names_a_job():
    for name in SQL:
        job(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, name, folder):
    root = data_dir(folder)
    df = job(name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(root, SQL[name])
    assert df.columns == cols
    assert same_rows(got, expected), diff(got, expected)
