"""Each query with a reference SQL file beside it returns the same rows as that SQL run in DuckDB."""

from pathlib import Path

import pytest

import fleetchurn.jobs as jobs_pkg
from fleetchurn.jobs import customers, graph, history, loading, modelling, profiling, reports, scenarios

from .compare import assert_same_rows, duckdb_result

JOB_MODULES = [customers, reports, profiling, modelling, scenarios, graph, loading, history]
SQL_FILES = sorted(Path(jobs_pkg.__file__).parent.glob("*.sql"))


def job_for(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_query_matches_reference_sql(spark, request, folder, sql_file):
    source_dir = request.getfixturevalue(folder)
    result = job_for(sql_file.stem)(spark, source_dir)
    expected = duckdb_result(sql_file.read_text(), source_dir)
    assert_same_rows(result, expected)
