"""Tests that each job with a reference SQL file returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

import listwright
from listwright.cli import discover_jobs
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.conftest import large_table_paths

# unique_reach_exact computes exact values that its job only estimates, so the audience tests check it with a tolerance.
SQL_FILES = sorted(
    f
    for f in Path(listwright.__file__).parent.rglob("*.sql")
    if f.stem != "unique_reach_exact"
)
CASES = {
    "sample_tables": ("sample_dir", nullcontext),
    "awkward_tables_with_salted_joins": ("awkward_dir", large_table_paths),
    "empty_tables": ("empty_dir", nullcontext),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(spark, request):
    """Return completed comparison futures for one dataset. The jobs are small, so run them concurrently to use idle cores."""
    fixture_name, execution_context = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    connection = connect_duckdb(data_dir)

    def compare(sql_file, cursor):
        assert_matches_sql(
            discover_jobs()[sql_file.stem](spark, data_dir),
            cursor,
            sql_file.read_text(encoding="utf-8"),
        )

    with execution_context(spark), ThreadPoolExecutor(4) as pool:
        return {
            sql_file: pool.submit(compare, sql_file, connection.cursor())
            for sql_file in SQL_FILES
        }


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(comparisons, sql_file):
    comparisons[sql_file].result()
