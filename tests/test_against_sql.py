"""Check each query that has reference SQL against the result of running that SQL in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from driftlens.plans import files_sql, lines_sql, pictures_sql, runs_sql, streams_sql
from driftlens.plans.index import all_queries
from tests.support.tables import assert_same_rows, collect_dicts

REFERENCE_QUERIES = {
    name.lower(): sql
    for module in (files_sql, lines_sql, pictures_sql, runs_sql, streams_sql)
    for name, sql in vars(module).items()
    if name.isupper() and sql.split()[0] in ("WITH", "SELECT")
}


def run_duckdb_query(sql: str, tables_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in Path(tables_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.read_parquet(str(files)).create_view(table.stem)
        return conn.sql(sql).to_arrow_table().to_pylist()


@pytest.mark.parametrize("data", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_sql(spark, request, data, name):
    tables_dir = request.getfixturevalue(data)
    assert_same_rows(
        collect_dicts(all_queries()[name](spark, tables_dir)),
        run_duckdb_query(REFERENCE_QUERIES[name], tables_dir),
    )
