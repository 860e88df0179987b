"""Check that every query with a plain SQL equivalent returns the same rows as DuckDB."""

import duckdb
import pytest

from shiftguard.cli import discover_entry_points
from shiftguard.queries.plain_sql import has_sql_statement, statement
from shiftguard.schema import TABLE_SCHEMAS
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize(
    "name", [name for name in discover_entry_points() if has_sql_statement(name)]
)
def test_query_matches_plain_sql(spark, tables, database, output, name):
    result_df = discover_entry_points()[name](spark, tables, output=output.path)
    assert_same_rows(result_df, database.sql(statement(name)).to_arrow_table())
