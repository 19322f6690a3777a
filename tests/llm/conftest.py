"""Fixture for querying the sample corpus with DuckDB."""

import duckdb
import pytest

from balancete.llm.tables import REQUIRED_COLUMNS


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    """Return a function that runs a SQL statement against the sample corpus and fetches its rows."""
    connection = duckdb.connect()
    for table in REQUIRED_COLUMNS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
        )
    return lambda statement: connection.sql(statement).fetchall()
