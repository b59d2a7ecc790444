"""Every job with a DuckDB statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from emporia.plans import duckdb_sql, queries
from tests.compare import assert_same_rows
from tests.conftest import table_dir

ORDERED = {"bronze_event_type_counts", "bronze_status_counts", "top_revenue_users"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(set(duckdb_sql.STATEMENTS) - set(duckdb_sql.MESSAGE_STATEMENTS)))
def test_job_matches_duckdb(spark, job, folder):
    src = table_dir(folder)
    df = getattr(queries, job)(spark, src)
    assert_same_rows(df, src, duckdb_sql.statement(job), ordered=job in ORDERED)
