"""Jobs over the topic logs return the rows their DuckDB statements state."""

from __future__ import annotations

import pytest

from emporia.plans import duckdb_sql, queries
from tests.compare import assert_same_rows
from tests.conftest import table_dir

JOBS = sorted(set(duckdb_sql.MESSAGE_STATEMENTS) - {"retried_batch_ingest"})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_message_job_matches_duckdb(spark, job, folder):
    src = table_dir(folder)
    df = getattr(queries, job)(spark, src)
    assert_same_rows(df, src, duckdb_sql.statement(job))
