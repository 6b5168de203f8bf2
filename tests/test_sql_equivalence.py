"""Every job that has an SQL statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

import pytest

from policybook.operators import sql
from policybook.plans import analytics, changes, jobs, storage, streams
from tests.conftest import rows_of, same_rows, sql_rows

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("where", ["small", "odd"])
def test_job_matches_sql(spark, request, where, name):
    folder = request.getfixturevalue(where)
    job = getattr(jobs, name, None) or getattr(changes, name, None) or getattr(storage, name, None) or getattr(streams, name, None) or getattr(analytics, name)
    same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql.statement(name)))
