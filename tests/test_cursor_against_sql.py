"""Cursor jobs compared with DuckDB statements of the same results."""

import pytest

from stratum.plans import cursor as c
from tests.compare import assert_same, data_dir, duck

CASES = [
    (c.cursor_read, c.CURSOR_READ_SQL),
    (c.load_window, c.LOAD_WINDOW_SQL),
    (c.cursor_log_audit, c.CURSOR_LOG_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_duckdb_statement(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)
