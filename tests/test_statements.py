"""Test that each job with an equivalent SQL statement returns exactly the same rows."""

import pytest

from barloom.cli import jobs
from barloom.plans.statements import has_statement
from barloom.warehouse.landing import EmptyBatchError
from tests.support import assert_same_rows, run_statement

pytestmark = pytest.mark.concurrent

# Exclude the audit because it requires previously published marts.
JOBS = [name for name in jobs() if name != "published_mart_audit"]
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not has_statement(name)]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_statement(spark, folders, name, tables):
    result = jobs()[name](spark, folders[tables]).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, run_statement(folders[tables], name))
