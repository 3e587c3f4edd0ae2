"""Every batch job against its DuckDB expected-result statement, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import diff, duck
from shoplens.plans import jobs, expected_sql

NAMES = expected_sql.names()
# The expected-result statement copies each marketing event into its 17,280
# windows; on the larger copy that is checked at the smaller scale only.
HEAVY_ON_ODD = {"channel_counts"}


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck(os.path.join(data_root, name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_expected_statement(spark, data_root, connections, name, folder):
    if folder == "odd" and name in HEAVY_ON_ODD:
        pytest.skip("checked on sf0.001")
    data_dir = os.path.join(data_root, folder)
    ok, got, want, samples = diff(jobs.BATCH_JOBS[name](spark, data_dir),
                                  connections[folder], expected_sql.statement(name))
    assert ok, (got, want, samples)
    assert got > 0


def test_every_batch_job_is_known():
    assert set(NAMES) <= set(jobs.BATCH_JOBS)
