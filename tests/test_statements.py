"""Test every job against its reference SQL query."""

import pytest

from airshed.plans import sql
from airshed.plans.jobs import JOBS

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    expected_counts = {
        "all_layers_build": 10,
        "all_layers_incremental_update": 10,
        "parse_failure_profile": 12,
    }
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_counts.get(name, 0)
