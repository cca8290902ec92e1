"""Every job with a DuckDB statement must return the same rows as that statement."""

import os

import pytest

from input_folders import data_dir
from transitlake import jobs
from transitlake.oracles import oracle_queries
from transitlake.testing import compare

ROOTS = [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir(), d))]


@pytest.mark.parametrize("root_name", ROOTS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_statement(spark, name, root_name):
    root = os.path.join(data_dir(), root_name)
    ok, message = compare(getattr(jobs, name)(spark, root), oracle_queries()[name], root)
    assert ok, message
