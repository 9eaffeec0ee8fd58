"""Repeated corpus jobs must not accumulate unused working tables in the shared directory."""

import inspect

import pytest

from annals.llm import jobs
from tests.helpers import run_and_check_working_tables

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if "data_dir" in inspect.signature(job).parameters and job is not jobs.read_corpus
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_retains_only_working_tables_used_by_result(spark, data_root, job):
    assert run_and_check_working_tables(job, spark, f"{data_root}/sf0.001").collect()
