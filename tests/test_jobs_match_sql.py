"""Check that every job with an exact, deterministic result matches its reference SQL query."""

from tests.runs import parametrize_jobs
from tillhouse.jobs import JOBS
from tillhouse.specs import has_spec


@parametrize_jobs(*filter(has_spec, JOBS))
def test_job_matches_reference_sql(outcome):
    outcome.assert_matches(outcome.job)
    assert outcome.rows, "an empty result shows too little"


@parametrize_jobs(*JOBS, on=["empty"])
def test_job_handles_empty_tables(outcome):
    if has_spec(outcome.job):
        outcome.assert_matches(outcome.job)
    else:
        assert outcome.rows == []
