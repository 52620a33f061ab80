"""Compare each job that has reference SQL against it on sample, edge-case and empty tables."""

from functools import partial

import pytest

from firstrung.definitions import list_definition_names
from firstrung.jobs import JOBS
from firstrung.operators.concurrency import run_concurrently
from tests.results import assert_same_result, run_reference_sql


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_definition_names()]
)
def test_job_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    def assert_matches_reference(source_dir):
        try:
            assert_same_result(
                JOBS[name](spark, source_dir), run_reference_sql(name, source_dir)
            )
        except Exception as error:
            error.add_note(f"on the tables in {source_dir}")
            raise

    source_dirs = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark,
        *(partial(assert_matches_reference, source_dir) for source_dir in source_dirs),
    )
