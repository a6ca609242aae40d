"""Tests that the page, archive and merge jobs match a row-by-row reference implementation."""

import pytest

from ratebook.plans import archives, charges, loads, site
from tests.brute_force import BruteForceOracle
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="session")
def brute_force(table_set):
    return BruteForceOracle(str(table_set))


@pytest.mark.parametrize(
    "job",
    [
        loads.load_new_releases,
        loads.merge_staged_releases,
        archives.sheet_records,
        site.page_links,
    ],
    ids=lambda job: job.__name__,
)
def test_core_job_matches_brute_force_on_realistic_tables(spark, realistic_source, job):
    expected = getattr(BruteForceOracle(realistic_source), job.__name__)()
    assert_rows_equal(job(spark, realistic_source), expected)
