"""Tests that physical plans prune unneeded data and preserve parallelism."""

import re

import pytest

from ratebook.plans import archives, charges, history, site
from tests.helpers import get_executed_plan, session_settings

# Operators that compare every pair of rows or run row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plan_of(spark, realistic_source):
    """Yield a function returning a job's plan, with auto-broadcast off to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, conf):
        yield lambda job: get_executed_plan(job(spark, realistic_source))


def test_billed_codes_prunes_charges_to_two_columns(plan_of):
    assert "ReadSchema: struct<code:string,unit_code:string>" in plan_of(
        charges.billed_codes
    )


def test_valuation_prunes_note_column_and_years_without_charges(plan_of):
    plan = plan_of(charges.value_charges)
    [years] = re.findall(r"In\(yr, \[(.*?)\]\)", plan)
    assert "2021" in years and "2016" not in years
    assert "note" not in plan


def test_release_catalog_pushes_down_page_filter_and_avoids_python_udfs(plan_of):
    plan = plan_of(site.release_catalog)
    assert "EqualTo(page_kind,index)" in plan
    assert "EvalPython" not in plan and "MapInArrow" not in plan


def test_top_codes_applies_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of(charges.top_codes_by_unit))
