"""Tests that indexed lookups for codes with many versions match an exhaustive comparison."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ratebook.operators.restatement import find_restated_charges
from ratebook.plans.charges_sql import RESTATED_CHARGES
from ratebook.sources.inputs import Inputs
from tests.helpers import assert_rows_equal, query_duckdb, write_tables


@pytest.fixture(scope="module")
def crowded_source(tmp_path_factory) -> str:
    """Write source tables with 1 to 80 short-lived versions per code, loaded in random order."""
    rng = random.Random(0)

    def random_day(n_days: int) -> datetime:
        return datetime(2021, 1, 1) + timedelta(rng.randrange(n_days))

    history_rows, charge_rows = [], []
    for n_versions in range(1, 81):
        code = str(n_versions)
        for version in range(n_versions):
            start = random_day(40)
            end = rng.choice(
                [None] + [start + timedelta(days) for days in range(-1, 9)] * 3
            )
            loaded_at = random_day(300) if rng.random() < 0.95 else None
            history_rows.append((2021, code, Decimal(version), start, end, loaded_at))
        for _ in range(30):
            charge_rows.append(
                (
                    len(charge_rows),
                    1,
                    code,
                    "U1",
                    1,
                    random_day(50).date(),
                    random_day(310),
                )
            )
    folder = tmp_path_factory.mktemp("crowded")
    return write_tables(
        folder,
        rate_history=history_rows,
        charges=charge_rows,
        accounting_units=[("U1",)],
    )


@pytest.mark.parametrize("most_compared", [0, 80], ids=["all indexed", "all compared"])
def test_restated_charges_match_sql(spark, crowded_source, most_compared):
    inputs = Inputs(spark, crowded_source)
    restated_df = find_restated_charges(
        inputs.charges, inputs.units, inputs.history, most_compared
    )
    expected = query_duckdb(crowded_source, RESTATED_CHARGES).fetchall()
    assert len(expected) > 500
    assert_rows_equal(restated_df, expected)
