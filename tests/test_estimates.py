"""Tests that sketches stay within their error bounds and models beat baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from ratebook.models.anomalies import detect_anomalous_values
from ratebook.models.forecast import forecast_units
from ratebook.models.prices import estimate_values
from ratebook.operators import sketches
from ratebook.operators.billing import filter_charges_by_units
from ratebook.operators.staging import get_valid_rows
from ratebook.operators.valuation import value_charges
from ratebook.plans import archives, charges, history
from ratebook.plans.charges_sql import WITH_VALUED_CHARGES
from ratebook.schemas import HISTORY, STAGED_RATES
from ratebook.sources.inputs import Inputs
from tests.brute_force import BruteForceOracle
from tests.helpers import (
    assert_rows_equal,
    create_dataframe,
    query_duckdb,
    write_tables,
)


def query_exact_rows(source: str, query: str) -> list[tuple]:
    return query_duckdb(source, f"{WITH_VALUED_CHARGES} {query}").fetchall()


def assert_counts_close(estimates_df, exact_rows: list[tuple]) -> None:
    """Assert that rows match, allowing the last two columns to be off by up to 3% or 2."""
    estimates = {tuple(row[:-2]): row[-2:] for row in estimates_df.collect()}
    assert estimates.keys() == {row[:-2] for row in exact_rows}
    for row in exact_rows:
        assert estimates[row[:-2]] == pytest.approx(row[-2:], rel=0.03, abs=2)


def test_approx_history_statistics_are_within_tolerance(spark, source):
    query = """
        SELECT IF(grouping(yr) = 1, 'all', 'year'), yr, count(*), count(DISTINCT code),
               count(DISTINCT (code, start_date, end_date))
        FROM rate_history GROUP BY ROLLUP (yr)"""
    assert_counts_close(
        history.approx_history_statistics(spark, source),
        query_exact_rows(source, query),
    )


def test_history_sketches_can_be_refreshed_for_a_single_year(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    initial_source = write_tables(
        tmp_path / "before", rate_history=[(2021, "a"), (2022, "a")]
    )
    history.approx_history_statistics(spark, initial_source, target)
    updated_source = write_tables(
        tmp_path / "after", rate_history=[(2022, "a"), (2022, "b"), (2022, "")]
    )
    estimates_df = history.approx_history_statistics(
        spark, updated_source, target, year=2022
    )
    expected = [(2021, 1, 1), (2022, 3, 3), (None, 4, 3)]
    assert_rows_equal(estimates_df.select("yr", "n_rows", "n_codes"), expected)


def test_approx_unit_code_counts_are_within_tolerance(spark, source):
    query = """
        SELECT CASE grouping(unit_code, mo) WHEN 0 THEN 'month' WHEN 1 THEN 'unit' ELSE 'all' END,
               unit_code, mo, count(DISTINCT code), count(DISTINCT encounter_id)
        FROM (SELECT *, date_trunc('month', service_date)::DATE AS mo FROM listed_charges)
        WHERE mo IS NOT NULL GROUP BY ROLLUP (unit_code, mo) HAVING count(*) > 0"""
    assert_counts_close(
        charges.approx_unit_code_counts(spark, source), query_exact_rows(source, query)
    )


def test_approx_quantiles_are_observed_totals_within_rank_error(spark, source):
    query = """
        SELECT (unit_code, yr), list(total ORDER BY total)
        FROM (SELECT unit_code, yr, encounter_id, sum(rvu) AS total FROM valued
              WHERE rvu IS NOT NULL AND encounter_id IS NOT NULL GROUP BY ALL)
        GROUP BY unit_code, yr"""
    totals_by_group = dict(query_exact_rows(source, query))
    for row in charges.approx_encounter_rvu_quantiles(spark, source).collect():
        totals = totals_by_group.pop((row.unit_code, row.yr))
        assert row.n_encounters == len(totals)
        for name, probability in sketches.QUANTILES.items():
            n_below = bisect_left(totals, row[name])
            n_at_or_below = bisect_right(totals, row[name])
            assert n_below < n_at_or_below
            assert (
                n_below / len(totals) - 0.01
                <= probability
                <= n_at_or_below / len(totals) + 0.01
            )
    assert not totals_by_group


def test_approx_frequent_codes_are_within_tolerance(spark, source):
    query = "SELECT code, count(*) FROM charges WHERE code IS NOT NULL GROUP BY code"
    counts = dict(query_exact_rows(source, query))
    n_total = sum(counts.values())
    for row in charges.approx_frequent_codes(spark, source).collect():
        n_rows = counts.pop(row.code)
        assert row.n_total == n_total and abs(row.n_rows - n_rows) <= 0.001 * n_total
        assert n_rows >= 0.004 * n_total
    assert all(n_rows < 0.005 * n_total for n_rows in counts.values())


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 260 = 1 THEN 'rare' ELSE string(id) END"
    codes_df = spark.range(520_000, numPartitions=13).selectExpr(f"{code_expr} AS code")
    [heavy_hitter] = sketches.estimate_frequent_codes(codes_df).collect()
    assert heavy_hitter.code == "" and abs(heavy_hitter.n_rows - 2600) <= 520


def test_billed_filter_has_no_false_negatives(spark, source):
    oracle = BruteForceOracle(source)
    candidates = {row[2] for row in oracle.unmodified_rates()}
    matched_codes = {
        row.code for row in archives.approx_billed_filter(spark, source).collect()
    }
    assert candidates & oracle.billed <= matched_codes <= candidates
    assert len(matched_codes - oracle.billed) <= max(
        3, 0.005 * len(candidates - oracle.billed)
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    codes_df = spark.range(200_000).selectExpr(
        "string(id) AS code", "id % 2 = 0 AS is_billed"
    )
    matched_df = sketches.apply_bloom_filter(
        codes_df, sketches.build_bloom_filter(codes_df.filter("is_billed"))
    )
    counts = dict(matched_df.groupBy("is_billed").count().collect())
    assert counts[True] == 100_000 and counts[False] < 150


def test_rate_estimates_beat_median_baseline_without_data_leakage(
    spark, realistic_source
):
    estimates_df = charges.estimate_missing_rates(spark, realistic_source)
    inputs = Inputs(spark, realistic_source)
    train_df = inputs.history.filter("yr < 2022")
    median_rate = train_df.agg(F.median("unit_value")).first()[0]
    labeled_rows = (
        estimates_df.dropna()
        .selectExpr("double(known_value)", "estimated_value")
        .collect()
    )
    model_error = median(abs(estimate - actual) for actual, estimate in labeled_rows)
    assert model_error < 0.3 * median(
        abs(median_rate - actual) for actual, _ in labeled_rows
    )

    holdout_estimates_df = estimate_values(
        filter_charges_by_units(inputs.charges, inputs.units), train_df, 2022
    )
    assert_rows_equal(
        holdout_estimates_df.drop("known_value"), estimates_df.drop("known_value")
    )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, realistic_source
):
    query = """
        SELECT (unit_code, date_trunc('month', service_date)::DATE), sum(rvu) FROM valued
        WHERE rvu IS NOT NULL GROUP BY ALL"""
    totals = dict(query_exact_rows(realistic_source, query))
    forecast_df = charges.forecast_unit_rvu(spark, realistic_source)
    model_error = baseline_error = 0
    for unit, month, actual, predicted in forecast_df.collect():
        assert actual == totals.get((unit, month), 0)
        model_error += abs(predicted - float(actual))
        baseline_error += abs(
            float(totals.get((unit, month.replace(year=2021)), 0) - actual)
        )
    assert forecast_df.count() == 12 * len(
        {unit for unit, month in totals if month.year < 2022}
    )
    assert model_error < 0.85 * baseline_error

    inputs = Inputs(spark, realistic_source)
    train_df = value_charges(inputs.charges, inputs.units, inputs.history).filter(
        "yr < 2022"
    )
    assert_rows_equal(
        forecast_units(train_df, 2022).drop("actual_rvu"),
        forecast_df.drop("actual_rvu"),
    )


def test_forecast_uses_all_prior_months_except_sentinel_date(spark):
    def forecast_total(early_factor: int, sentinel_date_rvu: int = 1) -> float:
        service_dates = [
            date(2015 + month // 12, month % 12 + 1, 9) for month in range(84)
        ]
        rows = [
            (day, 100 * (early_factor if day.year < 2018 else 1))
            for day in service_dates
        ]
        valued_df = spark.createDataFrame(
            [*rows, (date(1900, 1, 1), sentinel_date_rvu)], ["service_date", "rvu"]
        )
        valued_df = valued_df.selectExpr(
            "*", "'U1' AS unit_code", "year(service_date) AS yr"
        )
        return (
            forecast_units(valued_df, 2022).selectExpr("sum(forecast_rvu)").first()[0]
        )

    assert forecast_total(1, sentinel_date_rvu=10**9) == pytest.approx(1200)
    assert forecast_total(2) < 1190


def test_provider_clusters_explain_at_least_half_the_variance(spark, source):
    query = """
        SELECT provider_id, avg((rate < 1)::INT), avg((rate >= 1 AND rate < 2)::INT),
               avg((rate >= 2 AND rate < 4)::INT), avg((rate >= 4)::INT)
        FROM valued WHERE rate IS NOT NULL AND provider_id IS NOT NULL GROUP BY provider_id"""
    providers_df = charges.provider_coding_clusters(spark, source)
    assert_rows_equal(providers_df.drop("cluster_id"), query_exact_rows(source, query))
    matrix = np.array(providers_df.collect(), float).reshape(-1, 6)
    features, labels = matrix[:, 1:5], matrix[:, 5]
    assert set(labels) <= {0, 1, 2, 3}

    def compute_inertia(points: np.ndarray) -> float:
        return len(points) and len(points) * points.var(axis=0).sum()

    assert (
        sum(compute_inertia(features[labels == label]) for label in range(4))
        <= compute_inertia(features) / 2
    )


def test_detects_injected_anomalies_with_few_false_positives(spark, realistic_source):
    inputs = Inputs(spark, realistic_source)
    is_injected = "pmod(hash(release_name, code), 100) = 0 AND unit_value >= 0.5"
    scaled_value = "unit_value * IF(hash(code) > 0, 10, 0.1)"
    valid_df = get_valid_rows(inputs.staged)
    corrupted_df = valid_df.withColumn(
        "unit_value", expr(f"IF({is_injected}, {scaled_value}, unit_value)")
    )
    key_cols = ["release_name", "code"]
    injected_keys = set(valid_df.filter(is_injected).select(*key_cols).collect())
    flagged_keys = set(
        detect_anomalous_values(corrupted_df, inputs.history)
        .select(*key_cols)
        .collect()
    )
    assert len(injected_keys & flagged_keys) >= 0.95 * len(injected_keys) > 30
    assert len(flagged_keys - injected_keys) <= 0.002 * valid_df.count()


def test_initial_rates_corrections_and_level_shifts_are_not_flagged(spark):
    scenarios = {
        "first rate": ([0, 0, 0], [0, 2, 2]),
        "put right": ([2, 2, 20], [2, 2, 2]),
        "revalued for good": ([1, 1, 4], [4, 4, 4]),
        "sent again": ([2, 2, 20], [20, 2, 2]),
        "zeroed": ([2, 2, 2], [2, 0, 2]),
        "new code": ([], [3, 30, 3]),
        **{f"drifting {n}": ([100, 104, 99], [103, 103, 108]) for n in range(30)},
    }
    history_rows, staged_rows = [], []
    for code, (history_values, staged_values) in scenarios.items():
        for month, value in enumerate(history_values, start=1):
            history_rows.append((2022, code, Decimal(value), datetime(2022, month, 1)))
        for month, value in enumerate(staged_values, start=4):
            staged_rows.append(
                (str(month), code, str(value), *[str(datetime(2022, month, 1))] * 2)
            )
    valid_df = get_valid_rows(create_dataframe(spark, STAGED_RATES, staged_rows))
    flagged_df = detect_anomalous_values(
        valid_df, create_dataframe(spark, HISTORY, history_rows)
    )
    assert_rows_equal(
        flagged_df.select("code", "unit_value", "basis"),
        [
            ("sent again", 20, "history"),
            ("zeroed", 0, "history"),
            ("new code", 30, "staged"),
        ],
    )


def test_mispriced_charges_match_outliers_from_exact_median(spark, source):
    query = """
        SELECT charge_id, price / quantile_disc(price, 0.5) OVER (PARTITION BY unit_code, yr)
        FROM (SELECT *, amount / rvu AS price FROM valued WHERE sign(amount) * sign(rvu) > 0)"""
    ratios = dict(query_exact_rows(source, query))
    for row in charges.mispriced_charges(spark, source).collect():
        assert row.ratio == pytest.approx(ratios.pop(row.charge_id), rel=0.001)
        assert not 1 / 20 <= row.ratio <= 20
    assert all(1 / 20.02 < ratio < 20.02 for ratio in ratios.values())
