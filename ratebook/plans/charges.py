"""Billing and charge valuation reports, the main consumers of the rate history."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.models import clusters, forecast, prices
from ratebook.operators import billing, charge_checks, restatement, sketches, valuation
from ratebook.operators.discovery import pending_releases
from ratebook.operators.merge_policies import merge_until_failure
from ratebook.operators.staging import validate_staging
from ratebook.sources.inputs import Inputs
from ratebook.sources.scratch import materialize

# Default split year: the models train on earlier years and predict from this year onward.
BUDGET_YEAR = 2022


def billed_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct procedure codes ever billed by the listed accounting units."""
    inputs = Inputs(spark, source)
    return billing.billed_codes(inputs.charges, inputs.units)


def unit_charge_scope(spark: SparkSession, source: str) -> DataFrame:
    """Count each unit's charges and the codes that listing or unlisting it would add or remove."""
    inputs = Inputs(spark, source)
    return billing.summarise_unit_charges(inputs.charges, inputs.units)


def near_miss_codes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match unknown billed codes to history codes, ignoring case, padding and leading zeros."""
    inputs = Inputs(spark, source, target)
    return billing.find_near_match_codes(inputs.charges, inputs.units, inputs.history)


def value_charges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return every charge of the listed units with the rate in effect on its service date."""
    return _get_valued_charges(Inputs(spark, source, target)).drop("yr")


def unrated_charges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Summarize billed codes and amounts that have no rate, by reason, to guide repairs."""
    inputs = Inputs(spark, source, target)
    return valuation.summarize_unrated_charges(
        _get_valued_charges(inputs, "amount"), inputs.history
    )


def unit_rvu_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Roll up RVU and billed amounts by unit and month, with subtotals and a grand total."""
    return valuation.compute_unit_rollup(
        _get_valued_charges(Inputs(spark, source, target), "amount")
    )


def provider_productivity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank providers by total RVU within each unit and year."""
    valued_charges = _get_valued_charges(
        Inputs(spark, source, target), "provider_id", "encounter_id"
    )
    return valuation.compute_provider_productivity(valued_charges)


def top_codes_by_unit(
    spark: SparkSession, source: str, target: str | None = None, places: int = 10
) -> DataFrame:
    """Return the top ``places`` codes by RVU for each unit and year."""
    return valuation.get_top_codes(
        _get_valued_charges(Inputs(spark, source, target)), places
    )


def rvu_growth_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split each unit's year-over-year RVU change into volume, rate and code mix effects."""
    return valuation.decompose_growth(
        _get_valued_charges(Inputs(spark, source, target))
    )


def staged_release_impact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report how merging the staged releases would change each unit's monthly RVU."""
    inputs = Inputs(spark, source, target)
    history = inputs.history
    pending = pending_releases(inputs.staged, inputs.loaded_releases)
    merge_result, _ = merge_until_failure(
        history, materialize(validate_staging(pending))
    )
    return valuation.compute_release_impact(
        inputs.charges, inputs.units, history, merge_result.history
    )


def restated_charges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find charges whose rate was changed by a release loaded after they were posted."""
    inputs = Inputs(spark, source, target)
    return restatement.find_restated_charges(
        inputs.charges, inputs.units, inputs.history
    )


def mispriced_charges(
    spark: SparkSession, source: str, target: str | None = None, factor: float = 20.0
) -> DataFrame:
    """Find charges billed far above or below the amount implied by their RVU."""
    valued_charges = _get_valued_charges(Inputs(spark, source, target), "amount")
    return charge_checks.find_mispriced_charges(valued_charges, factor)


def approx_unit_code_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each unit's distinct code and encounter counts, monthly and overall."""
    inputs = Inputs(spark, source)
    return sketches.estimate_unit_code_counts(
        billing.filter_charges_by_units(inputs.charges, inputs.units)
    )


def approx_encounter_rvu_quantiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of RVU per encounter."""
    return sketches.estimate_encounter_quantiles(
        _get_valued_charges(Inputs(spark, source, target), "encounter_id")
    )


def approx_frequent_codes(spark: SparkSession, source: str) -> DataFrame:
    """Estimate which codes make up at least 0.5% of the charge feed; their rates matter most."""
    return sketches.estimate_frequent_codes(Inputs(spark, source).charges)


def estimate_missing_rates(
    spark: SparkSession, source: str, target: str | None = None, year: int = BUDGET_YEAR
) -> DataFrame:
    """Estimate relative values from billed prices to impute rates that are not published."""
    inputs = Inputs(spark, source, target)
    charges = billing.filter_charges_by_units(inputs.charges, inputs.units)
    return prices.estimate_values(charges, inputs.history, year)


def forecast_unit_rvu(
    spark: SparkSession, source: str, target: str | None = None, year: int = BUDGET_YEAR
) -> DataFrame:
    """Forecast each unit's monthly RVU for a budget year from its earlier charges."""
    return forecast.forecast_units(
        _get_valued_charges(Inputs(spark, source, target)), year
    )


def provider_coding_clusters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster providers into comparable peer groups by the rate distribution of their charges."""
    return clusters.cluster_providers(
        _get_valued_charges(Inputs(spark, source, target), "provider_id")
    )


def _get_valued_charges(inputs: Inputs, *extra_cols: str) -> DataFrame:
    return valuation.value_charges(
        inputs.charges, inputs.units, inputs.history, *extra_cols
    )
