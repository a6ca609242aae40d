"""Compute relative value units (RVU) for charges and build the RVU reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    expr,
    first,
    isnotnull,
    month,
    row_number,
)

from ratebook.functions.aggregates import count_distinct_days_in_year, total
from ratebook.operators.billing import filter_charges_by_units, deduplicate_charges
from ratebook.operators.rates import LookupScope, with_rate
from ratebook.operators.skew import join_lookup
from ratebook.operators.windows import OrderedGroups, sum_before
from ratebook.schemas import CODE_AND_YEAR, MONEY_TYPE
from ratebook.sources.scratch import materialize

UNIT_AND_YEAR = ("unit_code", "yr")

# Columns required to value a charge, in addition to its id.
VALUED_COLUMNS = ("code", "unit_code", "service_date", "quantity")


def value_charges(
    charges: DataFrame, units: DataFrame, history: DataFrame, *extra_cols: str
) -> DataFrame:
    """Deduplicate the listed units' charges and add ``yr``, ``rate``, ``rate_start`` and ``rvu``.

    The result keeps the charge id, code, unit, service date and quantity, plus any
    ``extra_cols``.
    """
    in_scope = filter_charges_by_units(charges, units)
    deduplicated = deduplicate_charges(in_scope, *VALUED_COLUMNS, *extra_cols)
    return with_rvu(deduplicated, history, LookupScope.of(in_scope, "service_date"))


def with_rvu(
    charges: DataFrame, history: DataFrame, scope: LookupScope | None = None
) -> DataFrame:
    """Add the rate as of the service date and ``rvu`` (quantity times rate)."""
    rated = with_rate(charges, history, "service_date", scope)
    return rated.withColumn("rvu", expr("quantity * rate"))


def service_month() -> Column:
    return expr("trunc(service_date, 'month') AS month_start")


def summarize_unrated_charges(
    valued_charges: DataFrame, history: DataFrame
) -> DataFrame:
    """Count and total unrated charges per code and year, with the first matching reason."""
    reason = """CASE
        WHEN code IS NULL THEN 'no_code'
        WHEN yr IS NULL THEN 'no_date'
        WHEN has_code IS NULL THEN 'unknown_code'
        WHEN has_year IS NULL THEN 'no_year'
        ELSE 'no_version'
        END AS reason"""
    known_years = history.selectExpr(*CODE_AND_YEAR, "true AS has_year").distinct()
    known_codes = history.selectExpr("code", "true AS has_code").distinct()
    return (
        valued_charges.filter("rate IS NULL")
        .groupBy(*CODE_AND_YEAR)
        .agg(count("*").alias("n_charges"), total("amount", MONEY_TYPE).alias("amount"))
        .join(known_years, list(CODE_AND_YEAR), "left")
        .join(known_codes, "code", "left")
        .selectExpr("code", "yr", reason, "n_charges", "amount")
    )


def compute_unit_rollup(valued_charges: DataFrame) -> DataFrame:
    """Compute totals by unit and month, by unit and year, by unit and overall.

    Charges are pre-aggregated by month, so the rollup only expands the monthly totals.
    """
    monthly_totals = valued_charges.groupBy(
        *UNIT_AND_YEAR, month("service_date").alias("mo")
    ).agg(
        expr("count(*) AS n_charges"),
        expr("count_if(rate IS NULL) AS n_unrated"),
        expr("sum(rvu) AS rvu"),
        expr("sum(amount) AS amount"),
    )
    totals = monthly_totals.rollup(*UNIT_AND_YEAR, "mo").agg(
        expr(
            "array('month', 'year', 'unit', 'all')[bit_count(grouping_id())] AS grain"
        ),
        expr("sum(n_charges) AS n_charges"),
        expr("sum(n_unrated) AS n_unrated"),
        total("rvu").alias("rvu"),
        total("amount", MONEY_TYPE).alias("amount"),
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def compute_provider_productivity(valued_charges: DataFrame) -> DataFrame:
    """Compute each provider's RVU, encounters, service days and rank per unit and year."""
    provider_totals = materialize(
        valued_charges.filter("provider_id IS NOT NULL AND service_date IS NOT NULL")
        .groupBy(*UNIT_AND_YEAR, "provider_id")
        .agg(
            total("rvu").alias("rvu"),
            count_distinct("encounter_id").alias("n_encounters"),
            count_distinct_days_in_year("service_date").alias("n_days"),
        )
    )
    rvu_counts = provider_totals.groupBy(
        *UNIT_AND_YEAR, "rvu", expr("-rvu AS best_first")
    ).count()
    ranks = (
        OrderedGroups.of(provider_totals, UNIT_AND_YEAR, ["best_first"])
        .scan(rvu_counts, n_better=sum_before("count"))
        .selectExpr(*UNIT_AND_YEAR, "rvu", "int(zeroifnull(n_better) + 1) AS unit_rank")
    )
    rvu_per_encounter = "try_divide(double(rvu), n_encounters) AS rvu_per_encounter"
    return join_lookup(
        provider_totals.selectExpr("*", rvu_per_encounter),
        ranks,
        [*UNIT_AND_YEAR, "rvu"],
    )


def get_top_codes(valued_charges: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top codes by RVU per unit and year, with their share of the unit's total.

    The unit's total row sorts ahead of its codes, so one pass yields both. Spark applies the
    top-N limit in every task before the shuffle, so a unit with very many codes does not
    send them all to a single task.
    """
    rvu_window = Window.partitionBy(*UNIT_AND_YEAR).orderBy(
        isnotnull("code"), desc("rvu"), "code"
    )
    return (
        valued_charges.filter("rvu IS NOT NULL")
        .groupingSets(
            [[*UNIT_AND_YEAR, "code"], [*UNIT_AND_YEAR]], *UNIT_AND_YEAR, "code"
        )
        .agg(expr("count(*) AS n_charges"), expr("sum(rvu) AS rvu"))
        .withColumn("position", row_number().over(rvu_window))
        .filter(f"position <= {top_n + 1}")
        .withColumn("unit_rvu", first("rvu").over(rvu_window))
        .filter("position > 1")
        .selectExpr(
            *UNIT_AND_YEAR,
            "position - 1 AS place",
            "code",
            "n_charges",
            "rvu",
            "try_divide(double(rvu), double(unit_rvu)) AS rvu_share",
        )
    )


def decompose_growth(valued_charges: DataFrame) -> DataFrame:
    """Split each unit's year-over-year RVU change into volume, rate and code mix effects.

    For a code billed in both years, this year's quantity at last year's average rate separates
    the volume effect from the rate effect. Added and dropped codes make up the code mix effect.
    """
    code_totals = (
        valued_charges.filter("rvu IS NOT NULL")
        .groupBy(*UNIT_AND_YEAR, "code")
        .agg(expr("sum(quantity) AS quantity"), expr("sum(rvu) AS rvu"))
        .selectExpr(
            "* EXCEPT (yr)", "stack(2, yr, false, yr + 1, true) AS (yr, is_prior)"
        )
        .groupBy(*UNIT_AND_YEAR, "code")
        .agg(
            total("IF(is_prior, quantity, NULL)", "bigint").alias("old_quantity"),
            total("IF(is_prior, NULL, quantity)", "bigint").alias("new_quantity"),
            total("IF(is_prior, rvu, NULL)").alias("old_rvu"),
            total("IF(is_prior, NULL, rvu)").alias("new_rvu"),
            expr("bool_or(is_prior) AS in_old_year"),
            expr("bool_or(NOT is_prior) AS in_new_year"),
        )
    )
    rvu_at_old_rate = "nullif(new_quantity, 0) * old_rvu / nullif(old_quantity, 0)"
    return (
        code_totals.withColumn("at_old_rate", expr(rvu_at_old_rate))
        .groupBy(*UNIT_AND_YEAR)
        .agg(
            total("new_rvu - old_rvu").alias("rvu_change"),
            total("at_old_rate - old_rvu").alias("volume_effect"),
            total("new_rvu - at_old_rate").alias("rate_effect"),
            total("IF(at_old_rate IS NULL, new_rvu - old_rvu, NULL)").alias(
                "code_effect"
            ),
            expr("bool_or(in_old_year) AND bool_or(in_new_year) AS in_both_years"),
        )
        .filter("in_both_years")
        .drop("in_both_years")
    )


def compute_release_impact(
    charges: DataFrame, units: DataFrame, old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Compare charge valuations under the old and new rate histories, per unit and month."""
    dated_charges = filter_charges_by_units(charges, units).filter(
        "service_date IS NOT NULL"
    )
    scope = LookupScope.of(dated_charges, "service_date")
    return (
        deduplicate_charges(dated_charges, *VALUED_COLUMNS)
        .transform(with_rate, old_history, "service_date", scope)
        .selectExpr("* EXCEPT (rate, rate_start)", "rate AS old_rate")
        .transform(with_rate, new_history, "service_date", scope)
        .groupBy("unit_code", service_month())
        .agg(
            expr("count_if(old_rate IS NULL AND rate IS NOT NULL) AS n_gained"),
            expr("count_if(old_rate IS NOT NULL AND rate IS NULL) AS n_lost"),
            expr("count_if(old_rate <> rate) AS n_changed"),
            total("quantity * old_rate").alias("rvu_before"),
            total("quantity * rate").alias("rvu_after"),
        )
    )
