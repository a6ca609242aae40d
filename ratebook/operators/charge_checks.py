"""Data quality checks that compare charges against the published fee schedule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, to_date

from ratebook.functions.aggregates import binned_quantile, total
from ratebook.operators.billing import deduplicate_charges
from ratebook.operators.skew import join_lookup
from ratebook.operators.valuation import UNIT_AND_YEAR, VALUED_COLUMNS, with_rvu
from ratebook.schemas import MONEY_TYPE
from ratebook.sources.scratch import materialize


def find_withdrawal_periods(rates: DataFrame) -> DataFrame:
    """Return the date ranges in which a previously listed code is absent from all active sheets.

    ``rates`` comes from ``get_series_rates``; each sheet is active until the next in its series.
    A period runs from ``withdrawn_on`` to ``relisted_on`` (exclusive), which is null if ongoing.
    Sheets take effect on the first of a month, so each window partition has at most one row per
    month.
    """
    window = Window.partitionBy("code").orderBy("listed_on")
    max_date = "DATE '9999-12-31'"
    return (
        rates.groupBy("code", to_date("effective_date").alias("listed_on"))
        .agg(
            expr(
                f"max(coalesce(date(next_sheet.effective_date), {max_date})) AS listed_until"
            )
        )
        # A sheet superseded on its own effective date was never active.
        .filter("listed_on < listed_until")
        .select(
            "code",
            F.max("listed_until").over(window).alias("withdrawn_on"),
            lead("listed_on").over(window).alias("relisted_on"),
        )
        .filter(f"withdrawn_on < coalesce(relisted_on, {max_date})")
    )


def find_withdrawn_code_charges(
    charges: DataFrame, history: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Aggregate rated charges with a service date in a withdrawal period, by code and period."""
    in_period = "withdrawn_on <= service_date AND (relisted_on IS NULL OR service_date < relisted_on)"
    period_keys = ["withdrawn_on", "relisted_on"]
    affected = join_lookup(charges, withdrawals, ["code"], "inner", in_period)
    affected = materialize(
        deduplicate_charges(affected, *VALUED_COLUMNS, "amount", *period_keys)
    )
    return (
        with_rvu(affected, join_lookup(history, withdrawals, ["code"], "left_semi"))
        .filter("rate IS NOT NULL")
        .groupBy("code", *period_keys)
        .agg(
            count("*").alias("n_charges"),
            total("rvu").alias("rvu"),
            total("amount", MONEY_TYPE).alias("amount"),
        )
    )


def find_mispriced_charges(valued_charges: DataFrame, max_ratio: float) -> DataFrame:
    """Return charges that differ from their expected amount by more than a factor of ``max_ratio``.

    ``expected_amount`` is the charge's RVU times the unit's median price per RVU for that year.
    """
    prices = materialize(
        valued_charges.filter("sign(rvu) * sign(amount) > 0").selectExpr(
            "charge_id",
            "code",
            *UNIT_AND_YEAR,
            "service_date",
            "rvu",
            "amount",
            "double(amount) / double(rvu) AS price",
        )
    )
    medians = prices.groupBy(*UNIT_AND_YEAR).agg(
        binned_quantile("price").alias("usual_price")
    )
    is_outlier = (
        f"price NOT BETWEEN usual_price / {max_ratio} AND usual_price * {max_ratio}"
    )
    return join_lookup(prices, medians, UNIT_AND_YEAR, "inner", is_outlier).selectExpr(
        "* EXCEPT (yr, price, usual_price)",
        "double(rvu) * usual_price AS expected_amount",
        "price / usual_price AS ratio",
    )
