"""Estimation of a code's relative value from its billed price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when, year

from ratebook.functions.aggregates import binned_quantile
from ratebook.operators.billing import deduplicate_charges
from ratebook.schemas import CODE_AND_YEAR
from ratebook.sources.scratch import materialize


def estimate_values(
    charges: DataFrame, history: DataFrame, first_year: int
) -> DataFrame:
    """Return ``estimated_value`` and ``known_value`` per code and year from ``first_year`` on.

    The model is trained on earlier years, with the code's median unit price as its only feature.
    Estimates are null if there is no training data.
    """
    labels = _get_latest_values(history)
    dataset = materialize(
        _aggregate_unit_prices(charges).join(labels, list(CODE_AND_YEAR), "left")
    )
    is_training = col("yr") < first_year
    estimate = _fit_resistant_line(
        dataset.filter(is_training & col("known_value").isNotNull())
    )
    return dataset.filter(~is_training).select(
        "yr", "code", "n_charges", "known_value", estimate.alias("estimated_value")
    )


def _aggregate_unit_prices(charges: DataFrame) -> DataFrame:
    valid_charges = charges.filter(
        "code IS NOT NULL AND service_date IS NOT NULL AND quantity > 0 AND amount > 0"
    )
    unit_price = "double(amount) / quantity"
    return (
        deduplicate_charges(valid_charges, "code", "service_date", "quantity", "amount")
        .groupBy("code", year("service_date").alias("yr"))
        .agg(count("*").alias("n_charges"), binned_quantile(unit_price).alias("price"))
    )


def _get_latest_values(history: DataFrame) -> DataFrame:
    latest_value = F.max(struct("start_date", "unit_value"))["unit_value"]
    valid_versions = history.dropna(subset=["start_date", "unit_value"])
    return valid_versions.groupBy(*CODE_AND_YEAR).agg(latest_value.alias("known_value"))


def _fit_resistant_line(training: DataFrame) -> Column:
    """Fit Tukey's resistant line to the price tertile medians and return the prediction column.

    A few prices are 100x too high, and these outliers would flatten a least-squares fit.
    """
    price = col("price")
    lower_cutoff, upper_cutoff = training.agg(
        binned_quantile("price", 1 / 3), binned_quantile("price", 2 / 3)
    ).first()
    if lower_cutoff is None:
        return lit(None).cast("double")
    tertile = when(price <= lower_cutoff, 0).when(price < upper_cutoff, 1).otherwise(2)
    medians = training.groupBy(tertile).agg(
        binned_quantile("price"), binned_quantile("known_value")
    )
    points = sorted(row[1:] for row in medians.collect())
    (left_price, left_value), (right_price, right_value) = points[0], points[-1]
    if right_price > left_price:
        slope = (right_value - left_value) / (right_price - left_price)
    else:
        slope = right_value / right_price if right_price else 0.0
    intercept = sum(y - slope * x for x, y in points) / len(points)
    return greatest(price * slope + intercept, lit(0.0))
