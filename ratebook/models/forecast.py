"""Monthly relative value (RVU) forecasts for each unit.

A single unit's monthly totals are too noisy to estimate seasonality, so trend and seasonality are
fitted across all units. Only the level is estimated per unit, as the median of its last twelve
months after dividing out the shared trend and seasonality.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    make_date,
    median,
    month,
    zeroifnull,
)

from ratebook.schemas import RATE_TYPE
from ratebook.sources.scratch import materialize

# Month offsets relative to January of the forecast year.
_MONTH_OFFSETS = np.arange(-12, 12)

# Shrinks trend and seasonality towards zero. Only matters when there are few training months.
_RIDGE_PENALTY = 0.25

# Sentinel that the billing system writes when the actual date is unknown.
_UNKNOWN_DATE = "DATE '1900-01-01'"

# Huber threshold: months with a larger absolute log residual are progressively downweighted.
_TYPICAL_DEVIATION = 0.25
_N_REWEIGHTINGS = 30


def forecast_units(valued_charges: DataFrame, year: int) -> DataFrame:
    """Return actual and forecast RVU for every month of ``year``, for each unit with prior RVU."""
    month_offset = (col("yr") - year) * 12 + month("service_date") - 1
    monthly_totals = materialize(
        valued_charges.filter(col("rvu").isNotNull() & (col("yr") <= year))
        .groupBy("unit_code", month_offset.alias("month"))
        .agg(expr(f"sum(IF(service_date = {_UNKNOWN_DATE}, 0, rvu)) AS rvu"))
    )
    multiplier = get(
        lit(_fit_seasonal_trend(monthly_totals).tolist()),
        col("month") - int(_MONTH_OFFSETS[0]),
    )
    unit_months = (
        monthly_totals.filter("month < 0")
        .select("unit_code")
        .distinct()
        .withColumn("month", explode(lit(_MONTH_OFFSETS.tolist())))
        .join(monthly_totals, ["unit_code", "month"], "left")
        .withColumn("rvu", zeroifnull("rvu").cast(RATE_TYPE))
    )
    level = median(col("rvu").cast("double") / multiplier).alias("level")
    unit_levels = unit_months.filter("month < 0").groupBy("unit_code").agg(level)
    return (
        unit_months.filter("month >= 0")
        .join(unit_levels, "unit_code")
        .select(
            "unit_code",
            make_date(lit(year), col("month") + 1, lit(1)).alias("month_start"),
            col("rvu").alias("actual_rvu"),
            (col("level") * multiplier).alias("forecast_rvu"),
        )
    )


def _fit_seasonal_trend(monthly_totals: DataFrame) -> np.ndarray:
    """Return a multiplier for each month offset: exponential trend times annual seasonality.

    The fit uses all months before the forecast year, so the calendar bounds the number of rows
    collected. Low-volume months, such as feed gaps, are weighted in proportion to their totals.
    """
    pooled = (
        monthly_totals.filter("month < 0")
        .groupBy("month")
        .agg(expr("double(sum(rvu)) AS rvu"))
    )
    months, totals = (
        np.array(sorted(pooled.filter("rvu > 0").collect())).reshape(-1, 2).T
    )
    if not months.size:
        return np.ones(len(_MONTH_OFFSETS))
    weights = volume_weights = np.minimum(totals / np.median(totals), 1)
    for _ in range(_N_REWEIGHTINGS):
        x = _design_matrix(months) - np.average(
            _design_matrix(months), axis=0, weights=weights
        )
        y = np.log(totals) - np.average(np.log(totals), weights=weights)
        weighted_xt = x.T * weights
        coefs = np.linalg.solve(
            weighted_xt @ x + _RIDGE_PENALTY * np.eye(3), weighted_xt @ y
        )
        weights = volume_weights / np.maximum(
            np.abs(y - x @ coefs) / _TYPICAL_DEVIATION, 1
        )
    return np.exp(_design_matrix(_MONTH_OFFSETS) @ coefs)


def _design_matrix(months: np.ndarray) -> np.ndarray:
    years = months / 12
    return np.column_stack(
        [years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    )
