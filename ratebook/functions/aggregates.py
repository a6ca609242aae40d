"""Aggregate functions shared by the reports and models. Inputs are SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ratebook.schemas import RATE_TYPE

# Quantile bins are logarithmic in steps of 0.1%, and linear below this magnitude.
_GRID_FLOOR = 0.001


def total(value_expr: str, data_type: str = RATE_TYPE) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return expr(f"CAST(zeroifnull(sum({value_expr})) AS {data_type})")


def count_distinct_days_in_year(date_expr: str) -> Column:
    """Count distinct dates exactly using a day-of-year bitmap. All dates must be in the same year.

    Using ``count_distinct`` alongside another distinct count would make Spark triple the rows.
    """
    day_of_year = f"dayofyear({date_expr})"
    bitmap_words = (
        f"bit_or(IF({day_of_year} DIV 64 = {i}, shiftleft(1L, {day_of_year}), 0L))"
        for i in range(6)
    )
    return expr(" + ".join(f"bigint(bit_count({word}))" for word in bitmap_words))


def binned_quantile(value_expr: str, probability: float = 0.5) -> Column:
    """Compute a quantile (the median by default) of binned values, with up to 0.05% binning error.

    Binning bounds the size of Spark's histogram regardless of group size. Unlike
    ``percentile_approx``, the result does not depend on row order or partitioning.
    The lower of two middle values is returned, which avoids interpolating with an outlier.
    """
    bin_index = f"int(rint(asinh(double({value_expr}) / {_GRID_FLOOR}) * 1000))"
    quantile_bin = (
        f"percentile_disc({probability}D) WITHIN GROUP (ORDER BY {bin_index})"
    )
    return expr(f"sinh({quantile_bin} / 1000) * {_GRID_FLOOR}")
