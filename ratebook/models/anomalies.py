"""Anomaly detection for staged values that are likely publishing errors.

Rates typically change by a few percent, while a misplaced decimal point changes them tenfold. The
history contains such errors too, so all estimates use medians and quantiles for robustness. Zero
means a code has no rate yet and carries no information about what its first rate should be.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, max_by, to_date, zeroifnull

from ratebook.functions.aggregates import binned_quantile
from ratebook.operators.skew import join_lookup
from ratebook.sources.scratch import materialize

# Changes are measured in relative terms above roughly this value and in absolute terms below
# it, so that a one-cent change to a tiny rate is not flagged.
_SMALL_RATE = 0.1

# 90% of normally distributed values lie within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645

# Fallback standard deviation for a history with no rate changes, and the floor for any estimate.
_DEFAULT_STDDEV = 0.05
_MIN_STDDEV = 0.005

_DAYS_PER_RELEASE = 91


def detect_anomalous_values(
    valid_rows: DataFrame, history: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return the valid staging rows whose anomaly score exceeds ``threshold``.

    ``score`` is the distance from ``expected_value`` in standard deviations of a typical
    revaluation, scaled for drift since the code's latest stored value. To tolerate one bad input,
    the expected value is the median of three baselines: the code's latest stored value, median
    stored value and median staged value. A code with no rate in the history uses only the staged
    median, which requires at least three nonzero values. ``basis`` indicates which case applies.
    """
    stored = materialize(
        history.dropna(subset=["code", "start_date", "unit_value"])
        .groupBy("code", to_date("start_date").alias("day"))
        .agg(expr("max(double(unit_value)) AS value"))
    )
    staged = materialize(
        valid_rows.select("release_name", "code", "start_date", "unit_value")
    )
    releases_elapsed = (
        f"greatest(abs(datediff(start_date, last_day)) / {_DAYS_PER_RELEASE}, 1)"
    )
    scaled_stddev = f"sqrt({releases_elapsed}) * {estimate_revaluation_stddev(stored)}D"
    return (
        join_lookup(staged, _compute_baselines(stored, staged), ["code"])
        .filter("unit_value <> 0 OR last_day IS NOT NULL")
        .selectExpr(
            "* EXCEPT (last_day)",
            "IF(last_day IS NULL, 'staged', 'history') AS basis",
            "try_divide(double(unit_value), expected_value) AS ratio",
            f"{_asinh_distance('unit_value', 'expected_value')} / ({scaled_stddev}) AS score",
        )
        .filter(col("score") > threshold)
    )


def estimate_revaluation_stddev(stored: DataFrame) -> float:
    """Estimate the standard deviation of rate changes from one ``value`` per code and ``day``."""
    window = Window.partitionBy("code").orderBy("day")
    nonzero = stored.filter("value <> 0")
    changes = nonzero.withColumn("before", lag("value").over(window)).filter(
        "value <> before"
    )
    p90_change = changes.agg(
        binned_quantile(_asinh_distance("value", "before"), 0.9)
    ).first()[0]
    return (
        _DEFAULT_STDDEV
        if p90_change is None
        else max(p90_change / _Z_SCORE_90, _MIN_STDDEV)
    )


def _compute_baselines(stored: DataFrame, staged: DataFrame) -> DataFrame:
    stored_baselines = stored.groupBy("code").agg(
        F.max("day").alias("last_day"),
        max_by("value", "day").alias("last_stored"),
        binned_quantile("nullif(value, 0)").alias("usual_stored"),
    )
    expected_value = """CASE
        WHEN last_day IS NOT NULL THEN sort_array(array(last_stored, usual_stored, usual_staged))[1]
        WHEN n_staged > 2 THEN usual_staged
        END AS expected_value"""
    return (
        staged.groupBy("code")
        .agg(
            expr("count_if(unit_value <> 0) AS n_staged"),
            zeroifnull(binned_quantile("nullif(unit_value, 0)")).alias("usual_staged"),
        )
        .join(stored_baselines.filter("last_stored <> 0"), "code", "left")
        .selectExpr("code", "last_day", expected_value)
    )


def _asinh_distance(value: str, baseline: str) -> str:
    return f"abs(asinh(double({value}) / {_SMALL_RATE}) - asinh({baseline} / {_SMALL_RATE}))"
