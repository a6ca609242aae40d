"""Staged text: giving it the history's types, and finding the rows that cannot be merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, when, year

from ratebook.functions.text import parse_rate, exceeds_max_length
from ratebook.functions.times import parse_time
from ratebook.operators.skew import join_lookup
from ratebook.schemas import STAGING
from ratebook.sources.scratch import materialize

_TYPED_KEY = ("code", "start_date", "release_name")


def cast_staged_rows(staged: DataFrame) -> DataFrame:
    """Add to staged text its typed ``yr``, ``unit_value``, ``start_date`` and ``inserted_at``.

    ``fault`` is what a row shows by itself: ``bad_code``, ``bad_value``, ``bad_date`` or null.
    """
    typed = staged.withColumns(
        {
            "unit_value": when(~exceeds_max_length("rvu"), parse_rate(col("rvu"))),
            "start_date": parse_time(col("effective_date")),
            "inserted_at": parse_time(col("insert_dttm")),
        }
    )
    fault = (
        when(isnull("code") | exceeds_max_length("code"), "bad_code")
        .when(isnull("unit_value"), "bad_value")
        .when(isnull("start_date") | isnull("inserted_at"), "bad_date")
    )
    return typed.withColumns({"yr": year("start_date"), "fault": fault})


def validate_staging(staged: DataFrame) -> DataFrame:
    """As ``type_rows``, with the fault ``repeated_key`` on rows that share the staging key."""
    typed = cast_staged_rows(staged)
    repeated = (
        typed.groupBy(*_TYPED_KEY).agg(expr("count(*) AS n_rows")).filter("n_rows > 1")
    )
    # Once stored, the repeats are seen to be few, which spares the rows a shuffle.
    return (
        join_lookup(typed, materialize(repeated), _TYPED_KEY)
        .withColumn(
            "fault", expr("coalesce(fault, IF(n_rows > 1, 'repeated_key', NULL))")
        )
        .drop("n_rows")
    )


def get_valid_rows(staged: DataFrame) -> DataFrame:
    """The typed columns of the rows in which ``type_staging`` finds no fault, without its join."""
    return (
        cast_staged_rows(staged)
        .groupBy(*_TYPED_KEY, "yr")
        .agg(
            expr("max(unit_value) AS unit_value"),
            expr("max(inserted_at) AS inserted_at"),
            expr("count(*) = 1 AND count(fault) = 0 AS is_sound"),
        )
        .filter("is_sound")
        .drop("is_sound")
    )


def find_key_violations(staged: DataFrame) -> DataFrame:
    """The staging keys, compared as text, that more than one row has."""
    return (
        staged.groupBy(*STAGING.key)
        .agg(count("*").alias("n_rows"), count_distinct("rvu").alias("n_values"))
        .filter("n_rows > 1")
    )
