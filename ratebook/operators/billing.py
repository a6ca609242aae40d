"""Selection of in-scope charges and their billed codes. Codes are compared as exact strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, nullif

from ratebook.functions.text import plain_code
from ratebook.operators.skew import join_lookup
from ratebook.sources.scratch import materialize


def filter_charges_by_units(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Return the charges for the listed units. Duplicate units do not duplicate charges."""
    return charges.join(units.select("unit_code"), "unit_code", "left_semi")


def deduplicate_charges(charges: DataFrame, *columns: str) -> DataFrame:
    """Select ``charge_id`` and ``columns``, dropping redelivered rows.

    Duplicates are exact copies, so they can be dropped map-side. Only these columns are shuffled.
    """
    return charges.select("charge_id", *columns).distinct()


def billed_codes(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Return the distinct codes ever billed by the listed units, including null."""
    return filter_charges_by_units(charges, units).select("code").distinct()


def summarise_unit_charges(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Count each unit's charges, distinct codes, and codes that no other listed unit bills."""
    listed_units = units.selectExpr("unit_code", "1 AS is_listed").dropna().distinct()
    code_usage = materialize(
        deduplicate_charges(
            charges.filter("unit_code IS NOT NULL"), "code", "unit_code"
        )
        .groupBy("code", "unit_code")
        .agg(count("*").alias("n_charges"))
        .transform(join_lookup, listed_units, ["unit_code"])
    )
    unit_counts = code_usage.groupBy("code").agg(
        count("is_listed").alias("n_listed_billers")
    )
    is_exclusive = "code IS NOT NULL AND n_listed_billers = zeroifnull(is_listed)"
    return (
        join_lookup(code_usage, unit_counts, ["code"])
        .groupBy("unit_code")
        .agg(
            expr("sum(n_charges) AS n_charges"),
            expr("count(code) AS n_codes"),
            expr(f"count_if({is_exclusive}) AS n_sole_codes"),
        )
        .join(listed_units, "unit_code", "full")
        .fillna(0)
        .selectExpr(
            "unit_code",
            "is_listed = 1 AS listed",
            "n_charges",
            "n_codes",
            "n_sole_codes",
        )
    )


def find_near_match_codes(
    charges: DataFrame, units: DataFrame, history: DataFrame
) -> DataFrame:
    """Match billed codes missing from the history to stored codes with the same normalised form.

    Matches are found first, so that only their charges are shuffled for counting.
    """
    normalised_code = nullif(plain_code(col("code")), lit("")).alias("plain")
    history_codes = history.select("code").filter("code IS NOT NULL").distinct()
    candidates = history_codes.select(
        col("code").alias("history_code"), normalised_code
    )
    counts = candidates.groupBy("plain").agg(count("*").alias("n_candidates"))
    unmatched = join_lookup(
        billed_codes(charges, units), history_codes, ["code"], "left_anti"
    )
    near_matches = materialize(
        join_lookup(
            unmatched.select("code", normalised_code), counts, ["plain"], "inner"
        )
    )
    affected = join_lookup(
        filter_charges_by_units(charges, units), near_matches, ["code"], "inner"
    )
    return (
        deduplicate_charges(affected, *near_matches.columns)
        .groupBy(*near_matches.columns)
        .agg(count("*").alias("n_charges"))
        .join(candidates, "plain")
        .select("code", "history_code", "n_charges", "n_candidates")
    )
