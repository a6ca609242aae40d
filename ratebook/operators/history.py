"""Data quality checks and maintenance operations for the history table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    year,
    zeroifnull,
)

from ratebook.functions.text import exceeds_max_length
from ratebook.functions.times import format_time, time_literal
from ratebook.operators.skew import join_lookup
from ratebook.operators.windows import OrderedGroups, following, sum_before
from ratebook.schemas import CODE_AND_YEAR, HISTORY
from ratebook.sources.scratch import materialize

# Row counts reported per code and year by the interval audit, mapped to their SQL predicates.
_ROW_COUNTS = {
    "n_rows": "true",
    "n_open": "end_date IS NULL",
    "n_incomplete": "yr IS NULL OR code IS NULL OR unit_value IS NULL OR start_date IS NULL",
    "n_wrong_year": "year(start_date) <> yr",
    "n_inverted": "end_date <= start_date",
}


def find_key_violations(history: DataFrame) -> DataFrame:
    """Return duplicate (code, start date, end date) keys, treating nulls as equal."""
    return (
        history.groupBy(*HISTORY.key)
        .agg(count("*").alias("n_rows"), count_distinct("unit_value").alias("n_values"))
        .filter("n_rows > 1")
    )


def validate_export(export: DataFrame) -> DataFrame:
    """Add a ``reason`` to exported rows that violate the history constraints; null if valid.

    Among rows with the same key, keep the one with the earliest insert timestamp, then the
    smallest value, then the smallest year, with nulls last.
    """
    error_reason = when(exceeds_max_length("code"), "bad_code")
    order_by = ("insert_dttm", "unit_value", "yr")
    return _flag_duplicates(export, error_reason, HISTORY.key, order_by, "repeated_key")


def repair(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the history with valid keys and no overlaps, and rejected rows with their ``reason``.

    Incomplete rows are rejected. The rest are deduplicated by code and start date, preferring
    the earliest insert timestamp, then the smallest value, then the earliest end date. ``yr`` is
    derived from the start date. An end date on or before the start is cleared, and each row ends
    no later than the next version in that year starts. The original values are preserved in
    ``earlier_yr`` and ``earlier_end_date``.
    """
    error_reason = (
        when(isnull("code"), "no_code")
        .when(exceeds_max_length("code"), "bad_code")
        .when(isnull("unit_value"), "no_value")
        .when(isnull("start_date"), "no_start")
    )
    order_by = ("insert_dttm", "unit_value", "end_date", "yr")
    flagged = _flag_duplicates(
        history, error_reason, ("code", "start_date"), order_by, "repeated_start"
    )
    valid_rows = flagged.filter("reason IS NULL").withColumnsRenamed(
        {"yr": "earlier_yr", "end_date": "earlier_end_date"}
    )
    with_year = valid_rows.drop("reason").withColumn("yr", year("start_date"))
    end_date_expr = (
        "least(IF(earlier_end_date > start_date, earlier_end_date, NULL), next_start)"
    )
    repaired = (
        OrderedGroups.of(with_year, CODE_AND_YEAR, ["start_date"])
        .scan(with_year, next_start=following("start_date"))
        .withColumn("end_date", expr(end_date_expr))
    )
    return materialize(repaired.drop("next_start")), flagged.filter(
        "reason IS NOT NULL"
    )


def compute_key_statistics(history: DataFrame) -> DataFrame:
    """Compute counts and ranges per key column, plus counts for the composite key as ``joint``.

    The history is scanned once to aggregate by key, and all four rows are derived from that.
    """

    def profile_column(name: str) -> Column:
        is_timestamp = HISTORY.types[name] == "timestamp_ntz"
        bounds = [F.min(name), F.max(name)]
        return build_stats_row(
            name,
            expr(
                f"sum(n_rows) FILTER (WHERE {is_grouped_by(name)} AND {name} IS NULL)"
            ),
            count(name),
            *(map(format_time, bounds) if is_timestamp else bounds),
        )

    def build_stats_row(
        name: str,
        n_null: Column,
        n_distinct: Column,
        min_value: Column,
        max_value: Column,
    ) -> Column:
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(sum_counts("n_rows")).alias("n_rows"),
            zeroifnull(n_null).alias("n_null"),
            zeroifnull(n_distinct).alias("n_distinct"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
        )

    def sum_counts(count_col: str) -> Column:
        return expr(f"sum({count_col}) FILTER (WHERE {is_grouped_by('code')})")

    def is_grouped_by(name: str) -> str:
        """Build a SQL predicate for a column's grouping set, whose ID sets all the other bits."""
        bits = "".join("0" if key_col == name else "1" for key_col in HISTORY.key)
        return f"grouped_by = {int(bits, 2)}"

    has_null = " OR ".join(f"{name} IS NULL" for name in HISTORY.key)
    value_counts = (
        history.groupBy(*HISTORY.key)
        .count()
        .withColumn("has_null", expr(has_null))
        .groupingSets([[name] for name in HISTORY.key], *HISTORY.key)
        .agg(
            expr("grouping_id() AS grouped_by"),
            expr("sum(count) AS n_rows"),
            expr("count(*) AS n_keys"),
            expr("sum(IF(has_null, count, 0)) AS n_incomplete"),
        )
    )
    null_string = lit(None).cast("string")
    composite_stats = build_stats_row(
        "joint",
        sum_counts("n_incomplete"),
        sum_counts("n_keys"),
        null_string,
        null_string,
    )
    stats_rows = array(*map(profile_column, HISTORY.key), composite_stats)
    return value_counts.agg(stats_rows.alias("rows")).select(inline("rows"))


def audit_intervals(history: DataFrame) -> DataFrame:
    """Report years and codes that lack valid, contiguous versions with exactly one open row.

    Overlaps and gaps are counted with a sweep line over interval boundaries and a running count
    of active intervals, which avoids a self-join.
    """
    is_valid_interval = (
        "start_date IS NOT NULL AND (end_date IS NULL OR start_date < end_date)"
    )
    boundaries = (
        history.selectExpr(
            "*", "stack(2, true, start_date, false, end_date) AS (at_start, moment)"
        )
        .filter("at_start OR start_date < end_date")
        .groupBy(*CODE_AND_YEAR, "moment")
        .agg(
            expr(f"count_if(at_start AND {is_valid_interval}) AS begun"),
            expr("count_if(NOT at_start) AS ended"),
            *(
                expr(f"count_if(at_start AND ({predicate})) AS {name}")
                for name, predicate in _ROW_COUNTS.items()
            ),
        )
    )
    return (
        OrderedGroups.of(history, CODE_AND_YEAR, ["moment"])
        .scan(boundaries, in_force=sum_before("begun - ended"))
        .fillna({"in_force": 0})
        .groupBy("yr", "code")
        .agg(
            *(F.sum(name).alias(name) for name in _ROW_COUNTS),
            expr(
                "sum(begun * (in_force - ended) + begun * (begun - 1) DIV 2) AS n_overlaps"
            ),
            expr("greatest(count_if(begun > 0 AND in_force = 0) - 1, 0) AS n_gaps"),
        )
        .filter(
            "n_open <> 1 OR n_incomplete + n_wrong_year + n_inverted + n_overlaps + n_gaps > 0"
        )
    )


def roll_back(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Remove rows inserted after the cutoff and reopen the versions they closed.

    A version closed without a corresponding insert has no timestamp for that change, so it cannot
    be reopened.
    """
    is_after_cutoff = col("insert_dttm") > time_literal(cutoff)
    keys_to_reopen = history.filter(is_after_cutoff).selectExpr(
        *CODE_AND_YEAR, "start_date AS end_date", "true AS is_undone"
    )
    remaining = history.filter(~is_after_cutoff | isnull("insert_dttm"))
    return (
        join_lookup(remaining, keys_to_reopen.distinct(), [*CODE_AND_YEAR, "end_date"])
        .withColumn("end_date", expr("IF(is_undone, NULL, end_date)"))
        .select(*HISTORY.columns)
    )


def _flag_duplicates(
    history: DataFrame,
    error_reason: Column,
    key: Sequence[str],
    order_by: Sequence[str],
    duplicate_reason: str,
) -> DataFrame:
    """Add a ``reason``: ``error_reason`` for invalid rows, ``duplicate_reason`` for duplicates.

    The first valid row per key in ``order_by`` order (nulls last) is left unflagged. Row IDs are
    materialized up front so that ties between exact duplicates resolve the same on task retries.
    """
    helper_columns = {"row_id": monotonically_increasing_id(), "fault": error_reason}
    rows = materialize(history.withColumns(helper_columns))
    valid_rows = rows.filter("fault IS NULL")
    duplicate_keys = valid_rows.groupBy(*key).count().filter("count > 1")
    sort_expr = ", ".join(f"{name} IS NULL, {name}" for name in order_by)
    survivor_ids = materialize(
        join_lookup(valid_rows, duplicate_keys, key, "left_semi", match_nulls=True)
        .groupBy(*key)
        .agg(expr(f"min_by(row_id, struct({sort_expr}, row_id)) AS winner"))
    )
    reason = coalesce("fault", when(expr("row_id <> winner"), duplicate_reason))
    joined = join_lookup(rows, survivor_ids, key, match_nulls=True)
    return joined.select(*HISTORY.columns, reason.alias("reason"))
