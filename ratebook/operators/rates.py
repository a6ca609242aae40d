"""Point-in-time rate lookups against the rate history.

A version applies to a date if it has a non-null value, belongs to that date's year, and has
started but not ended as of midnight at the start of that date. If several apply, the latest start
takes precedence, then the highest value. Stored versions may have any number of overlaps and
duplicates, so they are first resolved into non-overlapping periods: at most one per code and date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from ratebook.functions.times import ceil_to_day
from ratebook.operators.skew import bucket_of, join_salted, collect_hot_buckets
from ratebook.schemas import CODE_AND_YEAR

_QUARTER_MONTHS = (1, 4, 7, 10)

# Fast path: sorted spans are nearly always contiguous, in which case they need no splitting.
_IS_CONTIGUOUS = "slice(spans.valid_to, 1, size(spans) - 1) = slice(spans.valid_from, 2, size(spans))"
_BOUNDS = "sort_array(array_union(spans.valid_from, spans.valid_to))"
_SPLIT_AT_BOUNDS = f"""
    zip_with({_BOUNDS}, slice({_BOUNDS}, 2, 2 * size(spans)), (day, next_bound) -> named_struct(
        'valid_from', day,
        'valid_to', next_bound,
        'version', array_max(filter(spans, s -> s.valid_from <= day AND day < s.valid_to).version)
    ))"""


def with_validity_range(history: DataFrame) -> DataFrame:
    """Filter to usable history rows and add their ``version`` and validity range.

    The range is ``[valid_from, valid_to)``, clipped to the row's year, whose exclusive upper
    bound is ``year_end``. The higher ``version`` takes precedence.
    """
    year_start = _first_day_of_month(month=1)
    year_end = add_months(year_start, 12)
    valid_rows = history.filter(
        "yr BETWEEN 1 AND 9999 AND code IS NOT NULL"
        " AND unit_value IS NOT NULL AND start_date IS NOT NULL"
    )
    return valid_rows.withColumns(
        {
            "version": expr("struct(start_date, unit_value)"),
            "valid_from": greatest(ceil_to_day("start_date"), year_start),
            "valid_to": least(ceil_to_day("end_date"), year_end),
            "year_end": year_end,
        }
    )


def resolve_periods(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's date ranges into non-overlapping periods, keeping the highest ``version``.

    ``keys`` must include the year. After identical ranges are deduplicated, the size of the list
    collected per key is bounded by the possible date ranges in a year, regardless of row count.
    """
    return (
        spans.filter("valid_from < valid_to")
        .groupBy(*keys, "valid_from", "valid_to")
        .agg(expr("max(version) AS version"))
        .groupBy(*keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(valid_from, valid_to, version))) AS spans"
            )
        )
        .selectExpr(*keys, f"inline(IF({_IS_CONTIGUOUS}, spans, {_SPLIT_AT_BOUNDS}))")
        .filter("version IS NOT NULL")
    )


def build_rate_periods(history: DataFrame) -> DataFrame:
    """Return the periods in which each version is effective, per code and year."""
    return resolve_periods(with_validity_range(history), CODE_AND_YEAR)


def in_period(day: str) -> str:
    """Return a SQL predicate that checks whether ``day`` is in ``[valid_from, valid_to)``."""
    return f"valid_from <= {day} AND {day} < valid_to"


@dataclass(frozen=True)
class LookupScope:
    """The history years that a rate lookup needs, and its hot buckets (see ``find_hot_groups``)."""

    years: list[int]
    hot: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, day: str) -> Self:
        """Compute the scope in one pass over the code and date columns.

        The collected list of years is bounded by the calendar, regardless of row count.
        """
        keys = rows.selectExpr("code", f"year({day}) AS yr")
        counts = keys.groupBy(bucket_of(CODE_AND_YEAR), "yr").count()
        years, hot = counts.agg(
            collect_set("yr"), collect_hot_buckets(rows.sparkSession)
        ).first()
        return cls(sorted(years), dict(hot))

    def needed_from(self, history: DataFrame) -> DataFrame:
        """Filter the history to the years in scope. The predicate is pushed down to the scan."""
        return history.filter(col("yr").isin(self.years))


def with_rate(
    rows: DataFrame, history: DataFrame, day: str, demand: LookupScope | None = None
) -> DataFrame:
    """Add ``yr``, ``rate`` and ``rate_start`` for each row's code as of ``day``.

    If ``rows`` is expensive to compute, pass the scope of its source table as ``demand``.
    """
    demand = demand or LookupScope.of(rows, day)
    rates = build_rate_periods(demand.needed_from(history)).selectExpr(
        *CODE_AND_YEAR,
        "valid_from",
        "valid_to",
        "version.unit_value AS rate",
        "version.start_date AS rate_start",
    )
    keyed_rows = rows.withColumn("yr", expr(f"year({day})"))
    joined = join_salted(
        keyed_rows, rates, CODE_AND_YEAR, demand.hot, "left", in_period(day)
    )
    return joined.drop("valid_from", "valid_to")


def build_quarterly_snapshots(history: DataFrame) -> DataFrame:
    """Return the rates effective on the first day of each quarter, per year and code."""

    def rate_at_month_start(month: int) -> Column:
        snapshot_ts = _first_day_of_month(month).cast("timestamp_ntz")
        has_ended = coalesce(col("end_date") <= snapshot_ts, lit(False))
        is_effective = (col("start_date") <= snapshot_ts) & ~has_ended
        return F.max(when(is_effective, version))["unit_value"]

    version = expr("IF(unit_value IS NOT NULL, struct(start_date, unit_value), NULL)")
    rates = {
        f"q{quarter}_value": rate_at_month_start(month)
        for quarter, month in enumerate(_QUARTER_MONTHS, start=1)
    }
    return (
        history.filter("yr IS NOT NULL AND code IS NOT NULL")
        .groupBy(*CODE_AND_YEAR)
        .agg(*(rate.alias(name) for name, rate in rates.items()))
        .select("yr", "code", *rates)
    )


def build_continuous_timeline(history: DataFrame) -> DataFrame:
    """Merge each code's adjacent periods with the same rate, across years (gaps and islands).

    A code has at most one period per day, which bounds the window partition size. Year 9999 is
    excluded because its exclusive end date cannot be written.
    """
    code_window = Window.partitionBy("code").orderBy("valid_from")
    periods = build_rate_periods(history.filter("yr < 9999")).selectExpr(
        "code", "valid_from", "valid_to", "version.unit_value"
    )
    extends_run = "before.valid_to = valid_from AND before.unit_value = unit_value"
    return (
        periods.withColumn(
            "before", lag(struct("valid_to", "unit_value")).over(code_window)
        )
        .withColumn(
            "run_start",
            expr(f"max(IF({extends_run}, NULL, valid_from))").over(code_window),
        )
        .groupBy("code", "run_start", "unit_value")
        .agg(expr("max(valid_to) AS valid_to"))
        .selectExpr("code", "run_start AS valid_from", "valid_to", "unit_value")
    )


def compute_year_over_year(history: DataFrame) -> DataFrame:
    """Compare each code's opening value for a year with that of the prior year.

    Each window partition holds only one row per year.
    """
    opening_values = (
        history.dropna(subset=[*CODE_AND_YEAR, "unit_value", "start_date"])
        .groupBy(*CODE_AND_YEAR, "unit_value")
        .agg(expr("min(start_date) AS start_date"))
        .groupBy(*CODE_AND_YEAR)
        .agg(
            expr(
                "min_by(unit_value, struct(start_date, -unit_value)) AS opening_value"
            ),
            expr("count(*) AS n_values"),
        )
    )
    code_window = Window.partitionBy("code").orderBy("yr")
    lagged = opening_values.withColumn(
        "before", lag(struct("yr", "opening_value")).over(code_window)
    )
    return lagged.selectExpr(
        "yr",
        "code",
        "opening_value",
        "n_values",
        "IF(before.yr + 1 = yr, before.opening_value, NULL) AS prior_value",
        "opening_value - prior_value AS value_change",
        "try_divide(double(value_change), double(prior_value)) AS relative_change",
    )


def reconcile(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return typed staging rows whose value differs from the history on their effective date."""
    return (
        with_rate(staged, history, "date(start_date)")
        .filter("rate IS DISTINCT FROM unit_value")
        .selectExpr(
            "file_name",
            "code",
            "start_date AS effective_date",
            "unit_value AS sheet_value",
            "rate AS history_value",
            "IF(rate IS NULL, 'missing', 'differs') AS finding",
        )
    )


def _first_day_of_month(month: int) -> Column:
    """Return the first day of ``month`` in the row's year, or null if the year is out of range."""
    return expr(f"make_date(IF(yr BETWEEN 1 AND 9999, yr, NULL), {month}, 1)")
