"""Merge staged rates into the year-scoped SCD Type 2 history.

The result is equivalent to applying staged rows one at a time in ``step`` order. Each row:

1. Inserts an open version, unless its year and code already have that value, open or closed.
   With ``reopen``, only open versions are checked, so a recurring value gets a new version.
2. Closes, as of its start date, open versions of its year and code that have a different value.

A row *conflicts* if either action would create a duplicate (code, start date, end date) key.

Only rows whose value differs from the previous staged row have any effect. Each new version is
closed by the next change, and an existing version by the first or second change. This allows any
number of releases to be merged at once with one ordered scan and two joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from ratebook.functions.times import time_literal
from ratebook.operators.clashes import find_key_conflicts, find_rows_to_quarantine
from ratebook.operators.rates import LookupScope
from ratebook.operators.skew import join_lookup
from ratebook.operators.windows import OrderedGroups, following, previous
from ratebook.schemas import CODE_AND_YEAR, HISTORY, VALUE_KEY
from ratebook.sources.scratch import materialize

# Load orders sort by name first, so a backdated release can close a version before its start date.
BY_RELEASE_AND_DATE = ("release_name", "start_date")
BY_RELEASE_AND_FILE = ("release_name", "file_name")


@dataclass(frozen=True)
class MergeResult:
    """The merged history, split so that only the ``years`` with staged rows are rewritten.

    ``versions`` holds the rows for those years. Its ``opened_by`` and ``closed_by`` columns are
    the steps that inserted and closed each row, or null if this merge did not do so.
    """

    years: list[int]
    versions: DataFrame
    other_years: DataFrame

    @property
    def history(self) -> DataFrame:
        return self.other_years.unionByName(self.versions.select(*HISTORY.columns))

    @property
    def changed(self) -> DataFrame:
        """The versions that the merge inserted or closed."""
        return self.versions.filter("opened_by IS NOT NULL OR closed_by IS NOT NULL")

    def clashes(self) -> DataFrame:
        """Return the ``code`` and ``step`` of each row that caused a history key conflict."""
        other_year_candidates = self.other_years.filter(_is_dated_in_years(self.years))
        return find_key_conflicts(
            self.versions.unionByName(other_year_candidates, allowMissingColumns=True)
        )

    def before(self, release_name: Column) -> MergeResult:
        """Roll back the given release and all later ones. Earlier releases never depend on them."""
        should_reopen = col("closed_by.release_name") >= release_name
        should_keep = coalesce(col("opened_by.release_name") < release_name, lit(True))
        updates = {
            name: when(should_reopen, None).otherwise(col(name))
            for name in ("end_date", "closed_by")
        }
        return replace(
            self, versions=self.versions.filter(should_keep).withColumns(updates)
        )

    def effects(self, *step_fields: str) -> DataFrame:
        """Count rows inserted, closed and backdated (closed before start) by ``step_fields``."""
        return (
            self.versions.selectExpr(
                "stack(2, false, opened_by, true, closed_by) AS (closes, step)",
                "end_date < start_date AS is_inverted",
            )
            .filter("step IS NOT NULL")
            .groupBy(*(f"step.{field}" for field in step_fields))
            .agg(
                expr("count_if(NOT closes) AS n_inserted"),
                expr("count_if(closes) AS n_closed"),
                expr("count_if(closes AND is_inverted) AS n_backdated"),
            )
        )


def with_merge_step(staged: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the ``step`` sort key: a struct of ``order_by``, start date and insert timestamp."""
    extra_columns = [
        name for name in ("start_date", "inserted_at") if name not in order_by
    ]
    return staged.withColumn("step", struct(*order_by, *extra_columns))


def merge_releases(
    history: DataFrame,
    staged: DataFrame,
    reopen: bool = False,
    scope: LookupScope | None = None,
) -> MergeResult:
    """Apply all staged rows in ``step`` order without checking for key conflicts."""
    scope = scope or LookupScope.of(staged, "start_date")
    scoped_history = scope.needed_from(history)
    scoped_staged = scope.needed_from(staged).filter(
        "code IS NOT NULL AND yr IS NOT NULL"
    )
    # Materialize so Spark does not sort and scan the staged rows again for each of the two joins.
    changes = materialize(
        detect_value_changes(scoped_staged.select(*VALUE_KEY, "step"), scope)
    )
    versions = close_versions(scoped_history, changes).unionByName(
        build_new_versions(changes, scoped_history, reopen), allowMissingColumns=True
    )
    other_years = history.filter(~col("yr").isin(scope.years) | isnull("yr"))
    return MergeResult(scope.years, materialize(versions), other_years)


def detect_value_changes(
    staged: DataFrame, scope: LookupScope | None = None
) -> DataFrame:
    """Return the first staged row per year and code, and each later row that changes the value.

    Adds ``previous_value`` from the previous row and ``next_step`` from the next change.
    Either may be null.
    """
    scope = scope or LookupScope.of(staged, "step.start_date")
    window = OrderedGroups(CODE_AND_YEAR, ["step"], scope.hot)
    with_previous = window.scan(staged, previous_value=previous("unit_value"))
    changes = with_previous.filter("unit_value IS DISTINCT FROM previous_value")
    return window.scan(changes, next_step=following("step"))


def build_new_versions(
    changes: DataFrame, history: DataFrame, reopen: bool = False
) -> DataFrame:
    """Build the versions to insert, each end-dated by the next change if there is one."""
    existing_values = _get_blocking_values(history, reopen)
    if reopen:
        # The first change closes all other existing values, so only it can match an open version.
        inserts = join_lookup(
            changes, existing_values, VALUE_KEY, "left_anti", "previous_value IS NULL"
        )
    else:
        inserts = (
            changes.groupBy(*VALUE_KEY)
            .agg(expr("min(struct(step, next_step)) AS earliest"))
            .join(existing_values, list(VALUE_KEY), "left_anti")
            .select(*VALUE_KEY, "earliest.*")
        )
    return inserts.selectExpr(
        *VALUE_KEY,
        "step.start_date",
        "next_step.start_date AS end_date",
        "step.inserted_at AS insert_dttm",
        "step AS opened_by",
        "next_step AS closed_by",
    )


def close_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all history rows, closing each open one at the first change to a different value."""
    first_changes = changes.filter("previous_value IS NULL").selectExpr(
        *CODE_AND_YEAR, "unit_value AS new_value", "step", "next_step"
    )
    closed_by = """CASE
        WHEN end_date IS NULL AND unit_value <> new_value THEN step
        WHEN end_date IS NULL AND unit_value = new_value THEN next_step
        END"""
    return (
        join_lookup(history, first_changes, CODE_AND_YEAR)
        .selectExpr(*HISTORY.columns, f"{closed_by} AS closed_by")
        .withColumn("end_date", coalesce("end_date", "closed_by.start_date"))
    )


def split_conflicts(
    history: DataFrame,
    staged: DataFrame,
    reopen: bool = False,
    scope: LookupScope | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into those that can be applied in ``step`` order and those that conflict."""
    years = (scope or LookupScope.of(staged, "start_date")).years
    scoped_history = history.filter(col("yr").isin(years) | _is_dated_in_years(years))
    conflicts = find_rows_to_quarantine(
        scoped_history, staged, _get_blocking_values(scoped_history, reopen), reopen
    )
    join_keys = ["code", "step"]
    return staged.join(conflicts, join_keys, "left_anti"), staged.join(
        conflicts, join_keys, "left_semi"
    )


def _get_blocking_values(history: DataFrame, reopen: bool) -> DataFrame:
    """Return existing (code, year, value) keys that prevent a matching staged row's insert."""
    blocking_rows = history.filter("end_date IS NULL") if reopen else history
    return blocking_rows.select(*VALUE_KEY).distinct()


def _is_dated_in_years(years: list[int]) -> Column:
    """Check whether a row could share a key with a version in ``years``, regardless of its ``yr``.

    Compares the raw date columns with literal bounds to allow predicate pushdown.
    """
    if not years:
        return lit(False)
    range_start = datetime.min.replace(year=min(years))
    range_end = datetime.max.replace(year=max(years))
    bounds = time_literal(range_start), time_literal(range_end)
    is_open = isnull("end_date")
    return col("end_date").between(*bounds) | is_open & col("start_date").between(
        *bounds
    )
