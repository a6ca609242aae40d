"""Merge error-handling policies: stop the load, stop only the affected group, or skip bad rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from ratebook.operators.merge import (
    BY_RELEASE_AND_DATE,
    MergeResult,
    merge_releases,
    split_conflicts,
    with_merge_step,
)
from ratebook.operators.rates import LookupScope
from ratebook.operators.skew import join_lookup
from ratebook.sources.scratch import materialize

_FAILURE_FIELDS = ("release_name", "stage", "reason", "detail")


@dataclass(frozen=True)
class LoadFailure:
    """The release that stopped a load, and the reason it failed."""

    release_name: str
    stage: str
    reason: str
    detail: str


def get_first_failure(failures: DataFrame) -> LoadFailure | None:
    """Return the first failure in release load order, or None if there are no failures."""
    first_row = failures.select(*_FAILURE_FIELDS).orderBy(*_FAILURE_FIELDS).first()
    return LoadFailure(*first_row) if first_row else None


def is_before_failure(failure: LoadFailure | None) -> Column:
    """Check whether a row's release loads before the failed one. Always true if none failed."""
    return col("release_name") < failure.release_name if failure else lit(True)


def get_validation_failures(typed_rows: DataFrame) -> DataFrame:
    """Return a failure row for each typed staging row with a non-null ``fault``."""
    row_json = "to_json(struct(code, rvu, effective_date, insert_dttm))"
    return typed_rows.filter("fault IS NOT NULL").selectExpr(
        "release_name",
        "'validate' AS stage",
        "fault AS reason",
        f"concat(fault, ' in the staged row ', {row_json}) AS detail",
    )


def to_conflict_failures(conflicts: DataFrame) -> DataFrame:
    """Convert key conflicts, identified by ``code`` and ``step``, to failure rows."""
    return conflicts.selectExpr(
        "step.release_name",
        "'merge' AS stage",
        "'clash' AS reason",
        "concat('a row for code ', code, ' would break the history key') AS detail",
    )


def merge_until_failure(
    history: DataFrame, typed_rows: DataFrame
) -> tuple[MergeResult, LoadFailure | None]:
    """Merge typed staging rows by release name, then date, stopping before the first failure.

    A release fails if any of its rows has a ``fault`` or a key conflict. Returns the merge result
    and the failure, if any.
    """
    validation_failure = get_first_failure(get_validation_failures(typed_rows))
    result, conflict = merge_until_conflict(
        history,
        typed_rows.filter(is_before_failure(validation_failure)),
        BY_RELEASE_AND_DATE,
    )
    return result, conflict or validation_failure


def merge_until_conflict(
    history: DataFrame, staged: DataFrame, order_by: Sequence[str]
) -> tuple[MergeResult, LoadFailure | None]:
    """Merge whole releases, stopping before the first one with a key conflict.

    ``staged`` must contain valid, typed rows, and ``order_by`` must start with ``release_name``.
    Returns the merge result and the failure, if any.
    """
    result = merge_releases(history, with_merge_step(staged, order_by))
    if failure := get_first_failure(to_conflict_failures(result.clashes())):
        return result.before(lit(failure.release_name)), failure
    return result, None


def merge_each_group(
    history: DataFrame, typed_rows: DataFrame, groups: DataFrame
) -> tuple[MergeResult, DataFrame]:
    """Merge like ``merge_until_failure``, but isolate each failure to its release group.

    ``groups`` maps each ``release_name`` to a ``group_name``. Groups must not share codes.
    Returns the merge result and one failure row per failed group.
    """
    result = merge_releases(
        history,
        with_merge_step(typed_rows.filter("fault IS NULL"), BY_RELEASE_AND_DATE),
    )
    all_failures = get_validation_failures(typed_rows).unionByName(
        to_conflict_failures(result.clashes())
    )
    group_failures = materialize(
        join_lookup(all_failures, groups, ["release_name"])
        .groupBy("group_name")
        # Within a release, validation failures take precedence over merge conflicts.
        .agg(
            expr(
                "min(struct(release_name, stage = 'merge', stage, reason, detail)) AS first"
            )
        )
        .select("group_name", *(f"first.{name}" for name in _FAILURE_FIELDS))
    )
    release_cutoffs = groups.join(
        group_failures.selectExpr("group_name", "release_name AS stops_at"),
        "group_name",
    )
    code_cutoffs = join_lookup(
        typed_rows, release_cutoffs, ["release_name"], "inner"
    ).select("code", "stops_at")
    versions = join_lookup(result.versions, code_cutoffs.distinct(), ["code"])
    rolled_back = replace(result, versions=versions).before(col("stops_at"))
    return (
        replace(
            rolled_back, versions=materialize(rolled_back.versions.drop("stops_at"))
        ),
        group_failures,
    )


def merge_skipping_conflicts(
    history: DataFrame, staged: DataFrame, order_by: Sequence[str], reopen: bool = False
) -> tuple[MergeResult, DataFrame]:
    """Merge valid, typed rows in the given order, skipping conflicts and returning them separately."""
    scope = LookupScope.of(staged, "start_date")
    mergeable, conflicts = split_conflicts(
        history, with_merge_step(staged, order_by), reopen, scope
    )
    return merge_releases(history, mergeable, reopen, scope), conflicts
