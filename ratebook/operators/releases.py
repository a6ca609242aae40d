"""Analyze how staged releases would affect the rate history and each other.

``valid_rows`` are typed staging rows that passed validation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ratebook.operators import graphs
from ratebook.operators.merge import (
    BY_RELEASE_AND_DATE,
    detect_value_changes,
    with_merge_step,
)
from ratebook.operators.skew import join_lookup
from ratebook.operators.windows import OrderedGroups, max_before
from ratebook.schemas import CODE_AND_YEAR, VALUE_KEY
from ratebook.sources.scratch import materialize


def preview_merge(valid_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Report what each row would insert or close if merged on its own, excluding no-ops."""
    n_closable = expr("count_if(end_date IS NULL AND unit_value IS NOT NULL)")
    open_by_value = history.groupBy(*VALUE_KEY).agg(n_closable.alias("n_open_alike"))
    open_by_year = history.groupBy(*CODE_AND_YEAR).agg(n_closable.alias("n_open"))
    known_codes = history.selectExpr("code", "true AS is_known").distinct()
    action = """CASE
        WHEN is_known IS NULL THEN 'new_code'
        WHEN n_open IS NULL THEN 'new_year'
        WHEN n_open_alike IS NULL THEN 'new_value'
        ELSE 'close_only'
        END AS action"""
    return (
        valid_rows.transform(join_lookup, open_by_value, VALUE_KEY)
        .transform(join_lookup, open_by_year, CODE_AND_YEAR)
        .withColumn("n_closed", expr("zeroifnull(n_open) - zeroifnull(n_open_alike)"))
        .filter("n_open_alike IS NULL OR n_closed > 0")
        .transform(join_lookup, known_codes, ["code"])
        .selectExpr(
            "release_name", "code", "start_date", "yr", "unit_value", action, "n_closed"
        )
    )


def build_history_by_date(valid_rows: DataFrame) -> DataFrame:
    """Build a history in effective date order, breaking ties by the highest release name."""
    deduplicated = materialize(
        valid_rows.groupBy(*CODE_AND_YEAR, "start_date")
        .agg(expr("max(struct(release_name, unit_value, inserted_at)) AS winner"))
        .select(*CODE_AND_YEAR, "start_date", "winner.*")
    )
    return detect_value_changes(
        with_merge_step(deduplicated, ["start_date"])
    ).selectExpr(
        "yr",
        "code",
        "unit_value",
        "start_date",
        "next_step.start_date AS end_date",
        "inserted_at AS insert_dttm",
        "release_name",
    )


def find_reverted_values(valid_rows: DataFrame) -> DataFrame:
    """Find rows that, in load order, revert a code to a value it had earlier in the year."""
    rows = materialize(valid_rows)
    changes = detect_value_changes(with_merge_step(rows, BY_RELEASE_AND_DATE))
    recurring = (
        changes.groupBy(*VALUE_KEY)
        .agg(expr("min(step) AS first_step"), expr("count(*) AS n_changes"))
        .filter("n_changes > 1")
    )
    return join_lookup(
        changes, recurring, VALUE_KEY, "inner", "step > first_step"
    ).selectExpr(
        "release_name",
        "code",
        "start_date",
        "unit_value",
        "previous_value",
        "first_step.release_name AS first_release",
    )


def find_out_of_order_releases(valid_rows: DataFrame) -> DataFrame:
    """Find releases with rows that predate a previously loaded row for the same code and year."""
    rows = materialize(valid_rows.select(*CODE_AND_YEAR, *BY_RELEASE_AND_DATE))
    # Rows are sorted by date within a release, so a later date must come from an earlier release.
    superseding_date = "IF(newest > start_date, newest, NULL)"
    return (
        OrderedGroups.of(rows, CODE_AND_YEAR, BY_RELEASE_AND_DATE)
        .scan(rows, newest=max_before("start_date"))
        .groupBy("release_name")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count({superseding_date}) AS n_overtaken"),
            expr(f"max({superseding_date}) AS newest_date"),
        )
        .filter("n_overtaken > 0")
    )


def group_releases(
    releases: DataFrame, rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Assign each release a ``group_name``: the minimum release name in its connected component.

    Releases are connected if they have rows that match on ``join_keys``. Each gets an edge to the
    minimum release for that key, which yields the same components as pairwise edges.
    """
    release_keys = materialize(rows.selectExpr(*join_keys, "release_name AS node"))
    min_releases = release_keys.groupBy(*join_keys).agg(F.min("node").alias("other"))
    components = graphs.connected_components(
        join_lookup(release_keys, min_releases, join_keys)
    )
    return materialize(
        releases.select("release_name")
        .distinct()
        .join(components, expr("release_name = node"), "left")
        .selectExpr("release_name", "coalesce(least, release_name) AS group_name")
    )


def assign_load_groups(releases: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Assign each release a load group and sequence number. No two groups share a code and year."""
    members = group_releases(releases, valid_rows, CODE_AND_YEAR)
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    window = OrderedGroups.of(members, ["group_name"], ["release_name"])
    return join_lookup(
        window.number(members, "load_seq"), group_sizes, ["group_name"]
    ).select("release_name", "group_name", "group_size", "load_seq")
