"""Tests that skew handling distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ratebook.operators import skew, windows
from tests.helpers import assert_rows_equal, get_executed_plan, session_settings

N_ROWS = 30_000
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "48",
}


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame (one third null keys, one third key 0) with shuffle joins forced."""
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        yield spark.range(N_ROWS).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id % 1000 + 1 END AS key",
            "IF(id % 5000 < 10, pmod(hash(id), 100), NULL) AS sparse",
        )


def get_max_partition_fraction(df, *required_cols: str) -> float:
    """Return the largest partition's fraction of rows, forcing evaluation of `required_cols`."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*required_cols))
    )
    return max(row[1] for row in partition_stats_df.collect()) / N_ROWS


def test_find_hot_groups_returns_split_counts_for_skewed_keys(lopsided):
    hot_groups = skew.find_hot_groups(lopsided, ["key"])
    assert len(hot_groups) == 2 and all(
        n_splits >= 48 / 3 for n_splits in hot_groups.values()
    )
    assert skew.find_hot_groups(lopsided, ["id"]) == {}
    assert skew.find_hot_groups(lopsided.limit(0), ["key"]) == {}


def test_skew_aware_scan_matches_native_window(lopsided):
    aggregates = {
        window_fn.__name__: window_fn("sparse")
        for window_fn in (
            windows.previous,
            windows.following,
            windows.sum_before,
            windows.max_before,
        )
    }
    scanned_df = windows.OrderedGroups.of(lopsided, ["key"], ["id"]).scan(
        lopsided, **aggregates
    )
    window_template = "PARTITION BY key ORDER BY id {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = lopsided.selectExpr(
        "*",
        f"last(sparse, true) OVER ({window_template.format('ASC')})",
        f"last(sparse, true) OVER ({window_template.format('DESC')})",
        f"sum(sparse) OVER ({window_template.format('ASC')})",
        f"max(sparse) OVER ({window_template.format('ASC')})",
    )
    assert_rows_equal(scanned_df, expected_df)
    assert get_max_partition_fraction(scanned_df, *aggregates) < 0.2


def test_skew_aware_numbering_matches_row_number(lopsided):
    numbered_df = windows.OrderedGroups.of(lopsided, ["key"], ["id"]).number(
        lopsided, "place"
    )
    expected_df = lopsided.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id)"
    )
    assert_rows_equal(numbered_df, expected_df)


def test_salted_join_distributes_hot_keys(spark, lopsided):
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "id * 2 AS doubled")
    hot_groups = skew.find_hot_groups(lopsided, ["key"])
    joined_df = skew.join_salted(lopsided, lookup_df, ["key"], hot_groups)
    assert_rows_equal(
        joined_df, lopsided.join(lookup_df, "key", "left").select(*joined_df.columns)
    )
    assert get_max_partition_fraction(joined_df, "doubled") < 0.05


def test_join_lookup_enables_aqe_skew_join_on_aggregate(spark, lopsided):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    counts_df = lopsided.groupBy("key").count()
    with session_settings(spark, small_partition_conf):
        assert "skew=true" not in get_executed_plan(
            lopsided.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            skew.join_lookup(lopsided, counts_df, ["key"])
        )


def test_null_safe_join_is_opt_in(lopsided):
    keys_df = lopsided.select("key").distinct()
    assert (
        skew.join_lookup(lopsided, keys_df, ["key"], "left_anti").count() == N_ROWS / 3
    )
    assert skew.join_lookup(
        lopsided, keys_df, ["key"], "left_anti", match_nulls=True
    ).isEmpty()
