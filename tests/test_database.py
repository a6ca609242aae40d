"""Tests for reloading a JDBC staging table, using a database embedded in the Spark process."""

import pytest
from ratebook.schemas import STAGED_RATES
from ratebook.sources import database
from ratebook.sources.database import StagingDatabase, get_default_url
from tests.helpers import assert_rows_equal, create_dataframe, session_settings

TIMESTAMP = "2022-04-01 00:00:00"


def test_large_table_is_read_over_parallel_connections(spark, monkeypatch):
    monkeypatch.setattr(database, "_ROWS_PER_CONNECTION", 100)
    rows = [
        ("r", f"{prefix}{n}", "1", TIMESTAMP, TIMESTAMP)
        for n in range(100)
        for prefix in "aA' é"
    ]
    staging = StagingDatabase(spark, get_default_url(spark), max_connections=4)
    reloaded_df = staging.reload(create_dataframe(spark, STAGED_RATES, rows))
    assert_rows_equal(reloaded_df, rows)
    assert reloaded_df.selectExpr("spark_partition_id()").distinct().count() == 4


def test_cluster_mode_requires_shared_database_url(spark, monkeypatch):
    monkeypatch.setattr(database, "is_one_process", lambda _: False)
    with pytest.raises(ValueError, match="all executors can reach"):
        get_default_url(spark)
    with session_settings(spark, {database.DATABASE_URL_KEY: "jdbc:example:rates"}):
        assert get_default_url(spark) == "jdbc:example:rates"
