"""Tests for atomic warehouse commits and reading inputs with their declared schemas."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from ratebook import upkeep
from ratebook.plans.history import create_rate_tables
from ratebook.schemas import ACCOUNTING_UNITS, HISTORY, REFUSED_HISTORY, STAGING, Table
from ratebook.sources import scratch
from ratebook.sources.inputs import Inputs
from ratebook.sources.warehouse import Append, Replace, Warehouse
from tests.helpers import assert_rows_equal, create_dataframe, write_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "rate store"))


def read_years_and_codes(warehouse, *partitions):
    return warehouse.read(HISTORY, partitions or None).select("yr", "code")


def test_replace_overwrites_only_specified_partitions(spark, warehouse):
    warehouse.commit(
        Replace(
            HISTORY, create_dataframe(spark, HISTORY, [(None, "a"), (1, "b"), (2, "c")])
        )
    )
    snapshot_df = read_years_and_codes(warehouse)
    warehouse.commit(
        Replace(
            HISTORY, create_dataframe(spark, HISTORY, [(3, "d")]), partitions=[2, 3]
        )
    )
    assert_rows_equal(
        read_years_and_codes(warehouse), [(None, "a"), (1, "b"), (3, "d")]
    )
    assert_rows_equal(read_years_and_codes(warehouse, 2, 3), [(3, "d")])
    assert_rows_equal(snapshot_df, [(None, "a"), (1, "b"), (2, "c")])


def test_failed_write_aborts_entire_commit(spark, warehouse):
    oversized_code_df = create_dataframe(spark, STAGING, [("a.zip", "a", "x" * 51)])
    with pytest.raises(PySparkException, match="staging.code does not fit"):
        warehouse.commit(
            Append(HISTORY, create_dataframe(spark, HISTORY, [(1,)])),
            Append(STAGING, oversized_code_df),
        )
    assert not warehouse.has(HISTORY) and warehouse.read(HISTORY).isEmpty()


def test_concurrent_commits_in_one_application_preserve_all_rows(spark, warehouse):
    writes = [
        Append(HISTORY, create_dataframe(spark, HISTORY, [(year, "a")]))
        for year in range(4)
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(warehouse.commit, writes))
    assert_rows_equal(
        read_years_and_codes(warehouse), [(year, "a") for year in range(4)]
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    for code in "abc":
        warehouse.commit(Append(HISTORY, create_dataframe(spark, HISTORY, [(1, code)])))
    original_df = upkeep.read_table(spark, warehouse.root, HISTORY.name)
    compacted_df = upkeep.compact_table(spark, warehouse.root, HISTORY.name)
    assert_rows_equal(compacted_df, original_df)
    assert (len(original_df.inputFiles()), len(compacted_df.inputFiles())) == (3, 1)
    with pytest.raises(ValueError, match="it can have rate_history"):
        upkeep.read_table(spark, warehouse.root, "history")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scratch_file.is_relative_to(
            scratch.get_shared_folder(spark).removeprefix("file:")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists() and outer_scope_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def test_reads_input_tables_from_catalog(spark):
    units_df = spark.createDataFrame(
        [("One", "U1", 7)], "unit_name string, unit_code string, x int"
    )
    units_df.createOrReplaceGlobalTempView(ACCOUNTING_UNITS.name)
    assert_rows_equal(Inputs(spark, "catalog:global_temp").units, [("U1", "One")])


def test_import_accepts_or_rejects_every_exported_row(spark, source, tmp_path):
    accepted_df = create_rate_tables(spark, source, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    rejected_df = warehouse.read(REFUSED_HISTORY)
    assert_rows_equal(
        accepted_df.union(rejected_df.drop("reason")), Inputs(spark, source).history
    )
    assert rejected_df.filter("reason IS NULL").isEmpty()
    assert warehouse.has(STAGING) and warehouse.read(STAGING).isEmpty()


def test_rejects_export_with_schema_mismatch(spark, tmp_path):
    export_table = Table(HISTORY.name, "yr bigint, code string")
    write_rows(tmp_path / f"{export_table.name}.parquet", export_table, [])
    with pytest.raises(
        ValueError, match="yr is bigint, expected int; unit_value is missing"
    ):
        create_rate_tables(spark, str(tmp_path))
