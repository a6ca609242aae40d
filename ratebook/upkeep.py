"""Warehouse inspection and maintenance utilities. These do not require source data."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.schemas import WAREHOUSE_TABLES, Table
from ratebook.sources.warehouse import Replace, Warehouse


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read the current state of a warehouse table, such as ``load_ledger`` or ``rate_history``."""
    return Warehouse.existing(spark, target).read(_get_table_by_name(table))


def compact_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Compact a table into a few large files. Log tables need this, as each commit adds a folder.

    Run only when the warehouse has no concurrent writers.
    """
    warehouse = Warehouse.existing(spark, target)
    table_def = _get_table_by_name(table)
    if warehouse.has(table_def):
        warehouse.commit(
            Replace(table_def, warehouse.read(table_def).hint("rebalance"))
        )
    return warehouse.read(table_def)


def _get_table_by_name(name: str) -> Table:
    tables = {table.name: table for table in WAREHOUSE_TABLES}
    if name not in tables:
        raise ValueError(
            f"a warehouse has no table {name}; it can have {', '.join(tables)}"
        )
    return tables[name]
