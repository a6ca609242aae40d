"""Readers that load the input tables with their declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ratebook import schemas
from ratebook.functions.times import time_literal
from ratebook.operators import billing
from ratebook.schemas import Table
from ratebook.sources.landing import land_files, list_folder
from ratebook.sources.scratch import new_scratch_path
from ratebook.sources.warehouse import Warehouse, create_empty_df

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Inputs:
    """The tables at one ``source``: a folder of ``<table>.parquet``, or ``catalog:<database>``.

    Any catalog that Spark supports can be used, including a JDBC catalog.

    If ``target`` (a warehouse root) is set, logs are read from that warehouse. So is the history
    once it exists there; the source's history only seeds the initial load.

    If ``as_of`` is set, pages, archives and charges are filtered to those that arrived by then.

    If ``streamed_codes`` is set, billed codes come from the warehouse table maintained by
    ``keep_billed_codes``. This avoids scanning the charges, but is only as fresh as that stream's
    feed. If ``billed`` is set, it is called for the codes instead, so several loads can share them.
    """

    spark: SparkSession
    source: str
    target: str | None = None
    as_of: datetime | None = None
    streamed_codes: bool = False
    billed: Callable[[], DataFrame] | None = None

    @cached_property
    def warehouse(self) -> Warehouse | None:
        return Warehouse.existing(self.spark, self.target) if self.target else None

    @property
    def charges(self) -> DataFrame:
        return self._arrived(schemas.CHARGES, "posted_at")

    @property
    def units(self) -> DataFrame:
        return self.read(schemas.ACCOUNTING_UNITS)

    @property
    def billed_codes(self) -> DataFrame:
        if self.billed:
            return self.billed()
        if not self.streamed_codes:
            return billing.billed_codes(self.charges, self.units)
        if not (self.warehouse and self.warehouse.has(schemas.BILLED_CODES)):
            raise ValueError("no stream keeps billed codes in the target")
        return self.warehouse.read(schemas.BILLED_CODES)

    @property
    def pages(self) -> DataFrame:
        return self._arrived(schemas.SITE_PAGES, "fetched_at")

    @property
    def landed_files(self) -> DataFrame:
        return self._arrived(schemas.RELEASE_ARCHIVES, "landed_at")

    @property
    def held_files(self) -> DataFrame:
        return self.read(schemas.HELD_FILES)

    @property
    def staged(self) -> DataFrame:
        return self.read(schemas.STAGED_RATES)

    @property
    def history(self) -> DataFrame:
        if self.warehouse and self.warehouse.has(schemas.HISTORY):
            return self.warehouse.read(schemas.HISTORY)
        return self.read(schemas.HISTORY)

    @property
    def loaded_releases(self) -> DataFrame:
        """Ledger entries for releases merged into the warehouse; empty if there is no target."""
        if not self.warehouse:
            return create_empty_df(self.spark, schemas.LEDGER)
        return self.warehouse.read(schemas.LEDGER).filter("status = 'loaded'")

    @property
    def process_log(self) -> DataFrame:
        return self._log(schemas.PROCESS_LOG)

    @property
    def error_log(self) -> DataFrame:
        return self._log(schemas.ERROR_LOG)

    def read(self, table: Table) -> DataFrame:
        """Read a source table, selecting only its declared columns."""
        if self.source.startswith(CATALOG_PREFIX):
            return self._read_as_stored(table).to(StructType.fromDDL(table.schema))
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def check_schema(self, table: Table) -> None:
        """Raise ``ValueError`` if a declared column is missing or has the wrong type."""
        actual_types = dict(self._read_as_stored(table).dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
            for field in StructType.fromDDL(table.schema)
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if mismatches:
            raise ValueError(
                f"{table.name} does not match its schema: {'; '.join(mismatches)}"
            )

    def landing_folder(self, folder: str | None = None) -> DataFrame:
        """Return the ``file_name`` and ``path`` of each file in a landing folder.

        If no folder is given, the files in ``release_archives`` are first restored to scratch.
        """
        if folder is None:
            return land_files(self.landed_files, new_scratch_path(self.spark))
        return list_folder(self.spark, folder)

    def _arrived(self, table: Table, timestamp_col: str) -> DataFrame:
        df = self.read(table)
        return (
            df.filter(col(timestamp_col) <= time_literal(self.as_of))
            if self.as_of
            else df
        )

    def _log(self, table: Table) -> DataFrame:
        return self.warehouse.read(table) if self.warehouse else self.read(table)

    def _read_as_stored(self, table: Table) -> DataFrame:
        if self.source.startswith(CATALOG_PREFIX):
            return self.spark.table(
                f"{self.source.removeprefix(CATALOG_PREFIX)}.{table.name}"
            )
        return self.spark.read.parquet(self._path(table))

    def _path(self, table: Table) -> str:
        return f"{self.source}/{table.name}.parquet"
