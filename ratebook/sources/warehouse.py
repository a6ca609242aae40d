"""A warehouse of Parquet tables with atomic multi-table commits.

A load must update the history and the load ledger atomically, which plain Parquet does not
support. Spark therefore always writes to new folders, and a small versioned manifest, written
last, lists the folders that make up each table. A crash before that leaves readers on the previous
snapshot. Nothing is overwritten or deleted.

Only one application may write to a warehouse at a time. Its jobs may run concurrently as long as
no two of them replace the same table.
"""

import copy
import json
import threading
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratebook.schemas import MAX_TEXT_LENGTH, TEXT_TYPE, Table
from ratebook.sources.files import Location
from ratebook.sources.scratch import get_shared_folder

_COMMITS_FOLDER = "_commits"
_publish_lock = threading.Lock()


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: Table
    rows: DataFrame

    def survivors(self, folders: list[str]) -> list[str]:
        return folders


@dataclass(frozen=True)
class Replace:
    """Overwrite an entire table, or only the given partitions."""

    table: Table
    rows: DataFrame
    partitions: Collection[int] | None = None

    def survivors(self, folders: list[str]) -> list[str]:
        replaced_folders = set(_prune_partitions(folders, self.partitions))
        return [folder for folder in folders if folder not in replaced_folders]


Write = Append | Replace


class Warehouse:
    """A set of tables under one root folder, which is created if it does not exist.

    If no root is given, a new sandbox warehouse is created in the shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        folder = Location(
            spark, root or f"{get_shared_folder(spark)}/warehouse-{uuid.uuid4().hex}"
        )
        self.root = folder.uri
        self._manifests = folder / _COMMITS_FOLDER
        if not self._manifests.exists():
            self._manifests.make_folder()
        latest_file = self._manifests.last_match("*.json")
        empty_manifest = {"version": 0, "tables": {}, "batches": {}}
        self._last_seen = (
            json.loads(latest_file.read_text()) if latest_file else empty_manifest
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing warehouse, raising if missing so a mistyped root does not look empty."""
        if not (Location(spark, root) / _COMMITS_FOLDER).exists():
            raise FileNotFoundError(f"there is no warehouse at {root}")
        return cls(spark, root)

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been committed, even with no rows."""
        return table.name in self._manifest()["tables"]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table or given partitions; empty if never written.

        Later commits do not affect the returned DataFrame.
        """
        folders = _prune_partitions(
            _get_table_folders(self._manifest(), table), partitions
        )
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, table)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the stream's last committed micro-batch, or -1 if there is none."""
        return self._manifest()["batches"].get(stream_name, -1)

    def commit(
        self,
        *writes: Write,
        batches: dict[str, int] | None = None,
        before_publishing: Callable[[], None] | None = None,
    ) -> None:
        """Run the writes concurrently, then publish them atomically.

        ``batches`` maps stream names to micro-batch IDs, which are recorded in the same commit.
        ``before_publishing`` runs after all rows are written, and can abort the commit by raising.
        """
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), write)
                for write in writes
            ]
        new_folders = [future.result() for future in futures]
        if before_publishing:
            before_publishing()
        with _publish_lock:
            manifest = copy.deepcopy(self._manifest())
            for write, added_folders in zip(writes, new_folders):
                folders = (
                    write.survivors(_get_table_folders(manifest, write.table))
                    + added_folders
                )
                manifest["tables"][write.table.name] = {
                    "ddl": write.table.ddl,
                    "folders": folders,
                }
            manifest["batches"] |= batches or {}
            manifest["version"] += 1
            self._manifests.add_text_file(
                _manifest_file_name(manifest["version"]), json.dumps(manifest)
            )

    def _manifest(self) -> dict:
        """Return the latest manifest. Versions are consecutive, so no folder listing is needed."""
        manifest = self._last_seen
        while (
            next_file := self._manifests / _manifest_file_name(manifest["version"] + 1)
        ).exists():
            manifest = self._last_seen = json.loads(next_file.read_text())
        return manifest

    def _write(self, write: Write) -> list[str]:
        """Write rows to new, uncommitted folders and return their paths relative to the root."""
        folder = f"{write.table.name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        df = conform_to_schema(write.rows, write.table)
        if write.table.partition is None:
            df.write.parquet(path)
            return [folder]
        df = df.withColumn("part", expr(write.table.partition))
        if write.table.order:
            df = df.sortWithinPartitions("part", write.table.order)
        df.write.partitionBy("part").parquet(path)
        partition_names = [
            name
            for name in Location(self.spark, path).names()
            if name.startswith("part=")
        ]
        return [f"{folder}/{partition_name}" for partition_name in partition_names]


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], table.schema).limit(0)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, cast to their declared types. Overlong text fails the write."""

    def build_column_expr(name: str, data_type: str) -> str:
        if data_type != TEXT_TYPE:
            return f"CAST({name} AS {data_type}) AS {name}"
        error_expr = f"raise_error('{table.name}.{name} does not fit {TEXT_TYPE}')"
        return f"IF(length({name}) > {MAX_TEXT_LENGTH}, {error_expr}, {name}) AS {name}"

    return df.selectExpr(
        *(build_column_expr(name, data_type) for name, data_type in table.types.items())
    )


def collect_partitions(df: DataFrame, table: Table) -> list[int]:
    """Collect the distinct partition values in ``df``. They are calendar years, so there are few."""
    return sorted(df.selectExpr(f"collect_set({table.partition})").first()[0])


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_table_folders(manifest: dict, table: Table) -> list[str]:
    return manifest["tables"].get(table.name, {}).get("folders", [])


def _prune_partitions(
    folders: list[str], partitions: Collection[int] | None
) -> list[str]:
    if partitions is None:
        return folders
    partition_names = {f"part={partition}" for partition in partitions}
    return [
        folder for folder in folders if folder.rpartition("/")[2] in partition_names
    ]
