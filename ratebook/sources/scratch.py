"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ratebook.session import is_one_process
from ratebook.sources.files import Location

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_one_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return folder or _get_local_folder()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is cleaned up when its scope or the application exits."""
    folder = _scope_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so they do not accumulate."""
    with Location(spark, get_shared_folder(spark)).temporary_folder(
        "scratch"
    ) as folder:
        token = _scope_folder.set(folder.uri)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet in the shared folder and reading them back.

    The result survives executor loss. Unlike a checkpoint, it is columnar and has accurate size
    statistics, so downstream steps can prune columns and Spark broadcasts it only if it is small.
    To keep it beyond the current scratch scope, pass a ``path`` allocated outside that scope.
    """
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    return Location(spark, shared).folder_until_exit("scratch").uri


@functools.cache
def _get_local_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='ratebook-')}"
