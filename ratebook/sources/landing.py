"""List, read and write downloaded archives in the landing folder.

Spark's built-in file sources skip empty files and names that begin with ``.`` or ``_``, but failed
downloads must be detected so they can be rejected. This module therefore lists the folder directly,
preserving exact file names, and tasks then open only the files that a job still needs.
"""

import hashlib
import itertools
import os
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit

from ratebook.session import parallelism
from ratebook.sources.files import Location
from ratebook.sources.scratch import materialize

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 1024 * 1024


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name``, ``path``, ``size_bytes`` and ``landed_at`` per file, non-recursively."""
    uri = Location(spark, folder).uri

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in itertools.batched(_iter_file_entries(uri), _NAMES_PER_BATCH):
            yield pa.record_batch(
                list(zip(*entries)), ["file_name", "size_bytes", "nanoseconds"]
            )

    schema = "file_name string, size_bytes bigint, nanoseconds bigint"
    listing_df = spark.range(1, numPartitions=1).mapInArrow(list_files, schema)
    return materialize(
        listing_df.select(
            "file_name",
            concat(lit(f"{uri}/"), "file_name").alias("path"),
            "size_bytes",
            expr(
                "CAST(timestamp_micros(nanoseconds DIV 1000) AS timestamp_ntz) AS landed_at"
            ),
        )
    )


def land_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``file_bytes`` into a folder; return each ``file_name`` with its ``path``.

    The original name may be invalid on the file system, so each file is stored under a hash of it.
    Files are written to a temporary name and then renamed, so a lost task exposes no partial file.
    """
    location = Location(files_df.sparkSession, folder)
    location.make_folder()
    uri = location.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(uri)
        for batch in batches:
            paths = []
            for name, content in zip(batch["file_name"], batch["file_bytes"]):
                temp_name = uuid.uuid4().hex
                target_name = hashlib.sha256(name.as_buffer()).hexdigest()
                with fs.open_output_stream(
                    f"{root}/{temp_name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                fs.move(f"{root}/{temp_name}", f"{root}/{target_name}")
                paths.append(f"{uri}/{target_name}")
            yield batch.select(["file_name"]).append_column(
                "path", pa.array(paths, pa.string())
            )

    contents_df = files_df.select("file_name", "file_bytes")
    return materialize(
        contents_df.mapInArrow(write_files, "file_name string, path string")
    )


def read_file_bytes(listing_df: DataFrame) -> DataFrame:
    """Replace each ``path`` with its contents as ``file_bytes``, without shuffling the bytes."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = {}
        for batch in batches:
            contents, n_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                folder, _, name = path.rpartition("/")
                if folder not in fs_cache:
                    fs_cache[folder] = resolve_file_system(folder)
                fs, root = fs_cache[folder]
                with fs.open_input_file(f"{root}/{name}") as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    batch_slice = batch[end - len(contents) : end].drop_columns("path")
                    yield batch_slice.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    schema = listing_df.drop("path").withColumn("file_bytes", lit(b"")).schema
    return listing_df.repartition(
        parallelism(listing_df.sparkSession), "path"
    ).mapInArrow(read_files, schema)


def resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style (unescaped) URI to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        "([^:]+):(//[^/]*)?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{authority}/"
    )
    return fs, root.rstrip("/") + path


def _iter_file_entries(uri: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, size and mtime. Local listings are streamed to bound memory use."""
    fs, root = resolve_file_system(uri)
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        with os.scandir(root) as entries:
            for entry in filter(os.DirEntry.is_file, entries):
                yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns
    else:
        for info in fs.get_file_info(pyarrow.fs.FileSelector(root)):
            if info.is_file:
                yield info.base_name, info.size, info.mtime_ns
