"""Folders of files: listed in parallel, every name included, and opened only where needed.

Spark's own file sources pass over empty files and names that begin with '_' or '.'. The
listing here doesn't. It knows names, times and sizes, so that files can be chosen before
any of them is opened.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LISTING_DDL = "file_name string, last_modified timestamp_ntz, size bigint"
#: Folders are taken apart until there are this many to list side by side.
PARTS = 64
#: Text given on at once.
BATCH_BYTES = 1 << 24


def opened(root: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a local folder, with or without ``file:``, or of another URI that Arrow opens."""
    if re.match("[a-z][a-z0-9+.-]+://", root) and not root.startswith("file:"):
        system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))
    else:
        system, path = fs.LocalFileSystem(), re.sub("^file:/*", "/", root)
    return system, path.rstrip("/")


@dataclass
class Part(InputPartition):
    """A folder with all that is below it, or only its own files."""

    folder: str
    below: bool


class FolderReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[Part]:
        system, root = opened(self.root)
        alone: list[str] = []
        whole = [root]
        while whole and len(whole) < PARTS:
            alone += whole
            found = (e for folder in whole for e in system.get_file_info(fs.FileSelector(folder)))
            whole = [e.path for e in found if e.type == fs.FileType.Directory]
        return [Part(f, False) for f in alone] + [Part(f, True) for f in whole]

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        system, root = opened(self.root)
        found = system.get_file_info(fs.FileSelector(partition.folder, recursive=partition.below))
        files = [e for e in found if e.type == fs.FileType.File]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([e.path[len(root) + 1 :] for e in files], pa.string()),
                pa.array([e.mtime_ns // 1000 for e in files], pa.int64()).cast(pa.timestamp("us")),
                pa.array([e.size for e in files], pa.int64()),
            ],
            ["file_name", "last_modified", "size"],
        )


class FolderListing(DataSource):
    """``spark.read.format("folder_listing").load(root)``"""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return LISTING_DDL

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Name below ``root``, modification time (UTC) and size of every file there."""
    spark.dataSource.register(FolderListing)
    return spark.read.format("folder_listing").load(root)


def with_bodies(files: DataFrame, root: str) -> DataFrame:
    """``files(file_name, last_modified, size)`` with the text of each as ``body``.

    One task opens few files at a time, however they lie in folders. Files that are gone
    since they were listed are left out. Bytes that aren't UTF-8 become replacement marks.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(root)
        for batch in batches:
            rows, bodies, size = [], [], 0
            for i, name in enumerate(batch.column("file_name").to_pylist()):
                try:
                    with system.open_input_stream(f"{path}/{name}") as stream:
                        bodies.append(stream.read().decode(errors="replace"))
                except FileNotFoundError:
                    continue
                rows.append(i)
                size += len(bodies[-1])
                if size > BATCH_BYTES:
                    yield batch.take(pa.array(rows, pa.int64())).append_column("body", pa.array(bodies, pa.string()))
                    rows, bodies, size = [], [], 0
            yield batch.take(pa.array(rows, pa.int64())).append_column("body", pa.array(bodies, pa.string()))

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file_name", "last_modified", "size").repartition(tasks, "file_name").mapInArrow(read, f"{LISTING_DDL}, body string")
