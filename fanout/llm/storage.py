"""Binary files that tasks write to and read from a folder which all executors reach.

A task writes a file of its own under a new name and returns that name. Only
files named in the saved result of the tasks count, so a task that is lost or
run twice leaves at most a file that nobody reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file for the running task, opened for writing, with its URI."""
    uri = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    system, path = _resolve(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as stream:
        yield uri, stream


@contextmanager
def open_file(uri: str) -> Iterator[NativeFile]:
    system, path = _resolve(uri)
    with system.open_input_stream(path, compression=None) as stream:
        yield stream


def read_folder(uri: str, columns: list[str]) -> pa.Table | None:
    """The rows of all Parquet files in a folder; None if it doesn't exist."""
    system, path = _resolve(uri)
    files = [f.path for f in system.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.path.endswith(".parquet")]
    return pa.concat_tables([pq.read_table(f, columns=columns, filesystem=system, partitioning=None) for f in files]) if files else None


def one_task_each(files: DataFrame) -> DataFrame:
    """The rows spread so that each file is read by a task of its own."""
    return files.repartition(max(1, files.count()))
