"""Read and write binary files on a shared file system from Spark tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import abspath, basename, dirname

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from statloom.storage import exists


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that every task resolves it the same way."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified URI. Raise if the path already exists."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder = qualify_path(spark, folder)
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    return folder


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    Readers never see partial output from a failed task, and a retry replaces the earlier attempt.
    """
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{dirname(path)}/.{basename(path)}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), abspath(re.sub("^file:/*", "/", uri))
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
