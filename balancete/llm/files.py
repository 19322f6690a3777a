"""Binary file I/O from within tasks, on any filesystem Arrow supports: local, HDFS, S3 or GCS."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from balancete import storage


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a job's output directory and return its full URI. Raise `FileExistsError` if it is not empty."""
    if storage.glob(spark, storage.join_path(path, "*")):
        raise FileExistsError(f"{path} is not empty; choose a new folder.")
    return storage.make_folder(spark, str(path))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` on success.

    Each task attempt writes its own hidden file, so failed or speculative attempts cannot corrupt the output.
    """
    filesystem, path = _resolve_filesystem(uri)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
