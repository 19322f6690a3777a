"""Helpers for the cluster's shared file system and for intermediate tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Target on-disk input size per task.
TASK_BYTES = 64 * 2**20
# Target on-disk input size per task for in-memory sorts. Narrow rows expand to about 30x their on-disk size.
SORT_BYTES = 4 * 2**20

_scoped_scratch_folders: ContextVar[list] = ContextVar("scratch folders")


def join_path(folder: object, *names: str) -> str:
    """Append path segments to `folder`, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves to the same location on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder within the same file system. The destination must not exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {new_path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _temporary_root()


@cache
def _temporary_root() -> str:
    return tempfile.mkdtemp(prefix="balancete-")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the checkpoint root. It is deleted when the application exits."""
    path = join_path(get_checkpoint_root(spark), f"balancete-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that long-running streams do not accumulate them."""
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for fs, hadoop_path in created_folders:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def _source_bytes(rows: DataFrame) -> int:
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_in_tasks(rows: DataFrame, num_tasks: float) -> bool:
    """Return whether the source files of `rows` fit in `num_tasks` tasks, without scanning any data."""
    return _source_bytes(rows) <= num_tasks * TASK_BYTES


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the source tables' on-disk size. No data is scanned."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, _source_bytes(rows) // SORT_BYTES), *keys)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs already have enough splits."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, *keys) if fits_in_tasks(rows, cores) else rows


def repartition_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows for a write partitioned by `keys`.

    Rebalancing writes one file per small partition and splits large ones across tasks. It would coalesce
    a small table into a single task, so small tables are repartitioned across all cores instead.
    """
    return (
        repartition_if_small(rows, *keys)
        if fits_in_tasks(rows, 1)
        else rows.hint("rebalance", *keys)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and lets Spark plan downstream joins using the table's actual size.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession))


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    path = join_path(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpoints:
    """Checkpoints for an iterative computation. Only the latest is retained."""

    def __init__(self) -> None:
        self._folder = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the current iteration, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        checkpoint_df = _stored(rows, self._folder)
        if previous_folder:
            fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, previous_folder)
            fs.delete(hadoop_path, True)
        return checkpoint_df
