"""A merge-on-read Parquet table that supports upserts and deletes in numbered batches.

Each batch writes only its changed rows to its own folder, and is committed once Spark writes the `_SUCCESS`
marker. An interrupted write therefore leaves the table unchanged, and replaying a batch is a no-op.
Reads resolve the latest rows for each key. Every few batches, these rows are compacted into a snapshot
that supersedes the older folders. In a table partitioned by period, a snapshot contains only the changed
partitions, and a sidecar index points to the older folders that hold the rest.

Folders are nested by the digits of the batch number, as in `00/00/01/23-changes`, so finding the latest
ones takes only a few small directory listings regardless of the number of batches.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete import storage
from balancete.functions.columns import conform_to_schema
from balancete.operators.joins import semi_join

BATCHES_PER_SNAPSHOT = 16
PARENT_LEVELS = 3
PERIOD_COLUMN = "_period"
INDEX_NAME = ".index"

# The folders that make up one batch or snapshot, and therefore hold one version of each key.
Layer = list[str]


def get_latest_records(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the rows with the highest version per key. Spark discards most other rows before the shuffle."""
    window = Window.partitionBy(*key).orderBy(*map(F.desc, version))
    return (
        rows.withColumn("_age", F.rank().over(window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def _period_of(folder: str) -> str | None:
    """Return a folder's period partition value, or None if it is unpartitioned and may hold any period."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return unquote(value) if column == PERIOD_COLUMN else None


@dataclass(frozen=True)
class KeyedTableSpec:
    """The definition of a keyed table. Keys are never null, and rows that share a key are replaced together.

    Rows with the highest `version` values take precedence regardless of arrival order, with ties going to
    the latest batch. A batch must contain only one version of each key. A table without a key
    is append-only and needs no snapshots.

    If `period` names a day, week, month or year column in the key, the table is partitioned by it. Lookups prune
    other partitions, and snapshots skip unchanged ones. If `split_batches` is false, only snapshots are
    partitioned, which avoids many small files in a table that is rarely queried by key.
    """

    name: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    period: str | None = None
    split_batches: bool = True

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table's current state from `output_dir`. This is safe while a job is writing to it."""
        return KeyedTable(spark, storage.join_path(output_dir, self.name), self).read()

    def superseded_folders(self, spark: SparkSession, output_dir: str) -> list[str]:
        """List the table's folders in `output_dir` that can be expired. Age alone does not determine this."""
        return KeyedTable(
            spark, storage.join_path(output_dir, self.name), self
        ).superseded_folders()


class KeyedTable:
    """Reads and writes a keyed table stored at a given path."""

    def __init__(self, spark: SparkSession, path: str, definition: KeyedTableSpec):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.columns = StructType.fromDDL(definition.schema).names
        self.key = list(definition.key)
        self.version = list(definition.version)
        self.period = definition.period
        self._split_batches = definition.split_batches
        self._schema = f"{definition.schema}, _batch bigint, _deleted boolean"

    def _newest_first(self, *parents: str) -> Iterator[tuple[int, str]]:
        """Yield (batch, content) for each committed folder, newest first. Directory levels are listed lazily."""
        for path in sorted(
            storage.glob(self.spark, storage.join_path(self.path, *parents, "[0-9]*")),
            reverse=True,
        ):
            digits, _, content = path.rpartition("/")[2].partition("-")
            if len(parents) < PARENT_LEVELS:
                yield from self._newest_first(*parents, digits)
            elif not path.endswith(INDEX_NAME) and storage.exists(
                self.spark, storage.join_path(path, "_SUCCESS")
            ):
                yield int("".join([*parents, digits])), content

    def _folder(self, batch: int, content: str) -> str:
        return (
            storage.join_path(
                self.path, *re.findall("..", str(batch).zfill(2 * PARENT_LEVELS + 2))
            )
            + f"-{content}"
        )

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the latest snapshot and subsequent change folders, oldest first."""
        folders = []
        for batch, content in self._newest_first():
            if before is None or batch < before:
                folders.append(self._folder(batch, content))
                if content == "snapshot":
                    break
        return folders[::-1]

    def _layer(self, folder: str) -> Layer:
        """List a folder's partitions, or the folder itself if it has none, plus the older folders in its index."""
        if not self.period:
            return [folder]
        partitions = storage.glob(
            self.spark, storage.join_path(folder, f"{PERIOD_COLUMN}=*")
        )
        index_path = f"{folder}{INDEX_NAME}"
        indexed_folders = (
            storage.read_text(self.spark, index_path).splitlines()
            if storage.exists(self.spark, index_path)
            else []
        )
        return [
            *(partitions or [folder]),
            *(storage.join_path(self.path, name) for name in indexed_folders),
        ]

    def _layers(self, before: int | None = None) -> list[Layer]:
        return [self._layer(folder) for folder in self._live_folders(before)]

    def _in_periods_of(self, rows: DataFrame, layers: list[Layer]) -> list[Layer]:
        """Prune partitions whose period is not in `rows`. The calendar bounds the number of periods collected."""
        if self.period not in rows.columns or not any(map(_period_of, chain(*layers))):
            return layers
        period_rows = (
            rows.select(F.col(self.period).cast("string")).distinct().collect()
        )
        required_periods = {None, *(period for (period,) in period_rows)}
        return [
            [folder for folder in layer if _period_of(folder) in required_periods]
            for layer in layers
        ]

    def _stored(self, layers: list[Layer]) -> DataFrame:
        if not any(layers):
            return self.spark.createDataFrame([], self._schema).limit(0)
        return (
            self.spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*chain(*layers))
        )

    def _standing(
        self, layers: list[Layer], keys: DataFrame | None = None
    ) -> DataFrame:
        if keys is None:
            rows = self._stored(layers)
        else:
            rows = semi_join(
                self._stored(self._in_periods_of(keys, layers)), keys, keys.columns
            )
        if len(layers) <= 1 or not self.key:
            return rows
        version_columns = [*self.version, "_batch"]
        if keys is not None or storage.fits_in_tasks(rows, 1):
            return get_latest_records(rows, self.key, version_columns)
        # Most rows of a large table are unchanged in the base layer, so they do not need sorting by version.
        base_df = self._stored(layers[:1])
        changes_df = self._stored(layers[1:])
        changed_keys = changes_df.select(*self.key).distinct()
        candidates_df = base_df.join(changed_keys, self.key, "left_semi").unionByName(
            changes_df
        )
        return base_df.join(changed_keys, self.key, "left_anti").unionByName(
            get_latest_records(candidates_df, self.key, version_columns)
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col("_deleted")).select(*self.columns)

    def _write(self, rows: DataFrame, folder: str, split: bool) -> None:
        partition_columns = [PERIOD_COLUMN] if self.period and split else []
        if partition_columns:
            rows = storage.repartition_for_write(
                rows.withColumn(PERIOD_COLUMN, F.col(self.period)), *partition_columns
            )
        writer = rows.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.option("partitionOverwriteMode", "STATIC").partitionBy(
            *partition_columns
        ).parquet(folder)

    def _snapshot(self, batch: int) -> None:
        """Compact the changed partitions. The index is written first, but only takes effect once the data commits."""
        folder = self._folder(batch, "snapshot")
        layers = self._layers()
        pruned_layers = self._in_periods_of(self._stored(layers[1:]), layers)
        if unchanged_folders := sorted(set(layers[0]) - set(pruned_layers[0])):
            relative_paths = (
                path.removeprefix(f"{self.path}/") for path in unchanged_folders
            )
            storage.write_text(
                self.spark, f"{folder}{INDEX_NAME}", "\n".join(relative_paths)
            )
        latest_df = self._standing(pruned_layers)
        # Without version columns the latest batch always wins, so tombstones can be dropped.
        self._write(
            latest_df if self.version else latest_df.filter(~F.col("_deleted")),
            folder,
            split=True,
        )

    def next_batch(self) -> int:
        """Return the number after the last committed batch, or 0 for a new table."""
        return next((batch + 1 for batch, _ in self._newest_first()), 0)

    def read(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `keys` or as it was `before` a given batch."""
        return self._visible(self._standing(self._layers(before), keys))

    def changes(self, batch: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return self._visible(self._stored([[self._folder(batch, "changes")]]))

    def superseded_folders(self) -> list[str]:
        """List the folders not needed to read either the current state or the state before the last batch."""
        last_batch = max(self.next_batch() - 1, 0)
        live_folders = {
            *self._live_folders(),
            *self._live_folders(before=last_batch),
            self._folder(last_batch, "changes"),
        }
        referenced_folders = live_folders | {
            partition.rpartition("/")[0]
            for folder in live_folders
            for partition in self._layer(folder)
        }
        return sorted(
            {self._folder(*commit) for commit in self._newest_first()}
            - referenced_folders
        )

    def upsert(
        self,
        changes: DataFrame,
        batch: int | None = None,
        delete_if: Column | bool = False,
    ) -> None:
        """Apply a batch of changes, using the next batch number by default.

        Rows matching `delete_if` delete their key. Deletes are stored as tombstones, so a late-arriving
        older version cannot restore the key.
        """
        next_batch = self.next_batch()
        batch = next_batch if batch is None else batch
        if batch < next_batch:
            return
        batch_df = changes.withColumns(
            {"_batch": F.lit(batch), "_deleted": F.lit(delete_if)}
        )
        self._write(
            conform_to_schema(batch_df, self._schema),
            self._folder(batch, "changes"),
            self._split_batches,
        )
        if self.key and len(self._live_folders()) > BATCHES_PER_SNAPSHOT:
            self._snapshot(batch)
