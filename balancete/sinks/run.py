"""A single job run, which manages the job's output tables and its success and error logs."""

import logging
import threading
import traceback
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete import storage
from balancete.functions.columns import ColumnLike, as_column, conform_to_schema
from balancete.operators.totals import SHOP_KEY
from balancete.sinks.keyed import KeyedTableSpec, KeyedTable

SUCCESS_LOG = "success_log"
ERROR_LOG = "error_log"
# Archive folder for table versions replaced by later runs. They are never read.
SUPERSEDED = "_superseded"
LOG_SCHEMA = "run_id string, report string, shop_id bigint, period string, logged_at timestamp_ntz, cause string"

logger = logging.getLogger(__name__)


class Run:
    """Writes named tables under `output_dir`. As a context manager, it logs exceptions and lets them propagate.

    Without `output_dir`, tables go to scratch space that lasts for the lifetime of the application. `suffix` is
    appended to the run and table names to isolate variants of a job. The logs are shared across variants.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None = None,
        suffix: str = "",
    ):
        self.spark = spark
        self.name = name + suffix
        self._suffix = suffix
        self.id = uuid.uuid4().hex
        self.folder = (
            str(output_dir) if output_dir else storage.create_scratch_folder(spark)
        )
        self.started_at = F.lit(datetime.now(timezone.utc)).cast("timestamp_ntz")
        self._claiming = threading.Lock()

    @classmethod
    def for_books(
        cls, spark: SparkSession, name: str, output_dir: str | None, by: Sequence[str]
    ) -> "Run":
        """Create a run for books grouped by the `by` columns, which form its suffix unless they are the shop key."""
        if isinstance(by, str) or not by or not all(map(str.isidentifier, by)):
            raise ValueError(
                "Books are told apart by a list of one or more plain column names"
            )
        return cls(
            spark,
            name,
            output_dir,
            suffix="" if tuple(by) == SHOP_KEY else "_".join(["_by", *by]),
        )

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, kind, error, exc_tb) -> None:
        if not isinstance(error, Exception):
            return
        logger.error("%s failed: %s", self.name, error)
        null_shop_df = self.spark.range(1, numPartitions=1).select(
            F.lit(None).alias("shop_id")
        )
        try:
            self.log_failed(
                null_shop_df, F.lit("".join(traceback.format_exception(error)))
            )
        except Exception:
            logger.exception("The failure could not be added to the error log")

    def path(self, table: str) -> str:
        """Return a table's path and mark it as owned by this library. Raise if it exists without that marker."""
        table += "" if table in (SUCCESS_LOG, ERROR_LOG) else self._suffix
        path = storage.join_path(self.folder, table)
        marker = storage.join_path(self.folder, "_tables", table)
        with self._claiming:
            if not storage.exists(self.spark, marker):
                if storage.exists(self.spark, path):
                    raise FileExistsError(
                        f"{path} exists and is not one of this library's tables"
                    )
                storage.touch(self.spark, marker)
        return path

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a stored table. The explicit schema keeps a partition value such as '2025' a string."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(*schema.names)
        )

    def parts(self, table: str, partition_col: str) -> list[str]:
        """List the table's partition values for `partition_col`."""
        folders = storage.glob(
            self.spark, storage.join_path(self.path(table), f"{partition_col}=*")
        )
        return [folder.rpartition("=")[2] for folder in folders]

    def _write_anew(
        self, df: DataFrame, table: str, *subdirs: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Overwrite a table or partition and return its path. The old version stays until the write completes."""
        target_path = storage.join_path(self.path(table), *subdirs)
        writer = df.write.partitionBy(*partition_by)
        if not storage.exists(self.spark, target_path):
            writer.parquet(target_path)
            return target_path
        archive_path = storage.join_path(
            self.folder, SUPERSEDED, table, *subdirs, uuid.uuid4().hex
        )
        staging_path = f"{archive_path}-draft"
        writer.parquet(staging_path)
        storage.move(self.spark, target_path, archive_path)
        try:
            storage.move(self.spark, staging_path, target_path)
        except Exception:
            storage.move(self.spark, archive_path, target_path)
            raise
        return target_path

    def replace(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table without repartitioning, and return the stored data."""
        self._write_anew(df, table, partition_by=partition_by)
        logger.info("%s wrote table %s", self.name, table)
        return self.read(table, df.schema)

    def replace_part(
        self, table: str, df: DataFrame, partition_col: str, value: str
    ) -> DataFrame:
        """Overwrite the partition `partition_col=value`, even if `df` is empty, and return its stored data."""
        partition_path = self._write_anew(df, table, f"{partition_col}={value}")
        logger.info("%s wrote part %s of table %s", self.name, value, table)
        return self.spark.read.schema(df.schema).parquet(partition_path)

    def replace_periods(self, table: str, df: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        repartitioned_df = storage.repartition_for_write(df, *partition_by)
        writer = repartitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "DYNAMIC"
        )
        writer.partitionBy(*partition_by).parquet(self.path(table))
        logger.info("%s wrote periods of table %s", self.name, table)

    def publish(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        periods: Sequence | None = None,
    ) -> DataFrame:
        """Write a report partitioned by `partition_col` and tagged with the run id, and return it.

        Overwrites the whole table or, if given, only `periods`, including those with no rows in `df`. An existing
        `run_id` column is preserved.
        """
        tagged_df = (
            df if "run_id" in df.columns else df.withColumn("run_id", F.lit(self.id))
        )
        if periods is None:
            return self.replace(
                table,
                storage.repartition_for_write(tagged_df, partition_col),
                partition_col,
            ).drop("run_id")

        def list_files(period: str) -> set[str]:
            return set(
                storage.glob(
                    self.spark,
                    storage.join_path(
                        self.path(table), f"{partition_col}={period}", "*"
                    ),
                )
            )

        # Every write generates new file names, so a partition with unchanged files received no rows.
        files_before = {
            period: list_files(period)
            for period in set(map(str, periods)) & set(self.parts(table, partition_col))
        }
        self.replace_periods(table, tagged_df, partition_col)
        for period, old_files in files_before.items():
            if list_files(period) == old_files:
                self.replace_part(
                    table, tagged_df.drop(partition_col).limit(0), partition_col, period
                )
        return self.read(table, df.schema).filter(F.col(partition_col).isin(*periods))

    def keyed(self, spec: KeyedTableSpec) -> KeyedTable:
        """Open a keyed table for upserts, keeping any data from previous runs."""
        return KeyedTable(self.spark, self.path(spec.name), spec)

    def log_written(
        self,
        df: DataFrame,
        period: ColumnLike,
        report: ColumnLike | None = None,
        logged_at: Column | None = None,
    ) -> None:
        """Append one record to the success log for each shop and period in `df`.

        `logged_at` defaults to the run's start time, since entries saved after that may be missing from the output.
        """
        self._log(SUCCESS_LOG, df, period=period, report=report, logged_at=logged_at)

    def log_withdrawn(
        self, df: DataFrame, period: ColumnLike, report: ColumnLike
    ) -> None:
        """Append one record with the cause 'withdrawn' to the success log for each shop and period in `df`."""
        self._log(
            SUCCESS_LOG, df, period=period, report=report, cause=F.lit("withdrawn")
        )

    def log_failed(self, df: DataFrame, cause: Column) -> None:
        """Append one record to the error log for each shop and cause in `df`."""
        self._log(ERROR_LOG, df, cause=cause)

    def _log(
        self, log_table: str, df: DataFrame, **overrides: ColumnLike | None
    ) -> None:
        log_columns = {
            "run_id": F.lit(self.id),
            "report": F.lit(self.name),
            "logged_at": self.started_at,
            **{
                name: as_column(value)
                for name, value in overrides.items()
                if value is not None
            },
        }
        log_df = conform_to_schema(df.withColumns(log_columns), LOG_SCHEMA).distinct()
        log_df.write.mode("append").parquet(self.path(log_table))

    def read_log(self, log_table: str) -> DataFrame:
        """Read a log's records from all runs that share this output folder."""
        if storage.exists(self.spark, self.path(log_table)):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path(log_table))
        return self.spark.createDataFrame([], LOG_SCHEMA).limit(0)
