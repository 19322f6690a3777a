"""Test keyed tables and the shared checkpoint directory used for intermediate tables."""

import random
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from balancete import storage
from balancete.sinks import keyed
from balancete.sinks.keyed import KeyedTableSpec, KeyedTable
from balancete.sinks.run import Run
from tests.compare import collect_sorted_rows

SCHEMA = "key string, version int, value string"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), KeyedTableSpec("values", SCHEMA, ["key"], ["version"])
    )


def apply(table: KeyedTable, *rows: tuple, batch: int | None = None) -> None:
    table.upsert(
        table.spark.createDataFrame(rows, SCHEMA).coalesce(1),
        batch,
        delete_if=F.isnull("value"),
    )


def test_upsert_replaces_all_rows_for_key_with_highest_version(table):
    assert collect_sorted_rows(table.read()) == []
    apply(table, ("a", 1, "x"), ("a", 1, "y"), ("b", 5, "x"))
    apply(table, ("a", 2, "z"), ("b", 4, "late"))
    apply(table, ("a", 2, "z"))
    assert collect_sorted_rows(table.read()) == [("a", 2, "z"), ("b", 5, "x")]
    assert collect_sorted_rows(table.read(before=1)) == [
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("b", 5, "x"),
    ]


def test_batch_upsert_is_idempotent_and_atomic(table):
    apply(table, ("a", 1, "x"), batch=0)
    apply(table, ("a", 9, "offered again"), batch=0)
    failing_df = table.spark.range(1).select(
        F.raise_error(F.lit("disk full")).cast("string").alias("key")
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(failing_df, batch=1)
    assert collect_sorted_rows(table.read()) == [("a", 1, "x")]
    apply(table, ("a", 2, "y"), batch=1)
    assert collect_sorted_rows(table.read()) == [("a", 2, "y")]


def test_snapshots_limit_files_read_and_retain_tombstones(table, monkeypatch):
    monkeypatch.setattr(keyed, "BATCHES_PER_SNAPSHOT", 2)
    apply(table, ("a", 1, "x"), ("b", 1, "x"))
    apply(table, ("a", 3, None))
    apply(table, ("c", 1, "x"))
    assert all("snapshot" in path for path in table.read().inputFiles())
    apply(table, ("a", 2, "older than its delete"))
    assert collect_sorted_rows(table.read()) == [("b", 1, "x"), ("c", 1, "x")]


def test_lookup_prunes_partitions_by_period(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BATCHES_PER_SNAPSHOT", 2)
    schema = "week date, value int"
    weeks = [date(2025, 1, day) for day in (5, 12, 19)]
    weekly = KeyedTable(
        spark, str(tmp_path), KeyedTableSpec("weekly", schema, ["week"], period="week")
    )
    for value in range(4):
        weekly.upsert(
            spark.createDataFrame(
                [(week, value) for week in weeks[value % 2 :]], schema
            )
        )
    result_df = weekly.read(spark.createDataFrame([(weeks[1],)], "week date"))
    assert collect_sorted_rows(result_df) == [(weeks[1], 3)]
    assert {Path(path).parent.name for path in result_df.inputFiles()} == {
        "_period=2025-01-12"
    }
    assert collect_sorted_rows(weekly.read()) == list(zip(weeks, [2, 3, 3]))


MONTHLY_SCHEMA = "shop int, month string, version int, value int"


@pytest.fixture(params=[True, False], ids=["split batches", "whole batches"])
def monthly(request, spark, tmp_path, monkeypatch) -> KeyedTable:
    monkeypatch.setattr(keyed, "BATCHES_PER_SNAPSHOT", 2)
    spec = KeyedTableSpec(
        "monthly",
        MONTHLY_SCHEMA,
        ["shop", "month"],
        ["version"],
        "month",
        request.param,
    )
    return KeyedTable(spark, str(tmp_path / "café e pão"), spec)


def list_month_partitions(folder: Path) -> list[str]:
    return sorted(path.name.partition("=")[2] for path in folder.glob("_period=*"))


def upsert_monthly_rows(table: KeyedTable, *rows: tuple) -> None:
    changes = table.spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), table.columns), MONTHLY_SCHEMA
    )
    table.upsert(changes, delete_if=F.isnull("value"))


def test_snapshot_rewrites_only_changed_partitions(monthly, tmp_path):
    upsert_monthly_rows(
        monthly,
        *((shop, f"2025-0{month}", 0, 0) for shop in (1, 2) for month in (1, 2, 3)),
    )
    for version, month in enumerate([3, 3, 2, 3, 3, 3, 3], 1):
        upsert_monthly_rows(monthly, (1, f"2025-0{month}", version, version))
    snapshots = sorted(tmp_path.rglob("*-snapshot"))
    assert [list_month_partitions(folder) for folder in snapshots[1:]] == [
        ["2025-02", "2025-03"],
        ["2025-03"],
    ]
    expected = [
        (1, "2025-01", 0),
        (1, "2025-02", 3),
        (1, "2025-03", 7),
        *((2, f"2025-0{m}", 0) for m in (1, 2, 3)),
    ]
    assert collect_sorted_rows(monthly.read(), "shop", "month", "value") == expected

    superseded = monthly.superseded_folders()
    previous_rows = collect_sorted_rows(monthly.read(before=7))
    assert len(superseded) == 7
    for folder in superseded:
        shutil.rmtree(folder.removeprefix("file:"))
    assert collect_sorted_rows(monthly.read(), "shop", "month", "value") == expected
    assert (
        collect_sorted_rows(monthly.read(before=7)) == previous_rows
        and monthly.superseded_folders() == []
    )


def test_partial_snapshots_match_reference_dict_with_late_versions_and_deletes(
    monthly, as_if_large
):
    rng, latest_by_key = random.Random(0), {}
    keys = [
        (shop, month)
        for shop in (1, 2)
        for month in ("2025", "2025-01", "02/2025", "9999-12")
    ]
    for _ in range(7):
        rows = [
            (*key, rng.randrange(4), rng.choice([None, 1, 2, 3]))
            for key in rng.sample(keys, 2)
        ]
        upsert_monthly_rows(monthly, *rows)
        latest_by_key |= {
            row[:2]: row for row in rows if row[2] >= latest_by_key.get(row[:2], row)[2]
        }
    expected = sorted(row for row in latest_by_key.values() if row[3] is not None)
    assert collect_sorted_rows(monthly.read()) == expected
    lookup_df = monthly.spark.sql("SELECT '02/2025' AS month")
    assert collect_sorted_rows(monthly.read(lookup_df)) == [
        row for row in expected if row[1] == "02/2025"
    ]


def test_failed_snapshot_loses_no_data_and_is_retried_on_next_upsert(
    monthly, tmp_path, monkeypatch
):
    def write_index_then_fail(*args):
        original_write_text(*args)
        raise OSError("disk full")

    original_write_text = storage.write_text
    upsert_monthly_rows(monthly, (1, "2025-01", 0, 0), (1, "2025-02", 0, 0))
    for version in (1, 2, 3):
        upsert_monthly_rows(monthly, (1, "2025-02", version, version))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(storage, "write_text", write_index_then_fail)
        upsert_monthly_rows(monthly, (1, "2025-02", 4, 4))
    assert collect_sorted_rows(monthly.read(), "value") == [(0,), (4,)]
    upsert_monthly_rows(monthly, (1, "2025-02", 5, 5))
    assert collect_sorted_rows(monthly.read(), "value") == [(0,), (5,)]
    assert list_month_partitions(next(tmp_path.rglob("05-snapshot"))) == ["2025-02"]


def test_unversioned_table_purges_deleted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable(
        spark,
        str(tmp_path),
        KeyedTableSpec("monthly", MONTHLY_SCHEMA, ["shop", "month"], period="month"),
    )
    upsert_monthly_rows(
        table, (1, "2025-01", 0, 1), (1, "2025-02", 0, 2), (2, "2025-02", 0, 3)
    )
    for shop in (1, 2):
        upsert_monthly_rows(table, (shop, "2025-02", 0, None))
    assert list_month_partitions(
        next(tmp_path.rglob("*-snapshot"))
    ) == [] and collect_sorted_rows(table.read(), "value") == [(1,)]
    for value in (4, 5):
        upsert_monthly_rows(table, (1, "2025-02", 0, value))
    assert collect_sorted_rows(table.read(), "value") == [(1,), (5,)]


def test_partitioning_can_be_added_to_existing_table(spark, monthly):
    unpartitioned = KeyedTable(
        spark,
        monthly.path,
        KeyedTableSpec("monthly", MONTHLY_SCHEMA, monthly.key, monthly.version),
    )
    for month in (1, 2, 3):
        upsert_monthly_rows(unpartitioned, (1, f"2025-0{month}", 0, month))
    assert collect_sorted_rows(
        monthly.read(spark.sql("SELECT '2025-01' AS month")), "value"
    ) == [(1,)]
    for value in (4, 5):
        upsert_monthly_rows(monthly, (1, "2025-03", 0, value))
    assert collect_sorted_rows(monthly.read(), "value") == [(1,), (2,), (5,)]


def test_table_without_key_is_append_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BATCHES_PER_SNAPSHOT", 1)
    log = KeyedTable(spark, str(tmp_path), KeyedTableSpec("log", SCHEMA, key=()))
    for _ in range(3):
        apply(log, ("a", 1, "x"))
    assert collect_sorted_rows(log.read()) == [("a", 1, "x")] * 3 and not list(
        tmp_path.rglob("*snapshot")
    )


def test_file_listing_stays_bounded_as_batches_accumulate(table, tmp_path, monkeypatch):
    for batch in range(3000):
        (
            folder := tmp_path / f"00/00/{batch // 100:02d}/{batch % 100:02d}-snapshot"
        ).mkdir(parents=True)
        (folder / "_SUCCESS").touch()
    apply(table, ("a", 1, "x"))
    listed_paths, original_glob = [], storage.glob
    monkeypatch.setattr(
        storage,
        "glob",
        lambda *args: listed_paths.extend(paths := original_glob(*args)) or paths,
    )
    assert (table.next_batch(), collect_sorted_rows(table.read())) == (
        3001,
        [("a", 1, "x")],
    )
    assert len(listed_paths) < 200


def test_materialize_writes_under_checkpoint_root(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        storage.get_checkpoint_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = storage.create_scratch_folder(spark)
    with storage.scratch_scope():
        scoped_dir = storage.create_scratch_folder(spark)
    assert storage.exists(spark, unscoped_dir) and not storage.exists(spark, scoped_dir)


def test_local_mode_falls_back_to_temp_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        storage.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(cluster_session)


def test_only_latest_iteration_checkpoint_is_retained(spark):
    checkpoints = storage.IterationCheckpoints()
    first_df = checkpoints.store(spark.range(3))
    second_df = checkpoints.store(first_df.filter("id > 0"))
    assert collect_sorted_rows(second_df) == [(1,), (2,)]
    assert not any(storage.exists(spark, path) for path in first_df.inputFiles())


@pytest.mark.parametrize(
    "write",
    [
        lambda run, df: run.replace("table", df),
        lambda run, df: run.publish("table", df, "period"),
        lambda run, df: run.replace_part("table", df, "part", "one"),
    ],
)
def test_failed_write_leaves_previous_version_readable(spark, tmp_path, write):
    def write_value(value):
        with Run(spark, "job", tmp_path) as run:
            write(
                run, spark.sql(f"SELECT 2025 AS period, CAST({value} AS int) AS value")
            )

    write_value(1)
    with pytest.raises(Exception, match="disk full"):
        write_value("raise_error('disk full')")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "table")), "value"
    ) == [(1,)]
    write_value(2)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "table")), "value"
    ) == [(2,)]
