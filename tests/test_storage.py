from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tallyhouse.session import run_in_parallel
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.scratch import materialize, scratch_folder, temporary_scratch
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import CONTROL_SCHEMAS, Warehouse
from tests.support.compare import assert_same_rows

SCHEMA = "time int, key string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture(params=[False, True], ids=["plain", "bucketed"])
def table(spark, tmp_path, request):
    """Return a factory that reopens the same table on each call to simulate separate runs."""
    path = str(tmp_path / "a table's 100%")
    return lambda **options: Table(
        spark, path, key=["key"], bucketed=request.param, **options
    )


def test_replace_preserves_snapshot_for_existing_readers(table, rows):
    table().replace(rows((1, "a")))
    snapshot_df = table().read()
    table().replace(rows((2, "b")))
    assert_same_rows(snapshot_df, [(1, "a")])
    assert_same_rows(table().read(), [(2, "b")])
    assert [Path(folder).name[:6] for folder in table().obsolete_folders()] == [
        "000001"
    ]


def test_failed_write_leaves_table_unchanged(table, rows):
    table().replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        table().replace(
            rows((2, "b")).withColumn("time", raise_error("stop").cast("int"))
        )
    assert_same_rows(table().read(), [(1, "a")])


def test_write_without_success_marker_can_be_retried(table, rows):
    table().append(rows((1, "a")), "first")
    table().append(rows((2, "half")), "second")
    Path(table().newest_folder(), "_SUCCESS").unlink()
    assert_same_rows(table().read(), [(1, "a")])
    table().append(rows((2, "whole")), "second")
    assert_same_rows(table().read(), [(1, "a"), (2, "whole")])


def test_append_is_idempotent_per_label(table, rows):
    table().append(rows((1, "a")), "batch")
    assert_same_rows(table().append(rows((2, "b")), "batch"), [(1, "a")])
    assert_same_rows(table().read(), [(1, "a")])


def test_upsert_is_last_write_wins_and_supports_deletes(table, rows):
    table().replace(rows((5, "kept"), (5, "updated"), (5, "deleted")))
    changes_df = rows((1, "updated"), (1, "new"), (1, "deleted"))
    table().upsert(
        changes_df.withColumn("gone", col("key") == "deleted"), delete_if="gone"
    )
    table().upsert(rows((0, "new")))
    assert_same_rows(table().read(), [(5, "kept"), (1, "updated"), (0, "new")])


def test_ordered_table_ignores_stale_updates(table, rows):
    table().replace(rows((5, "a"), (5, "b")))
    table(order=["time"]).upsert(rows((1, "a"), (9, "b")))
    assert_same_rows(table(order=["time"]).read(), [(5, "a"), (9, "b")])


def test_read_matching_can_exclude_latest_upsert(table, rows):
    table().upsert(rows((1, "a"), (1, "b")))
    keys_df = table().upsert(rows((2, "a"), (2, "c")), "last").select("key")
    assert_same_rows(table().read_matching(keys_df), [(2, "a"), (2, "c")])
    assert_same_rows(table().read_matching(keys_df, ignoring="last"), [(1, "a")])


def test_repeated_upserts_trigger_compaction(table, rows):
    for time in range(10):
        table().upsert(rows((time, "a"), (time, f"only {time}")))
    assert len(table().obsolete_folders()) == 8
    assert_same_rows(
        table().read(), [(9, "a"), *((time, f"only {time}") for time in range(10))]
    )


def test_missing_table_reads_as_empty_only_with_schema(table):
    assert table(schema=SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        table().read()


def test_empty_table_preserves_schema(spark, table, rows):
    table().replace(rows())
    table().upsert(rows((1, "a")))
    assert_same_rows(table().read(), [(1, "a")])
    assert all(entry.isTemporary for entry in spark.catalog.listTables())


def test_temporary_scratch_removes_only_folders_created_in_scope(spark):
    persistent_folder = scratch_folder(spark)
    with temporary_scratch():
        temp_folders = [
            scratch_folder(spark),
            *run_in_parallel(spark, scratch_folder, [spark]),
        ]
    folders = [persistent_folder, *temp_folders, scratch_folder(spark)]
    assert [StoragePath(spark, folder).exists() for folder in folders] == [
        True,
        False,
        False,
        True,
    ]


def test_set_up_creates_layers_and_empty_control_tables(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.set_up()
    warehouse.set_up()
    assert {path.name for path in Path(warehouse_dir).iterdir()} == {
        "raw",
        "staging",
        "dwh",
    }
    assert {path.name for path in Path(warehouse_dir, "raw").iterdir()} == set(
        CONTROL_SCHEMAS
    )
    assert warehouse.ingest_log().count() == 0


def test_missing_data_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, data_dir=str(tmp_path / "absent"))


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark, rows):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    file_path, *_ = materialize(rows((1, "a"))).inputFiles()
    assert shared_dir.removeprefix("file:") in file_path


def test_cluster_without_checkpoint_dir_raises():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
