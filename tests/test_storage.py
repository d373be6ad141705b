import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ordermill.schema import BASE_TABLES, LAYERS, STAGING
from ordermill.session import run_in_parallel
from ordermill.storage import (
    NumberedFolders,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from ordermill.warehouse import Warehouse
from tests.builders import make_df, make_typed_line


def create_staged_orders_df(spark, *order_ids):
    return make_df(
        spark, "staged_orders", [make_typed_line(order_id=order) for order in order_ids]
    )


def collect_order_ids(df):
    return sorted(row.order_id for row in df.collect())


def local(location):
    return Path(location.removeprefix("file:"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
        scratch_file = local(scoped_df.inputFiles()[0])
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def test_numbered_folder_is_not_overwritten(spark, tmp_path):
    folders = NumberedFolders(spark, str(tmp_path), "id bigint")
    assert folders.read_latest().isEmpty()
    for number, row_count in [(2, 2), (10, 3), (10, 99)]:
        folders.write(number, spark.range(row_count))
    assert (folders.read_all().count(), folders.read_latest().count()) == (5, 3)
    assert folders.read_latest(before=10).count() == 2


def test_create_leaves_existing_tables_unchanged(spark, warehouse):
    warehouse.create({STAGING: create_staged_orders_df(spark, "a", "a")}).create()
    warehouse.append(STAGING, create_staged_orders_df(spark, "b"))
    warehouse.create({STAGING: create_staged_orders_df(spark, "c")})
    assert collect_order_ids(warehouse.read(STAGING)) == ["a", "a", "b"]
    assert all(
        spark.catalog.databaseExists(warehouse.prefix + layer) for layer in LAYERS
    )
    for table in BASE_TABLES:
        assert spark.table(warehouse.sql_name(table)).dtypes == list(
            table.types.items()
        )


def test_catalog_table_reflects_append_and_replace(spark, warehouse):
    table_name = warehouse.create().sql_name(STAGING)
    assert spark.table(table_name).isEmpty()
    warehouse.append(STAGING, create_staged_orders_df(spark, "a", "b"))
    assert collect_order_ids(spark.table(table_name)) == ["a", "b"]
    warehouse.replace(STAGING, warehouse.read(STAGING).where("order_id = 'b'"))
    assert collect_order_ids(spark.table(table_name)) == ["b"]


def test_create_registers_existing_tables_in_empty_catalog(spark, warehouse):
    warehouse.create({STAGING: create_staged_orders_df(spark, "a")})
    reopened = Warehouse(
        spark, warehouse.root, prefix=f"{warehouse.prefix}again_"
    ).create()
    assert collect_order_ids(spark.table(reopened.sql_name(STAGING))) == ["a"]


def test_create_rejects_catalog_names_used_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.create({STAGING: create_staged_orders_df(spark, "a")})
    with pytest.raises(ValueError, match="set a prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).create(
            {STAGING: None}
        )
    assert collect_order_ids(spark.table(warehouse.sql_name(STAGING))) == ["a"]


def test_failed_replace_preserves_existing_data(spark, warehouse):
    warehouse.create({STAGING: create_staged_orders_df(spark, "a", "b")})
    failing_df = warehouse.read(STAGING).where("assert_true(order_id = 'a') IS NULL")
    with pytest.raises(PySparkException):
        warehouse.replace(STAGING, failing_df)
    assert collect_order_ids(warehouse.read(STAGING)) == ["a", "b"]


def test_task_files_from_killed_append_are_never_committed(spark, warehouse):
    (month_dir,) = map(
        local,
        warehouse.create({STAGING: create_staged_orders_df(spark, "a")}).locations(
            STAGING
        ),
    )
    # Simulate the output a completed task leaves behind when its job is killed.
    task_dir = (
        month_dir.parent
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
        / month_dir.name
    )
    task_dir.mkdir(parents=True)
    for path in month_dir.glob("*.parquet"):
        shutil.copy(path, task_dir / f"stale-{path.name}")
    warehouse.append(STAGING, create_staged_orders_df(spark, "b"))
    assert collect_order_ids(warehouse.read(STAGING)) == ["a", "b"]


def test_partition_overwrite_preserves_other_months_and_expires_old_folders(
    spark, warehouse
):
    def make_orders_df(**months):
        dates = {
            order: month and date(2024, month, 1) for order, month in months.items()
        }
        rows = [
            make_typed_line(order_id=order, order_date=day)
            for order, day in dates.items()
        ]
        return make_df(spark, "staged_orders", rows)

    initial_paths = set(
        warehouse.create({STAGING: make_orders_df(a=1, b=2, c=3, d=None)}).locations(
            STAGING
        )
    )
    warehouse.replace(STAGING, make_orders_df(e=3), months=[202402, 202403])
    warehouse.append(STAGING, make_orders_df(f=3, g=4))

    expired = warehouse.superseded(STAGING)
    assert [local(folder).name for folder in expired] == [
        "month_key=202402",
        "month_key=202403",
    ]
    assert initial_paths - set(expired) < set(warehouse.locations(STAGING))
    for folder in expired:
        shutil.rmtree(local(folder))
    reopened = Warehouse(
        spark, warehouse.root, f"{warehouse.prefix}again_", buckets=99
    ).create()
    assert reopened.buckets == warehouse.buckets
    for instance in (warehouse, reopened):
        for df in (instance.read(STAGING), spark.table(instance.sql_name(STAGING))):
            assert collect_order_ids(df) == list("adefg")


def test_create_rejects_table_stored_without_month_partitions(spark, warehouse):
    folder = f"{warehouse.root}/{STAGING.layer}/{STAGING.name}"
    NumberedFolders(spark, folder, STAGING.ddl).write_next(
        create_staged_orders_df(spark, "a")
    )
    with pytest.raises(ValueError, match="outside any month"):
        warehouse.create()
