"""Isolated output folders and warehouses for each run of a named query."""

from pyspark.sql import SparkSession

from ordermill.schema import Table
from ordermill.sources.tables import DataFolder
from ordermill.storage import RunFolder, get_shared_folder
from ordermill.warehouse import Warehouse, estimate_bucket_count


def new_run(spark: SparkSession) -> RunFolder:
    return RunFolder(spark, f"{get_shared_folder(spark)}/ordermill")


def new_warehouse(run: RunFolder, data: DataFolder | None = None) -> Warehouse:
    """Return an uninitialized warehouse under `run`, with catalog names unique to the run.

    The bucket count is sized for all order lines in `data`. Omit `data` for a marts-only warehouse.
    """
    num_buckets = estimate_bucket_count(data.order_bytes() if data else 0)
    return Warehouse(
        run.spark, run.location("warehouse"), f"{run.run_id}_", num_buckets
    )


def copy_warehouse(data: DataFolder, run: RunFolder, *tables: Table) -> Warehouse:
    """Create a warehouse under `run` and copy `tables` into it from the data folder."""
    return new_warehouse(run, data).create(
        {table: data.read(table) for table in tables}
    )
