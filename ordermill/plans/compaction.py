"""Small-file compaction for the staging and fact tables.

Every load adds a file to each month partition and bucket that it writes to. If any bucket has files
from several loads, its month is rewritten as a single load and committed with a marker. A failure
therefore can't lose or duplicate rows, and a second run is a no-op.
"""

from functools import partial

from pyspark.sql import DataFrame

from ordermill.functions.measures import month_label
from ordermill.functions.sql import literal, named_columns
from ordermill.operators.keys import union_all
from ordermill.schema import Table
from ordermill.session import run_in_parallel
from ordermill.storage import RunFolder
from ordermill.warehouse import MONTH_KEY, MONTHLY_TABLES, Warehouse


def find_fragmented_months(files: DataFrame) -> list[int]:
    """Return the months in `Warehouse.data_files` to compact. Collects at most one row per month."""
    buckets = files.groupBy(MONTH_KEY, "bucket").agg(
        *named_columns(mixed="min(write_id) < max(write_id)")
    )
    months = buckets.where("mixed").select(MONTH_KEY).distinct()
    return sorted(month for (month,) in months.collect())


def compact(warehouse: Warehouse, run: RunFolder) -> DataFrame:
    """Compact the staging and fact tables, and return their file counts and sizes before and after.

    Superseded folders are deleted if this `warehouse` instance wrote them. Those from earlier jobs
    may still have readers, so they are listed in the run's `expirable` folder for a retention policy.
    """
    was_in_sync = warehouse.is_level()
    steps = (partial(_compact_table, table, warehouse, run) for table in MONTHLY_TABLES)
    metrics = union_all(run_in_parallel(run.spark, *steps))
    if was_in_sync:
        warehouse.mark_level()
    return run.write("compaction", metrics)


def _compact_table(table: Table, warehouse: Warehouse, run: RunFolder) -> DataFrame:
    size_exprs = ("count(*)", "coalesce(sum(bytes), 0)")
    files_before = warehouse.data_files(table)
    n_files, n_bytes = files_before.selectExpr(*size_exprs).first()
    if months := find_fragmented_months(files_before):
        warehouse.replace(table, warehouse.read(table, months), months)
    if expirable_folders := warehouse.release_superseded(table):
        run.write_text(
            f"expirable/{table.name}.txt", "\n".join(expirable_folders) + "\n"
        )
    metrics = named_columns(
        table_name=literal(table.name),
        rewritten_months=str(len(months)),
        files_before=f"{n_files}L",
        bytes_before=f"{n_bytes}L",
        files_after=size_exprs[0],
        bytes_after=size_exprs[1],
        expirable_folders=str(len(expirable_folders)),
    )
    return warehouse.data_files(table).agg(*metrics)


def compute_monthly_totals(df: DataFrame) -> DataFrame:
    """Return staging or fact control totals per order month, which compaction must preserve."""
    totals = named_columns(
        row_count="count(*)",
        order_count="count(DISTINCT order_id)",
        total_sales="sum(CAST(sales AS DECIMAL(38, 2)))",
    )
    return df.groupBy(*named_columns(month=month_label("order_date"))).agg(*totals)
