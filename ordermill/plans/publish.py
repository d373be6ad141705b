"""Jobs that build the marts and export them for reporting tools."""

from functools import partial

from pyspark.sql import DataFrame

from ordermill.excel import write_workbooks
from ordermill.functions.sql import first_matching_label, literal, named_columns
from ordermill.operators import marts
from ordermill.operators.keys import join_null_safe, union_all
from ordermill.schema import (
    BEST_CUSTOMERS_MART,
    MARTS,
    PRODUCTS_MART,
    STATE_MONTH_MART,
    Table,
)
from ordermill.session import run_in_parallel
from ordermill.storage import NumberedFolders, RunFolder, checkpoint
from ordermill.warehouse import Star, Warehouse

_MART_BUILDERS = {
    STATE_MONTH_MART: lambda star: marts.sales_by_state_month(star.facts, star.places),
    BEST_CUSTOMERS_MART: lambda star: marts.best_customers(star.facts, star.customers),
    PRODUCTS_MART: lambda star: marts.products_by_state(
        star.facts, star.products, star.places
    ),
}


def rebuild_mart(mart: Table, star: Star, warehouse: Warehouse) -> DataFrame:
    """Build one of the `MARTS` from `star`, overwrite its table and return the stored result."""
    return warehouse.replace(mart, _MART_BUILDERS[mart](star))


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild all marts from the warehouse's current fact and dimension tables."""
    star = warehouse.star()
    run_in_parallel(
        warehouse.spark,
        *(partial(rebuild_mart, mart, star, warehouse) for mart in MARTS),
    )


def publish_marts(star: Star, warehouse: Warehouse, run: RunFolder) -> DataFrame:
    """Rebuild all marts, export them and their row counts as CSV, and return the counts."""

    def publish_mart(mart: Table) -> DataFrame:
        mart_df = rebuild_mart(mart, star, warehouse)
        run.write_csv(f"marts/{mart.name}", mart_df)
        return mart_df

    mart_dfs = run_in_parallel(
        run.spark, *(partial(publish_mart, mart) for mart in MARTS)
    )
    counts = checkpoint(marts.count_mart_rows(dict(zip(MARTS, mart_dfs, strict=True))))
    run.write_csv("marts/row_counts", counts.hint("rebalance"))
    return counts


def export_workbooks(star: Star, warehouse: Warehouse, run: RunFolder) -> DataFrame:
    """Rebuild all marts, export them to Excel, and list the workbooks with their row counts."""

    def export_mart(mart: Table) -> DataFrame:
        mart_df = rebuild_mart(mart, star, warehouse)
        workbooks = write_workbooks(
            mart_df, run.location(f"workbooks/{mart.name}"), mart.name
        )
        return workbooks.select(*named_columns(mart_name=literal(mart.name)), "*")

    return union_all(
        run_in_parallel(run.spark, *(partial(export_mart, mart) for mart in MARTS))
    )


def refresh_state_months(
    new_facts: DataFrame, warehouse: Warehouse, run: RunFolder
) -> DataFrame:
    """Upsert the state-month mart rows affected by `new_facts`, which must already be loaded.

    Returns the full mart with each row's `new_facts` count and `change` type.
    """
    star = warehouse.star()
    join_keys = ["state", "month"]
    before = warehouse.read(STATE_MONTH_MART)
    affected = run.write(
        "touched_state_months", marts.find_affected_state_months(new_facts, star.places)
    )
    refreshed = marts.recompute_state_months(before, affected, star)
    after = warehouse.replace(STATE_MONTH_MART, refreshed)

    with_counts = join_null_safe(
        after, affected.select(*join_keys, "new_facts"), join_keys, "left"
    )
    compared = join_null_safe(
        with_counts, before.selectExpr(*join_keys, "true AS existed"), join_keys, "left"
    )
    change = first_matching_label(
        [("existed IS NULL", "added"), ("new_facts > 0", "refreshed")], "kept"
    )
    return compared.select(
        *after.columns, *named_columns(new_facts="nvl(new_facts, 0)", change=change)
    )


def publish_sales_extract(star: Star, folder: str) -> DataFrame:
    """Publish a new version of the denormalized extract under `folder`, partitioned by month.

    Rebalancing writes a small month as one file and splits a large one across several tasks.
    """
    extract = marts.denormalize_facts(star)
    versions = NumberedFolders(
        extract.sparkSession, folder, extract.schema, partition_by=["month"]
    )
    return versions.write_next(extract.hint("rebalance", "month")).select(
        *extract.columns
    )
