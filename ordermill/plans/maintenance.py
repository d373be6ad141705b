"""Jobs that update existing warehouse rows and profile the tables.

Only affected month partitions are rewritten. They are committed together, so a failure loses no data.
"""

from pyspark.sql import DataFrame

from ordermill.functions.sql import literal, named_columns
from ordermill.operators.corrections import (
    classify_corrections,
    merge_corrections,
    find_duplicate_keys,
)
from ordermill.operators.facts import (
    apply_key_repairs,
    apply_restatements,
    find_facts_to_repair,
    find_key_repairs,
    find_restatements,
)
from ordermill.operators.keys import join_null_safe, union_all
from ordermill.plans.load import write_rejects
from ordermill.plans.publish import rebuild_marts
from ordermill.schema import BASE_TABLES, FACTS, LINE_KEY, STAGING, Table
from ordermill.storage import RunFolder, materialize
from ordermill.warehouse import Warehouse, month_filter_sql, collect_order_months


def upsert_corrections(
    batch: DataFrame, warehouse: Warehouse, run: RunFolder
) -> DataFrame:
    """Upsert a batch into staging, keeping the row with the highest sales per key across loads.

    Returns the merged table with the `action` taken on each key.
    """
    duplicate_keys = materialize(find_duplicate_keys(warehouse.by_order(STAGING)))
    affected_orders = batch.select("order_id").union(duplicate_keys.select("order_id"))
    existing = materialize(warehouse.of_same_orders(STAGING, affected_orders))
    classified = materialize(classify_corrections(batch, existing))
    write_rejects(classified, STAGING, run)

    changes = classified.where("outcome IN ('inserted', 'updated')")
    duplicates = join_null_safe(existing, duplicate_keys, LINE_KEY, "left_semi")
    outdated = join_null_safe(existing, changes, LINE_KEY, "left_semi")
    if months := collect_order_months(union_all([changes, duplicates, outdated])):
        upserted = merge_corrections(
            warehouse.read(STAGING, months), changes, duplicates
        )
        warehouse.replace(STAGING, upserted, months)
    merged = warehouse.read(STAGING)
    labelled = join_null_safe(
        merged, changes.select(*LINE_KEY, "outcome"), LINE_KEY, "left"
    )
    return labelled.selectExpr(
        *STAGING.columns, "coalesce(outcome, 'unchanged') AS action"
    )


def restate_facts(batch: DataFrame, warehouse: Warehouse, run: RunFolder) -> DataFrame:
    """Upsert a batch into staging and propagate all corrections to the fact table and the marts.

    Safe to rerun after a failure: every fact is compared with its staging line, and the marts are
    rebuilt even if nothing differs, in case an earlier run didn't finish. Returns the restated facts.
    """
    upsert_corrections(batch, warehouse, run)
    star = warehouse.star()
    restated = run.write(
        "restated_facts", find_restatements(warehouse.read(STAGING), star)
    )
    order_dates = restated.selectExpr(
        "explode(array(previous_order_date, order_date)) AS order_date"
    )
    if months := collect_order_months(order_dates):
        warehouse.replace(
            FACTS,
            apply_restatements(star.facts_in(month_filter_sql(months)), restated),
            months,
        )
    rebuild_marts(warehouse)
    return restated


def repair_fact_keys(
    staged: DataFrame, warehouse: Warehouse, run: RunFolder
) -> DataFrame:
    """Backfill null foreign keys in facts from late-arriving dimensions, and return the repairs."""
    star = warehouse.star()
    repairs = run.write("key_repairs", find_key_repairs(staged, star))
    if months := collect_order_months(find_facts_to_repair(star.facts, repairs)):
        warehouse.replace(
            FACTS,
            apply_key_repairs(star.facts_in(month_filter_sql(months)), repairs),
            months,
        )
    return repairs


def inventory(warehouse: Warehouse) -> DataFrame:
    """Return row and non-null counts for each catalog column of the five base tables.

    Data is read directly from the folders, because a catalog read scans each bucket in a single task.
    """

    def profile_columns(table: Table) -> DataFrame:
        catalog_table = warehouse.spark.table(warehouse.sql_name(table))
        df = warehouse.read(table)
        column_stats = ", ".join(
            f"struct({literal(column)} column_name, {position} position, count({column}) filled)"
            for position, column in enumerate(catalog_table.columns, start=1)
        )
        return (
            df.agg(*named_columns(row_count="count(*)", cells=f"array({column_stats})"))
            .selectExpr("row_count", "inline(cells)")
            .selectExpr(
                f"{literal(table.layer)} AS layer",
                f"{literal(table.name)} AS table_name",
                "column_name",
                "position",
                "row_count",
                "filled AS filled_count",
            )
        )

    return union_all(map(profile_columns, BASE_TABLES))
