"""Incremental warehouse loads: staging, then the dimensions, then the fact table.

Each step is idempotent: it checks its target table and appends only the missing rows. A rerun thus
completes an interrupted load without creating duplicates. Only that recovery needs a full comparison
of staging with the fact table; when they are in sync, just the new lines are loaded downstream.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.functions.measures import money_sum
from ordermill.functions.sql import literal, named_columns
from ordermill.operators import facts, staging
from ordermill.operators.cleaning import normalize_lines, clean_lines
from ordermill.operators.dimensions import classify_candidates
from ordermill.operators.keys import union_all
from ordermill.operators.outcomes import IS_INSERTED, IS_REJECTED, count_outcomes
from ordermill.operators.ranking import add_sequential_ids
from ordermill.operators.repeats import flag_duplicates
from ordermill.plans.quality import write_cleaning_result
from ordermill.schema import (
    DIMENSIONS,
    FACTS,
    ORDER_COLUMNS,
    PRODUCTS,
    STAGING,
    Dimension,
    Table,
    require_columns,
)
from ordermill.session import run_in_parallel
from ordermill.storage import RunFolder, checkpoint, materialize
from ordermill.warehouse import Star, Warehouse


class DimensionLoadResult(NamedTuple):
    """The inserted dimension members, as stored, and one row of candidate counts by outcome."""

    inserted: DataFrame
    counts: DataFrame


def write_rejects(classified: DataFrame, table: Table, run: RunFolder) -> None:
    """Write the rows rejected from `table`, with their reject reasons, to the run folder."""
    run.write(f"rejected/{table.name}", classified.where(IS_REJECTED).drop("outcome"))


def load_staging(batch: DataFrame, warehouse: Warehouse, run: RunFolder) -> DataFrame:
    """Append the valid lines of a typed batch whose keys are not yet in staging, and return them."""
    require_columns(batch, ORDER_COLUMNS, "A staging load")
    existing = warehouse.of_same_orders(STAGING, batch)
    return _append_to_staging(
        batch, materialize(staging.classify_batch(batch, existing)), warehouse, run
    )


def _append_to_staging(
    batch: DataFrame, classified: DataFrame, warehouse: Warehouse, run: RunFolder
) -> DataFrame:
    before = warehouse.read(STAGING)
    new_rows = staging.to_staging_schema(classified.where(IS_INSERTED))
    run_in_parallel(
        run.spark,
        lambda: warehouse.append(STAGING, new_rows),
        lambda: write_rejects(classified, STAGING, run),
        lambda: run.report(
            "staging_load", staging.compute_load_metrics(batch, before, classified)
        ),
    )
    return new_rows


def load_dimension(
    staged: DataFrame,
    dimension: Dimension,
    warehouse: Warehouse,
    run: RunFolder,
    arrival: Sequence[str] = (),
) -> DimensionLoadResult:
    """Append new members from `staged` to a dimension, assigning sequential surrogate keys.

    Facts may still reference a deleted member. Numbering starts above the recorded high-water mark,
    so that a key is never reused for a different member.
    """
    table = dimension.table
    key = dimension.surrogate_key
    before = warehouse.read(table)
    max_key_sql = f"greatest(max({key}), {warehouse.highest_key(dimension)})"
    classified, (last_key,) = run_in_parallel(
        run.spark,
        lambda: checkpoint(classify_candidates(staged, dimension, before, arrival)),
        lambda: before.selectExpr(max_key_sql).first(),
    )

    def append_members() -> None:
        numbered = add_sequential_ids(
            classified.where(IS_INSERTED), key, start=last_key + 1
        )
        scd_cols = named_columns(
            is_current="true", effective_from="localtimestamp()", effective_to="NULL"
        )
        warehouse.append(table, numbered.select("*", *scd_cols))

    n_new, *_ = run_in_parallel(
        run.spark,
        classified.where(IS_INSERTED).count,
        append_members,
        lambda: write_rejects(classified, table, run),
    )
    warehouse.record_key(dimension, last_key + n_new)

    after = warehouse.read(table)
    counts = classified.agg(
        *named_columns(dimension=literal(dimension.name), candidates="count(*)"),
        *count_outcomes("known", "inserted", "rejected", suffix=""),
    ).withColumn("rows_after", after.selectExpr("count(*)").scalar())
    return DimensionLoadResult(after.where(f"{key} > {last_key}"), counts)


def load_dimensions(
    staged: DataFrame, warehouse: Warehouse, run: RunFolder, arrival: Sequence[str] = ()
) -> DataFrame:
    """Load all three dimensions in parallel, and return their counts."""
    loads = (
        partial(load_dimension, staged, d, warehouse, run, arrival) for d in DIMENSIONS
    )
    return union_all(result.counts for result in run_in_parallel(run.spark, *loads))


def load_facts(staged: DataFrame, warehouse: Warehouse, run: RunFolder) -> DataFrame:
    """Append the lines of `staged` that are missing from the fact table, and return the new facts."""
    return _append_facts(
        facts.find_unloaded_lines(staged, warehouse.star()), warehouse, run
    )


def _append_facts(lines: DataFrame, warehouse: Warehouse, run: RunFolder) -> DataFrame:
    classified = materialize(facts.classify_facts(lines, Star(warehouse.read)))
    new_facts = classified.where(IS_INSERTED).select(*FACTS.columns)
    run_in_parallel(
        run.spark,
        lambda: warehouse.append(FACTS, new_facts),
        lambda: write_rejects(classified, FACTS, run),
        lambda: run.report(
            "fact_load", classified.agg(*count_outcomes("inserted", "rejected"))
        ),
    )
    return new_facts


def catch_up(warehouse: Warehouse, run: RunFolder) -> DataFrame:
    """Sync the dimensions and then the fact table with all of staging, and return the new facts.

    A new member has no facts yet, so the unloaded lines can be found while the dimensions load.
    """
    staged = warehouse.read(STAGING)
    before = warehouse.star()
    unloaded, _ = run_in_parallel(
        run.spark,
        lambda: facts.find_unloaded_lines(staged, before),
        lambda: load_dimensions(staged, warehouse, run),
    )
    new_facts = _append_facts(unloaded, warehouse, run)
    warehouse.mark_level()
    return new_facts


def load_batch(batch: DataFrame, warehouse: Warehouse, run: RunFolder) -> None:
    """Load a typed batch into staging, the dimensions and the fact table."""
    was_in_sync = warehouse.is_level()
    _load_downstream(load_staging(batch, warehouse, run), was_in_sync, warehouse, run)


def load_cleaned(cleaned: DataFrame, warehouse: Warehouse, run: RunFolder) -> None:
    """Load cleaned lines like `load_batch`, without deduplicating them again."""
    was_in_sync = warehouse.is_level()
    validated = staging.with_reject_reason(cleaned)
    excluded = staging.find_skipped_or_rejected_lines(
        validated, warehouse.of_same_orders(STAGING, cleaned)
    )
    new_lines = _append_to_staging(
        cleaned, staging.classify_cleaned(cleaned, excluded), warehouse, run
    )
    _load_downstream(new_lines, was_in_sync, warehouse, run)


def _load_downstream(
    new_lines: DataFrame, was_in_sync: bool, warehouse: Warehouse, run: RunFolder
) -> None:
    if was_in_sync:
        _load_new_lines(materialize(new_lines), warehouse, run)
        warehouse.mark_level()
    else:
        catch_up(warehouse, run)


def _load_new_lines(
    new_lines: DataFrame,
    warehouse: Warehouse,
    run: RunFolder,
    arrival: Sequence[str] = (),
) -> None:
    existing_facts = warehouse.of_same_orders(FACTS, new_lines)
    products = warehouse.read(PRODUCTS)
    unloaded, _ = run_in_parallel(
        run.spark,
        lambda: facts.find_unloaded_new_lines(new_lines, existing_facts, products),
        lambda: load_dimensions(new_lines, warehouse, run, arrival),
    )
    _append_facts(unloaded, warehouse, run)


def measure_table_growth(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row comparing the row counts of two table snapshots, with total sales if available."""
    sales = "sales" if "sales" in after.columns else "CAST(NULL AS DECIMAL) AS sales"
    snapshots = [
        before.selectExpr("true AS is_old"),
        after.selectExpr("false AS is_old", sales),
    ]
    return union_all(snapshots).agg(
        *named_columns(
            table_name=literal(name),
            rows_before="count_if(is_old)",
            rows_inserted="count_if(NOT is_old) - count_if(is_old)",
            rows_after="count_if(NOT is_old)",
            total_sales=money_sum("sales"),
        )
    )


def _prepare_backlog(
    lines: DataFrame, warehouse: Warehouse, run: RunFolder
) -> DataFrame:
    """Clean each raw batch independently, classify its lines, and write the dropped and rejected ones.

    Outcomes are computed on a narrow projection first, so full rows are joined and written only once.
    """
    flagged = flag_duplicates(lines, within=["batch_seq"])
    validated = staging.with_reject_reason(normalize_lines(lines, "batch_seq"))
    cleaned = validated.join(clean_lines(flagged).select("ingest_ord"), "ingest_ord")
    excluded = staging.find_skipped_or_rejected_lines(
        cleaned, warehouse.of_same_orders(STAGING, lines)
    )
    with_outcomes = staging.classify_cleaned(flagged, excluded)
    classified, dropped = write_cleaning_result(
        with_outcomes, run, "batch_seq", "reject_reason", "outcome"
    )
    run_in_parallel(
        run.spark,
        lambda: write_rejects(classified, STAGING, run),
        lambda: run.write("dropped", dropped.drop("reject_reason", "outcome")),
    )
    return classified


def backfill_staging(
    lines: DataFrame, warehouse: Warehouse, run: RunFolder
) -> DataFrame:
    """Stage raw batches in a single load, with the same result as loading them in `batch_seq` order.

    Returns the counts per batch.
    """
    before = warehouse.read(STAGING)
    classified = _prepare_backlog(lines, warehouse, run)
    warehouse.append(STAGING, staging.to_staging_schema(classified.where(IS_INSERTED)))
    return staging.compute_backlog_metrics(lines, before, classified)


def load_backlog(lines: DataFrame, warehouse: Warehouse, run: RunFolder) -> None:
    """Load raw batches into the warehouse, with the same result as loading them in `batch_seq` order.

    Only the new lines, not all of staging, are loaded into the dimensions and the fact table. Staging
    is written last, so that a retry still treats partially loaded lines as new and completes them.
    """
    was_in_sync = warehouse.is_level()
    accepted = _prepare_backlog(lines, warehouse, run).where(IS_INSERTED)
    new_lines = staging.to_staging_schema(accepted, "batch_seq AS arrival")
    _load_new_lines(new_lines, warehouse, run, arrival=["arrival"])
    warehouse.append(STAGING, new_lines)
    if was_in_sync:
        warehouse.mark_level()
