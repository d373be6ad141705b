"""Queries that load or update the warehouse, or dry-run a load."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import constraints, corrections, marts, staging
from ordermill.operators.keys import prefilter_by_keys, union_all
from ordermill.plans import etl, load, maintenance, publish
from ordermill.queries.workspace import copy_warehouse, new_run, new_warehouse
from ordermill.schema import (
    BASE_TABLES,
    CUSTOMER,
    CUSTOMERS,
    FACTS,
    GEOGRAPHY,
    LINE_KEY,
    GEOGRAPHIES,
    PRODUCT,
    PRODUCTS,
    PRODUCTS_MART,
    STAGING,
    STATE_MONTH_MART,
    Dimension,
)
from ordermill.sources.tables import SNAPSHOT_NAMES, DataFolder


def run_full_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL from landing files to marts and return the state-month mart."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, *BASE_TABLES)
    etl.run_etl(spark, data.landing_files(), run.path, warehouse)
    return warehouse.read(STATE_MONTH_MART)


def rebuild_warehouse_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and its marts from raw lines and return the products mart."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = new_warehouse(run, data)
    etl.load_raw_lines(data.raw_lines(), warehouse, run)
    return warehouse.read(PRODUCTS_MART)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers and tables, copy in existing rows, and report column completeness."""
    warehouse = copy_warehouse(
        DataFolder(spark, data_dir), new_run(spark), *BASE_TABLES
    )
    return maintenance.inventory(warehouse)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming batch into the staging, dimension and fact tables; report their growth."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, *BASE_TABLES)
    before_load = {table: warehouse.read(table) for table in BASE_TABLES}
    load.load_batch(data.incoming_batch(), warehouse, run)
    return union_all(
        load.measure_table_growth(name, before_load[table], warehouse.read(table))
        for table, name in SNAPSHOT_NAMES.items()
    )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming batch to staging, skipping existing keys (first write wins)."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    return load.load_staging(
        data.incoming_batch(), copy_warehouse(data, run, STAGING), run
    )


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers, products and geographies from staging and return load metrics."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, CUSTOMERS, PRODUCTS, GEOGRAPHIES)
    return load.load_dimensions(data.read(STAGING), warehouse, run)


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, dimension.table)
    return load.load_dimension(data.read(STAGING), dimension, warehouse, run).inserted


def load_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers from staging into the dimension, assigning surrogate keys."""
    return _load_dimension(spark, data_dir, CUSTOMER)


def load_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from staging into the dimension, assigning surrogate keys."""
    return _load_dimension(spark, data_dir, PRODUCT)


def load_geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new geographies from staging, keeping (city, postal_code) unique."""
    return _load_dimension(spark, data_dir, GEOGRAPHY)


def load_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new staged lines to the fact table, with surrogate keys and delivery days."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, CUSTOMERS, PRODUCTS, GEOGRAPHIES, FACTS)
    return load.load_facts(data.read(STAGING), warehouse, run)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a load interrupted after staging and return the new facts with business keys."""
    run = new_run(spark)
    warehouse = copy_warehouse(DataFolder(spark, data_dir), run, *BASE_TABLES)
    new_facts = load.catch_up(warehouse, run)
    return marts.denormalize_facts(warehouse.star().with_facts(new_facts)).select(
        *LINE_KEY,
        "customer_id",
        "state",
        "city",
        "postal_code",
        "order_date",
        "delivery_days",
        "sales",
        "quantity",
    )


def backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill staging from raw batches, with the same result as loading them sequentially."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    return load.backfill_staging(
        data.raw_lines(), copy_warehouse(data, run, STAGING), run
    )


def upsert_staged_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batch into staging, keeping the highest sales per key across loads."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, STAGING)
    return maintenance.upsert_corrections(data.incoming_batch(), warehouse, run).select(
        *LINE_KEY,
        "action",
        "row_id",
        "order_date",
        "ship_date",
        "sales",
        "quantity",
        "profit",
        "source_file_name",
    )


def restate_corrected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate corrections to staging, the fact table and the marts; return the changed facts."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, *BASE_TABLES)
    publish.rebuild_marts(warehouse)
    return maintenance.restate_facts(data.incoming_batch(), warehouse, run)


def repair_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null customer and geography keys in the fact table from late-arriving dimensions."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, CUSTOMERS, PRODUCTS, GEOGRAPHIES, FACTS)
    return maintenance.repair_fact_keys(data.read(STAGING), warehouse, run)


def staging_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading the incoming batch would skip, reject or insert."""
    data = DataFolder(spark, data_dir)
    batch = data.incoming_batch()
    staged = data.read(STAGING)
    classified = staging.classify_batch(
        batch, prefilter_by_keys(staged, batch, LINE_KEY)
    )
    return staging.compute_load_metrics(batch, staged, classified)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming batch against the warehouse constraints before loading."""
    data = DataFolder(spark, data_dir)
    violations = constraints.find_violating_rows(
        data.incoming_batch(), data.read(GEOGRAPHIES)
    )
    return constraints.count_violations(
        new_run(spark).write("offending_rows", violations)
    )


def skipped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected lines that a load would skip because their key is already staged."""
    data = DataFolder(spark, data_dir)
    return corrections.find_ignored_corrections(
        data.incoming_batch(), data.read(STAGING)
    )


def source_file_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source file, which stages would drop raw lines before the fact table."""
    data = DataFolder(spark, data_dir)
    return staging.compute_load_funnel(data.raw_lines(), data.read(STAGING))
