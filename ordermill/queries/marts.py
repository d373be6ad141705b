"""Queries that build the data marts and compute KPIs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import kpis, marts, sketches
from ordermill.plans import load, publish
from ordermill.queries.workspace import copy_warehouse, new_run, new_warehouse
from ordermill.schema import (
    BEST_CUSTOMERS_MART,
    CUSTOMERS,
    FACTS,
    GEOGRAPHIES,
    PRODUCTS,
    PRODUCTS_MART,
    STAGING,
    STATE_MONTH_MART,
    Table,
)
from ordermill.session import run_in_parallel
from ordermill.sources.tables import DataFolder


def _rebuild(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    star = DataFolder(spark, data_dir).star()
    return publish.rebuild_mart(mart, star, new_warehouse(new_run(spark)))


def mart_sales_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of sales, price, delivery time, profit and customers per state and month."""
    return _rebuild(spark, data_dir, STATE_MONTH_MART)


def mart_best_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of customers ranked in the top 10 by sales in each segment."""
    return _rebuild(spark, data_dir, BEST_CUSTOMERS_MART)


def mart_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that ranks products in each state by descending and ascending sales."""
    return _rebuild(spark, data_dir, PRODUCTS_MART)


def top_and_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products ranked in the top or bottom five by sales in each state."""
    read = DataFolder(spark, data_dir).read
    return marts.top_and_bottom_products(read(FACTS), read(PRODUCTS), read(GEOGRAPHIES))


def export_data_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three marts, export them as CSV and return the published counts."""
    run = new_run(spark)
    return publish.publish_marts(
        DataFolder(spark, data_dir).star(), new_warehouse(run), run
    )


def export_mart_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three marts, export them to Excel and return each workbook's row count."""
    run = new_run(spark)
    return publish.export_workbooks(
        DataFolder(spark, data_dir).star(), new_warehouse(run), run
    )


def refresh_state_month_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending facts, then incrementally refresh the affected state-month mart rows."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = copy_warehouse(data, run, CUSTOMERS, PRODUCTS, GEOGRAPHIES, FACTS)
    before_load = warehouse.star()
    new_facts, _ = run_in_parallel(
        spark,
        lambda: load.load_facts(data.read(STAGING), warehouse, run),
        lambda: publish.rebuild_mart(STATE_MONTH_MART, before_load, warehouse),
    )
    return publish.refresh_state_months(new_facts, warehouse, run)


def sales_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema as a denormalized table of order lines for reporting tools."""
    star = DataFolder(spark, data_dir).star()
    return publish.publish_sales_extract(star, new_run(spark).location("sales_extract"))


def kpi_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs by month, state, product, customer and segment."""
    return kpis.kpis_by_grain(DataFolder(spark, data_dir).star())


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for every combination of month, state and segment, with subtotals."""
    return kpis.kpi_cube(DataFolder(spark, data_dir).star())


def kpi_selected_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs by state for a dashboard slice: the Business segment in 2023."""
    return kpis.kpis_for_slice(
        DataFolder(spark, data_dir).star(),
        grain=["state"],
        first_day=date(2023, 1, 1),
        last_day=date(2023, 12, 31),
        where={"segment": "Business"},
    )


def delivery_ranks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products in each state by ascending and descending mean delivery time."""
    read = DataFolder(spark, data_dir).read
    return kpis.delivery_ranks(read(FACTS), read(PRODUCTS), read(GEOGRAPHIES))


def state_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly sales per state, with prior-period and year-to-date values."""
    read = DataFolder(spark, data_dir).read
    return kpis.sales_trend(read(FACTS), read(GEOGRAPHIES))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers from stored sketches, mergeable across states and months."""
    read = DataFolder(spark, data_dir).read
    customer_sketches = sketches.build_customer_sketches(read(FACTS), read(GEOGRAPHIES))
    stored_sketches = new_run(spark).write("customer_summaries", customer_sketches)
    return sketches.estimate_distinct_customers(stored_sketches)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery time percentiles per state and ship mode, since averages hide the tail."""
    read = DataFolder(spark, data_dir).read
    return sketches.delivery_percentiles(read(FACTS), read(GEOGRAPHIES))
