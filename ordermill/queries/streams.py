"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.marts import denormalize_facts
from ordermill.queries.workspace import new_run, new_warehouse
from ordermill.schema import CUSTOMERS, LINE_KEY, GEOGRAPHIES
from ordermill.sources.tables import DataFolder
from ordermill.streaming import loads, marts, quality


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file exactly once, logging which were loaded or quarantined."""
    files = DataFolder(spark, data_dir).landing_file_stream()
    return loads.ingest_files(files, new_run(spark).path).finish()


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load batches into an empty warehouse; return its facts with business keys."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    warehouse = new_warehouse(run, data)
    loads.load_batches(data.raw_batch_stream(), warehouse, run.path).finish()
    return denormalize_facts(warehouse.star()).select(
        *LINE_KEY,
        "customer_id",
        "segment",
        "state",
        "order_date",
        "delivery_days",
        "sales",
        "quantity",
    )


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the quality report per source file, including duplicates across batches."""
    lines = DataFolder(spark, data_dir).raw_line_stream()
    return quality.quality_by_file(lines, new_run(spark).path).finish()


def stream_defects_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor row-level defects by arrival date."""
    lines = DataFolder(spark, data_dir).raw_line_stream()
    return quality.defects_by_day(lines, new_run(spark).path).finish()


def stream_keep_highest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned lines as they arrive, keeping the row with the highest sales per key."""
    lines = DataFolder(spark, data_dir).raw_line_stream()
    return quality.highest_sales(lines, new_run(spark).path).finish()


def stream_state_month_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the state-month mart as facts are appended."""
    data = DataFolder(spark, data_dir)
    run_path = new_run(spark).path
    return marts.state_month_mart(
        data.fact_stream(), data.read(GEOGRAPHIES), run_path
    ).finish()


def stream_best_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top customers per segment as facts are appended."""
    data = DataFolder(spark, data_dir)
    run_path = new_run(spark).path
    return marts.best_customers_mart(
        data.fact_stream(), data.read(CUSTOMERS), run_path
    ).finish()
