"""Queries that ingest files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import ingest
from ordermill.queries.workspace import new_run
from ordermill.sources import landing
from ordermill.sources.tables import DataFolder
from ordermill.storage import materialize


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).landing_files()


def _extract(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    parts = ingest.extract_archives(_files(spark, data_dir), kind, new_run(spark))
    return parts.where("part_no = 0").drop("part_no", "content")


def discover_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order files and archives to process from the landing zone."""
    return landing.list_deliveries(_files(spark, data_dir))


def extract_zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract zip archives non-recursively and list each member's size and hash."""
    return _extract(spark, data_dir, "zip")


def extract_rar_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract RAR archives non-recursively and list each member's size and hash."""
    return _extract(spark, data_dir, "rar")


def read_pipe_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pipe-delimited Windows-1252 files of any column layout into the order schema."""
    return ingest.read_order_files(_files(spark, data_dir), "csv", new_run(spark))


def read_xlsx_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first worksheet of each workbook into the order schema."""
    return ingest.read_order_files(_files(spark, data_dir), "xlsx", new_run(spark))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable files and zip members, recording the reason for each."""
    files = _files(spark, data_dir)
    with landing.limit_file_batch_size(files):
        parts = ingest.quarantine(landing.read_blocks(files), new_run(spark))
    return parts.where("part_no = 0").drop("part_no", "content")


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in file headers, since the merge silently fills missing columns."""
    files = _files(spark, data_dir)
    with landing.limit_file_batch_size(files):
        return materialize(landing.summarize_header_layouts(landing.read_blocks(files)))


def merge_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all CSV files and workbooks, including zipped ones, into a raw table with lineage."""
    return ingest.merge_files(_files(spark, data_dir), new_run(spark)).drop(
        "extra_columns"
    )


def merge_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the same files as `merge_landing_files`, plus the order files in RAR archives."""
    merged = ingest.merge_files(
        _files(spark, data_dir), new_run(spark), landing.ALL_KINDS
    )
    return merged.drop("extra_columns")
