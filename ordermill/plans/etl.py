"""The end-to-end ETL pipeline, from source files to published marts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import ingest, load, publish, quality
from ordermill.rules import DEFAULT_SETTINGS, AuditSettings
from ordermill.session import run_in_parallel
from ordermill.sources import landing
from ordermill.sources.folders import list_folder
from ordermill.storage import RunFolder, scratch_scope
from ordermill.warehouse import Warehouse


def run_etl(
    spark: SparkSession,
    source_files: str | DataFrame,
    output: str,
    warehouse: Warehouse | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
    kinds: Collection[str] = landing.ALL_KINDS,
    workbooks: bool = False,
) -> DataFrame | None:
    """Merge, audit, clean and load the source files, then publish the marts.

    `source_files` is a landing folder or a DataFrame of files. Reports, exports and any error are
    written to a new folder under `output`/runs; the warehouse defaults to `output`/warehouse. The
    job is safe to rerun after a failure at any step. With `workbooks`, the audit reports and the
    dropped rows are also exported to Excel.

    Returns the marts' row counts, or None if there were no records and the warehouse is unchanged.
    """
    warehouse = warehouse or Warehouse(spark, f"{output}/warehouse")
    with RunFolder(spark, f"{output}/runs") as run, scratch_scope(spark):
        if isinstance(source_files, str):
            source_files = list_folder(spark, source_files)
        merged = ingest.merge_files(source_files, run, kinds)
        if merged.isEmpty():
            return None
        analysis = quality.write_analysis(merged, run, settings)
        counts, _ = run_in_parallel(
            spark,
            lambda: load_raw_lines(analysis, warehouse, run),
            lambda: quality.write_audit_reports(analysis, run),
        )
        if workbooks:
            quality.export_report_workbooks(run)
        return counts


def load_raw_lines(lines: DataFrame, warehouse: Warehouse, run: RunFolder) -> DataFrame:
    """Clean merged raw lines as one batch, load them and publish the marts.

    On an empty warehouse this is an initial load, or a rebuild after data loss. Returns the marts'
    row counts.
    """
    cleaning_result = quality.write_cleaning_result(lines, run)

    def load_and_publish() -> DataFrame:
        load.load_cleaned(cleaning_result.cleaned, warehouse.create(), run)
        return publish.publish_marts(warehouse.star(), warehouse, run)

    counts, _ = run_in_parallel(
        run.spark,
        load_and_publish,
        lambda: quality.write_cleaning_reports(cleaning_result, run),
    )
    return counts
