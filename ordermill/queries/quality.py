"""Queries that audit, clean and profile the raw order lines."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import audit, cleaning, diagnostics, readings, sketches
from ordermill.operators import audit_reports as reports
from ordermill.plans import quality
from ordermill.queries.workspace import new_run
from ordermill.schema import LINE_KEY, GEOGRAPHIES
from ordermill.sources.tables import DataFolder
from ordermill.storage import materialize


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).raw_lines()


def type_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric and date strings into typed values and list the fields that fail to parse."""
    return readings.parse_typed_values(_read_raw_lines(spark, data_dir))


def audit_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every line for the ten defect types and write all audit reports."""
    analysis = quality.audit(_read_raw_lines(spark, data_dir), new_run(spark))
    return analysis.select("ingest_ord", "source_file", *LINE_KEY, "defect_types")


def audit_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each line with its invalid columns, duplicate flags and suggested corrections."""
    return quality.write_analysis(
        _read_raw_lines(spark, data_dir), new_run(spark)
    ).select(
        "ingest_ord",
        "defect_columns",
        "duplicate_check",
        "duplicate_solution",
        "special_duplicate_check",
        "special_duplicate_solution",
        "quantity_profit_check",
        "order_date_solution",
        "ship_date_solution",
        "postal_code_solution",
    )


def audit_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source file how many rows are valid, fixable or to be removed."""
    report = reports.quality_report(audit.audit_lines(_read_raw_lines(spark, data_dir)))
    return new_run(spark).write("quality_report", report)


def audit_quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that are valid, fixable or to be removed across all source files."""
    audited = audit.audit_lines(_read_raw_lines(spark, data_dir))
    return reports.quality_totals(reports.quality_report(audited))


def audit_defect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by defect type and source file, with a suggested action for each."""
    summary = reports.defect_summary(
        audit.audit_lines(_read_raw_lines(spark, data_dir))
    )
    return new_run(spark).write("defect_summary", summary)


def audit_defect_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank defect types by the number of affected rows."""
    return reports.defect_totals(
        reports.defect_summary(audit.audit_lines(_read_raw_lines(spark, data_dir)))
    )


def audit_defect_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two failing rows for each defect type."""
    lines = _read_raw_lines(spark, data_dir)
    examples = reports.defect_examples(audit.audit_lines(lines), lines)
    return new_run(spark).write("defect_examples", examples)


def audit_configured_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configurable checks and report failures by column."""
    return audit.failures_by_column(_read_raw_lines(spark, data_dir))


def sender_feedback_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, per source file, the invalid lines to report to its sender."""
    analysis = audit.audit_lines(_read_raw_lines(spark, data_dir))
    return quality.export_sender_feedback(analysis, new_run(spark))


def export_audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit reports and dropped rows to Excel and return a per-column summary."""
    run = new_run(spark)
    analysis = quality.audit(_read_raw_lines(spark, data_dir), run)
    quality.write_dropped(cleaning.get_dropped_lines(analysis), run)
    return quality.export_report_workbooks(run)


def quality_trend_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the rate of each defect type across batches."""
    return reports.defect_trend(_read_raw_lines(spark, data_dir))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate line keys and which row the audit and cleaning steps each keep."""
    return diagnostics.duplicate_groups(_read_raw_lines(spark, data_dir))


def duplicate_overlap_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source files duplicate lines from which other files."""
    return diagnostics.duplicate_overlap(_read_raw_lines(spark, data_dir))


def repair_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates in alternative formats, which cleaning would otherwise set to null."""
    return diagnostics.date_repairs(_read_raw_lines(spark, data_dir))


def postal_code_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each invalid postal code after padding, and whether it matches a known geography."""
    data = DataFolder(spark, data_dir)
    return diagnostics.postal_code_repairs(data.raw_lines(), data.read(GEOGRAPHIES))


def unexpected_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category values outside the expected set, to be checked with the sender."""
    return diagnostics.unexpected_categories(_read_raw_lines(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate raw lines, recording each dropped row with its drop reason."""
    return quality.clean(_read_raw_lines(spark, data_dir), new_run(spark))


def clean_with_repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lines after repairing malformed dates, so those lines can be loaded as facts."""
    lines = diagnostics.with_repaired_dates(_read_raw_lines(spark, data_dir))
    return quality.write_cleaned(lines, new_run(spark))


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows dropped during cleaning, each with a single drop reason."""
    return quality.write_dropped(
        cleaning.get_dropped_lines(_read_raw_lines(spark, data_dir)), new_run(spark)
    )


def missing_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of source row IDs missing from the cleaned data."""
    row_ids = materialize(
        cleaning.clean_lines(_read_raw_lines(spark, data_dir)).select("row_id")
    )
    return quality.report_row_ids(row_ids, new_run(spark))


def export_cleaned_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full cleaned dataset sorted by sales in descending order."""
    cleaned = cleaning.clean_lines(_read_raw_lines(spark, data_dir))
    exported = quality.export_by_sales(cleaned, new_run(spark))
    return exported.select("position", "ingest_ord", *LINE_KEY, "sales")


def audit_versus_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows the audit flags for removal with the rows that cleaning drops."""
    return cleaning.reconcile_audit_with_cleaning(
        audit.audit_lines(_read_raw_lines(spark, data_dir))
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column per batch to detect data drift before loading."""
    return sketches.profile_columns(_read_raw_lines(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among customers and products, such as catch-all accounts."""
    return sketches.find_heavy_hitters(_read_raw_lines(spark, data_dir))


def approx_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audit's defect counts quickly from a 10% sample of line keys."""
    return sketches.estimate_defect_counts(_read_raw_lines(spark, data_dir))
