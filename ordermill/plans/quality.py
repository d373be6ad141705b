"""Data quality jobs: auditing, cleaning and the related exports."""

from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.excel import describe_workbooks, write_workbooks
from ordermill.functions.sql import literal, named_columns
from ordermill.operators import audit_reports as reports
from ordermill.operators.audit import audit_lines
from ordermill.operators.cleaning import clean_lines, classify_lines
from ordermill.operators.keys import union_all
from ordermill.operators.ranking import find_sequence_gaps, add_sequential_ids
from ordermill.operators.repeats import DUPLICATE_FLAGS, flag_duplicates
from ordermill.rules import DEFAULT_SETTINGS, AuditSettings
from ordermill.schema import ORDER_COLUMNS, MissingColumnsError
from ordermill.session import default_settings, run_in_parallel
from ordermill.storage import CSV_OPTIONS, RunFolder, checkpoint

# Reports exported to Excel for business users, mapped to their sheet names.
REPORT_SHEETS = {
    "defect_summary": "Inconsistencies_Summary",
    "defect_examples": "Inconsistencies_Examples",
    "quality_report": "Quality_Report",
    "dropped": "Dropped_Rows",
}

_LINES_PER_WRITER = 1_000_000

# Spark pads part file numbers to five digits. Beyond that, the names no longer sort in order.
_MAX_ORDERED_FILES = 100_000


def audit(
    lines: DataFrame, run: RunFolder, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit raw lines, write the analysis with all of its reports, and return the analysis."""
    analysis = write_analysis(lines, run, settings)
    write_audit_reports(analysis, run)
    return analysis


def write_analysis(
    lines: DataFrame, run: RunFolder, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the raw lines with their defects and proposed corrections, and return them."""
    return run.write("analysis", audit_lines(lines, settings))


def write_audit_reports(analysis: DataFrame, run: RunFolder) -> None:
    """Write the audit reports. Each reads only a few columns of the stored analysis."""

    def write_quality_reports() -> None:
        report = run.write("quality_report", reports.quality_report(analysis))
        run.write("quality_totals", reports.quality_totals(report))

    def write_defect_reports() -> None:
        summary = run.write("defect_summary", reports.defect_summary(analysis))
        run.write("defect_totals", reports.defect_totals(summary))

    def write_defect_examples() -> None:
        run.write("defect_examples", reports.defect_examples(analysis, analysis))

    run_in_parallel(
        run.spark, write_quality_reports, write_defect_reports, write_defect_examples
    )


def write_dropped(dropped: DataFrame, run: RunFolder) -> DataFrame:
    """Write the lines dropped by cleaning, with their drop reasons and defect types.

    Unaudited lines are audited first, unless they lack the required columns.
    """
    if "defect_types" not in dropped.columns:
        with suppress(MissingColumnsError):
            dropped = audit_lines(dropped)
    output_cols = (
        "ingest_ord",
        "drop_reason",
        "defect_types",
        "source_file",
        *ORDER_COLUMNS,
    )
    return run.write(
        "dropped", dropped.select(*(c for c in output_cols if c in dropped.columns))
    )


def report_row_ids(cleaned: DataFrame, run: RunFolder) -> DataFrame:
    """Report the range of source row ids, and write and return the gaps in the sequence."""
    bounds = cleaned.agg(
        *named_columns(smallest_row_id="min(row_id)", largest_row_id="max(row_id)")
    )
    gaps, _ = run_in_parallel(
        run.spark,
        lambda: run.write("missing_row_ids", find_sequence_gaps(cleaned, "row_id")),
        lambda: run.report("row_ids", bounds),
    )
    return gaps


def write_cleaned(lines: DataFrame, run: RunFolder) -> DataFrame:
    """Clean raw lines, then write and return the result."""
    return run.write("cleaned", clean_lines(lines))


class CleaningResult(NamedTuple):
    """The cleaned, typed lines, and the dropped lines as raw strings with their drop reasons."""

    cleaned: DataFrame
    dropped: DataFrame


def write_cleaning_result(
    lines: DataFrame, run: RunFolder, *extra_cols: str
) -> CleaningResult:
    """Classify all lines and write them once to the `judged` table, partitioned into kept and dropped.

    Downstream steps read that table, so the duplicate flags are joined to the lines only once.
    """
    flagged = flag_duplicates(lines)
    raw_cols = (
        "source_file",
        "received_at",
        "defect_types",
        *DUPLICATE_FLAGS,
        *ORDER_COLUMNS,
    )
    raw = f"struct({', '.join(c for c in raw_cols if c in flagged.columns)})"
    classified = classify_lines(
        flagged,
        *extra_cols,
        *named_columns(raw=f"IF(drop_reason IS NULL, NULL, {raw})"),
    )
    partition_expr = "IF(drop_reason IS NULL, 'kept', 'dropped') AS fate"
    # Allow one open writer per output partition, so that tasks don't have to sort before writing.
    with default_settings(
        classified.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        stored = run.write(
            "judged", classified.selectExpr("*", partition_expr), partition_by=["fate"]
        )
    return CleaningResult(
        stored.where("fate = 'kept'").drop("raw", "drop_reason", "fate"),
        stored.where("fate = 'dropped'").select(
            "ingest_ord", *extra_cols, "raw.*", "drop_reason"
        ),
    )


def write_cleaning_reports(cleaning_result: CleaningResult, run: RunFolder) -> None:
    """Write the dropped lines and, if there are row ids, report the missing ones."""
    steps = [lambda: write_dropped(cleaning_result.dropped, run)]
    if "row_id" in cleaning_result.cleaned.columns:
        steps.append(lambda: report_row_ids(cleaning_result.cleaned, run))
    run_in_parallel(run.spark, *steps)


def clean(lines: DataFrame, run: RunFolder) -> DataFrame:
    """Clean raw lines, write both the cleaned and dropped lines, and return the cleaned ones."""
    cleaning_result = write_cleaning_result(lines, run)
    write_cleaning_reports(cleaning_result, run)
    return cleaning_result.cleaned


def export_report_workbooks(run: RunFolder) -> DataFrame:
    """Export the audit reports and dropped rows stored in `run` as separate Excel workbooks.

    The workbooks are read back to profile their columns in the `workbook_columns` table.
    """

    def export_report(report: str, sheet: str) -> DataFrame:
        folder = run.location(f"workbooks/{report}")
        write_workbooks(run.spark.read.parquet(run.location(report)), folder, sheet)
        return describe_workbooks(run.spark, folder).select(
            *named_columns(sheet_name=literal(sheet)), "*"
        )

    exports = (partial(export_report, *names) for names in REPORT_SHEETS.items())
    return run.write(
        "workbook_columns", union_all(run_in_parallel(run.spark, *exports))
    )


def _get_shuffle_partitions(run: RunFolder) -> int:
    return int(run.spark.conf.get("spark.sql.shuffle.partitions"))


def export_by_sales(cleaned: DataFrame, run: RunFolder) -> DataFrame:
    """Write cleaned lines globally sorted by descending sales, with a sequential `position`."""
    sort_keys = (F.desc_nulls_last("sales"), "ingest_ord")
    partitioned = cleaned.repartitionByRange(
        min(_get_shuffle_partitions(run), _MAX_ORDERED_FILES), *sort_keys
    )
    ordered = checkpoint(partitioned.sortWithinPartitions(*sort_keys))
    return run.write("cleaned_by_sales", add_sequential_ids(ordered, "position"))


def export_sender_feedback(analysis: DataFrame, run: RunFolder) -> DataFrame:
    """Write the lines that senders should review, as one table and one CSV folder per source file.

    Each folder name is the file name, sanitized for any storage system, plus a hash to avoid
    collisions. Lines are repartitioned by source and `ingest_ord` range, so that a small source
    produces one file and a large one is split across tasks.
    """
    feedback = run.write("sender_feedback", reports.sender_feedback(analysis))
    sanitized_name = r"left(regexp_replace(source_file, r'[^\w.-]', '_'), 100)"
    chunk_id = F.expr(f"ingest_ord DIV {_LINES_PER_WRITER}")
    (
        feedback.selectExpr(
            "*", f"concat({sanitized_name}, '-', md5(source_file)) AS source"
        )
        .repartition(_get_shuffle_partitions(run), "source", chunk_id)
        .write.partitionBy("source")
        .options(**CSV_OPTIONS)
        .csv(run.location("sender_feedback_by_file"))
    )
    return feedback
