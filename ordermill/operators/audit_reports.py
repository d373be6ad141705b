"""Data quality reports over audited lines, either freshly computed or read from storage."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import percent, ratio
from ordermill.functions.sql import literal, named_columns
from ordermill.operators.audit import audit_lines
from ordermill.operators.keys import top_n_per_key
from ordermill.operators.repeats import flag_duplicates
from ordermill.rules import (
    DEFAULT_SETTINGS,
    DEFECTS,
    INVALID_FIX,
    INVALID_REMOVE,
    VALID,
    AuditSettings,
    Defect,
)
from ordermill.schema import LINE_KEY, ORDER_COLUMNS

EXAMPLES_PER_DEFECT = 2

# Maps each verdict to its count column in the quality report.
VERDICT_COUNTS = {
    VALID: "valid_rows",
    INVALID_REMOVE: "invalid_removed_rows",
    INVALID_FIX: "invalid_fixed_rows",
}


def count_defects() -> list[Column]:
    """Return one row count aggregate per defect, aliased to the defect's flag name."""
    return named_columns(
        {defect.flag: f"count_if({defect.flag})" for defect in DEFECTS}
    )


def unpivot_defects(value_column: str, defects: Iterable[Defect] = DEFECTS) -> str:
    """Build SQL that unpivots the flag columns into `value_column`, with each defect's metadata."""
    stack_rows = [
        f"{literal(d.label)}, {literal(d.description)}, {literal(d.suggestion)}, {d.flag}"
        for d in defects
    ]
    columns = f"defect_type, description, suggestion, {value_column}"
    return f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})"


def quality_report(audited: DataFrame) -> DataFrame:
    """Count the rows that are valid, fixable or to be removed in each source file."""
    counts = {
        name: f"count_if(verdict = {literal(v)})" for v, name in VERDICT_COUNTS.items()
    }
    return (
        audited.groupBy("source_file")
        .agg(*named_columns(counts, total_rows="count(*)"))
        .selectExpr(
            "source_file",
            "total_rows",
            "valid_rows",
            "total_rows - valid_rows AS invalid_rows",
            "invalid_removed_rows",
            "invalid_fixed_rows",
            f"{percent('valid_rows', 'total_rows', 2)} AS validation_pct",
        )
    )


def quality_totals(report: DataFrame) -> DataFrame:
    """Aggregate a `quality_report` into totals per verdict. Always returns three rows."""
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("total_rows", *VERDICT_COUNTS.values())
    }
    stack_args = ", ".join(
        f"{literal(verdict)}, {name}" for verdict, name in VERDICT_COUNTS.items()
    )
    return (
        report.agg(*named_columns(sums))
        .selectExpr(
            "total_rows",
            f"stack({len(VERDICT_COUNTS)}, {stack_args}) AS (verdict, row_count)",
        )
        .selectExpr(
            "verdict",
            "row_count",
            f"{percent('row_count', 'total_rows', 1)} AS share_pct",
        )
    )


def defect_summary(audited: DataFrame) -> DataFrame:
    """Count affected rows per source file and defect, with a description and suggested fix."""
    counts = audited.groupBy("source_file").agg(*count_defects())
    return counts.selectExpr("source_file", unpivot_defects("row_count")).where(
        "row_count > 0"
    )


def defect_totals(summary: DataFrame) -> DataFrame:
    """Rank the defects in a `defect_summary` by the total number of affected rows."""
    totals = summary.groupBy("defect_type").agg(
        *named_columns(row_count="sum(row_count)", file_count="count(*)")
    )
    ranking_sql = "sort_array(collect_list(struct(-row_count, defect_type, row_count, file_count)))"
    return (
        totals.agg(*named_columns(ranking=ranking_sql))
        .selectExpr("posexplode(ranking) AS (place, total)")
        .selectExpr(
            "total.defect_type",
            "total.row_count",
            "total.file_count",
            "place + 1L AS position",
        )
    )


def defect_examples(audited: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the first rows with each defect, along with their raw values from `lines`.

    Examples are selected from a narrow projection. There are at most two per defect, so they are
    broadcast for the join back to the raw lines.
    """
    unpivoted = audited.selectExpr(
        "ingest_ord", "defect_columns", unpivot_defects("applies")
    )
    examples = top_n_per_key(
        unpivoted.where("applies").select(
            "defect_type", "ingest_ord", "defect_columns"
        ),
        ["defect_type"],
        ["ingest_ord"],
        EXAMPLES_PER_DEFECT,
    )
    raw_columns = [
        *(column for column in ORDER_COLUMNS if column in lines.columns),
        "source_file",
    ]
    return (
        lines.select("ingest_ord", *raw_columns)
        .join(F.broadcast(examples), "ingest_ord")
        .select("defect_type", "ingest_ord", *raw_columns, "defect_columns")
    )


def sender_feedback(audited: DataFrame) -> DataFrame:
    """Return one row per line and defect that should be reported to the sender."""
    shared_defects = [defect for defect in DEFECTS if defect.is_shared_with_sender]
    id_columns = ["source_file", "row_id", *LINE_KEY]
    return (
        audited.selectExpr(
            "ingest_ord", *id_columns, unpivot_defects("applies", shared_defects)
        )
        .where("applies")
        .select("ingest_ord", "defect_type", "suggestion", *id_columns)
    )


def defect_trend(
    lines: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit each batch independently and return its defect rates with the previous batch's."""
    previous_rate_sql = (
        "lag(defect_rate) OVER (PARTITION BY defect_type ORDER BY batch_seq)"
    )
    return (
        audit_lines(flag_duplicates(lines, within=["batch_seq"]), settings)
        .groupBy("batch_seq")
        .agg(*named_columns(batch_rows="count(*)"), *count_defects())
        .selectExpr("batch_seq", "batch_rows", unpivot_defects("defect_rows"))
        .select("batch_seq", "defect_type", "batch_rows", "defect_rows")
        .select("*", *named_columns(defect_rate=ratio("defect_rows", "batch_rows")))
        .select("*", *named_columns(previous_rate=previous_rate_sql))
    )
