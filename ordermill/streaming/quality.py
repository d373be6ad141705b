"""Data quality auditing and cleaning for a stream of raw lines, which may arrive out of order."""

from pyspark.sql import DataFrame

from ordermill.functions.sql import literal, named_columns
from ordermill.operators.audit import flag_row_defects
from ordermill.operators.keys import union_all, with_line_key
from ordermill.operators.readings import sign_violation_sql, cast_columns
from ordermill.rules import (
    DEFAULT_SETTINGS,
    INVALID_FIX,
    ROW_DEFECTS,
    VALID,
    AuditSettings,
)
from ordermill.schema import LINE_KEY
from ordermill.storage import NumberedFolders, materialize
from ordermill.streaming.sinks import (
    ChangeLog,
    LiveTable,
    start_overwrite_sink,
    start,
    start_upsert_sink,
)

_COUNTS_DDL = "source_file string, total_rows bigint, valid_rows bigint, invalid_fixed_rows bigint"


def defects_by_day(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain row-level defect counts by arrival date. The state holds one row per day."""
    daily_counts = (
        flag_row_defects(lines, settings)
        .groupBy(*named_columns(received_day="date(received_at)"))
        .agg(
            *named_columns(
                total_rows="count(*)",
                defective_rows=f"count_if(verdict != {literal(VALID)})",
            ),
            *named_columns(
                {defect.name: f"count_if({defect.flag})" for defect in ROW_DEFECTS}
            ),
        )
    )
    return start_overwrite_sink(daily_counts, folder, every)


def highest_sales(lines: DataFrame, folder: str, every: str | None = None) -> LiveTable:
    """Maintain the highest-sales row and the row count per line key, excluding sign violations."""
    value_columns = ("ingest_ord", "source_file", "order_date", "sales", "quantity")
    top_row_expr = f"min(struct(sales IS NULL AS lacks_sales, -sales AS falling, {', '.join(value_columns)}))"
    deduplicated = (
        cast_columns(lines)
        .where(f"{sign_violation_sql(lines.columns)} IS NULL")
        .groupBy(*LINE_KEY)
        .agg(*named_columns(best=top_row_expr, copies="count(*)"))
        .select(*LINE_KEY, *(f"best.{column}" for column in value_columns), "copies")
    )
    return start_upsert_sink(deduplicated, LINE_KEY, folder, every)


def quality_by_file(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain the quality report per source file, detecting duplicates across all batches.

    Each key's first row by `ingest_ord` is counted under its own verdict; all others count as
    removed. A late row can supersede the first, whose count is then retracted. The state tracks each
    key's initial row (`opener`) and current first row (`first`). The log of earlier replacements is
    read only when a key's first row may have been superseded more than once.
    """
    spark = lines.sparkSession
    state = _aggregate_file_and_key_state(lines, settings)
    log_schema = state.select("line_key", "first").schema
    replacement_log = NumberedFolders(spark, f"{folder}/overtakings", log_schema)
    report = ChangeLog(
        NumberedFolders(spark, f"{folder}/table", _COUNTS_DDL), _aggregate_file_counts
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        new_first_rows = updates.where(
            "line_key IS NOT NULL AND first.arrival = last_arrival"
        )
        replacements = new_first_rows.where("opener.arrival < last_arrival")
        superseded = replacements.selectExpr("line_key", "opener AS first")
        if not replacements.where("n_rows > 2").isEmpty():
            history = replacement_log.read_all(before=batch_id).join(
                replacements, "line_key", "left_semi"
            )
            superseded = (
                superseded.union(history)
                .groupBy("line_key")
                .agg(*named_columns(first="min(first)"))
            )
        replacement_log.write(batch_id, replacements.select("line_key", "first"))
        file_totals = updates.where("line_key IS NULL").selectExpr(
            "source_file", "n_rows AS total_rows"
        )
        changes = union_all(
            [
                file_totals,
                _compute_count_deltas(new_first_rows, 1),
                _compute_count_deltas(superseded, -1),
            ]
        )
        report.write(_aggregate_file_counts(changes), batch_id)

    def read_report() -> DataFrame:
        return report.read().selectExpr(
            "source_file",
            "total_rows",
            "valid_rows",
            "total_rows - valid_rows - invalid_fixed_rows AS invalid_removed_rows",
            "invalid_fixed_rows",
        )

    return LiveTable(start(state, folder, process_batch, every, "update"), read_report)


def _aggregate_file_and_key_state(
    lines: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Build one state row per file and one per line key. `arrival` is the micro-batch timestamp."""
    line_expr = "struct(ingest_ord, source_file, verdict, current_timestamp() AS arrival) AS line"
    grouping_keys_expr = (
        "stack(2, source_file, NULL, NULL, line_key) AS (source_file, line_key)"
    )
    aggregations = named_columns(
        n_rows="count(*)",
        last_arrival="max(line.arrival)",
        first="min(line)",
        opener="min(struct(line.arrival, line)).line",
    )
    keyed_lines = with_line_key(flag_row_defects(lines, settings)).selectExpr(
        line_expr, grouping_keys_expr
    )
    return keyed_lines.groupBy("source_file", "line_key").agg(*aggregations)


def _compute_count_deltas(first_rows: DataFrame, sign: int) -> DataFrame:
    valid_expr, fixed_expr = (
        f"IF(first.verdict = {literal(v)}, {sign}, 0)" for v in (VALID, INVALID_FIX)
    )
    return first_rows.select(
        "first.source_file",
        *named_columns(valid_rows=valid_expr, invalid_fixed_rows=fixed_expr),
    )


def _aggregate_file_counts(changes: DataFrame) -> DataFrame:
    """Aggregate `changes` per file. Its `total_rows` is cumulative; its other counts are deltas."""
    counts = named_columns(
        total_rows="max(total_rows)",
        valid_rows="coalesce(sum(valid_rows), 0)",
        invalid_fixed_rows="coalesce(sum(invalid_fixed_rows), 0)",
    )
    return changes.groupBy("source_file").agg(*counts)
