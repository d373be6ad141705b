"""Jobs that ingest source files into tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ordermill.functions.sql import named_columns
from ordermill.operators.keys import union_all
from ordermill.schema import ORDER_COLUMNS
from ordermill.session import run_in_parallel
from ordermill.sources import landing
from ordermill.sources.delimited import explode_records
from ordermill.storage import RunFolder

PREVIEW_ROWS = 5


def extract_archives(files: DataFrame, kind: str, run: RunFolder) -> DataFrame:
    """Extract and write the members of all archives of type `kind`, and record any that yield none."""
    with landing.limit_file_batch_size(files):
        unpacked = run.write(
            f"unpacked_{kind}_archives", landing.unpack_archives(files, kind)
        )
    failed = unpacked.where("problem IS NOT NULL").select("archive_path", "problem")
    run.write(f"unreadable_{kind}_archives", failed)
    return unpacked.where("problem IS NULL").drop("problem")


def quarantine(blocks: DataFrame, run: RunFolder) -> DataFrame:
    """Quarantine unreadable sources with their raw bytes and failure reasons."""
    return run.write("quarantine", landing.quarantined(blocks))


def read_order_files(files: DataFrame, kind: str, run: RunFolder) -> DataFrame:
    """Read the records of 'csv' or 'xlsx' files as strings. Unreadable files are quarantined."""
    blocks = landing.materialize_blocks(files, [kind])
    quarantine(blocks, run)
    records = explode_records(blocks, "source_path")
    return records.selectExpr("source_path AS file_path", "record_no", *ORDER_COLUMNS)


def merge_files(
    files: DataFrame, run: RunFolder, kinds: Collection[str] = landing.MERGED_KINDS
) -> DataFrame:
    """Merge readable sources into the `merged` table, quarantine the rest and show a preview.

    The report also counts the source files of each type excluded from `kinds`. The
    `unopened_files` table counts all skipped files by extension.
    """
    blocks = landing.materialize_blocks(files, kinds)
    sources = union_all(
        [
            landing.summarize_sources(blocks),
            landing.list_deliveries(files).select("kind"),
        ]
    )
    skipped_kinds = [kind for kind in landing.ALL_KINDS if kind not in kinds]
    metrics = named_columns(
        {
            f"unopened_{kind}_files": f"count_if(kind = '{kind}')"
            for kind in skipped_kinds
        },
        readable_sources="count(source_path) - count(reason)",
        quarantined_sources="count(reason)",
        records="coalesce(sum(record_count), 0)",
    )
    merged, *_ = run_in_parallel(
        run.spark,
        lambda: run.write("merged", landing.merge_source_records(blocks)),
        lambda: quarantine(blocks, run),
        lambda: run.report("merge", sources.agg(*metrics)),
        lambda: run.write(
            "unopened_files", landing.count_skipped_by_extension(files, kinds)
        ),
    )
    first_records = merged.where(f"record_no <= {PREVIEW_ROWS}").orderBy("ingest_ord")
    first_records.limit(PREVIEW_ROWS).select("source_file", *ORDER_COLUMNS).show()
    return merged
