"""Continuous ingestion of landing files, and continuous loading of the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.sql import named_columns
from ordermill.plans import load
from ordermill.schema import RAW_LINES_DDL
from ordermill.session import run_in_parallel
from ordermill.sources import landing
from ordermill.sources.folders import list_folder
from ordermill.storage import NumberedFolders, RunFolder, materialize
from ordermill.streaming.sinks import LiveTable, start
from ordermill.warehouse import Warehouse

_LEDGER_DDL = "source_path string, status string, reason string, record_count bigint, order_count bigint"
_MERGED_DDL = f"{RAW_LINES_DDL}, source_path string, record_no bigint, extra_columns map<string,string>"
_FILE_LISTING_DDL = (
    "file_path string, modified_at timestamp_ntz, size_bytes bigint, folder_uri string"
)


class IngestStore:
    """The ingestion tables under `folder`, each with one numbered folder per batch.

    The ledger is written last, so its presence marks a batch as complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.merged = NumberedFolders(spark, f"{folder}/merged", _MERGED_DDL)
        self.quarantine = NumberedFolders(
            spark, f"{folder}/quarantine", "source_path string"
        )
        self.positions = NumberedFolders(
            spark, f"{folder}/positions", "next_ord bigint"
        )
        self.ledger = NumberedFolders(spark, f"{folder}/ledger", _LEDGER_DDL)

    def ingest(self, files: DataFrame, batch_id: int) -> None:
        """Ingest `files` as batch `batch_id`, resuming any interrupted attempt at that batch."""
        blocks = landing.materialize_blocks(files)
        first_ord = sum(
            row.next_ord for row in self.positions.read_latest(batch_id).collect()
        )
        lines = landing.merge_source_records(blocks, "modified_at").withColumns(
            {
                "ingest_ord": F.col("ingest_ord") + first_ord,
                "batch_seq": F.expr(f"{batch_id}L"),
            }
        )
        lines = lines.withColumnRenamed("modified_at", "received_at")
        merged, _ = run_in_parallel(
            self.spark,
            lambda: self.merged.write(batch_id, lines),
            lambda: self.quarantine.write(batch_id, landing.quarantined(blocks)),
        )
        next_ord_expr = f"coalesce(max(ingest_ord) + 1, {first_ord}) AS next_ord"
        self.positions.write(batch_id, merged.selectExpr(next_ord_expr))
        source_counts = merged.groupBy("source_path").agg(
            *named_columns(records="count(*)", orders="count(DISTINCT order_id)")
        )
        entries = landing.summarize_sources(blocks).join(
            source_counts, "source_path", "left"
        )
        self.ledger.write(
            batch_id,
            entries.selectExpr(
                "source_path",
                "IF(reason IS NULL, 'loaded', 'quarantined') AS status",
                "reason",
                "coalesce(records, 0) AS record_count",
                "coalesce(orders, 0) AS order_count",
            ),
        )


def read_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records ingested under `folder` as raw lines, with one batch per micro-batch."""
    return IngestStore(spark, folder).merged.read_all()


def ingest_files(files: DataFrame, folder: str, every: str | None = None) -> LiveTable:
    """Ingest each file in a stream exactly once, and return the source ledger as a live table."""
    store = IngestStore(files.sparkSession, folder)
    return LiveTable(start(files, folder, store.ingest, every), store.ledger.read_all)


def ingest_folder(
    spark: SparkSession, landing_folder: str, folder: str, every: str | None = None
) -> LiveTable:
    """Like `ingest_files`, for new files under `landing_folder`, regardless of name, size or age.

    Spark's file source would skip some files, so the stream serves only as a polling trigger. Each
    poll lists the folder and records the new files before reading them.
    """
    store = IngestStore(spark, folder)
    file_log = NumberedFolders(spark, f"{folder}/arrivals", _FILE_LISTING_DDL)

    def ingest_pending_batch() -> None:
        if store.ledger.last_number(-1) < file_log.last_number(-1):
            store.ingest(file_log.read_latest(), file_log.last_number())

    def poll_folder(_batch: DataFrame, _batch_id: int) -> None:
        ingest_pending_batch()
        new_files = list_folder(spark, landing_folder).join(
            file_log.read_all(), "file_path", "left_anti"
        )
        if not (new_files := materialize(new_files)).isEmpty():
            file_log.write(file_log.last_number(-1) + 1, new_files)
            ingest_pending_batch()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return LiveTable(
        start(rate_stream, folder, poll_folder, every), store.ledger.read_all
    )


def load_batches(
    lines: DataFrame, warehouse: Warehouse, folder: str, every: str | None = None
) -> LiveTable:
    """Clean and load raw batches as they arrive, and return the sales facts as a live table.

    The stream must deliver whole batches in ascending `batch_seq`, any number per micro-batch. The
    warehouse is its only state. Dropped and rejected rows go to a run folder per micro-batch.
    """
    spark = lines.sparkSession
    if not warehouse.create().is_level():
        with RunFolder(spark, f"{folder}/catch_up") as run:
            load.catch_up(warehouse, run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with RunFolder(spark, f"{folder}/batches/{batch_id}") as run:
            load.load_backlog(batch, warehouse, run)

    return LiveTable(
        start(lines, folder, process_batch, every), lambda: warehouse.star().facts
    )
