"""Read the three feeds and the warehouse snapshot in a data folder, stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import (
    CUSTOMERS,
    FACTS,
    LANDING_FILES_DDL,
    GEOGRAPHIES,
    PRODUCTS,
    RAW_LINES_DDL,
    STAGING,
    Table,
)
from ordermill.storage import get_size_bytes
from ordermill.warehouse import Star

# By default a file stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Approximate input size per micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 128 << 30

# Maps each warehouse table to its snapshot name in a data folder.
SNAPSHOT_NAMES = {
    STAGING: "staged_orders",
    CUSTOMERS: "dim_customer",
    PRODUCTS: "dim_product",
    GEOGRAPHIES: "dim_geography",
    FACTS: "fact_sales_order",
}


class DataFolder:
    """Read-only access to the tables in a data folder, each a Parquet file or directory.

    Feeds are read with their source schema so that jobs can detect missing columns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def landing_files(self) -> DataFrame:
        return self._feed("landing_files")

    def raw_lines(self) -> DataFrame:
        return self._feed("order_lines_raw")

    def incoming_batch(self) -> DataFrame:
        return self._feed("incoming_orders")

    def read(self, table: Table) -> DataFrame:
        path = f"{self.path}/{SNAPSHOT_NAMES[table]}.parquet"
        return self.spark.read.schema(table.ddl).parquet(path)

    def star(self) -> Star:
        return Star(self.read)

    def order_bytes(self) -> int:
        """Return the total stored size of all delivered and staged order lines, in bytes."""
        names = (
            "landing_files",
            "order_lines_raw",
            "incoming_orders",
            SNAPSHOT_NAMES[STAGING],
        )
        return sum(
            get_size_bytes(self.spark, f"{self.path}/{name}.parquet") for name in names
        )

    def landing_file_stream(self) -> DataFrame:
        return self._stream("landing_files", LANDING_FILES_DDL)

    def raw_line_stream(self) -> DataFrame:
        return self._stream("order_lines_raw", RAW_LINES_DDL)

    def raw_batch_stream(self) -> DataFrame:
        """Stream the raw lines with no micro-batch size limit, so no input batch is split."""
        return self._stream("order_lines_raw", RAW_LINES_DDL, max_bytes=None)

    def fact_stream(self) -> DataFrame:
        return self._stream(SNAPSHOT_NAMES[FACTS], FACTS.ddl)

    def _feed(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    def _stream(
        self, name: str, ddl: str, max_bytes: int | None = MICRO_BATCH_BYTES
    ) -> DataFrame:
        reader = self.spark.readStream.schema(ddl).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # A file stream rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")
