"""Job output storage: the cluster's shared folder, run folders and numbered folders.

Every write goes to a new folder, so a job that fails midway can't corrupt the output of earlier
runs. Nothing is overwritten, and a job deletes only folders that it created.
"""

import json
import logging
import math
import tempfile
import traceback
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def _unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _get_file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_file_system(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_file_system(spark, path)
    fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_file_system(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if `path` does not exist."""
    if not exists(spark, path):
        _write_text(spark, path, "")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder, or 0 if `path` does not exist."""
    fs, hadoop_path = _get_file_system(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, including its file system scheme."""
    fs, hadoop_path = _get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI that tasks can open with PyArrow's file systems."""
    return quote(qualify_path(spark, path), safe=":/@").replace("s3a://", "s3://")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ordermill-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_table(
    rows: DataFrame,
    path: str,
    compression: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `rows` to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` as a scratch table in the shared folder.

    Unlike a checkpoint, the table is compressed and gives downstream plans accurate size statistics.
    """
    path = (
        f"{get_shared_folder(rows.sparkSession)}/ordermill/scratch/{uuid.uuid4().hex}"
    )
    materialized = write_table(rows, path, compression)
    _scratch_tables.get([]).append(path)
    return materialized


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables `materialize` created in this scope, invalidating their DataFrames.

    Yields a function that materializes a result in the enclosing scope, so it outlives this one.
    """
    outer_context, scratch_paths = copy_context(), []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            _remove(spark, path)


class OwnedFolders:
    """Tracks the folders created by a running job, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def add(self, path: str) -> None:
        self._made.append(f"{path}/")

    def release(self, path: str) -> bool:
        """Delete `path` and return True if it is an owned folder or inside one, else return False."""
        if is_owned := f"{path}/".startswith(tuple(self._made)):
            _remove(self.spark, path)
        return is_owned


class RunFolder:
    """A new folder under `parent` for all output of one job run.

    As a context manager, it also writes the traceback of a failed run to error.txt.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.run_id = f"run_{datetime.now(UTC):%Y%m%d_%H%M%S}_{_unique_suffix()}"
        self.path = f"{parent}/{self.run_id}"

    def __enter__(self) -> "RunFolder":
        log.info("Writing to %s", self.path)
        return self

    def __exit__(self, _exc_type, error: BaseException | None, _exc_tb) -> None:
        if error is not None:
            trace = "".join(traceback.format_exception(error))
            self.write_text(
                "error.txt", f"Failed at {datetime.now(UTC).isoformat()}\n{trace}"
            )

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads from it."""
        return write_table(rows, self.location(name), partition_by=partition_by)

    def write_csv(self, name: str, rows: DataFrame) -> None:
        rows.write.options(**CSV_OPTIONS).csv(self.location(name))

    def write_text(self, name: str, text: str) -> None:
        _write_text(self.spark, self.location(name), text)

    def report(self, name: str, metrics: DataFrame) -> Row:
        """Log a single-row aggregate, save it as `name`.json and return the row."""
        (row,) = metrics.collect()
        text = json.dumps(row.asDict(), default=str)
        log.info("%s: %s", name, text)
        self.write_text(f"{name}.json", text + "\n")
        return row


class NumberedFolders:
    """A series of Parquet folders, such as the versions of a table or the batches of a stream.

    A folder is committed only once its marker file exists, and the marker is written last. Partial
    writes are therefore never visible, even on stores without atomic folder renames. Markers are
    listed once, at construction; after that, an instance picks up only its own commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        names = sorted(list_names(spark, f"{path}/_complete"))
        self._locations = {
            int(name.partition("-")[0]): f"{path}/{name}" for name in names
        }

    def locations(self) -> dict[int, str]:
        """Return the committed folder paths keyed by number, in write order."""
        return self._locations

    def last_number(self, default: int = 0) -> int:
        return next(reversed(self._locations), default)

    def write(self, number: int, rows: DataFrame | None) -> DataFrame:
        """Write folder `number` unless already committed, and return a DataFrame that reads from it.

        If `rows` is None, an empty folder is created.
        """

        def write_rows(location: str) -> None:
            if rows is None:
                touch(self.spark, f"{location}/_SUCCESS")
            else:
                rows.write.partitionBy(self.partition_by).parquet(location)

        return self._scan([self.fill(number, write_rows)])

    def fill(self, number: int, write_fn: Callable[[str], None]) -> str:
        """Populate folder `number` with `write_fn` unless already committed, and return its path."""
        if number not in self._locations:
            name = f"{number:010d}-{_unique_suffix()}"
            write_fn(f"{self.path}/{name}")
            touch(self.spark, f"{self.path}/_complete/{name}")
            self._locations[number] = f"{self.path}/{name}"
        return self._locations[number]

    def write_next(self, rows: DataFrame) -> DataFrame:
        """Write the next folder in the series, which becomes the one `read_latest` reads."""
        return self.write(self.last_number() + 1, rows)

    def read_all(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read all folders, optionally limited to numbers in the range [`since`, `before`)."""
        return self._scan(self._between(since, before))

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest folder, or the latest one numbered below `before`."""
        return self._scan(self._between(0, before)[-1:])

    def _between(self, since: int, before: int | None) -> list[str]:
        limit = math.inf if before is None else before
        return [
            path for number, path in self.locations().items() if since <= number < limit
        ]

    def _scan(self, locations: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*locations)
