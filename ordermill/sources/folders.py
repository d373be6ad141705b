"""List a landing folder and open its files on executors.

Spark's built-in file sources are unsuitable here: they skip empty files and names that start with
'.' or '_', keep every path in driver memory, and read each file in full before applying any
filter.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.functions.sql import literal
from ordermill.operators.keys import union_all
from ordermill.sources.archives import Source, in_memory
from ordermill.storage import to_arrow_uri, materialize

# Target input size per task, and the estimated cost of opening a file, both in bytes.
_TASK_BYTES = 128 << 20
_FILE_OPEN_COST_BYTES = 256 << 10

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_nanos": pa.int64(),
        "size_bytes": pa.int64(),
    }
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file_path`, `modified_at`, `size_bytes` and `folder_uri` for each file in `folder`.

    Paths are relative to `folder`. Subfolders are listed in parallel, one level at a time, and no
    file is opened. Executors access the folder through PyArrow filesystems.
    """
    uri = to_arrow_uri(spark, folder)

    def list_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            entries = fs.get_file_info(FileSelector(f"{root}/{prefix}".rstrip("/")))
            entries = [
                e for e in entries if e.type in (FileType.File, FileType.Directory)
            ]
            columns = [
                [prefix + entry.base_name for entry in entries],
                [not entry.is_file for entry in entries],
                [entry.mtime_ns for entry in entries],
                [entry.size for entry in entries],
            ]
            yield pa.record_batch(columns, schema=_LISTING_SCHEMA)

    listings = []
    prefixes = spark.sql("SELECT '' AS prefix")
    n_folders = 1
    while n_folders:
        repartitioned = prefixes.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )
        listings.append(
            materialize(
                repartitioned.mapInArrow(
                    list_prefixes, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        prefixes = (
            listings[-1].where("is_folder").selectExpr("file_path || '/' AS prefix")
        )
        n_folders = prefixes.count()
    files = union_all(listings).where("NOT is_folder")
    return files.selectExpr(
        "file_path",
        "CAST(timestamp_micros(modified_nanos DIV 1000) AS TIMESTAMP_NTZ) AS modified_at",
        "size_bytes",
        f"{literal(uri)} AS folder_uri",
    )


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition `files` based on total size. Rows that already hold `content` aren't shuffled."""
    if "content" in files.columns:
        return files.select("file_path", "modified_at", "content")
    n_files, total_bytes = files.selectExpr(
        "count(*)", f"sum(size_bytes + {_FILE_OPEN_COST_BYTES})"
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_files, max(math.ceil((total_bytes or 0) / _TASK_BYTES), parallelism)
    )
    return files.repartition(max(n_partitions, 1), "file_path")


def opened(batch: pa.RecordBatch) -> Iterator[Source]:
    """Yield a `Source` per file in a batch from a folder listing or a table. Runs on executors."""
    paths = batch["file_path"].to_pylist()
    if "content" in batch.schema.names:
        yield from map(
            in_memory, paths, (content.as_py() or b"" for content in batch["content"])
        )
        return
    uris = batch["folder_uri"].to_pylist()
    filesystems = {uri: FileSystem.from_uri(uri) for uri in set(uris)}
    for path, size, uri in zip(
        paths, batch["size_bytes"].to_pylist(), uris, strict=True
    ):
        fs, root = filesystems[uri]
        yield Source(path, size, partial(fs.open_input_file, f"{root}/{path}"))
