"""Discover and read the files delivered to the landing area, and merge their records.

Input files are passed as a DataFrame, either from `folders.list_folder` or from a table of
`file_path`, `modified_at` and `content`. A source is a file or an archive member. The raw content
of archive members and unreadable sources is chunked into rows numbered by `part_no`, so a source of
any size can be stored.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import islice, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.functions.sql import named_columns
from ordermill.schema import ORDER_COLUMNS
from ordermill.session import default_settings
from ordermill.sources.archives import (
    Source,
    UnreadableFileError,
    in_memory,
    zip_members,
)
from ordermill.sources.delimited import (
    ORDER_COLUMN_ARRAY,
    RECORDS_PER_BLOCK,
    ParsedText,
    explode_records,
    parse_delimited_text,
)
from ordermill.sources.folders import opened, repartition_by_file_size
from ordermill.sources.rar import MissingDecoderError, rar_members
from ordermill.sources.workbook import read_workbook_as_text
from ordermill.storage import materialize

ORDER_FILE_KINDS = ("csv", "xlsx")
MERGED_KINDS = (*ORDER_FILE_KINDS, "zip")
ALL_KINDS = (*MERGED_KINDS, "rar")

# Target size of the Arrow batches that a Python worker receives and emits.
_BATCH_BYTES = 2 << 20

_MEMBERS_SCHEMA = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("part_no", pa.int64()),
        ("content", pa.binary()),
        ("problem", pa.string()),
    ]
)
_BLOCKS_SCHEMA = pa.schema(
    [
        ("source_path", pa.string()),
        ("source_file", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("size_bytes", pa.int64()),
        ("reason", pa.string()),
        ("content", pa.binary()),
        ("header", pa.list_(pa.string())),
        ("record_count", pa.int64()),
        ("block_no", pa.int64()),
        ("records", pa.list_(pa.string())),
    ]
)


def _has_extension_sql(kinds: Iterable[str]) -> str:
    return rf"file_path RLIKE r'(?i)\.({'|'.join(kinds)})\z'"


def _filter_by_extension(files: DataFrame, kinds: Iterable[str]) -> DataFrame:
    return files.where(_has_extension_sql(kinds))


def _get_extension(name: str) -> str:
    match = re.search(r"\.([A-Za-z]+)\Z", name)
    return match[1].lower() if match else ""


def list_deliveries(files: DataFrame) -> DataFrame:
    """List the order files and archives to process. Files in a folder listing are not opened."""
    kind_cases = " ".join(
        rf"WHEN file_path RLIKE r'(?i)\.{kind}\z' THEN '{kind}'" for kind in ALL_KINDS
    )
    size_expr = (
        "size_bytes" if "size_bytes" in files.columns else "bigint(length(content))"
    )
    return _filter_by_extension(files, ALL_KINDS).selectExpr(
        "file_path",
        "substring_index(file_path, '/', -1) AS file_name",
        f"CASE {kind_cases} END AS kind",
        f"{size_expr} AS size_bytes",
        "modified_at",
    )


def count_skipped_by_extension(files: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Count the files not matching `kinds`, by lowercase extension (`ending`, '' if none)."""
    extension_expr = r"lower(regexp_extract(file_path, r'\.([^./]*)\z', 1)) AS ending"
    skipped = files.where(f"NOT {_has_extension_sql(kinds)}").selectExpr(extension_expr)
    return skipped.groupBy("ending").count().withColumnRenamed("count", "file_count")


def limit_file_batch_size(files: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batch size for the action reading `files`.

    Otherwise Spark would send each worker thousands of a table's files at once, content included.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    return default_settings(files.sparkSession, settings)


def _flat_map_files(
    files: DataFrame, read_rows: Callable[[Source], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply `read_rows` to each file and emit the resulting rows in batches of bounded size."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for file, modified_at in zip(
                opened(batch), batch["modified_at"].to_pylist(), strict=True
            ):
                for row in read_rows(file):
                    rows.append(row | {"modified_at": modified_at})
                    buffered_bytes += len(row.get("content", b"")) + sum(
                        map(len, row.get("records", ()))
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return repartition_by_file_size(files).mapInArrow(process_batches, spark_schema)


def _iter_members(archive: Source) -> Iterator[Source]:
    """Yield archive members. A corrupt archive raises UnreadableFileError before yielding any."""
    with archive.open() as stream:
        if _get_extension(archive.name) == "zip":
            yield from zip_members(stream)
            return
        try:
            yield from starmap(in_memory, rar_members(stream.read()))
        except MissingDecoderError as error:
            raise MissingDecoderError(f"{archive.name} {error}") from error


def _iter_member_rows(archive: Source) -> Iterator[dict]:
    try:
        for member in _iter_members(archive):
            with member.open() as stream:
                digest = hashlib.file_digest(stream, "sha256").hexdigest()
            metadata = {
                "member_name": member.name,
                "size_bytes": member.size,
                "sha256": digest,
            }
            for part_no, chunk in enumerate(member.chunks()):
                yield {
                    "archive_path": archive.name,
                    **metadata,
                    "part_no": part_no,
                    "content": chunk,
                }
    except UnreadableFileError as error:
        yield {"archive_path": archive.name, "problem": str(error)}


def unpack_archives(files: DataFrame, kind: str) -> DataFrame:
    """Extract the members of 'zip' or 'rar' archives, non-recursively. Every member has a part 0.

    An unreadable archive produces a single row with the error in `problem`. Members are extracted
    to rows, never to files, so member names cannot cause path traversal.
    """
    return _flat_map_files(
        _filter_by_extension(files, [kind]), _iter_member_rows, _MEMBERS_SCHEMA
    )


def _parse_source(source: Source) -> ParsedText:
    try:
        if _get_extension(source.name) == "csv":
            return parse_delimited_text(
                lambda: (chunk.decode("cp1252") for chunk in source.chunks())
            )
        with source.open() as stream:
            sheet_text = read_workbook_as_text(stream)
        return parse_delimited_text(lambda: [sheet_text])
    except UnreadableFileError:
        return ParsedText("bad_workbook")
    except UnicodeDecodeError:
        return ParsedText("bad_encoding")


def _blocks(path: str, source: Source, parsed: ParsedText) -> Iterator[dict]:
    metadata = {
        "source_path": path,
        "source_file": source.name.rpartition("/")[2],
        "size_bytes": source.size,
        "reason": parsed.reason,
        "header": parsed.header,
        "record_count": parsed.record_count,
    }
    if parsed.reason:
        payloads = ({"content": chunk} for chunk in source.chunks())
    else:
        offsets = range(0, parsed.record_count or 1, RECORDS_PER_BLOCK)
        payloads = (
            {"records": list(islice(parsed.records, RECORDS_PER_BLOCK))}
            for _ in offsets
        )
    for block_no, payload in enumerate(payloads):
        yield {**metadata, "block_no": block_no, **payload}


def _iter_block_rows(file: Source) -> Iterator[dict]:
    if _get_extension(file.name) in ORDER_FILE_KINDS:
        yield from _blocks(file.name, file, _parse_source(file))
        return
    try:
        for member in _iter_members(file):
            if _get_extension(member.name) in ORDER_FILE_KINDS:
                yield from _blocks(
                    f"{file.name}!{member.name}", member, _parse_source(member)
                )
    except UnreadableFileError:
        yield from _blocks(file.name, file, ParsedText("bad_archive"))


def read_blocks(files: DataFrame, kinds: Collection[str] = MERGED_KINDS) -> DataFrame:
    """Read the files of the given kinds and split each source into blocks of records.

    Only this step opens files; `summarize_sources`, `quarantined` and `merge_source_records` all
    consume its result. Every source has a block 0. An unreadable source has a rejection `reason`
    and its raw `content` instead of records.
    """
    return _flat_map_files(
        _filter_by_extension(files, kinds), _iter_block_rows, _BLOCKS_SCHEMA
    )


def materialize_blocks(
    files: DataFrame, kinds: Collection[str] = MERGED_KINDS
) -> DataFrame:
    """Materialize the result of `read_blocks` with a limited Arrow batch size."""
    with limit_file_batch_size(files):
        return materialize(read_blocks(files, kinds))


def summarize_sources(blocks: DataFrame) -> DataFrame:
    """Return one row per source, with its header, record count and rejection reason, if any."""
    return blocks.where("block_no = 0").drop("block_no", "records")


def quarantined(blocks: DataFrame) -> DataFrame:
    """Return unreadable sources with their rejection reason and raw content. Each has a part 0."""
    return blocks.where("reason IS NOT NULL").selectExpr(
        "source_path", "reason", "size_bytes", "block_no AS part_no", "content"
    )


def merge_source_records(blocks: DataFrame, *extra: str) -> DataFrame:
    """Merge the records of all readable sources. `ingest_ord` increases by path and record number.

    Sorting the blocks also distributes a large file across tasks. The sort is a total order, so a
    retried task assigns the same `ingest_ord` values.
    """
    sorted_blocks = blocks.where("record_count > 0").orderBy("source_path", "block_no")
    return explode_records(
        sorted_blocks, "source_path", "source_file", *extra
    ).selectExpr(
        "source_path",
        "record_no",
        "source_file",
        "monotonically_increasing_id() AS ingest_ord",
        *ORDER_COLUMNS,
        "extra_columns",
        *extra,
    )


def summarize_header_layouts(blocks: DataFrame) -> DataFrame:
    """Return one row per distinct header, with its missing order columns and unknown columns."""
    expected = ORDER_COLUMN_ARRAY
    return (
        summarize_sources(blocks)
        .where("reason IS NULL")
        .groupBy(F.col("header").alias("names"))
        .agg(*named_columns(file_count="count(*)", record_count="sum(record_count)"))
        .selectExpr(
            "array_join(names, '|') AS header",
            "file_count",
            "record_count",
            f"array_join(array_except({expected}, names), '|') AS missing_columns",
            f"array_join(array_except(names, {expected}), '|') AS unknown_columns",
            f"array_intersect(names, {expected}) != array_intersect({expected}, names) AS is_reordered",
        )
    )
