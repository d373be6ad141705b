"""Export a table as Excel workbooks for spreadsheet users.

Each task writes its own partition, split across workbooks as needed to fit Excel's row limit.
"""

import io
import re
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import Decimal
from itertools import chain, count, islice
from math import isfinite
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.functions.sql import named_columns
from ordermill.sources.workbook import iter_sheet_rows
from ordermill.storage import to_arrow_uri, exists, write_table

# Excel's row limit minus the header, and a cell limit that bounds sheet size for wide tables.
MAX_ROWS_PER_SHEET = 2**20 - 1
_MAX_CELLS_PER_SHEET = 10_000_000
# Excel's cell length limit, in UTF-16 code units.
_MAX_CELL_UTF16_UNITS = 2**15 - 1

_DECIMAL_PLACES = 6
_COLUMN_STATS_SCHEMA = pa.schema(
    {
        "column_name": pa.string(),
        "position": pa.int32(),
        "row_count": pa.int64(),
        "filled_count": pa.int64(),
        "text_length": pa.int64(),
        "number_total": pa.decimal128(38, _DECIMAL_PLACES),
    }
)

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_RELATIONSHIPS_TEMPLATE = f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{{}}</Relationships>'
_RELATIONSHIP_TEMPLATE = (
    f'<Relationship Id="{{0}}" Type="{_RELATIONSHIPS_NS}/{{0}}" Target="{{1}}"/>'
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_SHEET_CONTENT_TYPE_PREFIX = f"{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml"
_PART_OVERRIDE_TEMPLATE = f'<Override PartName="/xl/{{}}.xml" ContentType="{_SHEET_CONTENT_TYPE_PREFIX}.{{}}+xml"/>'

# Static OOXML parts of a single-sheet workbook. Cell style 1 is the date format.
_STATIC_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">
        <Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>
        {_PART_OVERRIDE_TEMPLATE.format("workbook", "sheet.main")}
        {_PART_OVERRIDE_TEMPLATE.format("sheet", "worksheet")}
        {_PART_OVERRIDE_TEMPLATE.format("styles", "styles")}</Types>""",
    "_rels/.rels": _RELATIONSHIPS_TEMPLATE.format(
        _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml")
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIPS_TEMPLATE.format(
        _RELATIONSHIP_TEMPLATE.format("worksheet", "sheet.xml")
        + _RELATIONSHIP_TEMPLATE.format("styles", "styles.xml")
    ),
    "xl/styles.xml": f"""<styleSheet {_SPREADSHEET_XMLNS}><fonts><font/></fonts>
        <fills><fill><patternFill/></fill></fills><borders><border/></borders>
        <cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}

# Epoch for Excel serial dates, which are only correct from March 1900 onward.
_DAY_ZERO = date(1899, 12, 30)
_FIRST_DAY = date(1900, 3, 1)
# Characters that are invalid in XML, and underscores that would be parsed as an _xHHHH_ escape.
_XML_ESCAPE_PATTERN = re.compile(
    "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)


def write_workbooks(
    df: DataFrame,
    output_dir: str,
    sheet_name: str,
    rows_per_sheet: int = MAX_ROWS_PER_SHEET,
) -> DataFrame:
    """Write a stored table as workbooks in a new `output_dir`; return file names and row counts.

    Task retries rewrite the same files. The file list is saved to `manifest`, whose completion
    marks the export as complete. Executors access the directory through PyArrow file systems.
    Wide tables get fewer than `rows_per_sheet` rows per workbook, and therefore more workbooks.
    Text is never treated as a formula and is truncated to the cell limit. Null and '' become
    empty cells.
    """
    if exists(df.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    uri = to_arrow_uri(df.sparkSession, output_dir)
    header = df.columns
    rows_per_sheet = min(rows_per_sheet, _MAX_CELLS_PER_SHEET // len(header))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, root) = TaskContext.get(), FileSystem.from_uri(uri)
        rows = (row.values() for batch in batches for row in batch.to_pylist())
        fs.create_dir(root)
        for file_index in count():
            content, row_count = _build_workbook(
                sheet_name, header, islice(rows, rows_per_sheet)
            )
            if not row_count and (file_index or task.partitionId()):
                return
            file_name = f"part-{task.partitionId():05d}-{file_index:03d}.xlsx"
            temp_path = f"{root}/.{file_name}.{task.taskAttemptId()}"
            with fs.open_output_stream(temp_path) as output:
                output.write(content)
            fs.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch({"file_name": [file_name], "row_count": [row_count]})

    manifest = df.mapInArrow(write_partition, "file_name string, row_count bigint")
    return write_table(manifest, f"{output_dir}/manifest")


def describe_workbooks(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export, one workbook per task, and compute statistics for each column's data cells.

    `text_length` counts code points. `number_total` is an exact sum of cells rounded to six
    decimal places, so it doesn't depend on how the rows were split into workbooks.
    """
    uri = to_arrow_uri(spark, export_dir)

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with fs.open_input_file(f"{root}/{name}") as workbook:
                yield _compute_column_stats(workbook)

    manifest = spark.read.schema("file_name string").parquet(f"{export_dir}/manifest")
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    partial_stats = repartitioned.mapInArrow(
        describe_partition, from_arrow_schema(_COLUMN_STATS_SCHEMA)
    )
    count_exprs = {
        name: f"sum({name})" for name in ("row_count", "filled_count", "text_length")
    }
    aggregates = named_columns(count_exprs, number_total="double(sum(number_total))")
    return partial_stats.groupBy("column_name", "position").agg(*aggregates)


def _compute_column_stats(workbook: BinaryIO) -> pa.RecordBatch:
    rows = iter_sheet_rows(workbook)
    header, row_count = next(rows), 0
    filled_counts = Counter()
    lengths = Counter()
    totals = Counter()
    for cells in rows:
        row_count += 1
        filled_counts.update(cells.keys())
        for index, value in cells.items():
            if isinstance(value, str):
                lengths[index] += len(value)
            else:
                totals[index] += round(value.scaleb(_DECIMAL_PLACES))
    stats = [
        (
            name,
            index,
            row_count,
            filled_counts[index],
            lengths[index],
            Decimal(f"{totals[index]}E-{_DECIMAL_PLACES}"),
        )
        for index, name in header.items()
    ]
    return pa.record_batch(list(zip(*stats, strict=True)), schema=_COLUMN_STATS_SCHEMA)


def _build_workbook(
    sheet_name: str, header: list[str], rows: Iterable[Iterable]
) -> tuple[bytes, int]:
    """Return a serialized workbook and its number of data rows."""
    sheet_xml = f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="worksheet"/>'
    workbook_xml = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_xml}</sheets></workbook>'
    buffer, rows_written = io.BytesIO(), 0
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in {**_STATIC_PARTS, "xl/workbook.xml": workbook_xml}.items():
            package.writestr(name, text)
        with io.TextIOWrapper(
            package.open("xl/sheet.xml", "w"), "utf-8", newline=""
        ) as output:
            output.write(f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>")
            for values in chain([header], rows):
                output.write(f"<row>{''.join(map(_render_cell, values))}</row>")
                rows_written += 1
            output.write("</sheetData></worksheet>")
    return buffer.getvalue(), rows_written - 1


def _render_cell(value: object) -> str:
    if value is None or value == "":
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    if isinstance(value, int | float | Decimal) and isfinite(value):
        return f"<c><v>{value}</v></c>"
    if type(value) is date and value >= _FIRST_DAY:
        return f'<c s="1"><v>{(value - _DAY_ZERO).days}</v></c>'
    text = escape(_truncate_cell_text(str(value)), {"\r": "&#13;"})
    text = _XML_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _truncate_cell_text(text: str) -> str:
    """Truncate text to the cell limit without splitting a UTF-16 surrogate pair."""
    if 2 * len(text) <= _MAX_CELL_UTF16_UNITS:
        return text
    return text.encode("utf-16-le")[: 2 * _MAX_CELL_UTF16_UNITS].decode(
        "utf-16-le", "ignore"
    )
