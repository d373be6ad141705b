"""Builders for small test tables and files. All rows and file contents are synthetic."""

import io
import struct
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import ORDER_COLUMNS, ORDER_TYPES
from ordermill.sources.tables import SNAPSHOT_NAMES

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,4)": pa.decimal128(9, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(24,4)": pa.decimal128(24, 4),
}
_WIDE_DECIMAL_TYPES = dict.fromkeys(("sales", "discount", "profit"), "decimal(24,4)")
TABLE_TYPES = {
    "landing_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "order_lines_raw": {
        "ingest_ord": "bigint",
        "batch_seq": "bigint",
        "source_file": "string",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(ORDER_COLUMNS, "string"),
    },
    "incoming_orders": {**ORDER_TYPES, **_WIDE_DECIMAL_TYPES, "quantity": "bigint"},
    **{name: table.types for table, name in SNAPSHOT_NAMES.items()},
}

VALID_LINE = {
    "row_id": 1,
    "order_id": "O1",
    "order_date": date(2024, 3, 7),
    "ship_date": date(2024, 3, 9),
    "ship_mode": "Ground",
    "customer_id": "C1",
    "customer_name": "Ann Vale",
    "segment": "Business",
    "country": "Land",
    "city": "Alton",
    "state": "North",
    "postal_code": "01234",
    "region": "Hills",
    "product_id": "P1",
    "category": "Furniture",
    "sub_category": "Desks",
    "product_name": "Oak Desk",
    "sales": Decimal("10.00"),
    "quantity": 2,
    "discount": Decimal("0.1"),
    "profit": Decimal("1.50"),
}
DEFAULT_TIMESTAMP = datetime(2024, 4, 1, 12)


def make_typed_line(**overrides) -> dict:
    return {**VALID_LINE, "source_file_name": "clean_dataset", **overrides}


def make_raw_line(ingest_ord: int, **overrides) -> dict:
    raw_values = {
        c: f"{v:%d-%m-%Y}" if isinstance(v, date) else str(v)
        for c, v in VALID_LINE.items()
    }
    lineage = {"batch_seq": 1, "source_file": "a.csv", "received_at": DEFAULT_TIMESTAMP}
    return {"ingest_ord": ingest_ord, **lineage, **raw_values, **overrides}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    ddl = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_TYPES[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), ddl).coalesce(2)


def make_file_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"file_path": p, "modified_at": DEFAULT_TIMESTAMP, "content": data}
        for p, data in files.items()
    ]


def make_landing_df(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    return make_df(spark, "landing_files", make_file_rows(files))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table with the given rows. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def make_csv_file(*lines: dict) -> bytes:
    records = [
        ORDER_COLUMNS,
        *([line[c] or "" for c in ORDER_COLUMNS] for line in lines),
    ]
    return "".join("|".join(record) + "\r\n" for record in records).encode("cp1252")


def make_zip_file(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_workbook_file(
    rows_xml: str, shared_strings: str = "", formats: tuple = (), settings: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored as `sheet2.xml`.

    Style n + 1 uses the number format `formats[n]`.
    """
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def make_relationships(**targets: tuple[str, str]) -> str:
        return "<Relationships>{}</Relationships>".format(
            "".join(
                f'<Relationship Id="{rel_id}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
                for rel_id, (rel_type, target) in targets.items()
            )
        )

    format_ids = [
        code if isinstance(code, int) else 164 + i for i, code in enumerate(formats)
    ]
    custom_formats = "".join(
        f"<numFmt numFmtId='{format_id}' formatCode='{code}'/>"
        for format_id, code in zip(format_ids, formats, strict=True)
        if isinstance(code, str)
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, *format_ids))
    sheets = (
        '<sheets><sheet name="Orders" r:id="b"/><sheet name="Notes" r:id="a"/></sheets>'
    )
    parts = {
        "_rels/.rels": make_relationships(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="{rels_namespace}">{settings}{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": make_relationships(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("styles", "styles.xml"),
            d=("sharedStrings", "texts.xml"),
        ),
        "xl/styles.xml": (
            f"<styleSheet {xmlns}><numFmts>{custom_formats}</numFmts>"
            f"<cellXfs>{styles}</cellXfs></styleSheet>"
        ),
        "xl/texts.xml": f"<sst {xmlns}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": "not even XML",
        "xl/worksheets/sheet2.xml": f"<worksheet {xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    return make_zip_file(*parts.items())


def text_row(*texts: str) -> str:
    cells = "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)
    return f"<row>{cells}</row>"


def _make_rar4_block(block_type: int, flags: int, body: bytes = b"") -> bytes:
    header = struct.pack("<BHH", block_type, flags, 7 + len(body)) + body
    return struct.pack("<H", crc32(header) & 0xFFFF) + header


def make_rar4_member(
    name: bytes, data: bytes, flags: int = 0, method: int = 0x30
) -> bytes:
    fields = (len(data), len(data), 2, crc32(data), 0, 20, method, len(name), 0x20)
    return (
        _make_rar4_block(
            0x74, 0x8000 | flags, struct.pack("<IIBIIBBHI", *fields) + name
        )
        + data
    )


def make_rar4_file(*members: bytes, flags: int = 0) -> bytes:
    main_block = _make_rar4_block(0x73, flags, bytes(6))
    end_block = _make_rar4_block(0x7B, 0x4000)
    return b"Rar!\x1a\x07\x00" + main_block + b"".join(members) + end_block


def _make_rar5_block(body: bytes) -> bytes:
    header = bytes([len(body)]) + body
    return struct.pack("<I", crc32(header)) + header


def make_rar5_member(
    name: str, data: bytes, extra: bytes = b"", is_folder: bool = False
) -> bytes:
    """Build an uncompressed member. It must be under 128 bytes so each size fits in one byte."""
    flags_and_sizes = [3, len(extra), len(data)] if extra else [2, len(data)]
    header_prefix = bytes(
        [2, *flags_and_sizes, 4 + is_folder, len(data), 0x20]
    ) + struct.pack("<I", crc32(data))
    return (
        _make_rar5_block(
            header_prefix + bytes([0, 0, len(name.encode())]) + name.encode() + extra
        )
        + data
    )


def make_rar5_file(*members: bytes) -> bytes:
    main_block = _make_rar5_block(bytes([1, 0, 0]))
    end_block = _make_rar5_block(bytes([5, 0, 0]))
    return b"Rar!\x1a\x07\x01\x00" + main_block + b"".join(members) + end_block
