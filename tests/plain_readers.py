"""Simple, unoptimized reference readers for landing files, used to verify the Spark readers."""

import html
import io
import re
import struct
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from typing import NamedTuple
from zlib import crc32

import pyarrow.parquet as pq

from ordermill.schema import ORDER_COLUMNS
from ordermill.sources.delimited import NULL_TOKENS


class SourceFile(NamedTuple):
    path: str
    name: str
    size: int
    reason: str | None
    header: list[str]
    records: list[dict]

    def order_rows(self) -> Iterator[tuple]:
        for row_number, record in enumerate(self.records, start=1):
            yield self.path, row_number, *map(record.get, ORDER_COLUMNS)


def split_records(text: str) -> list[list[str]] | None:
    """Parse pipe-delimited records character by character. Return None on an unclosed quote."""
    records = []
    fields = [""]
    state = "new record"
    pos = 0
    while pos < len(text):
        char = text[pos]
        pair = text[pos : pos + 2]
        pos = pos + 1
        if state == "quoted":
            if pair == '""':
                fields[-1], pos = fields[-1] + '"', pos + 1
            elif char == '"':
                state = "plain"
            else:
                fields[-1] += char
        elif pair == "\r\n":
            continue
        elif char == "\n":
            records += [] if state == "new record" else [fields]
            fields, state = [""], "new record"
        elif char == "|":
            fields, state = [*fields, ""], "new field"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return (
        None
        if state == "quoted"
        else records + ([] if state == "new record" else [fields])
    )


def _read_sheet_records(content: bytes) -> list[list[str]]:
    """Read the first sheet. Supports only the sample workbooks, where styles 1 and 2 are dates."""
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    rows = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"([^>]*)>(?:<is><t[^>]*>|<v>)([^<]*)<'
    for column, row, attributes, text in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"]
    ):
        if 't="s"' in attributes:
            text = shared_strings[int(text)]
        elif re.search('s="[12]"', attributes):
            text = f"{date(1899, 12, 30) + timedelta(int(float(text))):%d-%m-%Y}"
        rows.setdefault(row, {})[column] = html.unescape(text)
    columns = next(iter(rows.values()), {})
    return [[cells.get(column, "") for column in columns] for cells in rows.values()]


def read_source(path: str, name: str, content: bytes) -> SourceFile:
    def make_rejected_file(reason: str) -> SourceFile:
        return SourceFile(path, name.rpartition("/")[2], len(content), reason, [], [])

    try:
        if name.lower().endswith(".xlsx"):
            records = _read_sheet_records(content)
        else:
            records = split_records(content.decode("cp1252"))
    except zipfile.BadZipFile:
        return make_rejected_file("bad_workbook")
    except UnicodeDecodeError:
        return make_rejected_file("bad_encoding")
    if not records:
        return make_rejected_file("unclosed_quote" if records is None else "no_header")
    header = [re.sub("[ -]", "_", cell.strip().lower()) for cell in records[0]]
    if len(set(header)) < len(header):
        return make_rejected_file("duplicate_header")
    if max(map(len, records)) > len(header):
        return make_rejected_file("long_record")
    rows = [
        {
            column: v
            for column, v in zip(header, record, strict=False)
            if v not in NULL_TOKENS
        }
        for record in records[1:]
    ]
    return make_rejected_file("")._replace(reason=None, header=header, records=rows)


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except zipfile.BadZipFile:
        return None


def unrar(content: bytes) -> dict[str, bytes] | None:
    """Extract RAR members. Supports only the sample archives: RAR 4 with no compression."""
    members, offset = {}, 7
    try:
        while offset < len(content):
            block_type, flags, header_size = struct.unpack_from(
                "<2xBHH", content, offset
            )
            data_size = 0
            if block_type == 0x74:
                data_size, checksum, name_size = struct.unpack_from(
                    "<7xI5xI6xH", content, offset
                )
                data = content[offset + header_size :][:data_size]
                if crc32(data) != checksum:
                    return None
                if flags & 0xE0 != 0xE0:
                    members[
                        content[offset + 32 :][:name_size].decode().replace("\\", "/")
                    ] = data
            offset += max(header_size, 7) + data_size
    except struct.error:
        return None
    return members


def read_sources(
    files: dict[str, bytes], open_rar: bool = False
) -> Iterator[SourceFile]:
    extensions = (".csv", ".xlsx")
    extractors = {".zip": unzip, ".rar": unrar if open_rar else None}
    for path, content in files.items():
        if path.lower().endswith(extensions):
            yield read_source(path, path, content)
        elif extract := extractors.get(path[-4:].lower()):
            members = extract(content)
            if members is None:
                yield SourceFile(path, "", len(content), "bad_archive", [], [])
            for name, data in (members or {}).items():
                if name.lower().endswith(extensions):
                    yield read_source(f"{path}!{name}", name, data)


def read_stored_files(data_dir: str) -> dict[str, bytes]:
    rows = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    return {row["file_path"]: row["content"] for row in rows}
