"""Convert the first worksheet of an Excel workbook to pipe-delimited text on executors.

This lets workbooks use the same parser, header rules and null tokens as CSV files.
"""

import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree

from ordermill.sources.archives import ZIP_ERRORS, UnreadableFileError

# IDs of the built-in date formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    52,
    53,
    54,
    57,
    58,
}

# Quoted, escaped and bracketed parts of a number format, whose letters are not date fields.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')

# OOXML escapes for characters that XML can't store, such as _x000D_ for a carriage return.
_ESCAPE = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def read_workbook_as_text(stream: BinaryIO) -> str:
    """The header and data rows as quoted, pipe-delimited lines, without cells under no header."""
    try:
        with zipfile.ZipFile(stream) as package:
            lines, columns = [], None
            for cells in _Workbook(package).rows():
                columns = columns or sorted(cells)
                values = (
                    cells.get(column, "").replace('"', '""') for column in columns
                )
                lines.append('"' + '"|"'.join(values) + '"')
    except (*ZIP_ERRORS, ElementTree.ParseError, LookupError) as error:
        raise UnreadableFileError(f"bad workbook: {error}") from error
    return "\n".join(lines)


def iter_sheet_rows(stream: BinaryIO) -> Iterator[dict[int, str | Decimal]]:
    """Yield each row's values by column number, including empty rows. Dates stay serial numbers."""
    with zipfile.ZipFile(stream) as package:
        yield from _Workbook(package).values()


def _is_date_format(format_code: str) -> bool:
    fields = set(_FORMAT_LITERALS.sub("", format_code.lower()))
    return bool(fields & {"d", "y"}) or ("m" in fields and not fields & {"h", "s"})


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _format_date(value: date) -> str:
    return f"{value.day:02d}-{value.month:02d}-{value.year:04d}"


class _Workbook:
    """A minimal XLSX reader that loads only the parts needed to read the first worksheet."""

    def __init__(self, package: zipfile.ZipFile):
        self.package = package
        path = next(
            iter(self._related("", "officeDocument").values()), "xl/workbook.xml"
        )
        root = self._parse(path)
        self.namespace = root.tag.removesuffix("workbook")
        sheet_paths = self._related(path, "worksheet")
        sheet_rel_ids = [
            value
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id") and value in sheet_paths
        ]
        self.sheet = sheet_paths[sheet_rel_ids[0]]
        self.counts_from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        self.shared_texts = [
            self._rich_text(item)
            for part in self._parts(path, "sharedStrings")
            for item in self._stream(part, "si")
        ]
        self.date_styles = {
            s for part in self._parts(path, "styles") for s in self._dated(part)
        }

    def rows(self) -> Iterator[dict[int, str]]:
        """Return each row's cell text by column number, skipping empty cells and empty rows."""
        return filter(None, self._filled_cells(self._text))

    def values(self) -> Iterator[dict[int, str | Decimal]]:
        return self._filled_cells(self._number_or_text)

    def _filled_cells(
        self, parse_cell: Callable[[ElementTree.Element], object]
    ) -> Iterator[dict]:
        for row in self._stream(self.sheet, "row"):
            cells, column = {}, 0
            for cell in row.findall(f"{self.namespace}c"):
                column = _column_number(cell.get("r", "")) or column + 1
                if (value := parse_cell(cell)) != "":
                    cells[column] = value
            yield cells

    def _number_or_text(self, cell: ElementTree.Element) -> str | Decimal:
        raw_number = cell.get("t", "n") == "n" and cell.findtext(f"{self.namespace}v")
        return Decimal(raw_number) if raw_number else self._text(cell)

    def _text(self, cell: ElementTree.Element) -> str:
        text = self._cell_text(cell) or ""
        return _unescape(text) if "_x" in text else text

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.namespace}v")
        if (
            cell_type == "inlineStr"
            and (inline := cell.find(f"{self.namespace}is")) is not None
        ):
            return self._rich_text(inline)
        if not raw_value:
            return None
        if cell_type == "s":
            return self.shared_texts[int(raw_value)]
        try:
            if cell_type == "d":
                return _format_date(date.fromisoformat(raw_value.partition("T")[0]))
            if cell_type == "n" and cell.get("s", "0") in self.date_styles:
                return _format_date(self._day(float(raw_value)))
        except (ValueError, OverflowError):
            return raw_value
        return raw_value

    def _day(self, serial: float) -> date:
        if self.counts_from_1904:
            return date(1904, 1, 1) + timedelta(days=serial // 1)
        # Excel incorrectly treats 1900 as a leap year, so serials below 60 need a one-day offset.
        return date(1899, 12, 31 if 0 < serial < 60 else 30) + timedelta(
            days=serial // 1
        )

    def _rich_text(self, item: ElementTree.Element) -> str:
        if (plain_text := item.findtext(f"{self.namespace}t")) is not None and len(
            item
        ) == 1:
            return plain_text
        runs = (item, *item.findall(f"{self.namespace}r"))
        return "".join(run.findtext(f"{self.namespace}t", "") for run in runs)

    def _dated(self, styles_part: str) -> Iterator[str]:
        """Yield the indices of the cell styles that use a date format."""
        styles = self._parse(styles_part)
        is_date = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
        for custom_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            is_date[custom_fmt.get("numFmtId")] = _is_date_format(
                custom_fmt.get("formatCode", "")
            )
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
            if is_date.get(style.get("numFmtId")):
                yield str(index)

    def _parts(self, workbook_path: str, rel_type: str) -> list[str]:
        """Return the workbook's part paths for `rel_type`, falling back to the default path."""
        default_paths = {f"xl/{rel_type}.xml"}.intersection(self.package.namelist())
        return list(self._related(workbook_path, rel_type).values() or default_paths)

    def _related(self, part: str, rel_type: str) -> dict[str, str]:
        """Map relationship IDs to target paths for the `rel_type` relationships of `part`."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        if rels_path not in self.package.namelist():
            return {}
        targets = {
            rel.attrib["Id"]: posixpath.join("/", folder, rel.attrib["Target"])
            for rel in self._parse(rels_path)
            if rel.get("Type", "").endswith(f"/{rel_type}")
        }
        return {
            rel_id: posixpath.normpath(target).lstrip("/")
            for rel_id, target in targets.items()
        }

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.package.read(part))

    def _stream(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """Yield the elements matching `tag` without loading the full XML tree into memory."""
        qualified_tag = self.namespace + tag
        with self.package.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()
