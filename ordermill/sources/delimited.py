"""Parse pipe-delimited text, matching columns by header name.

Spark's CSV reader is unsuitable here: it maps the columns of all files by position, can't read
inside archives, and can't reject a file as a whole. Instead, the task that opens a file finds only
the header and record boundaries (`parse_delimited_text`). Records are emitted in small blocks that
each include the header, and Spark splits, aligns and cleans the fields downstream
(`explode_records`).
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.functions.sql import literal, named_columns
from ordermill.schema import ORDER_COLUMNS

RECORDS_PER_BLOCK = 256

# Values that senders use to represent null. A token must match the entire field.
NULL_TOKENS = (
    "",
    " ",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A field is an optional quoted part followed by plain text, in which quotes and a bare CR are
# literal. The quantifiers are possessive, so matching takes linear time and no backtracking stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^|\r\n]++|\r(?!\n))*+'

# The same grammar without stopping at each delimiter: quoting only opens at the start of a field.
_QUOTED_PART = re.compile(rf'"(?<![^|\n]"){_QUOTED_CONTENT}"')
_RECORD_SEGMENT = rf'(?:[^"\r\n]++|{_QUOTED_PART.pattern}|(?<=[^|\n])"|\r(?!\n))'
_RECORD = re.compile(rf"{_RECORD_SEGMENT}++(?=\r?\n|\Z)")
_UP_TO_OPEN_QUOTE = re.compile(rf'{_RECORD_SEGMENT}*+"')

# An unclosed quote turns the rest of the input into one final, malformed record.
_NEXT_RECORD = re.compile(rf"(?:\r?\n)*+({_RECORD.pattern}|.*)", re.DOTALL)

ORDER_COLUMN_ARRAY = f"array({', '.join(map(literal, ORDER_COLUMNS))})"


class ParsedText(NamedTuple):
    """A parse result: the normalized header and unsplit data records, or a rejection `reason`."""

    reason: str | None = None
    header: Sequence[str] = ()
    record_count: int = 0
    records: Iterable[str] = ()


def parse_delimited_text(read_chunks: Callable[[], Iterable[str]]) -> ParsedText:
    """Validate the structure of the text from `read_chunks` and return its header and records.

    The text is accepted or rejected as a whole, so it is read twice: once for validation, then
    lazily as records are consumed. Only one chunk and one record are held in memory at a time.
    """
    record = None
    record_count = 0
    header_width = 0
    has_extra_fields = False
    for record_count, record in enumerate(_iter_records(read_chunks(), outline=True)):
        if record.count("|") >= header_width:
            field_count = _QUOTED_PART.sub("", record).count("|") + 1
            header_width = header_width if record_count else field_count
            has_extra_fields |= field_count > header_width
    if record is None:
        return ParsedText("no_header")
    if not _RECORD.fullmatch(record):
        return ParsedText("unclosed_quote")
    records = _iter_records(read_chunks())
    header = [
        _normalize_column_name(cell)
        for cell in re.findall(rf"({_FIELD})\|", next(records) + "|")
    ]
    if len(set(header)) < len(header):
        return ParsedText("duplicate_header")
    return (
        ParsedText("long_record")
        if has_extra_fields
        else ParsedText(None, header, record_count, records)
    )


def _iter_records(chunks: Iterable[str], outline: bool = False) -> Iterator[str]:
    """Yield records, skipping empty lines. If `outline` is set, some quoted text may be dropped.

    Dropping it bounds memory use when an unclosed quote extends to the end of the input.
    """
    remainder = ""
    for chunk in chunks:
        lines, line_break, remainder = (remainder + chunk).rpartition("\n")
        records = list(filter(None, _NEXT_RECORD.findall(lines + line_break)))
        if records and records[-1].endswith("\n"):
            partial_record = records.pop()
            remainder = (
                _UP_TO_OPEN_QUOTE.match(partial_record)[0]
                if outline
                else partial_record
            ) + remainder
        yield from records
    yield from filter(None, _NEXT_RECORD.findall(remainder))


def _normalize_column_name(cell: str) -> str:
    if quoted := _QUOTED_PART.match(cell):
        cell = quoted[0][1:-1].replace('""', '"') + cell[quoted.end() :]
    return re.sub("[ -]", "_", cell.strip().lower())


def _split_fields_sql(record_col: str) -> str:
    """Build SQL to split and unquote a record's fields, with a fast path when it has no quotes."""
    pattern = rf"""r'(?s)^"({_QUOTED_CONTENT})"(.*)'"""
    quoted, suffix = (f"regexp_extract(cell, {pattern}, {group})" for group in (1, 2))
    unquoted = (
        f"""IF(startswith(cell, '"'), replace({quoted}, '""', '"') || {suffix}, cell)"""
    )
    cells = rf"regexp_extract_all({record_col} || '|', r'\G({_FIELD})\|')"
    return rf"""IF(
        contains({record_col}, '"'), transform({cells}, cell -> {unquoted}), split({record_col}, r'\|'))"""


def explode_records(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return a row per record: `passthrough_cols`, `record_no`, order columns and `extra_columns`.

    All parsed values are strings. Missing columns, missing trailing fields and null tokens become
    null. Unknown columns are collected in the `extra_columns` map, so the output schema is fixed.
    """
    layout_cols = named_columns(
        places=f"transform({ORDER_COLUMN_ARRAY}, name -> int(array_position(header, name)) - 1)",
        extras=f"array_except(header, {ORDER_COLUMN_ARRAY})",
    )
    nullify_expr = f"IF(value IN ({', '.join(map(literal, NULL_TOKENS))}), NULL, value)"
    column_exprs = {
        column: f"get(fields, places[{i}])" for i, column in enumerate(ORDER_COLUMNS)
    }
    extra_value_expr = "get(fields, int(array_position(header, name)) - 1)"
    extra_map_expr = (
        f"map_from_arrays(extras, transform(extras, name -> {extra_value_expr}))"
    )
    return (
        blocks.select(*passthrough_cols, "header", "block_no", "records", *layout_cols)
        .selectExpr("*", "posexplode(records) AS (offset, record)")
        .selectExpr(
            "*",
            f"transform({_split_fields_sql('record')}, value -> {nullify_expr}) AS fields",
        )
        .select(
            *passthrough_cols,
            *named_columns(record_no=f"block_no * {RECORDS_PER_BLOCK}L + offset + 1"),
            *named_columns(
                column_exprs,
                extra_columns=f"IF(size(extras) = 0, NULL, {extra_map_expr})",
            ),
        )
    )
