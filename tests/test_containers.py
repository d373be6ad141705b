"""Tests for the ZIP, RAR and XLSX readers. All corrupt inputs are synthetic."""

import io
import sys
import zipfile
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill.sources.archives import UnreadableFileError, zip_members
from ordermill.sources.rar import MissingDecoderError, rar_members
from tests.builders import (
    make_rar4_file,
    make_rar4_member,
    make_rar5_file,
    make_rar5_member,
    text_row,
    make_workbook_file,
    make_zip_file,
)
from tests.plain_readers import split_records
from tests.support import sheet_text


def unzip(content):
    return [(m.name, b"".join(m.chunks())) for m in zip_members(io.BytesIO(content))]


VALID_FILES = [
    (unzip, make_zip_file(("a.csv", "x|y\n" * 9), ("b/", ""))),
    (rar_members, make_rar4_file(make_rar4_member(b"a.csv", b"payload"))),
    (rar_members, make_rar5_file(make_rar5_member("a.csv", b"payload"))),
    (sheet_text, make_workbook_file(text_row("a", "b"))),
]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_zip_keeps_empty_members_and_last_duplicate():
    content = make_zip_file(("a", "old"), ("folder/", ""), ("../up", ""), ("a", "new"))
    assert dict(unzip(content)) == {"a": b"new", "../up": b""}


def test_zip_with_corrupt_member_is_unreadable():
    content = make_zip_file(("a", "sound"), ("b", "payload"), method=zipfile.ZIP_STORED)
    with pytest.raises(UnreadableFileError):
        unzip(content.replace(b"payload", b"paylord"))


def test_encrypted_zip_is_unreadable():
    content = bytearray(make_zip_file(("a", "x")))
    content[content.index(b"PK\x01\x02") + 8] |= 1
    with pytest.raises(UnreadableFileError):
        unzip(bytes(content))


def test_rar4_members():
    content = make_rar4_file(
        make_rar4_member(b"in\\a.csv", b"old"),
        make_rar4_member(b"in", b"", flags=0xE0),
        make_rar4_member("é.txt".encode(), b"", flags=0x200),
        make_rar4_member(
            b"??.csv\0\x04\x6c\x36\xac\x20\x02", b"packed name", flags=0x200
        ),
        make_rar4_member(b"in\\a.csv", b"new"),
    )
    expected = {"in/a.csv": b"new", "é.txt": b"", "ж€.csv": b"packed name"}
    assert dict(rar_members(content)) == expected


def test_rar5_members():
    content = make_rar5_file(
        make_rar5_member("in", b"", is_folder=True), make_rar5_member("in/é.csv", b"x")
    )
    assert dict(rar_members(content)) == {"in/é.csv": b"x"}


@pytest.mark.parametrize(
    "content",
    [
        make_rar4_file(make_rar4_member(b"a", b"payload")).replace(
            b"payload", b"paylord"
        ),
        make_rar4_file(make_rar4_member(b"name", b"x")).replace(b"name", b"nome"),
        make_rar4_file(make_rar4_member(b"a", b"x", flags=0x04, method=0x33)),
        make_rar4_file(make_rar4_member(b"a", b"x", flags=0x02)),
        make_rar4_file(flags=0x80),
        make_rar5_file(make_rar5_member("a", b"payload")).replace(
            b"payload", b"paylord"
        ),
        make_rar5_file(make_rar5_member("a", b"x", extra=b"\x02\x01\x00")),
    ],
)
def test_corrupt_encrypted_or_split_rar_is_unreadable(content):
    with pytest.raises(UnreadableFileError):
        rar_members(content)


def test_compressed_rar_requires_decoder(monkeypatch):
    monkeypatch.setitem(sys.modules, "rarfile", None)
    with pytest.raises(MissingDecoderError, match="install `rarfile`"):
        rar_members(make_rar4_file(make_rar4_member(b"a", b"x", method=0x33)))


def test_compressed_rar_uses_installed_decoder(monkeypatch):
    # Stub the decoder with zipfile, which has the same interface as rarfile.
    def open_archive(source):
        return zipfile.ZipFile(
            type(source)(make_zip_file(("a", "unpacked"), ("b/", "")))
        )

    monkeypatch.setitem(sys.modules, "rarfile", SimpleNamespace(RarFile=open_archive))
    content = make_rar4_file(make_rar4_member(b"a", b"x", method=0x33))
    assert dict(rar_members(content)) == {"a": b"unpacked"}


@pytest.mark.parametrize(
    ("read", "content"), VALID_FILES, ids=["zip", "rar4", "rar5", "xlsx"]
)
def test_file_truncated_at_any_offset_is_unreadable(read, content):
    for size in range(len(content)):
        with pytest.raises(UnreadableFileError):
            read(content[:size])


@given(
    st.sampled_from(VALID_FILES),
    st.integers(0, 10_000),
    st.binary(min_size=1, max_size=4),
)
def test_corruption_raises_only_unreadable_file_error(valid_file, position, noise):
    read, content = valid_file
    offset = position % len(content)
    try:
        list(read(content[:offset] + noise + content[offset + len(noise) :]))
    except UnreadableFileError:
        pass


def test_workbook_preserves_cell_text_and_position():
    rows = f"""
        <row r="1"><c r="B1" s="0"/></row>
        <row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA3"><v>7</v></c></row>
        <row r="4"><c r="A4"><v>9</v></c><c r="AA4"><f>1+1</f><v>2.50</v></c></row>
        <row r="5"><c r="B5" t="str"><f>A1</f><v>a|"b"</v></c><c r="C5" t="e"><v>#N/A</v></c></row>
        <row r="6"/>{text_row("under no header")}"""
    shared_strings = "<si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></si>"
    assert split_records(sheet_text(make_workbook_file(rows, shared_strings))) == [
        [" a ", "rich", "7"],
        ["", "", "2.50"],
        ['a|"b"', "#N/A", ""],
        ["", "", ""],
    ]


@pytest.mark.parametrize(
    ("number_format", "stored", "expected"),
    [
        (14, "45358", "07-03-2024"),
        (22, "45358.99", "07-03-2024"),
        (14, "59", "28-02-1900"),
        (14, "61", "01-03-1900"),
        (14, "1E+30", "1E+30"),
        (r"[$-409]DD\-MMM;@", "45358", "07-03-2024"),
        ("mmmm", "45358", "07-03-2024"),
        (4, "45358", "45358"),
        (20, "0.5", "0.5"),
        ("[h]:mm", "1.5", "1.5"),
        ('0.0 "days";[Red]0\\d', "3", "3"),
    ],
)
def test_only_date_formats_convert_numbers_to_dates(number_format, stored, expected):
    content = make_workbook_file(
        f'<row><c s="1"><v>{stored}</v></c></row>', formats=(number_format,)
    )
    assert sheet_text(content) == f'"{expected}"'


def test_parses_1904_epoch_and_iso_dates():
    row = '<row><c s="1"><v>43896</v></c><c t="d"><v>2024-03-07T10:00:00</v></c></row>'
    content = make_workbook_file(
        row, formats=(14,), settings='<workbookPr date1904="1"/>'
    )
    assert sheet_text(content) == '"07-03-2024"|"07-03-2024"'


def test_reads_all_rows_of_large_sheet():
    texts = [f"line {number}" for number in range(30_000)]
    content = make_workbook_file("".join(map(text_row, texts)))
    assert split_records(sheet_text(content)) == [[text] for text in texts]


def test_empty_string_cells_are_treated_as_blank():
    rows = text_row("", "") + text_row("a", "", "", "b") + text_row("1", "x", "y", "2")
    assert split_records(sheet_text(make_workbook_file(rows))) == [
        ["a", "b"],
        ["1", "2"],
    ]


def test_escaped_characters_are_decoded_once():
    content = make_workbook_file(text_row("a_x000D_b", "_x005F_x0041_", "_xD800_"))
    assert split_records(sheet_text(content)) == [["a\rb", "_x0041_", "_xD800_"]]
