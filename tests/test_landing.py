"""Tests for reading and merging landing files. All malformed inputs here are synthetic."""

import tracemalloc
from collections import Counter
from hashlib import sha256
from importlib.util import find_spec
from itertools import chain, repeat
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ordermill.plans import ingest
from ordermill.queries import ingest as queries
from ordermill.queries.streams import stream_landing_ingest
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources import archives, landing
from ordermill.sources.delimited import RECORDS_PER_BLOCK, parse_delimited_text
from ordermill.sources.folders import list_folder
from ordermill.streaming.loads import IngestStore, ingest_folder
from tests.builders import (
    make_landing_df,
    make_rar4_file,
    make_rar4_member,
    text_row,
    make_workbook_file,
    write_files,
    make_zip_file,
)
from tests.plain_readers import read_sources, read_stored_files, unzip
from tests.support import assert_same_rows, read_report, get_sample_dir

MALFORMED_FILES = {
    "empty.csv": (b"", "no_header"),
    "blank.csv": (b"\r\n\n", "no_header"),
    "byte.csv": (b'a|a\n"\x81', "bad_encoding"),
    "quote.csv": (b'a|a\n1|2|3\n"x', "unclosed_quote"),
    "names.csv": (b"Row ID| row-id\n1|2|3", "duplicate_header"),
    "long.CSV": (b"a|b\n1|2|\n", "long_record"),
    "cut.zip": (make_zip_file(("a.csv", "a\n1"))[:-9], "bad_archive"),
    "text.xlsx": (b"a|b", "bad_workbook"),
    "bare.xlsx": (make_workbook_file(""), "no_header"),
    "names.xlsx": (make_workbook_file(text_row("Sales", "sales ")), "duplicate_header"),
}


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="module")
def sample_sources(sample):
    return list(read_sources(read_stored_files(sample)))


def assert_merged_matches_sources(merged_df, sources):
    expected = [
        (*row, source.name) for source in sorted(sources) for row in source.order_rows()
    ]
    rows = merged_df.orderBy("ingest_ord").collect()
    columns = ("source_path", "record_no", *ORDER_COLUMNS, "source_file")
    assert [tuple(map(row.asDict().get, columns)) for row in rows] == expected
    assert len({row.ingest_ord for row in rows}) == len(rows)


def test_sample_merge(spark, sample, sample_sources):
    assert_merged_matches_sources(
        queries.merge_landing_files(spark, sample), sample_sources
    )


@pytest.mark.parametrize(
    ("query", "ending"),
    [(queries.read_pipe_csv, ".csv"), (queries.read_xlsx_orders, ".xlsx")],
)
def test_sample_files_by_extension(spark, sample, sample_sources, query, ending):
    matching_sources = [
        s
        for s in sample_sources
        if s.path.lower().endswith(ending) and "!" not in s.path
    ]
    assert_same_rows(
        query(spark, sample), [row for s in matching_sources for row in s.order_rows()]
    )


def test_sample_quarantine(spark, sample, sample_sources):
    expected = [(s.path, s.reason, s.size) for s in sample_sources if s.reason]
    assert_same_rows(queries.quarantine_bad_files(spark, sample), expected)


def test_sample_header_drift_report(spark, sample, sample_sources):
    file_counts, record_counts = Counter(), Counter()
    for source in sample_sources:
        file_counts[tuple(source.header)] += not source.reason
        record_counts[tuple(source.header)] += len(source.records)
    expected = [
        (
            "|".join(header),
            count,
            record_counts[header],
            "|".join(name for name in ORDER_COLUMNS if name not in header),
            "|".join(name for name in header if name not in ORDER_COLUMNS),
            [n for n in header if n in ORDER_COLUMNS]
            != [n for n in ORDER_COLUMNS if n in header],
        )
        for header, count in (+file_counts).items()
    ]
    assert_same_rows(queries.header_drift_report(spark, sample), expected)


def test_sample_ledger(spark, sample, sample_sources):
    expected = [
        (
            s.path,
            "quarantined" if s.reason else "loaded",
            s.reason,
            len(s.records),
            len({record["order_id"] for record in s.records if "order_id" in record}),
        )
        for s in sample_sources
    ]
    assert_same_rows(stream_landing_ingest(spark, sample), expected)


def test_sample_zip_members(spark, sample):
    expected = [
        (path, name, len(data), sha256(data).hexdigest())
        for path, content in read_stored_files(sample).items()
        if path.lower().endswith(".zip")
        for name, data in (unzip(content) or {}).items()
    ]
    assert_same_rows(queries.extract_zip_archives(spark, sample), expected)


def test_sample_rar_members_match_stored_bytes_and_are_merged_on_request(spark, sample):
    files, members = read_stored_files(sample), {}
    for path, name, size, digest in queries.extract_rar_archives(
        spark, sample
    ).collect():
        data = files[path].partition(name.replace("/", "\\").encode())[2][:size]
        assert sha256(data).hexdigest() == digest
        members[f"{path}!{name}"] = data
    assert members
    expected = [
        row for source in read_sources(files | members) for row in source.order_rows()
    ]
    merged_df = queries.merge_all_deliveries(spark, sample)
    assert_same_rows(merged_df.drop("source_file", "ingest_ord"), expected)


def test_random_csv_parsing_matches_reference_reader(spark, run):
    rng = Random(3)
    tokens = [
        '"',
        '"',
        '""',
        "|",
        "|",
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "N/A",
        "€",
        "\\",
        "\0",
        "…",
    ]
    headers = [
        "Sales|City| Order-ID\n",
        '"SALES"|"ci"ty|\xa0state\t|x\r\n',
        "\nsales\n",
        "",
    ]
    files = {
        f"{n}.csv": (
            rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(14)))
        ).encode("cp1252")
        for n in range(4000)
    }
    sources = list(read_sources(files))
    assert_merged_matches_sources(
        ingest.merge_files(make_landing_df(spark, files), run), sources
    )
    quarantine_df = spark.read.parquet(run.location("quarantine")).select(
        "source_path", "reason"
    )
    assert_same_rows(quarantine_df, [(s.path, s.reason) for s in sources if s.reason])


def test_quarantines_malformed_files_with_first_error_and_merges_valid_files(
    spark, run, capsys
):
    files = {path: content for path, (content, _) in MALFORMED_FILES.items()}
    files["mixed.zip"] = make_zip_file(
        ("in/bad.csv", b"\x9d"), ("in/good.csv", "Order ID\nO1")
    )
    merged_df = ingest.merge_files(make_landing_df(spark, files), run)

    assert_same_rows(
        merged_df.select("source_path", "source_file", "order_id"),
        [("mixed.zip!in/good.csv", "good.csv", "O1")],
    )
    expected = [
        (path, reason, len(data), 0, data)
        for path, (data, reason) in MALFORMED_FILES.items()
    ]
    expected.append(("mixed.zip!in/bad.csv", "bad_encoding", 1, 0, b"\x9d"))
    assert_same_rows(spark.read.parquet(run.location("quarantine")), expected)
    report = read_report(run, "merge")
    assert report.pop("unopened_rar_files") == 0
    assert report == {"readable_sources": 1, "quarantined_sources": 11, "records": 1}
    assert "good.csv" in capsys.readouterr().out


def test_unknown_and_bom_prefixed_headers_map_to_extra_columns(spark, run):
    files = {
        "a.csv": b"\xef\xbb\xbfRow ID|Sales|Gift Note\n1|2|hi\n3|4\n",
        "b.csv": b"Sales\n5",
    }
    rows = (
        ingest.merge_files(make_landing_df(spark, files), run)
        .orderBy("ingest_ord")
        .collect()
    )
    assert [(row.row_id, row.sales, row.extra_columns) for row in rows] == [
        (None, "2", {"ï»¿row_id": "1", "gift_note": "hi"}),
        (None, "4", {"ï»¿row_id": "3", "gift_note": None}),
        (None, "5", None),
    ]


def test_records_are_numbered_across_blocks_and_long_fields_are_preserved(spark, run):
    record_counts = [
        0,
        RECORDS_PER_BLOCK - 1,
        RECORDS_PER_BLOCK,
        RECORDS_PER_BLOCK + 1,
        20_000,
    ]
    files = {
        f"{n}.csv": "\n".join(["row_id", *map(str, range(n))]).encode()
        for n in record_counts
    }
    files["long.csv"] = b'city\n"' + b'a""|\n' * 100_000 + b'"'
    merged_df = ingest.merge_files(make_landing_df(spark, files), run)
    assert_merged_matches_sources(merged_df, list(read_sources(files)))


def test_merge_skips_nested_archives_and_unsupported_extensions(spark, run):
    nested_zip = make_zip_file(("deep.csv", "sales\n1"))
    files = {
        "a.zip": make_zip_file(("inner.zip", nested_zip)),
        "a.rar": make_rar4_file(make_rar4_member(b"a.csv", b"sales\n1")),
        "a.csv.tmp": b"sales\n1",
        "a_csv": b"sales\n1",
    }
    assert ingest.merge_files(make_landing_df(spark, files), run).isEmpty()
    assert read_report(run, "merge")["unopened_rar_files"] == 1


# Synthetic test data, including the unreadable files.
FILES_WITH_SPECIAL_NAMES = {
    "a b/c+d/100%.CSV": b"sales\n1",
    "_b.csv": b"sales\n2",
    "_late/c.csv": b"sales\n3",
    ".d.csv": b"sales\n4",
    ".cache/deep/er/e.zip": make_zip_file(("_f.csv", "sales\n5")),
    "g.xlsx": make_workbook_file(text_row("sales") + text_row("6")),
    "day=1/empty one.csv": b"",
    "x.zip": b"x",
    "y.txt": b"y",
}


def test_folder_stream_and_table_ingestion_are_consistent(spark, tmp_path, next_run):
    landing_dir = write_files(tmp_path / "in box", FILES_WITH_SPECIAL_NAMES)
    with open(f"{landing_dir}/backup.tar", "wb") as sparse_file:
        sparse_file.truncate(2 << 30)
    table_df = make_landing_df(spark, FILES_WITH_SPECIAL_NAMES)
    listing_df = list_folder(spark, landing_dir)
    assert_same_rows(
        landing.list_deliveries(listing_df)
        .where("modified_at IS NOT NULL")
        .drop("modified_at"),
        landing.list_deliveries(table_df).drop("modified_at"),
    )

    stores = [IngestStore(spark, str(tmp_path / "from table"))]
    stores[0].ingest(table_df, 0)
    ledger_df = ingest_folder(spark, landing_dir, str(tmp_path / "watched")).finish()
    stores.append(IngestStore(spark, str(tmp_path / "watched")))
    assert_same_rows(ledger_df, stores[0].ledger.read_all())

    merged_df = ingest.merge_files(listing_df, run := next_run())
    for lines_df in (merged_df, *(store.merged.read_all() for store in stores)):
        assert sorted(row.sales for row in lines_df.collect()) == list("123456")
    for path in (
        run.location("quarantine"),
        *(store.quarantine.locations()[0] for store in stores),
    ):
        assert_same_rows(
            spark.read.parquet(path).select("source_path", "reason", "content"),
            [("day=1/empty one.csv", "no_header", b""), ("x.zip", "bad_archive", b"x")],
        )


@given(st.text('ab|"\r\n', max_size=40), st.integers(1, 7))
def test_parsing_is_independent_of_chunk_size(text, chunk_size):
    def parse_chunks(chunks):
        parsed = parse_delimited_text(lambda: chunks)
        return parsed._replace(records=list(parsed.records))

    assert parse_chunks(
        [text[i : i + chunk_size] for i in range(0, len(text), chunk_size)]
    ) == parse_chunks([text])


def test_detects_unclosed_quote_without_buffering_input():
    tracemalloc.start()
    parsed = parse_delimited_text(
        lambda: chain(['city\n"'], repeat("no end\n" * 1000, 2000))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert parsed.reason == "unclosed_quote" and peak_bytes < 200_000


def test_small_chunks_preserve_rows_and_quarantine_output(spark, run, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 3)
    quoted_csv = b'"Ci\r\nty"|city\r\n1|"a\n""|\r\nb"\n\n2|c'
    malformed_files = {path: content for path, (content, _) in MALFORMED_FILES.items()}
    valid_files = {
        "quoted.csv": quoted_csv,
        "quoted.zip": make_zip_file(("quoted.csv", quoted_csv)),
    }
    merged_df = ingest.merge_files(
        make_landing_df(spark, malformed_files | valid_files), run
    )
    assert_merged_matches_sources(merged_df, list(read_sources(valid_files)))
    quarantined = {}
    for part in (
        spark.read.parquet(run.location("quarantine")).orderBy("part_no").collect()
    ):
        assert len(part.content) <= 3
        quarantined[part.source_path] = (
            quarantined.get(part.source_path, [b""])[0] + part.content,
            part.reason,
        )
    assert quarantined == MALFORMED_FILES


def test_extracts_members_per_archive_and_reports_unreadable_archives(spark, run):
    files = {
        "a.zip": make_zip_file(("../x", "1")),
        "b.ZIP": make_zip_file(("../x", "2")),
        "c.zip": b"junk",
    }
    members_df = ingest.extract_archives(make_landing_df(spark, files), "zip", run)
    members_df = members_df.select("archive_path", "member_name", "content")
    assert_same_rows(members_df, [("a.zip", "../x", b"1"), ("b.ZIP", "../x", b"2")])
    unreadable_df = spark.read.parquet(run.location("unreadable_zip_archives"))
    assert [row.archive_path for row in unreadable_df.collect()] == ["c.zip"]


def test_valid_compressed_rar_without_decoder_fails_job(spark, run):
    if find_spec("rarfile"):
        pytest.skip("a RAR decoder is installed")
    files = {
        "packed.rar": make_rar4_file(make_rar4_member(b"a.csv", b"x", method=0x33))
    }
    with pytest.raises(PythonException, match="packed.rar has compressed RAR members"):
        ingest.extract_archives(make_landing_df(spark, files), "rar", run)
