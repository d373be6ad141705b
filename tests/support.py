"""Test helpers for comparing results with expected rows and reference SQL."""

import csv
import io
import json
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from ordermill.queries.catalog import load_expected_sql
from ordermill.sources.workbook import read_workbook_as_text


def get_sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run `sql` in DuckDB, with the Parquet tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection.execute(sql)


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values so rounding errors can't affect the order."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(tuples, key=lambda row: repr(sort_key(row)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_sql(load_expected_sql(query_name), data_dir)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df, expected.fetchall())


def read_csv_folder(folder: str | Path) -> list[dict[str, str]]:
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_report(run, name: str) -> dict:
    return json.loads(Path(run.location(f"{name}.json")).read_text())


def sheet_text(workbook: bytes) -> str:
    return read_workbook_as_text(io.BytesIO(workbook))
