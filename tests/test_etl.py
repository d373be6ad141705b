"""End-to-end ETL tests, covering named queries and the CLI."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill import cli
from ordermill.plans import etl, publish
from ordermill.queries.catalog import load_expected_sql, discover_queries
from ordermill.queries.loads import run_full_etl
from ordermill.schema import STAGING, STATE_MONTH_MART
from ordermill.warehouse import Warehouse
from tests.builders import (
    make_csv_file,
    make_rar4_file,
    make_rar4_member,
    make_raw_line,
    write_files,
    make_zip_file,
)
from tests.support import assert_matches_sql, sheet_text

# Synthetic test data, including the unreadable file.
DELIVERIES = {
    "monday/a.csv": make_csv_file(
        make_raw_line(0), make_raw_line(0, sales="30"), make_raw_line(0, sales="-1")
    ),
    "monday/broken.csv": b'Order ID\n"O9',
    "tuesday/b.zip": make_zip_file(
        ("b.csv", make_csv_file(make_raw_line(0, order_id="O2", postal_code="1234")))
    ),
    "tuesday/c.rar": make_rar4_file(
        make_rar4_member(b"c.csv", make_csv_file(make_raw_line(0, order_id="O3")))
    ),
    **dict.fromkeys(("notes.txt", "old.csv.TXT", "v1.2/README"), b"no orders"),
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def build_sql_over_all_lines(query_name):
    return f"WITH staged_orders AS (FROM lines) FROM ({load_expected_sql(query_name)})"


def test_rerunning_on_same_folder_loads_no_duplicates(spark, tmp_path, warehouse):
    landing_dir = write_files(tmp_path / "landing", DELIVERIES)
    output_dir = tmp_path / "output"
    command = ["run", landing_dir, str(output_dir), "--prefix", warehouse.prefix]
    cli.main([*command, "--skip-rar"])
    mart_rows = spark.table(warehouse.sql_name(STATE_MONTH_MART)).collect()
    assert mart_rows == [("North", "2024-03", 40.0, 4, 10.0, 2.0, 3.0, 0.075, 1)]
    (run_dir,) = (output_dir / "runs").iterdir()
    expected_outputs = {
        "merged",
        "quarantine",
        "analysis",
        "quality_report",
        "judged",
        "dropped",
        "marts",
    }
    assert expected_outputs < {path.name for path in run_dir.iterdir()}
    unopened_counts = spark.read.parquet(str(run_dir / "unopened_files")).collect()
    assert dict(unopened_counts) == {"rar": 1, "txt": 2, "": 1}

    cli.main([*command, "--excel"])
    sheets = [
        sheet_text(path.read_bytes())
        for path in output_dir.glob("runs/*/workbooks/*/*.xlsx")
    ]
    assert all(
        text in "".join(sheets) for text in ("Negative sales", "valid_rows", "c.csv")
    )
    staged_rows = spark.table(warehouse.sql_name(STAGING)).collect()
    assert sorted(row.order_id for row in staged_rows) == ["O1", "O2", "O3"]


def test_etl_is_noop_when_files_have_no_records(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"header.csv": make_csv_file(), "empty.csv": b""}
    )
    assert etl.run_etl(spark, landing_dir, str(tmp_path / "output")) is None
    assert not (tmp_path / "output" / "warehouse").exists()


def test_failed_run_records_error_and_can_be_resumed(
    spark, tmp_path, warehouse, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    landing_dir = write_files(tmp_path / "landing", DELIVERIES)
    output_dir = str(tmp_path / "output")
    target = Warehouse(spark, f"{output_dir}/warehouse", warehouse.prefix)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(publish, "publish_marts", raise_disk_full)
        etl.run_etl(spark, landing_dir, output_dir, target)
    (error_file,) = Path(output_dir).glob("runs/*/error.txt")
    assert "OSError: disk full" in error_file.read_text()

    cli.main(["resume", output_dir, "--prefix", warehouse.prefix])
    assert [row.total_sales for row in target.read(STATE_MONTH_MART).collect()] == [
        50.0
    ]


def test_named_queries_can_be_listed_and_saved(spark, tmp_path, awkward_folder, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *discover_queries()
    ]
    output_dir = str(tmp_path / "saved")
    cli.main(["query", "fact_orphan_keys", awkward_folder, "--save", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), "fact_orphan_keys", awkward_folder
    )
