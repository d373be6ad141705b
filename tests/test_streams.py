"""Streaming tests with incremental input, restarts and micro-batch replay."""

import os
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermill.operators.cleaning import clean_lines
from ordermill.operators.marts import denormalize_facts
from ordermill.plans import load
from ordermill.queries.streams import stream_state_month_mart
from ordermill.queries.workspace import new_warehouse
from ordermill.schema import (
    CUSTOMERS,
    FACTS,
    LANDING_FILES_DDL,
    GEOGRAPHIES,
    RAW_LINES_DDL,
    STAGING,
)
from ordermill.sources.tables import DataFolder
from ordermill.storage import NumberedFolders
from ordermill.streaming import loads, marts, quality, sinks
from ordermill.warehouse import Warehouse
from tests.builders import (
    make_arrow_table,
    make_csv_file,
    make_file_rows,
    make_df,
    make_raw_line,
    write_files,
    make_zip_file,
)
from tests.plans import plans_run, create_session_with_conf
from tests.support import assert_matches_sql, assert_same_rows

# Query name -> (stream builder, required dimension). Only fact streams need a dimension.
STREAMS = {
    "stream_defects_by_day": (quality.defects_by_day, None),
    "stream_keep_highest_sales": (quality.highest_sales, None),
    "stream_quality_report": (quality.quality_by_file, None),
    "stream_state_month_mart": (marts.state_month_mart, GEOGRAPHIES),
    "stream_best_customers": (marts.best_customers_mart, CUSTOMERS),
}


def run_stream_with_failure(
    monkeypatch, target, method_name, start_stream, should_fail=lambda *_: True
):
    """Run a stream, injecting a failure after `method_name` writes but before the batch commits."""
    original = getattr(target, method_name)

    def write_then_fail(*args):
        result = original(*args)
        if should_fail(*args):
            raise OSError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target, method_name, write_then_fail)
        start_stream().finish()


def is_write_to(table: str):
    return lambda folders, *_: folders.path.endswith(table)


def write_delivery(rows, folder: Path, index: int):
    folder.mkdir(exist_ok=True)
    pq.write_table(rows, folder / f"delivery-{index}.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_matches_batch_result(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    def start_stream():
        source = DataFolder(spark, str(tmp_path))
        output_dir = str(tmp_path / "stream")
        if dimension is None:
            return build_stream(source.raw_line_stream(), output_dir)
        return build_stream(
            source.fact_stream(),
            DataFolder(spark, awkward_folder).read(dimension),
            output_dir,
        )

    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    build_stream, dimension = STREAMS[name]
    table = "fact_sales_order.parquet" if dimension else "order_lines_raw.parquet"
    rows = pq.read_table(f"{awkward_folder}/{table}")
    for index in range(4):
        write_delivery(rows[index::4], tmp_path / table, index)
        if index == 1:
            run_stream_with_failure(monkeypatch, NumberedFolders, "write", start_stream)
        result_df = start_stream().finish()
        assert not result_df.isEmpty()
    assert_matches_sql(result_df, name, awkward_folder)
    assert_matches_sql(start_stream().finish(), name, awkward_folder)
    assert (
        "RocksDB" in (tmp_path / "stream" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_streaming_load_matches_sequential_batch_loads(
    spark, awkward_folder, tmp_path, warehouse, next_run, monkeypatch
):
    def start_stream():
        source_df = DataFolder(spark, str(tmp_path)).raw_batch_stream()
        return loads.load_batches(source_df, warehouse, str(tmp_path / "stream"))

    rows = pq.read_table(f"{awkward_folder}/order_lines_raw.parquet")
    source_dir = tmp_path / "order_lines_raw.parquet"
    write_delivery(rows.filter(pc.field("batch_seq") < 5), source_dir, 0)
    run_stream_with_failure(
        monkeypatch,
        Warehouse,
        "append",
        start_stream,
        lambda _, table, __: table.layer == "dwh",
    )
    start_stream().finish()
    write_delivery(rows.filter(pc.field("batch_seq") >= 2), source_dir, 1)
    start_stream().finish()

    batch_warehouse = new_warehouse(next_run()).create()
    for batch_seq in (1, 2, 5):
        batch_df = (
            DataFolder(spark, awkward_folder)
            .raw_lines()
            .where(f"batch_seq = {batch_seq}")
        )
        load.load_batch(clean_lines(batch_df), batch_warehouse, next_run())
    assert_same_rows(warehouse.read(STAGING), batch_warehouse.read(STAGING))
    assert_same_rows(
        *(
            denormalize_facts(w.star()).drop("product_sk")
            for w in (warehouse, batch_warehouse)
        )
    )


def test_each_landing_file_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    def start_stream():
        return loads.ingest_folder(spark, landing_dir, str(tmp_path / "stream"))

    # Synthetic test data, including the corrupt archive.
    orders_csv = make_csv_file(
        make_raw_line(0), make_raw_line(0), make_raw_line(0, order_id=None)
    )
    landing_dir = write_files(
        tmp_path / "in box", {"a.csv": orders_csv, "bad.zip": b"junk", "a.txt": b"x"}
    )
    for table in ("arrivals", "merged"):
        run_stream_with_failure(
            monkeypatch, NumberedFolders, "write", start_stream, is_write_to(table)
        )
    start_stream().finish()
    write_files(
        Path(landing_dir),
        {
            "late/b.zip": make_zip_file(
                ("a.csv", orders_csv), ("c.csv", make_csv_file())
            )
        },
    )
    os.utime(f"{landing_dir}/late/b.zip", (1, 1))

    assert_same_rows(
        start_stream().finish(),
        [
            ("a.csv", "loaded", None, 3, 1),
            ("bad.zip", "quarantined", "bad_archive", 0, 0),
            ("late/b.zip!a.csv", "loaded", None, 3, 1),
            ("late/b.zip!c.csv", "loaded", None, 0, 0),
        ],
    )
    merged_df = loads.read_ingested_lines(spark, str(tmp_path / "stream"))
    assert [row.batch_seq for row in merged_df.orderBy("ingest_ord").collect()] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert [row.batch_seq for row in clean_lines(merged_df, "batch_seq").collect()] == [
        0,
        0,
    ]
    assert [
        row.batch_seq for row in merged_df.where("year(received_at) <= 1970").collect()
    ] == [1] * 3


def test_state_month_mart_matches_sql_above_broadcast_threshold(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(marts, "MAX_BROADCAST_PLACES", 0)
    mart_df = stream_state_month_mart(spark, awkward_folder)
    assert_matches_sql(mart_df, "stream_state_month_mart", awkward_folder)


def create_micro_batch_stream(spark, tmp_path, table, ddl, batches):
    """Create a file stream that reads each item in `batches` as a separate micro-batch."""
    for index, rows in enumerate(batches):
        write_delivery(make_arrow_table(table, rows), tmp_path / "feed", index)
        os.utime(tmp_path / "feed" / f"delivery-{index}.parquet", (index, index))
    session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "2"})
    reader = session.readStream.schema(ddl).option("maxFilesPerTrigger", 1)
    return reader.parquet(str(tmp_path / "feed"))


def count_history_scans(plans):
    """Count the query plans that scan more than one of a stream's numbered folders at once."""
    return sum(
        bool(re.search(r"Location: .*/stream/.* entries\]", plan)) for plan in plans
    )


def test_file_ingestion_does_not_scan_history(spark, tmp_path):
    batches = [
        make_file_rows({f"{n}.csv": make_csv_file(make_raw_line(0))}) for n in range(10)
    ]
    files_df = create_micro_batch_stream(
        spark, tmp_path, "landing_files", LANDING_FILES_DDL, batches
    )
    with plans_run(spark) as plans:
        loads.ingest_files(files_df, str(tmp_path / "stream")).finish()
    assert count_history_scans(plans) == 0
    merged_rows = (
        loads.read_ingested_lines(spark, str(tmp_path / "stream"))
        .orderBy("ingest_ord")
        .collect()
    )
    assert [(row.ingest_ord, row.batch_seq) for row in merged_rows] == [
        (n, n) for n in range(10)
    ]


def test_quality_report_scans_history_only_when_key_is_superseded_again(
    spark, tmp_path
):
    batches = [
        [make_raw_line(100 + n, order_id=f"O{n}", source_file=f"{n}")]
        for n in range(10)
    ]
    batches[4].append(make_raw_line(50, order_id="O0", source_file="4"))
    batches[8].append(make_raw_line(10, order_id="O0", source_file="8"))
    batches[9].append(make_raw_line(20, order_id="O0", source_file="9"))
    lines_df = create_micro_batch_stream(
        spark, tmp_path, "order_lines_raw", RAW_LINES_DDL, batches
    )
    with plans_run(spark) as plans:
        report_df = quality.quality_by_file(lines_df, str(tmp_path / "stream")).finish()
    assert count_history_scans(plans) == 1
    expected = {f"{n}": (1, 1, 0, 0) for n in range(10)}
    expected |= {
        "0": (1, 0, 1, 0),
        "4": (2, 1, 1, 0),
        "8": (2, 2, 0, 0),
        "9": (2, 1, 1, 0),
    }
    assert {row[0]: row[1:] for row in report_df.collect()} == expected


def test_best_customers_rescans_totals_only_when_shortlist_is_exhausted(
    spark, tmp_path, monkeypatch
):
    def make_sales_rows(amounts):
        return [
            {"customer_sk": key, "sales": Decimal(amount)}
            for key, amount in amounts.items()
        ]

    monkeypatch.setattr(marts, "SHORTLIST_RANKS", 12)
    customer_rows = [
        {"customer_sk": key, "customer_id": f"C{key % 30}"} for key in range(31)
    ]
    batches = [
        make_sales_rows({key: 100 + key for key in range(30)}),
        make_sales_rows({30: 900}),
    ]
    batches += [make_sales_rows({key: 1}) for key in range(1, 7)]
    batches += [make_sales_rows({29: -50, 28: -50}), make_sales_rows({27: -50})]
    facts_df = create_micro_batch_stream(
        spark, tmp_path, "fact_sales_order", FACTS.ddl, batches
    )
    customers_df = make_df(facts_df.sparkSession, "dim_customer", customer_rows)
    with plans_run(spark) as plans:
        best_df = marts.best_customers_mart(
            facts_df, customers_df, str(tmp_path / "stream")
        ).finish()
    assert count_history_scans(plans) == 1
    ranking = [
        (row.customer_id, row.total_sales)
        for row in best_df.sort("rank_in_segment").collect()
    ]
    assert ranking == [
        ("C0", 1000),
        *((f"C{key}", 100 + key) for key in range(26, 17, -1)),
    ]
