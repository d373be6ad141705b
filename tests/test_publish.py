from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ordermill.excel import describe_workbooks, write_workbooks
from ordermill.operators.kpis import kpis_for_slice
from ordermill.operators.marts import sales_by_state_month
from ordermill.plans import load, publish
from ordermill.queries.catalog import load_expected_sql
from ordermill.queries.marts import export_data_marts, export_mart_workbooks
from ordermill.queries.quality import export_audit_workbooks
from ordermill.queries.workspace import copy_warehouse
from ordermill.schema import BASE_TABLES, MARTS, STAGING, STATE_MONTH_MART
from ordermill.sources.tables import DataFolder
from tests.plain_readers import split_records
from tests.support import assert_same_rows, read_csv_folder, run_sql, sheet_text


@pytest.fixture
def data(spark, awkward_folder):
    return DataFolder(spark, awkward_folder)


def test_csv_exports_match_republished_mart_tables(
    spark, data, warehouse, run, next_run
):
    initial_counts = publish.publish_marts(data.star(), warehouse, next_run()).collect()
    assert_same_rows(publish.publish_marts(data.star(), warehouse, run), initial_counts)

    parsers = {"string": str, "double": float, "bigint": int}
    for mart in MARTS:
        exported = [
            tuple(
                parsers[dtype](row[c]) if row[c] else None
                for c, dtype in mart.types.items()
            )
            for row in read_csv_folder(run.location(f"marts/{mart.name}"))
        ]
        mart_df = spark.table(warehouse.sql_name(mart)).replace("", None)
        assert sorted(exported, key=repr) == sorted(
            map(tuple, mart_df.collect()), key=repr
        )
    summary = [
        tuple(row.values()) for row in read_csv_folder(run.location("marts/row_counts"))
    ]
    assert_same_rows(summary, [tuple(map(str, row)) for row in initial_counts])


def test_workbooks_round_trip_and_split_at_row_limit(spark, tmp_path):
    rows = [
        (' <a & "b">|\r\né😀 ', Decimal("-1.50"), date(2024, 3, 7), True),
        (None, None, date(1500, 1, 1), False),
        ("bell\a_x0041_", Decimal(0), None, None),
    ]
    df = spark.createDataFrame(
        rows, "name string, sales decimal(9,2), day date, ok boolean"
    )
    folder = tmp_path / "new books"
    workbooks = write_workbooks(
        df.coalesce(1), str(folder), "R&D", rows_per_sheet=2
    ).collect()
    sheets = [
        split_records(sheet_text((folder / name).read_bytes())) for name, _ in workbooks
    ]
    assert [row_count for _, row_count in workbooks] == [2, 1]
    assert sheets == [
        [
            df.columns,
            [rows[0][0], "-1.50", "07-03-2024", "1"],
            ["", "", "1500-01-01", "0"],
        ],
        [df.columns, [rows[2][0], "0.00", "", ""]],
    ]
    with pytest.raises(FileExistsError):
        write_workbooks(df, str(folder), "again")


@pytest.mark.parametrize("rows_per_sheet", [2, 100])
def test_workbook_stats_are_independent_of_rows_per_sheet(
    spark, tmp_path, rows_per_sheet
):
    texts = ["=1+1", " 007\r\n", "", None, "😀" * 20_000, "x" * 40_000]
    numbers = [Decimal("0.10"), Decimal("0.20"), Decimal(0), None, None, None]
    df = spark.createDataFrame(
        zip(texts, numbers, strict=True), "note string, pct decimal(5,2)"
    )
    write_workbooks(df.coalesce(1), str(tmp_path / "books"), "Notes", rows_per_sheet)
    assert sorted(describe_workbooks(spark, str(tmp_path / "books")).collect()) == [
        ("note", 1, 6, 4, 4 + 6 + 16_383 + 32_767, 0.0),
        ("pct", 2, 6, 3, 0, 0.3),
    ]


def test_audit_workbook_stats_match_reports(spark, awkward_folder):
    expected = []
    for sheet, query in {
        "Inconsistencies_Summary": "audit_defect_summary",
        "Inconsistencies_Examples": "audit_defect_examples",
        "Quality_Report": "audit_quality_report",
        "Dropped_Rows": "dropped_rows",
    }.items():
        report = run_sql(load_expected_sql(query), awkward_folder)
        rows = report.fetchall()
        for i, (name, *_) in enumerate(report.description):
            non_empty = [row[i] for row in rows if row[i] not in (None, "")]
            length = sum(len(value) for value in non_empty if isinstance(value, str))
            total = sum(value for value in non_empty if not isinstance(value, str))
            expected.append(
                (sheet, name, i + 1, len(rows), len(non_empty), length, float(total))
            )
    assert_same_rows(export_audit_workbooks(spark, awkward_folder), expected)


def test_mart_workbook_row_counts_match_marts(spark, awkward_folder):
    actual_df = (
        export_mart_workbooks(spark, awkward_folder)
        .groupBy("mart_name")
        .sum("row_count")
    )
    expected_df = export_data_marts(spark, awkward_folder)
    assert_same_rows(actual_df, expected_df.select("mart_name", "row_count"))


def test_mart_workbook_cells_match_marts(data, warehouse, run):
    workbooks = publish.export_workbooks(data.star(), warehouse, run).collect()
    parsers = {"string": str, "double": float, "bigint": int}
    for mart in MARTS:
        actual, dtypes = [], mart.types.values()
        for workbook in (
            workbook for workbook in workbooks if workbook.mart_name == mart.name
        ):
            content = Path(
                run.location(f"workbooks/{mart.name}"), workbook.file_name
            ).read_bytes()
            header, *rows = split_records(sheet_text(content))
            assert header == mart.columns
            for cells in (zip(row, dtypes, strict=True) for row in rows):
                actual.append(
                    tuple(
                        parsers[dtype](cell) if cell else None for cell, dtype in cells
                    )
                )
        expected = map(tuple, warehouse.read(mart).replace("", None).collect())
        assert actual and sorted(actual, key=repr) == sorted(expected, key=repr)


def test_incremental_refresh_matches_rebuild_and_is_idempotent(data, run, next_run):
    warehouse = copy_warehouse(data, run, *BASE_TABLES)
    publish.rebuild_mart(STATE_MONTH_MART, warehouse.star(), warehouse)
    new_facts_df = load.load_facts(data.read(STAGING), warehouse, run)
    star = warehouse.star()
    for _ in range(2):
        publish.refresh_state_months(new_facts_df, warehouse, next_run())
        rebuilt_df = sales_by_state_month(star.facts, star.places)
        assert_same_rows(warehouse.read(STATE_MONTH_MART), rebuilt_df)


def test_sales_extract_is_replaced_and_partitioned_by_month(spark, data, tmp_path):
    star = data.star()
    publish.publish_sales_extract(star.with_facts(star.facts.limit(0)), str(tmp_path))
    extract_df = publish.publish_sales_extract(star, str(tmp_path))
    (february_dir,) = Path(tmp_path).glob("*/month=2023-02")
    assert extract_df.count() == star.facts.count()
    assert_same_rows(
        spark.read.parquet(str(february_dir)),
        extract_df.where("month = '2023-02'").drop("month"),
    )


def test_kpis_support_custom_period_filter_and_grain(data):
    kpis_df = kpis_for_slice(
        data.star(),
        ["month", "product"],
        last_day=date(2023, 1, 1),
        where={"state": None},
    )
    expected = run_sql(
        """SELECT strftime(order_date, '%Y-%m'), product_id, count(*), count(DISTINCT customer_id)
        FROM fact_sales_order JOIN dim_product USING (product_sk)
        JOIN dim_geography USING (geography_sk) LEFT JOIN dim_customer USING (customer_sk)
        WHERE state IS NULL AND order_date <= '2023-01-01' GROUP BY ALL""",
        data.path,
    ).fetchall()
    assert expected
    counts_df = kpis_df.select(
        "month", "product_id", "line_count", "distinct_customers"
    )
    assert_same_rows(counts_df, expected)


def test_unknown_grain_is_named_in_error(data):
    with pytest.raises(ValueError, match="planet"):
        kpis_for_slice(data.star(), ["planet"])
