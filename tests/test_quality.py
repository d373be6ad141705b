from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.operators import audit, audit_reports, cleaning
from ordermill.plans import quality
from ordermill.rules import AuditSettings
from ordermill.schema import ORDER_COLUMNS, MissingColumnsError
from ordermill.sources.tables import DataFolder
from tests.builders import make_df, make_raw_line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_folder,
    read_report,
)


def create_raw_lines_df(spark, *overrides):
    return make_df(
        spark,
        "order_lines_raw",
        [make_raw_line(i, **o) for i, o in enumerate(overrides)],
    )


def column(df, name):
    return [row[name] for row in df.orderBy("ingest_ord").collect()]


def test_audit_reports_defect_types_and_columns(spark):
    cases = [
        ({}, "", ""),
        ({"sales": "11"}, "Duplicate Rows", "order_id/product_id"),
        (
            {"sales": "1e1"},
            "Duplicate Rows;Special Duplicates",
            "order_id/product_id;order_id/product_id/sales",
        ),
        ({"order_id": "a", "quantity": "1.5"}, "Missing Values", "mandatory_columns"),
        ({"order_id": "b", "sales": "-1"}, "Negative quantitys", "sales"),
        (
            {"order_id": "c", "quantity": "-1"},
            "Quantity-Profit Logic",
            "quantity/profit",
        ),
        ({"order_id": "d", "quantity": "0"}, "quantity-Sales Logic", "quantity/sales"),
        (
            {"order_id": "e", "order_date": "2024-03-10", "ship_date": "9/3/2024"},
            "Invalid Dates;Invalid Dates;Order Date After Delivery Date",
            "order_date;ship_date;order_date/ship_date",
        ),
        ({"order_id": "f", "category": "furniture"}, "Unexpected Category", "category"),
        ({"order_id": "g", "postal_code": None}, "Postal Code Length", "postal_code"),
        ({"order_id": "h", "quantity": "-1", "profit": None, "city": None}, "", ""),
    ]
    audited_df = audit.audit_lines(
        create_raw_lines_df(spark, *(fields for fields, _, _ in cases))
    )
    actual = (
        audited_df.orderBy("ingest_ord")
        .select("defect_types", "defect_columns")
        .collect()
    )
    assert actual == [(types, columns) for _, types, columns in cases]


def test_audit_applies_custom_settings(spark):
    settings = AuditSettings(
        mandatory_columns=("city",),
        date_columns=("ship_date",),
        negative_columns=("discount",),
        valid_categories=("Kid's Toys",),
    )
    lines_df = create_raw_lines_df(
        spark,
        {"customer_id": None, "order_date": "TBD", "category": "Kid's Toys"},
        {"order_id": "b", "city": None, "ship_date": "TBD", "discount": "-1"},
    )
    expected = ["", "Missing Values;Invalid Dates;Unexpected Category"]
    assert column(audit.audit_lines(lines_df, settings), "defect_types") == expected
    assert_same_rows(
        audit.failures_by_column(lines_df, settings),
        [
            ("missing", "city", 1, 1, 1),
            ("negative", "discount", 1, 1, 1),
            ("date_format", "ship_date", 1, 1, 1),
            ("category", "category", 1, 1, 1),
            ("postal_length", "postal_code", 0, 0, None),
        ],
    )


@pytest.mark.parametrize("check", [audit.audit_lines, audit.failures_by_column])
def test_missing_columns_are_named_in_error(spark, check):
    with pytest.raises(MissingColumnsError, match="category, sales"):
        check(create_raw_lines_df(spark, {}).drop("sales", "category"))


def test_audit_and_clean_jobs_write_all_reports(spark, run, awkward_folder):
    lines_df = DataFolder(spark, awkward_folder).raw_lines()
    audited_df = quality.audit(lines_df, run)
    cleaned_df = quality.clean(audited_df, run)

    assert set(lines_df.columns) < set(audited_df.columns)
    reports = ("quality_report", "quality_totals", "defect_summary", "defect_totals")
    query_by_report = {name: f"audit_{name}" for name in (*reports, "defect_examples")}
    query_by_report |= {"dropped": "dropped_rows"}
    valid_df = spark.read.parquet(run.location("judged/fate=kept")).drop(
        "raw", "drop_reason"
    )
    assert_matches_sql(valid_df, "clean_orders", awkward_folder)
    for name, query in {
        **query_by_report,
        "missing_row_ids": "missing_row_ids",
    }.items():
        assert_matches_sql(
            spark.read.parquet(run.location(name)), query, awkward_folder
        )
    ids = [row_id for row_id in column(cleaned_df, "row_id") if row_id is not None]
    bounds = read_report(run, "row_ids")
    assert bounds == {"smallest_row_id": min(ids), "largest_row_id": max(ids)}


def test_deduplication_ignores_invalid_lines(spark):
    sales = [
        {"sales": None},
        {"sales": "99", "quantity": "0"},
        {"sales": "4"},
        {"sales": "4.0"},
    ]
    assert column(
        cleaning.clean_lines(create_raw_lines_df(spark, *sales)), "ingest_ord"
    ) == [2]


@pytest.mark.parametrize(
    ("absent", "kept"),
    [
        (["profit", "row_id", "postal_code", "ship_date"], [1, 2]),
        (["product_id"], [0, 1]),
        (["sales"], [0, 1, 3]),
    ],
)
def test_cleaning_skips_rules_for_missing_columns(spark, run, absent, kept):
    negatives = [{"order_id": "b", "quantity": "-1"}, {"order_id": "c", "sales": "-1"}]
    cleaned_df = quality.clean(
        create_raw_lines_df(spark, {}, {"sales": "20"}, *negatives).drop(*absent), run
    )
    assert column(cleaned_df, "ingest_ord") == kept
    assert cleaned_df.columns == [
        "ingest_ord",
        *(c for c in ORDER_COLUMNS if c not in absent),
    ]
    assert spark.read.parquet(run.location("dropped")).count() == 4 - len(kept)


def test_export_is_sorted_within_and_across_files(spark, run):
    sales = [None, *(str(n * 37 % 101) for n in range(300))]
    lines_df = create_raw_lines_df(
        spark, *({"order_id": str(i), "sales": s} for i, s in enumerate(sales))
    )
    quality.export_by_sales(cleaning.clean_lines(lines_df), run)

    files = sorted(Path(run.location("cleaned_by_sales")).glob("*.parquet"))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert len(files) > 1
    assert [row["position"] for row in rows] == list(range(1, 302))
    assert [row["sales"] for row in rows] == [
        *sorted(map(Decimal, sales[1:]), reverse=True),
        None,
    ]


def test_sender_feedback_is_partitioned_by_source_file(spark, run, awkward_folder):
    audited_df = audit.audit_lines(DataFolder(spark, awkward_folder).raw_lines())
    feedback_df = quality.export_sender_feedback(audited_df, run)
    expected = dict(feedback_df.groupBy("source_file").count().collect())
    partitions = map(
        read_csv_folder, Path(run.location("sender_feedback_by_file")).glob("source=*")
    )
    actual = [(*{row["source_file"] for row in rows}, len(rows)) for rows in partitions]
    assert_same_rows(actual, expected.items())


def test_defect_trend_reaudits_lines_per_batch(spark, awkward_folder):
    audited_df = audit.audit_lines(DataFolder(spark, awkward_folder).raw_lines())
    trend_df = audit_reports.defect_trend(audited_df)
    assert_matches_sql(trend_df, "quality_trend_by_batch", awkward_folder)
