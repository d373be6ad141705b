"""Tests for warehouse load output, idempotency and recovery."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ordermill.operators.audit import audit_lines
from ordermill.operators.constraints import check_key_integrity
from ordermill.operators.marts import denormalize_facts
from ordermill.plans import load, maintenance
from ordermill.queries import loads as queries
from ordermill.queries.catalog import load_expected_sql
from ordermill.queries.review import warehouse_key_integrity
from ordermill.queries.workspace import copy_warehouse
from ordermill.schema import (
    BASE_TABLES,
    CUSTOMERS,
    FACTS,
    GEOGRAPHIES,
    PRODUCTS,
    STAGING,
    UNIQUE_KEYS,
)
from ordermill.sources.tables import DataFolder
from tests.builders import make_df, make_raw_line, make_typed_line
from tests.support import assert_same_rows, read_report, run_sql


class SimulatedCrash(Exception):
    """Simulates a crash of the entire application."""


@pytest.fixture
def data(spark, awkward_folder):
    return DataFolder(spark, awkward_folder)


@pytest.fixture
def filled(data, run):
    return copy_warehouse(data, run, *BASE_TABLES)


def count_base_table_rows(warehouse):
    return [warehouse.read(table).count() for table in BASE_TABLES]


def get_reject_reasons(run, table):
    rows = run.spark.read.parquet(run.location(f"rejected/{table.name}")).collect()
    return sorted(row.reject_reason for row in rows)


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.load_customer_dimension, CUSTOMERS, "new_customers"),
        (queries.load_product_dimension, PRODUCTS, "new_products"),
        (queries.load_geography_dimension, GEOGRAPHIES, "new_places"),
    ],
)
def test_new_dimension_rows_get_next_surrogate_keys(
    spark, data, query, table, statement
):
    expected = run_sql(load_expected_sql(statement), data.path).fetchall()
    inserted_df = query(spark, data.path)
    rows = inserted_df.collect()
    assert inserted_df.dtypes == list(table.types.items())
    assert_same_rows(
        [row[1 : len(expected[0])] for row in rows], [row[1:] for row in expected]
    )
    assert sorted(row[0] for row in rows) == sorted(row[0] for row in expected)
    if table != GEOGRAPHIES:
        ((is_current, effective_from, effective_to),) = {row[-3:] for row in rows}
        assert is_current and effective_from and effective_to is None


def test_create_warehouse_reports_column_stats(spark, data):
    expected = []
    for table in BASE_TABLES:
        rows = data.read(table).collect()
        for index, column in enumerate(table.columns):
            non_null_count = sum(row[index] is not None for row in rows)
            expected.append(
                (table.layer, table.name, column, index + 1, len(rows), non_null_count)
            )
    assert_same_rows(queries.create_warehouse(spark, data.path), expected)


def test_key_integrity_counts_duplicates_and_nulls(spark, data):
    expected = []
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            key_counts = Counter(data.read(table).select(*key).collect())
            duplicate_keys = sum(n > 1 for n in key_counts.values())
            null_key_rows = sum(
                n for values, n in key_counts.items() if None in tuple(values)
            )
            total_rows = key_counts.total()
            duplicate_rows = key_counts.total() - len(key_counts)
            expected.append(
                (
                    table.name,
                    "/".join(key),
                    total_rows,
                    duplicate_keys,
                    duplicate_rows,
                    null_key_rows,
                )
            )
    assert_same_rows(warehouse_key_integrity(spark, data.path), expected)


def test_rejected_rows_are_written_with_reasons(spark, warehouse, run):
    batch = [
        make_typed_line(),
        make_typed_line(order_id="also north"),
        make_typed_line(order_id="south", state="South"),
        make_typed_line(order_id=None),
        make_typed_line(
            order_id="anonymous", customer_id=None, product_id=None, city=None
        ),
        make_typed_line(
            order_id="huge", row_id=None, quantity=2**31, sales=Decimal(99)
        ),
        make_typed_line(order_id="huge", sales=Decimal(1)),
        make_typed_line(order_id="long", region="r" * 64 + " "),
    ]
    load.load_batch(make_df(spark, "incoming_orders", batch), warehouse.create(), run)

    assert get_reject_reasons(run, STAGING) == [
        "not_null:row_id;out_of_range:quantity",
        "too_long:region",
    ]
    assert get_reject_reasons(run, CUSTOMERS) == ["not_null:customer_id"]
    assert get_reject_reasons(run, PRODUCTS) == ["not_null:product_id"]
    assert get_reject_reasons(run, GEOGRAPHIES) == [
        "key_conflict:city/postal_code",
        "not_null:city",
    ]
    assert get_reject_reasons(run, FACTS) == ["not_null:order_id"]
    assert count_base_table_rows(warehouse) == [5, 1, 1, 1, 3]
    assert list(read_report(run, "staging_load").values()) == [8, 0, 7, 0, 2, 5, 5]
    assert read_report(run, "fact_load") == {"inserted_rows": 3, "rejected_rows": 1}


def test_repeated_or_empty_load_is_noop(data, filled, next_run):
    load.load_batch(data.incoming_batch(), filled, next_run())
    rows_by_table = {table: filled.read(table).collect() for table in BASE_TABLES}
    load.load_batch(data.incoming_batch(), filled, next_run())
    load.load_staging(data.incoming_batch().limit(0), filled, next_run())
    for table, rows in rows_by_table.items():
        assert_same_rows(filled.read(table), rows)
        assert Counter(data.read(table).collect()) < Counter(rows)


def test_surrogate_keys_of_deleted_dimension_rows_are_not_reused(spark, warehouse, run):
    orphan_fact = make_typed_line(
        order_id="old", customer_sk=7, product_sk=8, geography_sk=9
    )
    warehouse.create(
        {FACTS: make_df(spark, "fact_sales_order", [orphan_fact])}
    ).create()
    load.load_batch(
        make_df(spark, "incoming_orders", [make_typed_line()]), warehouse, run
    )
    keys_df = warehouse.read(FACTS).select(
        "order_id", "customer_sk", "product_sk", "geography_sk"
    )
    assert_same_rows(keys_df, [("old", 7, 8, 9), ("O1", 8, 9, 10)])


def test_duplicate_dimension_rows_do_not_duplicate_facts(spark, warehouse, run):
    duplicate_products = [{"product_sk": key, "product_id": "P1"} for key in (4, 9)]
    warehouse.create(
        {PRODUCTS: make_df(spark, "dim_product", duplicate_products)}
    ).create()
    inserted_df = load.load_facts(
        make_df(spark, "staged_orders", [make_typed_line()]), warehouse, run
    )
    assert [row.product_sk for row in inserted_df.collect()] == [4]


def test_backfill_is_idempotent_and_tracks_dropped_and_rejected_rows_per_batch(
    spark, data, filled, run, next_run
):
    first_stats = load.backfill_staging(data.raw_lines(), filled, run).collect()
    rerun_stats = load.backfill_staging(data.raw_lines(), filled, next_run()).collect()
    assert {row.inserted_rows for row in rerun_stats} == {0}
    assert filled.read(STAGING).count() == max(row.staged_after for row in first_stats)
    for name, expected_counts in {
        "dropped": [
            (row.batch_seq, row.raw_rows - row.cleaned_rows) for row in first_stats
        ],
        f"rejected/{STAGING.name}": [
            (row.batch_seq, row.rejected_rows) for row in first_stats
        ],
    }.items():
        assert_same_rows(
            spark.read.parquet(run.location(name)).groupBy("batch_seq").count(),
            expected_counts,
        )


def test_upsert_corrections_is_idempotent(data, filled, next_run):
    merged_df = maintenance.upsert_corrections(
        data.incoming_batch(), filled, next_run()
    )
    rerun_df = maintenance.upsert_corrections(data.incoming_batch(), filled, next_run())
    assert {row.action for row in merged_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert_same_rows(filled.read(STAGING), merged_df.drop("action"))


def test_key_repairs_are_persisted_without_changing_other_data(data, filled, next_run):
    repairs = maintenance.repair_fact_keys(
        data.read(STAGING), filled, next_run()
    ).collect()
    repairs_by_key = {(row.order_id, row.product_sk): row.asDict() for row in repairs}
    facts = [fact.asDict() for fact in data.read(FACTS).collect()]
    repaired_facts = [
        fact | repairs_by_key.get((fact["order_id"], fact["product_sk"]), {})
        for fact in facts
    ]
    expected = [tuple(map(fact.get, FACTS.columns)) for fact in repaired_facts]
    assert repairs
    assert_same_rows(filled.read(FACTS), expected)
    assert maintenance.repair_fact_keys(
        data.read(STAGING), filled, next_run()
    ).isEmpty()


def test_backfill_keeps_earliest_batch_for_audited_input(spark, warehouse, run):
    lines = [
        make_raw_line(0, batch_seq=1, sales="10"),
        make_raw_line(1, batch_seq=2, sales="99"),
    ]
    audited_df = audit_lines(make_df(spark, "order_lines_raw", lines))
    load.backfill_staging(audited_df, warehouse.create(), run)
    assert [row.sales for row in warehouse.read(STAGING).collect()] == [10]


def test_catch_up_runs_only_when_warehouse_is_out_of_sync(
    spark, warehouse, next_run, monkeypatch
):
    def make_batch(order_id):
        line = make_typed_line(order_id=order_id, customer_id=order_id)
        return make_df(spark, "incoming_orders", [line])

    with monkeypatch.context() as patch:
        patch.delattr(load, "catch_up")
        for order_id in "ab":
            load.load_batch(make_batch(order_id), warehouse.create(), next_run())
    warehouse.replace(CUSTOMERS, warehouse.read(CUSTOMERS).where("customer_id = 'a'"))
    assert not warehouse.is_level()
    load.load_staging(make_batch("c"), warehouse, next_run())
    load.load_batch(make_batch("a"), warehouse, next_run())
    assert warehouse.is_level()
    keys = warehouse.read(FACTS).select("order_id", "customer_sk").collect()
    assert sorted(keys)[:2] == [("a", 1), ("b", 2)] and max(keys).customer_sk > 2


def test_corrections_and_repairs_rewrite_only_affected_partitions(
    spark, warehouse, next_run
):
    def make_line(month, **overrides):
        return (
            make_typed_line(order_id=f"O{month}", order_date=date(2024, month, 1))
            | overrides
        )

    def get_rewritten_months(table):
        return [folder[-2:] for folder in warehouse.superseded(table)]

    staged_df = make_df(
        spark,
        "staged_orders",
        [*map(make_line, (1, 2, 3, 4)), make_line(5, order_id="O4")],
    )
    keys = {"product_sk": 1, "geography_sk": 1}
    tables = {
        STAGING: staged_df,
        FACTS: make_df(
            spark,
            "fact_sales_order",
            [make_line(1, customer_sk=1, **keys), make_line(2, **keys)],
        ),
        CUSTOMERS: make_df(
            spark, "dim_customer", [{"customer_sk": 1, "customer_id": "C1"}]
        ),
        PRODUCTS: make_df(
            spark, "dim_product", [{"product_sk": 1, "product_id": "P1"}]
        ),
    }
    warehouse.create(tables).create()
    corrections_df = make_df(
        spark, "incoming_orders", [make_line(6, order_id="O2", sales=Decimal(11))]
    )
    merged_df = maintenance.upsert_corrections(corrections_df, warehouse, next_run())
    months_df = merged_df.selectExpr("order_id", "month(order_date)")
    assert_same_rows(months_df, [("O1", 1), ("O2", 6), ("O3", 3), ("O4", 4)])
    assert get_rewritten_months(STAGING) == ["02", "04", "05"]
    assert maintenance.repair_fact_keys(staged_df, warehouse, next_run()).count() == 1
    assert get_rewritten_months(FACTS) == ["02"]
