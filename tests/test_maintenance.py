"""Tests for fact restatement and file compaction. All rows are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ordermill import cli, storage
from ordermill.plans import load, maintenance
from ordermill.plans.compaction import compact
from ordermill.schema import (
    BEST_CUSTOMERS_MART,
    FACTS,
    PRODUCTS_MART,
    STAGING,
    STATE_MONTH_MART,
)
from ordermill.sources.tables import SNAPSHOT_NAMES
from ordermill.warehouse import Warehouse
from tests.builders import make_df, make_typed_line
from tests.support import assert_same_rows


def make_order_line(month, **overrides):
    dates = {"order_date": date(2024, month, 1), "ship_date": date(2024, month, 3)}
    return make_typed_line(order_id=f"O{month}", **dates) | overrides


def stop(*_):
    raise OSError("stopped")


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with one order per month from January to March."""
    keys = {"customer_sk": 1, "product_sk": 1, "geography_sk": 1}
    orders = [make_order_line(month, delivery_days=2, **keys) for month in (1, 2, 3)]
    return warehouse.create(
        {
            table: make_df(
                spark, name, orders[:1] if name.startswith("dim") else orders
            )
            for table, name in SNAPSHOT_NAMES.items()
        }
    )


def test_restated_fact_moves_partition_despite_repeated_failures(
    spark, loaded, next_run
):
    restated_line = make_order_line(
        4, order_id="O1", sales=Decimal(25), ship_date=None, ship_mode="Courier"
    )
    lower_sales_line = make_order_line(2, sales=Decimal(1))
    incomplete_line = make_order_line(3, sales=Decimal(99), customer_id=None)
    batch_df = make_df(
        spark,
        "incoming_orders",
        [restated_line, lower_sales_line, incomplete_line, make_order_line(5)],
    )
    for step in ("apply_restatements", "rebuild_marts"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="stopped"
        ):
            patch.setattr(maintenance, step, stop)
            maintenance.restate_facts(batch_df, loaded, next_run())
    assert maintenance.restate_facts(batch_df, loaded, next_run()).isEmpty()

    columns = ("order_id", "month(order_date)", "delivery_days", "sales", "ship_mode")
    assert sorted(
        spark.table(loaded.sql_name(FACTS)).selectExpr(*columns).collect()
    ) == [
        ("O1", 4, None, 25, "Ground"),
        ("O2", 2, 2, 10, "Ground"),
        ("O3", 3, 2, 10, "Ground"),
    ]
    assert [folder[-6:] for folder in loaded.superseded(FACTS)] == ["202401"]
    sales_by_month = dict(
        loaded.read(STATE_MONTH_MART).select("month", "total_sales").collect()
    )
    assert sales_by_month == {"2024-02": 10, "2024-03": 10, "2024-04": 25}
    for mart in (BEST_CUSTOMERS_MART, PRODUCTS_MART):
        assert [row.total_sales for row in loaded.read(mart).collect()] == [45]


@pytest.fixture
def fragmented(spark, loaded):
    """Append duplicate rows so the January and null-date partitions span multiple files."""
    for _ in range(2):
        rows = [make_order_line(1), make_order_line(1, order_id=None, order_date=None)]
        loaded.append(STAGING, make_df(spark, "staged_orders", rows))
    return loaded


def run_compaction(warehouse, run):
    stats = compact(warehouse, run).collect()
    return {
        row.table_name: (row.rewritten_months, row.files_before, row.files_after)
        for row in stats
    }


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, fragmented, next_run
):
    original_rows = fragmented.read(STAGING).collect()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "touch", stop)
        compact(fragmented, next_run())
    assert_same_rows(fragmented.read(STAGING), original_rows)

    fragmented.mark_level()
    assert run_compaction(fragmented, next_run()) == {
        STAGING.name: (2, 7, 4),
        FACTS.name: (0, 3, 3),
    }
    assert run_compaction(fragmented, next_run()) == {
        STAGING.name: (0, 4, 4),
        FACTS.name: (0, 3, 3),
    }
    assert fragmented.is_level() and not fragmented.superseded(STAGING)
    assert_same_rows(spark.table(fragmented.sql_name(STAGING)), original_rows)
    batch_df = make_df(
        spark,
        "incoming_orders",
        [make_order_line(1), make_order_line(1, order_id="new")],
    )
    (inserted_row,) = load.load_staging(batch_df, fragmented, next_run()).collect()
    assert inserted_row.order_id == "new"
    assert fragmented.read(STAGING, [202401]).count() == 4


def test_superseded_folders_from_earlier_jobs_are_listed_but_not_deleted(
    spark, fragmented, run
):
    original_df = fragmented.read(STAGING)
    reopened = Warehouse(spark, fragmented.root, fragmented.prefix)
    assert run_compaction(reopened, run)[STAGING.name] == (2, 7, 4)
    expirable_paths = (
        Path(run.location(f"expirable/{STAGING.name}.txt")).read_text().splitlines()
    )
    assert len(expirable_paths) == 2 and expirable_paths == reopened.superseded(STAGING)
    assert_same_rows(reopened.read(STAGING), original_df)


def test_compaction_of_empty_warehouse_is_noop(warehouse, run):
    assert set(run_compaction(warehouse.create(), run).values()) == {(0, 0, 0)}


def test_compact_and_restate_run_from_cli(spark, fragmented, run, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    run.write(
        "fixes",
        make_df(spark, "incoming_orders", [make_order_line(2, sales=Decimal(12))]),
    )
    target_args = [run.path, "--prefix", fragmented.prefix]
    cli.main(["compact", *target_args])
    assert fragmented.data_files(STAGING).count() == 4
    cli.main(["restate", run.location("fixes"), *target_args])
    assert sorted(fact.sales for fact in fragmented.read(FACTS).collect()) == [
        10,
        10,
        12,
    ]
