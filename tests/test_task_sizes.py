"""No task's share of the work may grow with the tables. All rows are made up for the tests."""

import re
from datetime import date
from decimal import Decimal

import pytest

from ordermill.plans import ingest, load, maintenance
from ordermill.plans.compaction import compact
from ordermill.schema import STAGING
from ordermill.sources import landing
from ordermill.sources.folders import opened
from ordermill.warehouse import Warehouse, estimate_bucket_count
from tests.builders import make_df, make_landing_df, make_typed_line
from tests.plans import get_max_partition_fraction, plans_run
from tests.support import assert_same_rows

ORDER_IDS = [None, "O2", "O3", "O4", "O5", "O6"]


def make_order_line(order, month=1, sales=10):
    days = {"order_date": date(2024, month, 1), "ship_date": date(2024, month, 3)}
    return make_typed_line(order_id=order, sales=Decimal(sales), **days)


def uses_bucketed_scan(plans):
    return "Bucketed: true" in "".join(plans)


@pytest.fixture
def one_bucket(spark, run):
    """A warehouse with one order in each of six months, the last of them staged twice."""
    lines = [
        make_order_line(order, month) for month, order in enumerate(ORDER_IDS, start=1)
    ]
    staged = make_df(spark, "staged_orders", [*lines, make_order_line("O6", sales=5)])
    warehouse = Warehouse(spark, run.location("warehouse"), f"{run.run_id}_", buckets=1)
    return warehouse.create({STAGING: staged}).create()


@pytest.fixture
def outgrown(one_bucket, monkeypatch):
    monkeypatch.setattr("ordermill.warehouse.BUCKET_BYTES", 1000)
    return one_bucket


@pytest.mark.parametrize("gigabytes", [1, 6, 100])
def test_a_new_warehouse_gets_buckets_that_one_task_can_sort(gigabytes):
    size = gigabytes << 30
    assert size / estimate_bucket_count(size) <= 128 << 20


def test_corrections_read_an_outgrown_bucket_in_many_tasks(spark, outgrown, run):
    assert get_max_partition_fraction(outgrown.by_order(STAGING)) < 1
    lines = [
        make_order_line(None, 7, sales=20),
        make_order_line("O2", 7, sales=30),
        make_order_line("O3", sales=1),
        make_order_line("new"),
    ]
    batch = make_df(spark, "incoming_orders", lines)
    with plans_run(spark) as plans:
        merged = maintenance.upsert_corrections(batch, outgrown, run)
    assert not uses_bucketed_scan(plans)
    changed = [(None, 20, "updated"), ("O2", 30, "updated"), ("new", 10, "inserted")]
    unchanged = [(order, 10, "unchanged") for order in ORDER_IDS[2:]]
    assert_same_rows(merged.select("order_id", "sales", "action"), changed + unchanged)


def test_a_merge_hands_a_worker_only_a_few_files_at_once(spark, run, monkeypatch):
    def opened_if_few(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"{batch.num_rows} files at once")
        return opened(batch)

    monkeypatch.setattr(landing, "opened", opened_if_few)
    content = b"product_name\n" + b"x" * 100_000
    files = make_landing_df(spark, {f"{n}.csv": content for n in range(120)}).coalesce(
        1
    )
    assert (
        ingest.merge_files(files, run).where("length(product_name) = 100000").count()
        == 120
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


@pytest.mark.parametrize(
    "exceeded",
    [
        ["warehouse.BUCKET_BYTES"],
        ["warehouse.BUCKET_LINES", "operators.keys.MAX_BROADCAST_HASHES"],
    ],
)
def test_a_load_is_not_squeezed_into_too_few_buckets(
    spark, one_bucket, run, monkeypatch, exceeded
):
    for limit in exceeded:
        monkeypatch.setattr(f"ordermill.{limit}", 2)
    batch = make_df(
        spark,
        "incoming_orders",
        [
            make_order_line(None),
            make_order_line("O2", sales=99),
            make_order_line("new"),
        ],
    )
    with plans_run(spark) as plans:
        inserted = load.load_staging(batch, one_bucket, run)
    assert not uses_bucketed_scan(plans)
    assert_same_rows(inserted.select("order_id"), [("new",)])
    assert one_bucket.read(STAGING).count() == 8


def test_a_backfill_sorts_neither_an_outgrown_bucket_nor_whole_raw_lines(
    spark, outgrown, run
):
    sent = [(1, "O2"), (1, "new"), (2, "new"), (2, "later")]
    values = {
        "row_id": "1",
        "product_id": make_typed_line()["product_id"],
        "sales": "10",
    }
    rows = [
        values | {"ingest_ord": position, "batch_seq": batch, "order_id": order}
        for position, (batch, order) in enumerate(sent)
    ]
    with plans_run(spark) as plans:
        counts = load.backfill_staging(
            make_df(spark, "order_lines_raw", rows), outgrown, run
        )
    assert not uses_bucketed_scan(plans)
    assert not re.search(r"fate#\d+ ASC", "".join(plans))
    columns = ("batch_seq", "skipped_rows", "inserted_rows", "staged_after")
    assert_same_rows(counts.select(*columns), [(1, 1, 1, 8), (2, 1, 1, 9)])


def test_the_inventory_counts_a_single_bucket_in_many_tasks(spark, one_bucket):
    with plans_run(spark) as plans:
        columns = maintenance.inventory(one_bucket).collect()
    assert not uses_bucketed_scan(plans)
    fills = {
        (c.table_name, c.column_name): (c.row_count, c.filled_count) for c in columns
    }
    assert fills[STAGING.name, "order_id"] == (7, 6)
    assert {fill for (table, _), fill in fills.items() if table != STAGING.name} == {
        (0, 0)
    }


@pytest.fixture
def small_writes(monkeypatch):
    monkeypatch.setattr("ordermill.warehouse.WRITE_LINES", 100)


def get_max_rows_per_task(warehouse):
    task = r"regexp_extract(input_file_name(), r'/(part-[^/]+)_\d+\.[^/]*$') AS task"
    written = warehouse.read(STAGING).selectExpr(task).groupBy("task").count()
    return max(count for _, count in written.collect())


def test_no_task_of_a_load_or_compaction_sorts_too_many_lines(
    spark, warehouse, run, small_writes
):
    lines = make_df(
        spark,
        "staged_orders",
        [make_order_line(f"O{n}", n % 12 + 1) for n in range(900)],
    )
    warehouse.create()
    for _ in range(2):
        warehouse.append(STAGING, lines)
    loaded = get_max_rows_per_task(warehouse)
    compact(warehouse, run)
    assert get_max_rows_per_task(warehouse) <= 100 and loaded <= 100
    assert warehouse.data_files(STAGING).count() == 12 * warehouse.buckets
    assert_same_rows(warehouse.read(STAGING), lines.union(lines))


def test_one_huge_order_is_consolidated_by_many_tasks(
    spark, warehouse, next_run, small_writes
):
    huge = [make_order_line(None, sales=n) | {"order_date": None} for n in range(300)]
    lines = make_df(spark, "staged_orders", [*huge, make_order_line("O2")])
    warehouse.create({STAGING: lines}).create().append(STAGING, lines)
    compact(warehouse, next_run())
    assert get_max_rows_per_task(warehouse) <= 150
    assert_same_rows(warehouse.read(STAGING), lines.union(lines))
    assert compact(warehouse, next_run()).where("rewritten_months > 0").isEmpty()
