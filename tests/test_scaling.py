"""Tests for the query plan properties needed to scale to large, skewed data."""

import re
from datetime import date

import pytest

from ordermill.models import category, unusual_lines
from ordermill.operators import audit, cleaning, facts, keys, kpis, marts, staging
from ordermill.operators.dimensions import with_surrogate_key
from ordermill.operators.repeats import find_duplicate_candidates
from ordermill.plans import load, publish, quality
from ordermill.queries.catalog import discover_queries
from ordermill.schema import (
    BASE_TABLES,
    CUSTOMER,
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    STAGING,
    STATE_MONTH_MART,
)
from ordermill.sources import landing
from ordermill.sources.tables import DataFolder
from ordermill.storage import RunFolder
from ordermill.warehouse import Warehouse
from tests.builders import make_landing_df
from tests.plans import (
    NO_BROADCAST_CONF,
    NO_AQE_OR_BROADCAST_CONF,
    get_max_partition_fraction,
    plans_run,
    create_session_with_conf,
    get_shuffled_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, get_sample_dir

SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def data(spark):
    return DataFolder(spark, get_sample_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_deduplication_and_ranking_apply_group_limit_before_shuffle(data, plan_of):
    deduplicated_df = staging.deduplicate_by_line_key(data.read(STAGING))
    top_customers_df = marts.best_customers(data.read(FACTS), data.read(CUSTOMERS))
    for df in (deduplicated_df, top_customers_df):
        assert re.search("WindowGroupLimit .*Partial", plan_of(df, "simple"))


def test_large_fact_load_partially_deduplicates_before_join(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_HASHES", 0)
    data = DataFolder(
        create_session_with_conf(spark, NO_BROADCAST_CONF), get_sample_dir("sf0.001")
    )
    plan = plan_of(facts.find_unloaded_lines(data.read(STAGING), data.star()), "simple")
    limit_to_scan = re.search("Partial(.*?)FileScan", plan, re.DOTALL)[1]
    assert "Exchange" not in limit_to_scan


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_audit_and_cleaning_avoid_shuffle_with_few_duplicates(spark, plan_of, scale):
    data = DataFolder(spark, get_sample_dir(scale))
    for df in (
        audit.audit_lines(data.raw_lines()),
        cleaning.clean_lines(data.raw_lines()),
    ):
        assert "hashpartitioning" not in plan_of(df)


def test_codegen_methods_stay_below_jit_size_limit(spark, plan_of):
    session = create_session_with_conf(spark, {"spark.sql.adaptive.enabled": "false"})
    lines_df = DataFolder(session, get_sample_dir("sf0.001")).raw_lines()
    for df in (audit.audit_lines(lines_df), cleaning.clean_lines(lines_df)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < 8000


def test_batch_is_broadcast_only_within_threshold(
    spark, awkward_folder, plan_of, monkeypatch
):
    query = discover_queries()["staging_load_metrics"]
    assert "BroadcastExchange" in plan_of(query(spark, awkward_folder))
    monkeypatch.setattr(keys, "MAX_BROADCAST_HASHES", 100)
    assert "BroadcastExchange" not in plan_of(query(spark, awkward_folder))
    assert_matches_sql(
        query(spark, awkward_folder), "staging_load_metrics", awkward_folder
    )


def test_kpi_slice_pushes_down_filters_and_prunes_columns(spark, data, plan_of):
    plan = plan_of(discover_queries()["kpi_selected_slice"](spark, data.path))
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in plan
    assert re.search(r"PushedFilters: .*\(segment,Business\)", plan)
    assert "order_id" not in plan


def test_hot_key_duplicates_are_spread_across_partitions_without_aqe(spark):
    session = create_session_with_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    )
    lines_df = session.range(90_000).selectExpr(
        "id AS ingest_ord",
        "IF(id % 3 = 0, NULL, string(id)) AS order_id",
        "'P1' AS product_id",
    )
    assert get_max_partition_fraction(find_duplicate_candidates(lines_df)) < 0.3


def test_hot_customer_key_is_spread_across_partitions_in_shuffle_join(spark):
    session = create_session_with_conf(
        spark, NO_AQE_OR_BROADCAST_CONF | SMALL_PARTITIONS_CONF
    )
    ids_df = session.range(0, 200_000, numPartitions=16)
    lines_df = ids_df.selectExpr(
        "id AS order_id", "string(IF(id % 3 = 0, 0, id)) AS customer_id"
    )
    customers_df = ids_df.selectExpr(
        "id AS customer_sk", "string(nullif(id, -1)) AS customer_id"
    )
    assert (
        get_max_partition_fraction(with_surrogate_key(lines_df, CUSTOMER, customers_df))
        < 0.1
    )


def test_single_large_file_is_merged_in_parallel(spark):
    session = create_session_with_conf(spark, SMALL_PARTITIONS_CONF)
    files_df = make_landing_df(session, {"a.csv": b"sales" + b"\n1" * 50_000})
    assert (
        get_max_partition_fraction(
            landing.merge_source_records(landing.read_blocks(files_df))
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "name",
    ["backfill_batches", "mart_products_by_state", "state_sales_trend", "kpi_by_grain"],
)
def test_queries_run_without_broadcast_or_cross_join(
    spark, awkward_folder, plan_of, name
):
    result_df = discover_queries()[name](
        create_session_with_conf(spark, NO_BROADCAST_CONF), awkward_folder
    )
    assert not re.search("Broadcast|CartesianProduct", plan_of(result_df))
    assert_matches_sql(result_df, name, awkward_folder)


def test_denormalization_avoids_hot_and_null_key_skew_without_aqe(spark):
    session = create_session_with_conf(
        spark, NO_AQE_OR_BROADCAST_CONF | SMALL_PARTITIONS_CONF
    )
    star = DataFolder(session, get_sample_dir("sf0.01")).star()
    skewed_key = "CASE pmod(hash(order_id), 3) WHEN 0 THEN 1 WHEN 1 THEN geography_sk END AS geography_sk"
    skewed_df = star.facts.selectExpr("* EXCEPT (geography_sk)", skewed_key)
    assert (
        get_max_partition_fraction(marts.denormalize_facts(star.with_facts(skewed_df)))
        < 0.15
    )


@pytest.mark.parametrize("name", ["duplicate_overlap_by_file", "unit_price_outliers"])
def test_duplicate_and_outlier_queries_use_salted_joins(spark, data, plan_of, name):
    query = discover_queries()[name]
    shuffled_df = query(
        create_session_with_conf(spark, NO_AQE_OR_BROADCAST_CONF), data.path
    )
    assert re.search(r"SortMergeJoin \[.*_salt", plan_of(shuffled_df, "simple"))
    assert_same_rows(shuffled_df, query(spark, data.path))


def test_models_use_salted_joins_for_hot_keys(spark, plan_of):
    data = DataFolder(
        create_session_with_conf(spark, NO_AQE_OR_BROADCAST_CONF),
        get_sample_dir("sf0.001"),
    )
    products_df = category.assign_splits(data.read(PRODUCTS))
    history_df = data.read(STAGING)
    predictions_df = category.predict(products_df, category.fit(products_df))
    assert re.search(
        r"SortMergeJoin \[.*word.*_salt.*LeftOuter", plan_of(predictions_df, "simple")
    )
    prices_df = unusual_lines.fit_prices(history_df)
    counts_df = unusual_lines.fit_feature_counts(history_df, prices_df)
    plan = plan_of(
        unusual_lines.score(data.incoming_batch(), prices_df, counts_df), "simple"
    )
    left_joins = re.findall("SortMergeJoin .*LeftOuter", plan)
    assert left_joins and all("_salt" in join for join in left_joins)


@pytest.fixture(scope="module")
def stored(spark, awkward_folder, tmp_path_factory):
    """Return the data folder and its fully loaded warehouse, with AQE and broadcast joins off."""
    data = DataFolder(
        create_session_with_conf(spark, NO_AQE_OR_BROADCAST_CONF), awkward_folder
    )
    run = RunFolder(data.spark, str(tmp_path_factory.mktemp("stored")))
    warehouse = Warehouse(
        data.spark, run.location("warehouse"), f"{run.run_id}_", buckets=2
    )
    load.catch_up(
        warehouse.create({table: data.read(table) for table in BASE_TABLES}), run
    )
    return data, warehouse


def test_warehouse_kpi_slice_and_refresh_prune_month_partitions(
    stored, tmp_path, plan_of
):
    data, warehouse = stored
    star = warehouse.star()
    plan = plan_of(
        kpis.kpis_for_slice(star, ["segment"], first_day=date(2023, 2, 10)), "simple"
    )
    assert re.search(r"PartitionFilters: .*month_key#\d+ >= 202302", plan)
    assert re.search(
        r"Join.*HashAggregate\(keys=\[customer_sk.*FileScan", plan, re.DOTALL
    )

    publish.rebuild_mart(STATE_MONTH_MART, star, warehouse)
    new_facts_df = data.read(FACTS).where(
        "order_date BETWEEN '2023-02-01' AND '2023-02-28'"
    )
    with plans_run(data.spark) as plans:
        publish.refresh_state_months(
            new_facts_df, warehouse, RunFolder(data.spark, str(tmp_path))
        )
    (plan,) = (plan for plan in plans if FACTS.name in plan)
    assert re.search(r"PartitionFilters: .*month_key#\d+ = 202302", plan)


def test_load_uses_bucketed_key_lookup_and_reads_fact_table_once(
    stored, tmp_path, plan_of
):
    data, warehouse = stored
    plan = plan_of(warehouse.of_same_orders(STAGING, data.incoming_batch()), "simple")
    join_to_scan = re.search("LeftSemi(.*?)FileScan(.*?)\n", plan, re.DOTALL)
    assert "Exchange" not in join_to_scan[1] and "Bucketed: true" in join_to_scan[2]

    with plans_run(data.spark) as plans:
        load.load_batch(
            data.incoming_batch(), warehouse, RunFolder(data.spark, str(tmp_path))
        )
    (plan,) = (plan for plan in plans if re.search(f"Location: .*{FACTS.name}", plan))
    assert "Bucketed: false" not in plan and "max(" not in plan


@pytest.mark.parametrize("job", ["clean", "backfill"])
def test_full_width_raw_lines_are_shuffled_once(stored, tmp_path, job):
    data, warehouse = stored
    run = RunFolder(data.spark, str(tmp_path))
    with plans_run(data.spark) as plans:
        if job == "clean":
            quality.clean(data.raw_lines(), run)
        else:
            load.backfill_staging(data.raw_lines(), warehouse, run).collect()
    wide_shuffles = [
        columns for columns in get_shuffled_columns(plans) if "product_name" in columns
    ]
    write_shuffles = [columns for columns in wide_shuffles if "month_key" in columns]
    assert len(wide_shuffles) - len(write_shuffles) == 1


def test_mart_reconciliation_scans_fact_table_twice(spark, awkward_folder):
    session = create_session_with_conf(spark, NO_AQE_OR_BROADCAST_CONF)
    with plans_run(session) as plans:
        discover_queries()["reconcile_marts_to_fact"](session, awkward_folder).collect()
    assert len(re.findall("Location: .*fact_sales_order", "".join(plans))) == 2
