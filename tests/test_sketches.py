"""Tests for approximate aggregations against exact results."""

import pytest

from ordermill.operators import sketches
from ordermill.queries import marts, quality
from ordermill.queries.catalog import load_expected_sql
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources.tables import DataFolder
from tests.support import assert_same_rows, run_sql, get_sample_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_folder):
    return get_sample_dir("sf0.1") if request.param == "sample" else awkward_folder


def assert_close(estimated_df, exact_result):
    """Assert that the last column is within tolerance and all other columns match exactly."""
    estimates = {row[:-1]: row[-1] for row in estimated_df.collect()}
    exact_counts = {row[:-1]: row[-1] for row in exact_result.fetchall()}
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert all(estimates[key] == 0 for key, count in exact_counts.items() if count == 0)


def test_approx_distinct_customers_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT ['state,month', 'state', 'month', 'all'][grouping(state, month) + 1], state, month,
            count(*), count(DISTINCT customer_sk)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM fact_sales_order)
        JOIN dim_geography USING (geography_sk) GROUP BY CUBE (state, month)"""
    assert_close(
        marts.approx_distinct_customers(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_column_profile_within_tolerance(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT batch_seq, '{c}', count(*), count(*) - count({c}), min(length({c})),
            max(length({c})), count(DISTINCT {c}) FROM order_lines_raw GROUP BY batch_seq"""
        for c in ORDER_COLUMNS
    )
    assert_close(
        quality.approx_column_profile(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_column_profile_distinguishes_null_from_empty_string(spark):
    lines_df = spark.createDataFrame(
        [(1, None, "")], "batch_seq bigint, a string, b string"
    )
    expected = [(1, "a", 1, 1, None, None, 0), (1, "b", 1, 0, 0, 0, 1)]
    assert_same_rows(sketches.profile_columns(lines_df, ["a", "b"]), expected)


def assert_heavy_hitters(lines_df, heavy_hitters_df):
    total = lines_df.count()
    reported = {
        (row.column_name, row.key_value): row for row in heavy_hitters_df.collect()
    }
    exact_counts = {
        (column, value): count
        for column in ("customer_id", "product_id")
        for value, count in lines_df.groupBy(column)
        .count()
        .dropna()
        .where("count > 1")
        .collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= set(reported)
    for key, row in reported.items():
        assert exact_counts[key] >= 0.0025 * total
        assert abs(row.approx_rows - exact_counts[key]) <= 0.0025 * total
        assert row.total_rows == total


def test_approx_dominant_keys_finds_heavy_hitters(spark, data_dir):
    lines_df = DataFolder(spark, data_dir).raw_lines()
    assert_heavy_hitters(lines_df, quality.approx_dominant_keys(spark, data_dir))


def test_finds_heavy_hitters_at_threshold_among_many_rare_keys(spark):
    lines_df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'é' WHEN id % 200 = 1 THEN '' WHEN id % 500 = 2 THEN 'rare' "
        "WHEN id > 100000 THEN string(id) END AS customer_id",
        "CAST(NULL AS STRING) AS product_id",
    )
    assert_heavy_hitters(lines_df, sketches.find_heavy_hitters(lines_df))


def test_sampled_defect_counts_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT defect_type, sum(n), sum(n * n) FROM (
            SELECT defect_type, count(*) AS n FROM ({load_expected_sql("line_defects")})
            GROUP BY defect_type, order_id, product_id) GROUP BY ALL"""
    exact_stats = {
        defect: stats for defect, *stats in run_sql(exact_sql, data_dir).fetchall()
    }
    lines_df = DataFolder(spark, data_dir).raw_lines()
    estimates = quality.approx_defect_counts(spark, data_dir).collect()
    total = lines_df.count()
    assert len(estimates) == 10
    for defect, sampled_count, estimated_count, total_rows in estimates:
        exact_count, sum_of_squares = exact_stats[defect]
        assert (estimated_count, total_rows) == (10 * sampled_count, total)
        assert abs(estimated_count - exact_count) <= 15 * sum_of_squares**0.5 + 10
    assert_same_rows(
        sketches.estimate_defect_counts(lines_df.repartition(5)), estimates
    )
