"""Check marts, KPIs and review reports against hand-calculated results for a small warehouse."""

from datetime import date
from decimal import Decimal

import pytest

from ordermill.queries import marts, review
from tests.builders import write_data_folder
from tests.support import assert_same_rows

MAY_1 = date(2023, 5, 1)

# (order_id, customer_sk, product_sk, geography_sk, sales, days_to_ship)
SALES = [
    ("O1", 1, 1, 1, 30, 2),
    ("O2", 2, 2, 1, 10, 4),
    ("O3", 2, 2, 1, 20, None),
    ("O4", 3, 3, 1, None, 3),
    ("O5", 4, 4, 1, 5, 3),
    ("O6", 9, 1, None, 7, 1),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    facts = [
        {
            "order_id": order_id,
            "order_date": MAY_1,
            "ship_date": days_to_ship and date(2023, 5, 1 + days_to_ship),
            "customer_sk": customer_sk,
            "product_sk": product_sk,
            "geography_sk": geography_sk,
            "sales": sales and Decimal(sales),
            "quantity": 1,
            "profit": Decimal(1),
        }
        for order_id, customer_sk, product_sk, geography_sk, sales, days_to_ship in SALES
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        fact_sales_order=facts,
        dim_customer=[
            {"customer_sk": n, "customer_id": f"C{n}", "segment": "Business"}
            for n in (1, 2, 3, 4)
        ],
        dim_product=[{"product_sk": n, "product_id": f"P{n}"} for n in (1, 2, 3, 4)],
        dim_geography=[
            {"geography_sk": 1, "state": "North", "city": "Alton", "postal_code": "1"}
        ],
    )


def test_best_customers_ranks_nulls_first_and_ties_equally(spark, folder):
    best_df = marts.mart_best_customers(spark, folder).drop("customer_name", "segment")
    assert_same_rows(
        best_df, [("C3", None, 1), ("C1", 30.0, 2), ("C2", 30.0, 2), ("C4", 5.0, 3)]
    )


def test_null_product_total_ranks_first_descending_and_last_ascending(spark, folder):
    assert_same_rows(
        marts.mart_products_by_state(spark, folder).drop("product_name", "state"),
        [("P3", None, 1, 3), ("P1", 30.0, 2, 2), ("P2", 30.0, 2, 2), ("P4", 5.0, 3, 1)],
    )


def test_state_mart_ignores_nulls_and_facts_without_geography(spark, folder):
    expected = [("North", "2023-05", 65.0, 5, 13.0, 3.0, 5.0, 5 / 65, 4)]
    assert_same_rows(marts.mart_sales_by_state_month(spark, folder), expected)


def test_kpis_count_facts_only_in_grains_with_matching_keys(spark, folder):
    kpis_df = marts.kpi_by_grain(spark, folder).where(
        "grain IN ('month', 'state', 'segment')"
    )
    assert_same_rows(
        kpis_df.select(
            "grain_value", "total_sales", "avg_delivery_days", "distinct_customers"
        ),
        [
            ("2023-05", 72.0, 2.6, 4),
            ("North", 65.0, 3.0, 4),
            ("Business", 65.0, 3.0, 4),
        ],
    )
    expected = [("North", 5, 65.0, 5, 5.0, 5 / 65, 3.0, 4)]
    assert_same_rows(marts.kpi_selected_slice(spark, folder), expected)


def test_reconciliation_accounts_for_sales_missing_from_marts(spark, folder):
    assert_same_rows(
        review.reconcile_marts_to_fact(spark, folder),
        [
            ("dm_sales_by_state_month", 6, 72, 65, 1, 7, 0),
            ("dm_best_customers", 6, 72, 65, 1, 7, 0),
            ("dm_products_by_state", 6, 72, 65, 1, 7, 0),
        ],
    )
    assert_same_rows(
        review.fact_orphan_keys(spark, folder),
        [("customer", 9, 1, 7, MAY_1, MAY_1), ("geography", None, 1, 7, MAY_1, MAY_1)],
    )
