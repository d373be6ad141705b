"""Tests for the generic operators against brute-force reference implementations."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import count, pairwise
from random import Random

import pytest

from ordermill.operators.components import find_connected_components
from ordermill.operators.outliers import find_price_outliers
from ordermill.operators.ranking import (
    find_sequence_gaps,
    add_sequential_ids,
    with_dense_ranks,
)
from ordermill.queries.review import unit_price_outliers
from ordermill.schema import FACTS
from ordermill.sources.tables import DataFolder
from ordermill.storage import checkpoint
from tests.builders import make_df
from tests.support import assert_same_rows, get_sample_dir


def test_dense_ranks_ascending_and_descending(spark):
    rng = Random(5)
    amounts = [Decimal(rng.randint(-(10**exp), 10**exp)) / 100 for exp in range(18)] * 2
    amounts += [
        None,
        Decimal(0),
        Decimal("9999999999999999.98"),
        Decimal("9999999999999999.99"),
    ]
    rows = [(rng.choice(["a", "A", None]), rng.choice(amounts)) for _ in range(300)]
    expected = []
    for group, value in rows:
        values = sorted(
            {v for g, v in rows if g == group}, key=lambda v: (v is None, v)
        )
        expected.append(
            (group, value, values.index(value) + 1, len(values) - values.index(value))
        )
    df = spark.createDataFrame(rows, "state string, total decimal(18,2)")
    assert_same_rows(with_dense_ranks(df, "state", "total", "up", "down"), expected)


def test_sequential_ids_are_consecutive_across_empty_partitions(spark):
    df = checkpoint(spark.range(0, 100, numPartitions=10))
    result_df = add_sequential_ids(
        df.where("id BETWEEN 15 AND 24 OR id = 77"), "key", 2**40
    )
    assert result_df.collect() == list(enumerate([*range(15, 25), 77], start=2**40))


def test_finds_sequence_gaps_within_and_across_blocks(spark):
    bounds = [
        -(2**62),
        -(2**44),
        -(2**20),
        0,
        2**17,
        2**20,
        2**21,
        2**40,
        2**44,
        2**45,
        2**62,
    ]
    ids = [b + offset for b in bounds for offset in (-3, -1, 0, 1, 1, 5)] + [
        -(2**63),
        2**63 - 1,
    ]
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(ids)) if b - a > 1
    ]
    df = spark.createDataFrame([(n,) for n in [*ids, None]], "id bigint")
    assert_same_rows(find_sequence_gaps(df, "id"), expected)


def test_gap_is_reported_with_null_size_on_overflow(spark):
    df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "id bigint")
    assert find_sequence_gaps(df, "id").collect() == [(1 - 2**63, 2**63 - 2, None)]


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = Random(2).sample(range(1000), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    ring = nodes[600:]
    pairs = [
        *pairwise(chain),
        *((max(star), n) for n in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges = [(max(pair), min(pair)) for pair in pairs if pair[0] != pair[1]]
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    edges_df = spark.createDataFrame(edges, "node int, parent int")
    assert_same_rows(find_connected_components(edges_df), expected)


def compute_expected_outliers(facts):
    lines_by_product = defaultdict(list)
    for fact in facts:
        if (fact["sales"] or 0) > 0 and (fact["quantity"] or 0) > 0:
            price = (fact["sales"] / fact["quantity"]).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            lines_by_product[fact["product_sk"]].append((fact["order_id"], price))
    for product, lines in lines_by_product.items():
        for round_no in count(1):
            mean = sum(Fraction(price) for _, price in lines) / len(lines)
            squared_devs = {
                order: (Fraction(price) - mean) ** 2 for order, price in lines
            }
            threshold = 9 * sum(squared_devs.values()) / max(len(lines) - 1, 1)
            outliers = [
                (order, price)
                for order, price in lines
                if squared_devs[order] > threshold
            ]
            if not outliers:
                break
            yield from ((order, product, price, round_no) for order, price in outliers)
            lines = [line for line in lines if line not in outliers]


def test_price_outliers_match_reference_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    expected = list(
        compute_expected_outliers(DataFolder(spark, data_dir).read(FACTS).collect())
    )
    assert max(round_no for *_, round_no in expected) > 1
    assert_same_rows(unit_price_outliers(spark, data_dir), expected)


@pytest.mark.parametrize("tail_prices", [500, 3])
def test_finds_masked_outliers_regardless_of_tail_size(spark, tail_prices):
    rng = Random(4)
    cents_by_product = {
        1: [1000] * 40 + [1000 * 8**exp for exp in range(1, 17)],
        2: [int(rng.gauss(10**6, 50)) for _ in range(400)] + [1, 2, 3, 4, 5, 990_000],
        3: [500] * 30,
        4: [700],
        5: [400, *[500] * 17, 600],
        6: [10**18 - 1] * 200 + [10**18 - 2],
    }
    facts = [
        {
            "order_id": str(i),
            "product_sk": product,
            "sales": Decimal(price) / 100,
            "quantity": 1,
        }
        for product, prices in cents_by_product.items()
        for i, price in enumerate(prices)
    ]
    edge_cases = [
        (None, 1),
        (Decimal(9), None),
        (Decimal(9), 0),
        (Decimal(-9), -1),
        (Decimal("0.01"), 3),
    ]
    facts += [
        {"order_id": f"odd {i}", "product_sk": 3, "sales": sales, "quantity": quantity}
        for i, (sales, quantity) in enumerate(edge_cases)
    ]
    outliers_df = find_price_outliers(
        make_df(spark, "fact_sales_order", facts), tail_prices
    )
    assert_same_rows(outliers_df, compute_expected_outliers(facts))
