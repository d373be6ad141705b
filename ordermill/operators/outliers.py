"""Unit price outlier detection per product, using iterative three-sigma clipping.

Clipping only removes a product's lowest and highest prices, so Spark aggregates each product to
its exact moments and its two tails. A task then runs as many clipping rounds on that summary as
the tails allow. Products that exhaust a tail get another pass over their remaining prices.
"""

from collections import deque
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.functions.sql import named_columns
from ordermill.operators.keys import top_n_per_key, union_all
from ordermill.operators.skew import join_lookup
from ordermill.schema import FACT_KEY
from ordermill.storage import materialize

SIGMA_THRESHOLD = 3

# Prices are split into two nine-digit halves for the sum of squares, to avoid decimal overflow.
_SPLIT_BASE = 10**9

_RANGE_TYPE = pa.struct([("low", pa.int64()), ("high", pa.int64())])
_CLIP_RESULT_SCHEMA = pa.schema(
    [
        ("product_sk", pa.int64()),
        ("ranges", pa.list_(_RANGE_TYPE)),
        ("settled", pa.bool_()),
    ]
)


def find_price_outliers(facts: DataFrame, tail_size: int = 500) -> DataFrame:
    """Return outlier facts with their unit price and the `round_no` in which they were clipped.

    `tail_size` limits the prices a task holds in memory per product. It doesn't affect the result.
    """
    priced_facts = (
        facts.where("sales > 0 AND quantity > 0")
        .selectExpr(*FACT_KEY, "CAST(sales / quantity AS DECIMAL(18, 2)) AS unit_price")
        .selectExpr("*", "CAST(unit_price * 100 AS BIGINT) AS cents")
    )
    price_counts = priced_facts.groupBy("product_sk", "cents").agg(
        *named_columns(lines="count(*)")
    )
    summaries = _summarize_prices(price_counts, tail_size)
    converged = []
    while True:
        clipped = materialize(
            summaries.mapInArrow(
                _sigma_clip_batches, from_arrow_schema(_CLIP_RESULT_SCHEMA)
            )
        )
        converged.append(clipped.where("settled"))
        unconverged = clipped.where("NOT settled").drop("settled")
        if unconverged.isEmpty():
            break
        last_range = unconverged.selectExpr(
            "product_sk", "inline(slice(ranges, -1, 1))"
        )
        remaining = price_counts.join(last_range, "product_sk").where(
            "cents BETWEEN low AND high"
        )
        price_counts = materialize(remaining.drop("low", "high"))
        summaries = _summarize_prices(price_counts, tail_size).join(
            unconverged, "product_sk"
        )

    # Ranges are nested, so the number that contain a price equals the number of rounds it passed.
    rounds_passed = "size(filter(ranges, kept -> cents BETWEEN kept.low AND kept.high))"
    return (
        join_lookup(
            priced_facts, union_all(converged), ["product_sk"], ["order_id"], "inner"
        )
        .where(
            "cents NOT BETWEEN element_at(ranges, -1).low AND element_at(ranges, -1).high"
        )
        .selectExpr(*FACT_KEY, "unit_price", f"{rounds_passed} + 1 AS round_no")
    )


def _summarize_prices(price_counts: DataFrame, tail_size: int) -> DataFrame:
    """Return each product's price moments, and its lowest and highest prices with line counts."""
    upper = f"(cents DIV {_SPLIT_BASE})"
    lower = f"(cents % {_SPLIT_BASE})"
    weight = "CAST(lines AS DECIMAL(18))"
    moments = price_counts.groupBy("product_sk").agg(
        *named_columns(
            price_count="count(*)",
            lines="sum(lines)",
            total=f"sum(cents * {weight})",
            upper_squares=f"sum({upper} * {upper} * {weight})",
            cross_terms=f"sum({upper} * {lower} * {weight})",
            lower_squares=f"sum({lower} * {lower} * {weight})",
        )
    )
    tail_prices = union_all(
        top_n_per_key(price_counts, ["product_sk"], [sort_order], tail_size)
        for sort_order in ("cents", "cents DESC")
    )
    tails = tail_prices.groupBy("product_sk").agg(
        *named_columns(tails="collect_set(array(cents, lines))")
    )
    return moments.join(tails, "product_sk")


def _sigma_clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clipped = [row for row in map(_sigma_clip, batch.to_pylist()) if row["ranges"]]
        yield pa.RecordBatch.from_pylist(clipped, _CLIP_RESULT_SCHEMA)


def _sigma_clip(product: dict) -> dict:
    """Compute the price range retained by each clipping round, using exact integer arithmetic.

    A price x is retained if |count * x - total| is at most `threshold`, which is `count` times
    three sample standard deviations. A range that clips past a collected tail is still correct,
    but the remaining moments are unknown, so the product is returned with `settled` set to false.
    """
    count = product["lines"]
    total = int(product["total"])
    sum_squares = int(product["upper_squares"]) * _SPLIT_BASE**2 + int(
        product["lower_squares"]
    )
    sum_squares += 2 * int(product["cross_terms"]) * _SPLIT_BASE
    tails = deque(sorted(product["tails"]))
    is_truncated = len(tails) < product["price_count"]
    lower_tail_max = tails[len(tails) // 2 - 1][0]
    upper_tail_min = tails[len(tails) // 2][0]
    ranges = product.get("ranges", [])
    within_tails = True
    while within_tails and count > 1:
        threshold = isqrt(
            SIGMA_THRESHOLD**2 * count * (count * sum_squares - total**2) // (count - 1)
        )
        low = max(-((threshold - total) // count), tails[0][0])
        high = min((total + threshold) // count, tails[-1][0])
        if (low, high) == (tails[0][0], tails[-1][0]):
            break
        ranges.append({"low": low, "high": high})
        within_tails = not (
            is_truncated and (low > lower_tail_max or high < upper_tail_min)
        )
        while within_tails and not (low <= tails[0][0] and tails[-1][0] <= high):
            cents, weight = tails.popleft() if tails[0][0] < low else tails.pop()
            count = count - weight
            total = total - weight * cents
            sum_squares = sum_squares - weight * cents**2
    return {
        "product_sk": product["product_sk"],
        "ranges": ranges,
        "settled": within_tails,
    }
