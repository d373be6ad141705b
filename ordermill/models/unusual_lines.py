"""Anomaly scoring for order lines, to detect errors that pass every audit rule.

Each line has features, such as its price relative to the product's typical price, or its state given
its postal code. The model stores the historical frequency of each feature value. A line's score is
the surprisal of its rarest feature in bits: 10 bits is about one line in a thousand.
"""

from pyspark.sql import DataFrame

from ordermill.functions.measures import DELIVERY_DAYS
from ordermill.functions.sql import literal, named_columns
from ordermill.operators.keys import top_n_per_key
from ordermill.operators.skew import join_lookup
from ordermill.schema import LINE_KEY
from ordermill.storage import materialize

ANOMALY_THRESHOLD_BITS = 8.0

# Pseudocount, in order lines, for values not seen in training.
_UNSEEN_PSEUDOCOUNT = 0.1

_LOG_PRICES = {
    "log_price": "ln(try_divide(double(sales), quantity * (1 - double(discount))))",
    "log_cost": "ln(try_divide(double(sales) - double(profit), quantity))",
}

# (context, value) SQL per feature. Log2 bucket widths are 0.5 for ratios and 1 for quantities.
_PERCENT_OF_USUAL = "try_cast(100 * pow(2, rint(({} - {}) / ln(2) * 2) / 2) AS BIGINT)"
_FEATURES = {
    "percent_of_usual_price": (
        "''",
        _PERCENT_OF_USUAL.format("log_price", "usual_price"),
    ),
    "percent_of_usual_cost": ("''", _PERCENT_OF_USUAL.format("log_cost", "usual_cost")),
    "quantity_from": (
        "''",
        "signum(quantity) * pow(2, floor(log2(abs(double(quantity)))))",
    ),
    "discount_percent": ("''", "try_cast(rint(double(discount) * 100) AS BIGINT)"),
    "days_for_ship_mode": ("ship_mode", DELIVERY_DAYS),
    "state_for_postal_code": ("postal_code", "state"),
    "category_for_product": ("product_id", "category"),
}


def _extract_features(
    lines: DataFrame, usual_prices: DataFrame, *passthrough_columns: str
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, {ctx}, string({value})"
        for name, (ctx, value) in _FEATURES.items()
    )
    with_logs = lines.select("*", *named_columns(_LOG_PRICES))
    with_prices = join_lookup(with_logs, usual_prices, ["product_id"], ["row_id"])
    return with_prices.selectExpr(
        *passthrough_columns,
        f"stack({len(_FEATURES)}, {stack_args}) AS (trait, context, value)",
    )


def fit_prices(history: DataFrame) -> DataFrame:
    """Return each product's most frequent list price and unit cost, as logs with about 1% precision."""
    rounded_exprs = {
        f"usual_{measure}": f"rint(log_{measure} * 100) / 100"
        for measure in ("price", "cost")
    }
    price_counts = (
        history.select("product_id", *named_columns(_LOG_PRICES))
        .dropna()
        .groupBy("product_id", *named_columns(rounded_exprs))
        .agg(*named_columns(lines="count(*)"))
    )
    order_by = ["lines DESC", "usual_price", "usual_cost"]
    return top_n_per_key(price_counts, ["product_id"], order_by).drop("lines")


def fit_feature_counts(history: DataFrame, usual_prices: DataFrame) -> DataFrame:
    """Count historical order lines by feature, context and value."""
    features = _extract_features(history, usual_prices).dropna()
    return features.groupBy("trait", "context", "value").agg(
        *named_columns(lines="count(*)")
    )


def score(
    lines: DataFrame, usual_prices: DataFrame, feature_counts: DataFrame
) -> DataFrame:
    """Return one row per order line with its `score`, its rarest feature and that feature's value.

    Null values, and products or codes with no history, have zero surprisal. Lines are assigned IDs and
    materialized first, so recomputation after executor loss can't change the IDs. Most lines share a
    few values and some contexts are constant, so the joins are salted by line to avoid skew.
    """
    id_columns = ("line_no", "row_id", *LINE_KEY)
    with_ids = materialize(
        lines.selectExpr("*", "monotonically_increasing_id() AS line_no")
    )
    context_counts = feature_counts.groupBy("trait", "context").agg(
        *named_columns(context_lines="sum(lines)")
    )
    features = _extract_features(with_ids, usual_prices, *id_columns)
    with_counts = join_lookup(
        features, feature_counts, ["trait", "context", "value"], ["line_no"]
    )
    with_counts = join_lookup(
        with_counts,
        context_counts,
        ["trait", "context"],
        ["line_no"],
        keys_from=features,
    )
    inverse_prob = f"(nvl(context_lines, 0) + {_UNSEEN_PSEUDOCOUNT}D) / (nvl(lines, 0) + {_UNSEEN_PSEUDOCOUNT}D)"
    feature_scores = with_counts.select(
        "*", *named_columns(score=f"IF(value IS NULL, 0, log2({inverse_prob}))")
    )
    return top_n_per_key(
        feature_scores, ["line_no"], ["score DESC", "trait"]
    ).selectExpr(
        *id_columns[1:],
        "score",
        f"score >= {ANOMALY_THRESHOLD_BITS} AS is_unusual",
        "IF(score > 0, trait, NULL) AS rarest_trait",
        "IF(score > 0, value, NULL) AS trait_value",
    )
