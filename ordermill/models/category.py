"""Naive Bayes classifier that predicts a product's category from the words in its name."""

from datetime import date

from pyspark.sql import DataFrame

from ordermill.functions.sql import (
    first_matching_label,
    is_one_of,
    literal,
    named_columns,
)
from ordermill.models import HOLDOUT_START_DATE
from ordermill.operators.skew import join_lookup
from ordermill.rules import VALID_CATEGORIES

# Pseudocount, in products, that smooths each word's counts towards the category priors.
_SMOOTHING = 0.3

# Lowercasing and then uppercasing makes 'ß' and 'SS' compare equal.
_CASEFOLDED_NAME = "upper(coalesce(lower(product_name), ''))"

_WORDS = rf"array_distinct(regexp_extract_all({_CASEFOLDED_NAME}, r'(\pL+)'))"

_CATEGORIES = dict(enumerate(VALID_CATEGORIES))


def assign_splits(
    products: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Assign each product to the 'unlabelled', 'test' (recently loaded) or 'train' split."""
    split_expr = first_matching_label(
        [
            (f"NOT {is_one_of('category', VALID_CATEGORIES)}", "unlabelled"),
            (f"effective_from >= TIMESTAMP_NTZ'{holdout_start}'", "test"),
        ],
        otherwise="train",
    )
    return products.select("*", *named_columns(role=split_expr))


def fit(products: DataFrame) -> DataFrame:
    """Compute per-category log weights for each word in the 'train' split.

    The row for the empty word holds the category priors.
    Weights are decimals, so sums are exact and identical names always get identical scores.
    """
    count_exprs = {
        f"in_{i}": f"count_if(category = {literal(c)})" for i, c in _CATEGORIES.items()
    }
    word_expr = f"explode(array_append({_WORDS}, '')) AS word"
    words = products.where("role = 'train'").selectExpr("category", word_expr)
    counts = words.groupBy("word").agg(*named_columns(count_exprs, products="count(*)"))
    priors_sql = ", ".join(
        f"(in_{i} + 1) / (products + {len(_CATEGORIES)})" for i in _CATEGORIES
    )
    priors = counts.where("word = ''").selectExpr(f"array({priors_sql})").scalar()
    weights = {}
    for i in _CATEGORIES:
        lift = f"(in_{i} / shares[{i}] + {_SMOOTHING}) / (products + {_SMOOTHING})"
        weights[f"weight_{i}"] = (
            f"CAST(ln(IF(word = '', shares[{i}], {lift})) AS DECIMAL(8, 5))"
        )
    return counts.withColumn("shares", priors).select("word", *named_columns(weights))


def predict(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add `suggested_category` and its `confidence`. Both are null if the model is empty."""
    score_columns = [f"score_{i}" for i in _CATEGORIES]
    best_category = first_matching_label(
        (f"score_{i} = best", c) for i, c in _CATEGORIES.items()
    )
    group_columns = [column for column in products.columns if column != "product_name"]
    weights = f"array({', '.join(f'weight_{i}' for i in _CATEGORIES)})"
    log_priors = model.where("word = ''").selectExpr(weights).scalar()
    words = products.selectExpr(*group_columns, f"explode_outer({_WORDS}) AS word")
    return (
        join_lookup(words, model, ["word"], ["product_id"])
        .groupBy(*group_columns)
        .agg(
            *named_columns(
                {f"lift_{i}": f"coalesce(sum(weight_{i}), 0)" for i in _CATEGORIES}
            )
        )
        .withColumn("overall", log_priors)
        .select(
            *group_columns,
            *named_columns(
                {f"score_{i}": f"overall[{i}] + lift_{i}" for i in _CATEGORIES}
            ),
        )
        .selectExpr("*", f"greatest({', '.join(score_columns)}) AS best")
        .select(
            *group_columns,
            *named_columns(
                suggested_category=best_category,
                confidence=f"1 / ({' + '.join(f'exp({score} - best)' for score in score_columns)})",
            ),
        )
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the 'test' accuracy of the model and of the 'train' majority-class baseline."""
    per_category = predictions.groupBy("category").agg(
        *named_columns(
            trained="count_if(role = 'train')",
            tested="count_if(role = 'test')",
            hits="count_if(role = 'test' AND suggested_category = category)",
        )
    )
    return per_category.agg(
        *named_columns(
            train_rows="coalesce(sum(trained), 0)",
            test_rows="coalesce(sum(tested), 0)",
            test_accuracy="try_divide(sum(hits), sum(tested))",
            baseline_accuracy="try_divide(max(struct(trained, tested)).tested, sum(tested))",
        )
    )
