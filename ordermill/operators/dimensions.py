"""Select staged customers, products and locations to load into the insert-only dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.functions.sql import first_matching_label, named_columns
from ordermill.operators.keys import top_n_per_key, nulls_last, union_all
from ordermill.operators.outcomes import Constraint, first_violation_sql, not_null
from ordermill.operators.skew import join_lookup
from ordermill.schema import GEOGRAPHY, GEOGRAPHY_COLUMNS, GEOGRAPHY_KEY, Dimension


def classify_candidates(
    staged: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    load_order: Sequence[str] = (),
) -> DataFrame:
    """Classify the distinct candidate members in `staged` as 'known', 'inserted' or 'rejected'.

    When `staged` spans several loads, `load_order` names the columns that order them. Earlier loads
    take precedence, as if each load had run separately.
    """
    if dimension == GEOGRAPHY:
        candidates = _geography_candidates(staged, members, load_order)
        key_conflict = Constraint(
            "key_conflict", "/".join(GEOGRAPHY_KEY), "holds_key IS NULL"
        )
        constraints = [*map(not_null, GEOGRAPHY_KEY), key_conflict]
    else:
        candidates = _id_candidates(staged, dimension, members, load_order)
        constraints = [*map(not_null, dimension.identity)]
    violation_sql = first_violation_sql(constraints)
    outcome_sql = first_matching_label(
        [("is_known", "known"), (f"{violation_sql} IS NOT NULL", "rejected")],
        otherwise="inserted",
    )
    return candidates.select(
        *dimension.identity,
        *dimension.attributes,
        *named_columns(
            reject_reason=f"IF(is_known, NULL, {violation_sql})", outcome=outcome_sql
        ),
    )


def _id_candidates(
    staged: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    load_order: Sequence[str],
) -> DataFrame:
    """Return one candidate per business key, using the highest-sales line in its earliest load."""
    order_by = nulls_last(*load_order, "sales DESC", "row_id", *dimension.attributes)
    existing_keys = (
        members.select(*dimension.identity)
        .distinct()
        .selectExpr("*", "true AS is_known")
    )
    deduplicated = top_n_per_key(staged, dimension.identity, order_by)
    return deduplicated.join(existing_keys, list(dimension.identity), "left")


def _geography_candidates(
    staged: DataFrame, geography: DataFrame, load_order: Sequence[str]
) -> DataFrame:
    """Return each distinct staged location and whether it is assigned its city/postal code key.

    An existing dimension row keeps its key. A new key is assigned to the variant with the most
    staged rows in the key's earliest load.
    """
    staged_counts = staged.groupBy(*GEOGRAPHY_COLUMNS, *load_order).agg(
        *named_columns(staged_rows="count(*)")
    )
    variants = union_all(
        [staged_counts, geography.selectExpr(*GEOGRAPHY_COLUMNS, "true AS is_known")]
    )
    order_by = nulls_last(
        "is_known", *load_order, "staged_rows DESC", "country", "state", "region"
    )
    top_variants = top_n_per_key(variants, GEOGRAPHY_KEY, order_by)
    return (
        union_all(
            [variants, top_variants.selectExpr(*GEOGRAPHY_COLUMNS, "true AS holds_key")]
        )
        .groupBy(*GEOGRAPHY_COLUMNS)
        .agg(
            *named_columns(
                {c: f"max({c})" for c in ("staged_rows", "is_known", "holds_key")}
            )
        )
        .where("staged_rows > 0")
    )


def with_surrogate_key(
    rows: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key to each row, or null if no member matches.

    If a member is duplicated in the dimension, its oldest key is used to avoid join fan-out. Rows
    with a skewed key are distributed across partitions by `order_id`.
    """
    key = dimension.surrogate_key
    lookup = members.groupBy(*dimension.identity).agg(
        *named_columns({key: f"min({key})"})
    )
    return join_lookup(
        rows, lookup, dimension.identity, ["order_id"], keys_from=keys_from
    )
