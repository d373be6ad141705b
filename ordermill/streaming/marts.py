"""Data marts built from a stream of facts and static dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import named_columns
from ordermill.operators import marts
from ordermill.operators.keys import join_null_safe, union_all
from ordermill.schema import BEST_CUSTOMERS_MART
from ordermill.storage import NumberedFolders, materialize
from ordermill.streaming.sinks import LiveTable, UpsertLog, start_overwrite_sink, start

MAX_BROADCAST_PLACES = 1_000_000

# Ranks tracked per segment. The extra ranks let top customers drop without forcing a full rescan.
SHORTLIST_RANKS = 200

_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment"]
_SALT_BUCKETS = 64
_SALT_EXPR = f"pmod(hash(order_id, product_sk), {_SALT_BUCKETS})"


def _with_state_and_month(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Add state and month. Shuffle joins are salted, as Spark doesn't handle skew in streams."""
    if places.count() <= MAX_BROADCAST_PLACES:
        return marts.with_state_and_month(facts, F.broadcast(places))
    salted_key = F.struct("geography_sk", "lane")
    facts = facts.selectExpr("*", f"{_SALT_EXPR} AS lane")
    places = places.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS lane"
    )
    salted_dfs = (
        df.withColumn("geography_sk", salted_key).drop("lane") for df in (facts, places)
    )
    return marts.with_state_and_month(*salted_dfs)


def state_month_mart(
    facts: DataFrame, places: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain the state and month mart, with an exact distinct customer count.

    Streaming aggregations don't support distinct counts, so facts are deduplicated to one marker row
    per customer, state and month, and the markers are counted alongside the measures. Deduplication
    runs within salt buckets first, so that no single task receives all facts of a catch-all account.
    """
    enriched_facts = _with_state_and_month(facts, places)
    dedup_keys = ["state", "order_month", "customer_sk"]
    markers = (
        enriched_facts.where("customer_sk IS NOT NULL")
        .selectExpr(*dedup_keys, f"{_SALT_EXPR} AS lane")
        .dropDuplicates()
        .drop("lane")
        .dropDuplicates()
        .withColumnRenamed("customer_sk", "new_customer")
    )
    mart = marts.summarise_state_months(
        union_all([enriched_facts, markers]), "count(new_customer)"
    )
    return start_overwrite_sink(mart, folder, every)


def best_customers_mart(
    facts: DataFrame, customers: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain the top customers by sales in each segment.

    The state holds every customer's total, since any customer can enter or re-enter the ranking. A
    micro-batch ranks only the changed totals against a shortlist of customers at or above their
    segment's threshold (`floor`). All totals are rescanned only if a shortlist has too few ranks left.
    """
    spark = facts.sparkSession
    totals = (
        _with_canonical_customer_key(facts, customers)
        .groupBy("customer_sk")
        .agg(*named_columns(sales="sum(sales)"))
    )
    totals_log = UpsertLog(totals, ["customer_sk"], f"{folder}/totals")

    def rebuild_shortlist() -> DataFrame:
        all_totals = marts.customer_totals(totals_log.read(), customers)
        return _select_top_candidates(
            all_totals.selectExpr("*", "nullif(total_sales, total_sales) AS floor")
        )

    shortlists = NumberedFolders(
        spark, f"{folder}/shortlist", rebuild_shortlist().schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals_log.write(batch := materialize(batch), batch_id)
        previous = shortlists.read_latest(batch_id)
        changed = marts.customer_totals(batch, customers)
        thresholds = previous.select("segment", "floor").distinct()
        updates = join_null_safe(changed, thresholds, ["segment"], "left")
        unchanged = join_null_safe(
            previous, changed, _CUSTOMER_COLUMNS, "left_anti"
        ).select(updates.columns)
        candidates = unchanged.union(updates).where("(total_sales < floor) IS NOT TRUE")
        shortlist = materialize(_select_top_candidates(candidates))
        filled_segments = shortlist.where(
            f"rank_in_segment = {marts.BEST_CUSTOMER_RANKS}"
        )
        underfilled = join_null_safe(
            thresholds.where("floor IS NOT NULL"),
            filled_segments,
            ["segment"],
            "left_anti",
        )
        shortlists.write(
            batch_id, shortlist if underfilled.isEmpty() else rebuild_shortlist()
        )

    def read_mart() -> DataFrame:
        top_customers = shortlists.read_latest().where(
            f"rank_in_segment <= {marts.BEST_CUSTOMER_RANKS}"
        )
        return BEST_CUSTOMERS_MART.conform(top_customers)

    return LiveTable(start(totals, folder, process_batch, every, "update"), read_mart)


def _with_canonical_customer_key(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Map the rare customers with duplicate dimension rows to their oldest surrogate key."""
    oldest_key_expr = (
        f"min(customer_sk) OVER (PARTITION BY {', '.join(_CUSTOMER_COLUMNS)}) AS oldest"
    )
    duplicate_keys = materialize(
        customers.selectExpr("customer_sk", oldest_key_expr).where(
            "customer_sk > oldest"
        )
    )
    joined = facts.join(duplicate_keys, "customer_sk", "left")
    return joined.selectExpr("coalesce(oldest, customer_sk) AS customer_sk", "sales")


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Return each segment's shortlist. If it is full, the last rank's total becomes its `floor`."""
    cutoff_expr = f"IF(rank_in_segment = {SHORTLIST_RANKS}, total_sales, NULL)"
    threshold = F.expr(
        f"coalesce(max({cutoff_expr}) OVER (PARTITION BY segment), floor)"
    )
    return marts.top_ranked_customers(candidates, SHORTLIST_RANKS).withColumn(
        "floor", threshold
    )
