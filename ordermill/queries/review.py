"""Queries that validate the warehouse: reconciliation, master data checks and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import constraints, master_data, outliers, reconciliation
from ordermill.queries.workspace import new_run
from ordermill.schema import CUSTOMERS, FACTS, GEOGRAPHIES, PRODUCTS, STAGING
from ordermill.sources.tables import DataFolder


def reconcile_staging_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table by month, reporting missing, extra and changed rows."""
    read = DataFolder(spark, data_dir).read
    return reconciliation.reconcile_staging_with_fact(
        read(STAGING), read(FACTS), read(PRODUCTS)
    )


def reconcile_marts_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's sales with the fact table, to the cent."""
    return reconciliation.reconcile_marts_with_fact(DataFolder(spark, data_dir).star())


def warehouse_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's business and surrogate keys are unique and non-null."""
    return constraints.check_key_integrity(DataFolder(spark, data_dir).read)


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in the fact table, whose rows the marts would silently drop."""
    return reconciliation.find_orphan_keys(DataFolder(spark, data_dir).star())


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders whose lines have conflicting order-level attributes."""
    return master_data.find_order_conflicts(DataFolder(spark, data_dir).read(STAGING))


def dimension_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged customer and product attributes that differ from the insert-only dimensions."""
    read = DataFolder(spark, data_dir).read
    return master_data.find_attribute_drift(
        read(STAGING), read(CUSTOMERS), read(PRODUCTS)
    )


def geography_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (city, postal_code) keys that map to multiple states, regions or countries."""
    read = DataFolder(spark, data_dir).read
    return master_data.find_geography_conflicts(read(STAGING), read(GEOGRAPHIES))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each customer's name and segment."""
    history = master_data.build_customer_history(
        DataFolder(spark, data_dir).read(STAGING)
    )
    return new_run(spark).write("customer_versions", history)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer IDs linked transitively by name and postal code to a single identity."""
    return master_data.resolve_customer_identities(
        DataFolder(spark, data_dir).read(STAGING)
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit price outliers, including those masked by more extreme values."""
    return outliers.find_price_outliers(DataFolder(spark, data_dir).read(FACTS))
