"""The order schema, column constraints and warehouse table definitions."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# The 21 order columns in table order, with their staging data types.
ORDER_TYPES = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "decimal(18,2)",
    "quantity": "int",
    "discount": "decimal(9,4)",
    "profit": "decimal(18,2)",
}
ORDER_COLUMNS = tuple(ORDER_TYPES)

# Maximum length of each string column in staging, in code points.
TEXT_LIMITS = {
    "order_id": 64,
    "ship_mode": 64,
    "customer_id": 64,
    "customer_name": 256,
    "segment": 64,
    "country": 128,
    "city": 128,
    "state": 128,
    "postal_code": 32,
    "region": 64,
    "product_id": 64,
    "category": 64,
    "sub_category": 64,
    "product_name": 256,
}

LINE_KEY = ("order_id", "product_id")
FACT_KEY = ("order_id", "product_sk")
GEOGRAPHY_KEY = ("city", "postal_code")
GEOGRAPHY_COLUMNS = ("country", "state", "city", "postal_code", "region")
DATE_COLUMNS = ("order_date", "ship_date")
MEASURE_COLUMNS = ("sales", "quantity", "discount", "profit")

# Staging, master data, facts and data marts.
LAYERS = ("stg", "mdm", "dwh", "dm")


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: layer, name and ordered column types."""

    layer: str
    name: str
    types: Mapping[str, str] = field(compare=False)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of `df` to match this table's schema."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its business key and attribute columns."""

    name: str
    table: Table
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_sk"


def _text(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


_VALIDITY_TYPES = {
    "is_current": "boolean",
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
}

STAGING = Table(
    "stg",
    "stg_orders_raw",
    {
        **ORDER_TYPES,
        "source_file_name": "string",
        "source_month": "string",
        "batch_loaded_at": "timestamp_ntz",
        "batch_seq": "bigint",
    },
)
CUSTOMERS = Table(
    "mdm",
    "mdm_dim_customer",
    {
        "customer_sk": "bigint",
        **_text("customer_id", "customer_name", "segment"),
        **_VALIDITY_TYPES,
    },
)
PRODUCTS = Table(
    "mdm",
    "mdm_dim_product",
    {
        "product_sk": "bigint",
        **_text("product_id", "product_name", "sub_category", "category"),
        **_VALIDITY_TYPES,
    },
)
GEOGRAPHIES = Table(
    "mdm", "mdm_dim_geography", {"geography_sk": "bigint", **_text(*GEOGRAPHY_COLUMNS)}
)
FACTS = Table(
    "dwh",
    "dwh_fact_sales_order",
    {
        "order_id": "string",
        "order_date": "date",
        "ship_date": "date",
        "delivery_days": "int",
        "ship_mode": "string",
        "customer_sk": "bigint",
        "product_sk": "bigint",
        "geography_sk": "bigint",
        **{column: ORDER_TYPES[column] for column in MEASURE_COLUMNS},
        "source_month": "string",
        "batch_loaded_at": "timestamp_ntz",
    },
)
BASE_TABLES = (STAGING, CUSTOMERS, PRODUCTS, GEOGRAPHIES, FACTS)

# Unique keys enforced at load time.
UNIQUE_KEYS = {
    STAGING: (LINE_KEY,),
    CUSTOMERS: (("customer_sk",), ("customer_id",)),
    PRODUCTS: (("product_sk",), ("product_id",)),
    GEOGRAPHIES: (("geography_sk",), GEOGRAPHY_KEY),
    FACTS: (FACT_KEY,),
}

STATE_MONTH_MART = Table(
    "dm",
    "dm_sales_by_state_month",
    {
        **_text("state", "month"),
        "total_sales": "double",
        "total_quantity": "bigint",
        "avg_price": "double",
        "avg_delivery_days": "double",
        "total_profit": "double",
        "profit_margin": "double",
        "distinct_customers": "bigint",
    },
)
BEST_CUSTOMERS_MART = Table(
    "dm",
    "dm_best_customers",
    {
        **_text("customer_id", "customer_name", "segment"),
        "total_sales": "double",
        "rank_in_segment": "bigint",
    },
)
PRODUCTS_MART = Table(
    "dm",
    "dm_products_by_state",
    {
        **_text("product_id", "product_name", "state"),
        "total_sales": "double",
        "rank_top": "bigint",
        "rank_bottom": "bigint",
    },
)
MARTS = (STATE_MONTH_MART, BEST_CUSTOMERS_MART, PRODUCTS_MART)

CUSTOMER = Dimension(
    "customer", CUSTOMERS, ("customer_id",), ("customer_name", "segment")
)
PRODUCT = Dimension(
    "product", PRODUCTS, ("product_id",), ("product_name", "sub_category", "category")
)
GEOGRAPHY = Dimension("geography", GEOGRAPHIES, GEOGRAPHY_COLUMNS)
DIMENSIONS = (CUSTOMER, PRODUCT, GEOGRAPHY)

LANDING_FILES_DDL = "file_path string, modified_at timestamp_ntz, content binary"
RAW_LINES_DDL = ", ".join(
    [
        "ingest_ord bigint, batch_seq bigint, source_file string, received_at timestamp_ntz",
        *(f"{column} string" for column in ORDER_COLUMNS),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when a job's input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], job: str) -> None:
    """Fail fast if `df` is missing any of `columns`, listing all missing columns in the error."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{job} needs columns that its input lacks: {', '.join(missing)}"
        )
