"""Defect types, validation rules and settings for the data quality audit."""

from dataclasses import dataclass

from ordermill.schema import DATE_COLUMNS

VALID_CATEGORIES = ("Office Supplies", "Furniture", "Technology")
POSTAL_CODE_LENGTH = 5

# Row statuses assigned by the audit.
VALID = "Valid"
INVALID_FIX = "Invalid Fix"
INVALID_REMOVE = "Invalid Remove"


@dataclass(frozen=True)
class AuditSettings:
    """The columns each check applies to, and the set of valid categories.

    `negative_columns` only affects the per-column report. Losses and returns are legitimate,
    so the row-level audit flags negative values only in `sales`.
    """

    mandatory_columns: tuple[str, ...] = (
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "sales",
        "order_date",
        "ship_date",
    )
    date_columns: tuple[str, ...] = DATE_COLUMNS
    negative_columns: tuple[str, ...] = ("sales", "profit", "quantity")
    category_columns: tuple[str, ...] = ("category",)
    postal_code_columns: tuple[str, ...] = ("postal_code",)
    valid_categories: tuple[str, ...] = VALID_CATEGORIES


DEFAULT_SETTINGS = AuditSettings()


@dataclass(frozen=True)
class Defect:
    """A defect type and the text that describes it in reports."""

    name: str
    label: str
    columns: str
    description: str
    suggestion: str

    @property
    def flag(self) -> str:
        """The name of the boolean column that flags this defect on audited rows."""
        return f"{self.name}_check"

    @property
    def calls_for_removal(self) -> bool:
        return self.suggestion.startswith("Remove")

    @property
    def is_shared_with_sender(self) -> bool:
        return "share with customer" in self.suggestion


# Defect definitions, in report order. Downstream consumers match on these exact strings,
# so don't change their spelling.
DEFECTS = (
    Defect(
        name="duplicate",
        label="Duplicate Rows",
        columns="order_id/product_id",
        description="Extra duplicate rows based on order_id and product_id",
        suggestion="Remove Duplicate Rows",
    ),
    Defect(
        name="special_duplicate",
        label="Special Duplicates",
        columns="order_id/product_id/sales",
        description="Duplicate rows considering order_id, product_id, and sales",
        suggestion="Remove Duplicate Row and share with customer",
    ),
    Defect(
        name="missing_values",
        label="Missing Values",
        columns="mandatory_columns",
        description="Mandatory columns missing values",
        suggestion="Keep but share with customer to fill if available",
    ),
    Defect(
        name="negative_sales",
        label="Negative quantitys",
        columns="sales",
        description="Sales quantity is negative",
        suggestion="Remove Row and share with customer",
    ),
    Defect(
        name="quantity_profit",
        label="Quantity-Profit Logic",
        columns="quantity/profit",
        description="Quantity negative while profit positive",
        suggestion="Remove Row and share with customer",
    ),
    Defect(
        name="quantity_sales",
        label="quantity-Sales Logic",
        columns="quantity/sales",
        description="Quantity is zero but sales > 0",
        suggestion="Remove Row and share with customer",
    ),
    Defect(
        name="invalid_dates",
        label="Invalid Dates",
        columns="date_columns",
        description="Dates are not in correct format (DD-MM-YYYY)",
        suggestion="Fix Format",
    ),
    Defect(
        name="order_after_ship",
        label="Order Date After Delivery Date",
        columns="order_date/ship_date",
        description="Order date occurs after ship/delivery date",
        suggestion="Remove Row and share with customer",
    ),
    Defect(
        name="unexpected_category",
        label="Unexpected Category",
        columns="category",
        description="Category is not in the expected set",
        suggestion="Remove Row and share with customer",
    ),
    Defect(
        name="postal_length",
        label="Postal Code Length",
        columns="postal_code",
        description="Postal code is not 5 digits",
        suggestion="Fix Format",
    ),
)

# Row-level defects, which can be detected without comparing rows.
ROW_DEFECTS = tuple(
    defect for defect in DEFECTS if not defect.name.endswith("duplicate")
)


@dataclass(frozen=True)
class SignRule:
    """An invalid sign combination. The audit flags matching rows and cleaning drops them."""

    defect: str
    drop_reason: str
    signs: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> set[str]:
        return {column for column, _ in self.signs}

    def condition(self, suffix: str = "") -> str:
        """Return the SQL predicate on the typed measure columns, whose names end in `suffix`."""
        return " AND ".join(f"{column}{suffix} {op} 0" for column, op in self.signs)


# In order of precedence: a row's drop reason comes from the first rule it violates.
SIGN_RULES = (
    SignRule("negative_sales", "Negative sales", (("sales", "<"),)),
    SignRule(
        "quantity_profit", "Quantity-Profit Logic", (("quantity", "<"), ("profit", ">"))
    ),
    SignRule(
        "quantity_sales", "Quantity-Sales Logic", (("quantity", "="), ("sales", ">"))
    ),
)
DUPLICATE_DROP_REASON = "Duplicate order_id/product_id (kept highest sales)"
