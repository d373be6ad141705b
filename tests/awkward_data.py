"""A small synthetic dataset with many ties, nulls and boundary values.

Each column is sampled from a small set of values, so duplicate keys, tied sales and conflicting
geographies occur in all combinations.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import write_data_folder

_EDGE_CASE_CUSTOMER_NAMES = [" buyer  1", "Zo\xeb", "Zoe\u0308", " ", None]
_EDGE_CASE_PRODUCT_NAMES = [
    'Desk, 24" wide',
    " padded ",
    "two\nlines",
    "a\rb\\",
    "\uffff",
    "😀" * 256,
    None,
]
_TEXT_VALUES = {
    "order_id": [*(f"O{n}" for n in range(30)), "o1", "O1 ", "", None],
    "ship_mode": ["Ground", "Ground", "Express", "ground", None],
    "customer_id": [*(f"C{n}" for n in range(40)), "C1 ", "", None],
    "customer_name": [*(f"Buyer {n}" for n in range(20)), *_EDGE_CASE_CUSTOMER_NAMES],
    "segment": ["Business", "Business", "Household", None],
    "country": ["Land"] * 9 + [None],
    "city": ["Alton", "Alton", "Brel", "Brel", "Crome", "alton", None],
    "state": ["North", "North", "North", "South", "", None],
    "postal_code": [
        "01234",
        "01234",
        "1234",
        "54321",
        "54321",
        "123456",
        "",
        "😀234",
        None,
    ],
    "region": ["Hills"] * 5 + [None],
    "product_id": [*(f"P{n}" for n in range(8)), "p1", "", None],
    "category": ["Furniture", "Technology", "Office Supplies"] * 3
    + ["furniture", "", None],
    "sub_category": ["Desks", "Cables", None],
    "product_name": [*_EDGE_CASE_PRODUCT_NAMES * 3, "x" * 256 + " "],
}
_DATES = [date(2021, 12, 31), date(2022, 2, 28), date(2023, 1, 1), date(2023, 2, 3)]
_DATES += [date(2023, 12, 31), date(2024, 1, 1)]
_AMOUNTS = ["0.00", "5.00", "5.00", "9.50", "9.51", "-5.00", "120.25", None]

_RAW_DATES = [
    "07-03-2024",
    "09-03-2024",
    "7-3-2024",
    " 8-03-2024",
    "29-02-2024",
    "01-01-1500",
] * 4
_RAW_DATES += [
    "08/03/2024",
    "2024-03-10",
    "31-02-2024",
    " 07-03-2024",
    "07-03-2024 ",
    "1-1-0000",
]
_RAW_DATES += [
    "7.3.2024",
    "7-3-24",
    "2024/03/07",
    "2024-03-07 23:59:59",
    "2024-03-07 24:00:00",
]
_RAW_DATES += ["TBD", "", None]
_RAW_AMOUNTS = [
    "9.5",
    "9.50",
    " 9.5 ",
    "0.95E+1",
    "9.505",
    "9.5049",
    "120",
    "0",
    "5.",
    ".5",
] * 2
_RAW_AMOUNTS += [
    "-3",
    "-0.00004",
    "-0.00005",
    "12,50",
    "NaN",
    "1e20",
    "9999999999999999.995",
    None,
]
_RAW_VALUES = {
    "row_id": [*map(str, range(1, 90)), "2.0", "2.5", "-7", "9000000000000", "x", None],
    "order_date": _RAW_DATES,
    "ship_date": _RAW_DATES,
    "sales": _RAW_AMOUNTS,
    "quantity": ["1", "2", "2.0", " 3"] * 4
    + ["0", "-1", "1.5", "2147483648", "3 pcs", None],
    "discount": ["0", "0.1"] * 9 + ["100000", "n.a.", None],
    "profit": _RAW_AMOUNTS,
}


def write_edge_case_folder(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    loaded_at = datetime(2022, 5, 1)

    def sample_values(choices: dict[str, list]) -> dict:
        return {column: rng.choice(values) for column, values in choices.items()}

    def sample_decimal(*choices: str | None) -> Decimal | None:
        text = rng.choice(choices)
        return text and Decimal(text)

    def make_typed_row(*extra_amounts: str) -> dict:
        order_date = rng.choice(_DATES)
        return {
            **sample_values(_TEXT_VALUES),
            "row_id": rng.randrange(6),
            "order_date": rng.choice([order_date] * 9 + [None]),
            "ship_date": rng.choice(
                [order_date + timedelta(n) for n in (-2, 0, 3, 3, 6)] + [None]
            ),
            "sales": sample_decimal(*_AMOUNTS, *extra_amounts),
            "quantity": rng.choice([1, 1, 2, -1, 0, 2**31 - 1, None]),
            "discount": sample_decimal("0", "0.1", None),
            "profit": sample_decimal(*_AMOUNTS, *extra_amounts),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        modified_rows = [
            {**row, "ship_mode": "Courier"} for row in rng.sample(rows, 15)
        ]
        return rows + rng.sample(rows, 15) + modified_rows

    def make_dimension_row(**overrides) -> dict:
        validity = {
            "is_current": [True, False, None],
            "effective_from": [loaded_at, None],
        }
        return {**sample_values(_TEXT_VALUES), **sample_values(validity), **overrides}

    raw_lineage = {
        "batch_seq": [1, 2, 5],
        "source_file": ["a.csv", "A.csv", "b b.xlsx", "", "é=1/2%.csv"],
        "received_at": [datetime(2024, 3, 31, 23, 59, 59), datetime(2024, 4, 1)],
    }
    ingest_ordinals = rng.sample(range(-50, 10**6), 600)
    incoming_rows = [
        make_typed_row("9.505", "9.5049", "-5.005", "9999999999999999.995")
        for _ in range(200)
    ]
    invalid_overrides = [
        {"row_id": None},
        {"quantity": 2**31},
        {"discount": Decimal(-(10**5))},
    ]
    for row in rng.sample(incoming_rows, 20):
        row |= rng.choice(invalid_overrides)
    staging_lineage = {
        "source_file_name": ["clean_dataset", "old.csv"],
        "source_month": ["202301", None],
    }
    fact_values = {
        "order_date": _DATES,
        "delivery_days": [3, None],
        "customer_sk": [*range(1, 36), 1, 1, 1, None],
        "geography_sk": [1, 1, 2, 3, 4, 9, None],
    }
    geographies = [
        ("Alton", "01234", "North"),
        ("Brel", "01234", None),
        ("Brel", "54321", "South"),
    ]
    geographies.append(("Dunmere", "77777", "North"))
    return write_data_folder(
        folder,
        order_lines_raw=[
            {"ingest_ord": n, **sample_values(raw_lineage | _TEXT_VALUES | _RAW_VALUES)}
            for n in ingest_ordinals
        ],
        incoming_orders=add_duplicates(incoming_rows),
        staged_orders=add_duplicates(
            [make_typed_row() | sample_values(staging_lineage) for _ in range(200)]
        ),
        dim_customer=[
            make_dimension_row(customer_sk=n, customer_id=f"C{n}") for n in range(1, 33)
        ],
        dim_product=[
            make_dimension_row(product_sk=n * 2, product_id=f"P{n}")
            for n in range(1, 6)
        ],
        dim_geography=[
            {
                "geography_sk": key,
                "city": city,
                "postal_code": postal_code,
                "state": state,
            }
            | {"country": "Land", "region": "Hills"}
            for key, (city, postal_code, state) in enumerate(geographies, start=1)
        ],
        fact_sales_order=[
            make_typed_row()
            | sample_values(fact_values)
            | {"order_id": f"O{order_number}", "product_sk": product_sk}
            for order_number in range(25)
            for product_sk in (2, 4, 6, 8, 99)
        ],
    )
