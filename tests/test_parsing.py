import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from ordermill.functions import parsing
from ordermill.functions.measures import percent
from ordermill.functions.sql import literal

# Synthetic test inputs, including deliberately malformed strings.
DECIMAL_CASES = {
    "5.": "5",
    ".5": "0.5",
    "  +1.2E+02 ": "120",
    "0.00005": "0.0001",
    "-0.00005": "-0.0001",
    "0.000049999": "0",
    "99999999999999999999.9999": "99999999999999999999.9999",
    "0" * 5000 + "7": "7",
    "1" + "0" * 60 + "e-59": "10",
    "1e000000000001": "10",
    "0e50": "0",
    "-0.0e99999999999999999999": "0",
    "1e-99999": "0",
    "1e-999999999": "0",
    **dict.fromkeys(
        ["1e20", "99999999999999999999.99995", "1e999999999", "9" * 30 + "e-1"]
    ),
    **dict.fromkeys(
        ["", " ", ".", "-", "e5", "1e", "1,5", "$9", "NaN", "Infinity", "1d", "0x10"]
    ),
    **dict.fromkeys(
        ["1\n", "\t1", "1 2", "١٢", "1_000", "--1", "0..e5", "9" * 50_000 + "x", None]
    ),
}
INTEGER_CASES = {
    "2.0": 2,
    " -3 ": -3,
    "1e3": 1000,
    "2.00004": 2,
    "10.0000": 10,
    "-0": 0,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808.0": -(2**63),
    **dict.fromkeys(
        ["2.5", "2.00005", "0.5", "9223372036854775808", "3 pcs", "", "1\n", None]
    ),
}
DATE_CASES = {
    "01-02-2017": date(2017, 2, 1),
    "1-2-2017": date(2017, 2, 1),
    " 1-02-2017": date(2017, 2, 1),
    "29-02-2000": date(2000, 2, 29),
    "10-10-1582": date(1582, 10, 10),
    "1-1-0001": date(1, 1, 1),
    "31-12-9999": date(9999, 12, 31),
    **dict.fromkeys(
        [" 01-02-2017", "  1-2-2017", "1- 2-2017", "1-2-2017 ", "1-2-2017\n"]
    ),
    **dict.fromkeys(
        ["0-1-2017", "29-02-1900", "31-04-2017", "1-13-2017", "1-1-0000", "1-2-17"]
    ),
    **dict.fromkeys(["01-02-12017", "01/02/2017", "2017-02-01", "١-٢-٢٠١٧", "", None]),
}


def read_all(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", parser("text")).collect())


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


def test_parses_decimals(any_ansi_mode):
    expected = {text: value and Decimal(value) for text, value in DECIMAL_CASES.items()}
    assert read_all(any_ansi_mode, parsing.number, DECIMAL_CASES) == expected


def test_parses_integers(any_ansi_mode):
    assert read_all(any_ansi_mode, parsing.whole_number, INTEGER_CASES) == INTEGER_CASES


def test_parses_dates(any_ansi_mode):
    assert read_all(any_ansi_mode, parsing.strict_date, DATE_CASES) == DATE_CASES


def test_decimal_parsing_matches_python_on_random_input(spark):
    def reference_parse(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None
        with localcontext(prec=60, Emax=10**12, Emin=-(10**12)):
            value = Decimal(text)
            return (
                value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
                if abs(value) < 10**20
                else None
            )

    rng, alphabet = Random(1), "000145599..eE-+ "
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(9000)}
    assert read_all(spark, parsing.number, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_postal_codes_are_padded_but_never_truncated(spark):
    cases = {
        "1234": "01234",
        "": "00000",
        " 12": "00 12",
        "123456": "123456",
        None: None,
    }
    assert read_all(spark, parsing.padded_postal_code, cases) == cases


def test_percent_rounds_half_to_even(spark):
    percent_df = spark.range(1, 4, 2).selectExpr(
        percent("id", "800", 2), percent("id", "0", 2)
    )
    assert sorted(percent_df.collect()) == [
        (Decimal("0.12"), None),
        (Decimal("0.38"), None),
    ]


def test_sql_literal_preserves_special_characters(spark):
    text = 'it\'s \\n 100% ${spark.master} "é"'
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
