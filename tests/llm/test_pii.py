"""Tests for PII pseudonymization. All numbers, addresses and secrets are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest

from ordermill.llm.feistel import FeistelCipher
from ordermill.llm.pii import pseudonymize, depseudonymize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

SECRET = "made up 'for' the tests"
CARDS = ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"]
IBANS = ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]
PHONES = ["+1 (202) 555-0143", "202-555-0143", "(202) 555-0143", "+44 20 7946 0958"]
DATES = {"1984-02-29": "%Y-%m-%d", "29.02.1984": "%d.%m.%Y", "29/02/1984": "%d/%m/%Y"}
EMAILS = ["zoë.78@mail3.example.com", "ZOË.78@MAIL3.EXAMPLE.COM"]
SSN = "078-05-1120"
ADDRESS = "203.0.113.7"
TOKEN = "0123456789abcdef" * 2 + "00ff00ff"
VALID_PII_VALUES = [*CARDS, *IBANS, *PHONES, *DATES, *EMAILS, SSN, ADDRESS, TOKEN]
INVALID_PII_VALUES = [
    *("4111111111111112", "x4111111111111111", "GB83WEST12345698765432"),
    *(
        "1983-02-29",
        "1066-10-14",
        "31 April 1984",
        "Feb 30, 1984",
        "May 1984",
        "build 1.2.3.2020",
    ),
    *(
        "666-05-1120",
        "078-00-1120",
        "203.0.113.256",
        "1.2.3.4.5",
        "version 2.0",
        "a@b",
        "f" * 40,
    ),
]


def shape(value):
    return re.sub("[a-zà-þ]", "a", re.sub("[A-ZÀ-Þ]", "A", re.sub(r"\d", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


def get_pseudonyms(spark, secret):
    docs_df = documents(
        spark,
        [(i, f"é😀 {value}, {value}.") for i, value in enumerate(VALID_PII_VALUES)],
    )
    rows = pseudonymize(docs_df, secret).collect()
    assert {row.n_replaced for row in rows} == {2}
    return {
        VALID_PII_VALUES[row.doc_id]: re.fullmatch(r"é😀 (.*), \1\.", row.text)[1]
        for row in rows
    }


@pytest.fixture(scope="module")
def pseudonym(spark):
    return get_pseudonyms(spark, SECRET)


def test_feistel_cipher_is_an_invertible_permutation(spark):
    domain_expr = "CAST(array(id % 3, id % 5, id % 7) AS ARRAY<INT>) AS plain"
    domain_df = spark.range(105).selectExpr(domain_expr)
    encrypt_expr = FeistelCipher(SECRET).permute("plain", "array(3, 5, 7)", "test")
    decrypt_expr = FeistelCipher(SECRET, inverse=True).permute(
        "image", "array(3, 5, 7)", "test"
    )
    rows = (
        domain_df.selectExpr("plain", f"{encrypt_expr} AS image")
        .selectExpr("*", decrypt_expr)
        .collect()
    )
    plaintexts, ciphertexts, decrypted = zip(*rows, strict=True)
    assert sorted(ciphertexts) == sorted(plaintexts) and decrypted == plaintexts
    assert sum(a == b for a, b in zip(plaintexts, ciphertexts, strict=True)) < 6


def test_pseudonyms_preserve_format_and_depend_on_secret(spark, pseudonym):
    other_pseudonyms = get_pseudonyms(spark, "another made-up secret")
    assert all(
        len({value, pseudonym[value], other_pseudonyms[value]}) == 3
        for value in VALID_PII_VALUES
    )
    assert all(
        shape(pseudonym[value]) == shape(value)
        for value in VALID_PII_VALUES
        if value != ADDRESS
    )


def test_pseudonyms_are_valid_for_their_pii_type(pseudonym):
    for card in CARDS:
        reversed_digits = enumerate(map(int, reversed(extract_digits(pseudonym[card]))))
        assert (
            sum(sum(divmod(digit << i % 2, 10)) for i, digit in reversed_digits) % 10
            == 0
        )
    iban = pseudonym[IBANS[0]]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonym[SSN])
    assert IPv4Address(pseudonym[ADDRESS])


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    for variants in (CARDS[:2], IBANS, PHONES[:3]):
        assert len({extract_digits(pseudonym[value])[-10:] for value in variants}) == 1
    assert pseudonym[EMAILS[0]].upper() == pseudonym[EMAILS[1]]
    (pseudonymized_date,) = {
        datetime.strptime(pseudonym[value], fmt).date() for value, fmt in DATES.items()
    }
    assert date(1900, 1, 1) <= pseudonymized_date <= date(2100, 1, 1)


def test_date_gets_same_pseudonym_in_every_format(spark):
    def format_date_variants(value):
        d, m, y = value.day, value.month, value.year
        numeric = f"{value}; {d}.{m}.{y}; {d}-{m}-{y}; {d}/{m}/{y}"
        textual = (
            f"{d} {month} {y}; {month} {d}, {y}"
            for month in (f"{value:%B}", f"{value:%b}")
        )
        return "; ".join([numeric, *textual])

    dates = {
        month: date(1950 + month, month, 7)
        for month in (1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12)
    }
    docs_df = documents(
        spark, [(month, format_date_variants(value)) for month, value in dates.items()]
    )
    for row in pseudonymize(docs_df, SECRET).collect():
        new_date = date.fromisoformat(row.text[:10])
        assert (
            new_date != dates[row.doc_id]
            and row.text == format_date_variants(new_date)
            and row.n_replaced == 8
        )


def test_edge_case_rows_and_invalid_values_are_unchanged(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(INVALID_PII_VALUES),
        (1, "1" * 100_000),
        (2, "a." * 50_000 + "@"),
    ]
    actual = pseudonymize(documents(spark, rows), SECRET).collect()
    assert_extra_columns_preserved(actual)
    assert_same_rows(
        [(*row[:2], row.n_replaced) for row in actual], [(*row, 0) for row in rows]
    )


def test_depseudonymize_restores_long_text(spark):
    text = " and ".join(
        [
            generate_text(1, 20_000),
            *VALID_PII_VALUES,
            *INVALID_PII_VALUES,
            "2024-03-07T10:00:00",
        ]
    )
    (pseudonymized,) = pseudonymize(documents(spark, [(1, text)]), SECRET).collect()
    assert pseudonymized.n_replaced == len(
        VALID_PII_VALUES
    ) + 1 and pseudonymized.n_chars == len(pseudonymized.text)
    assert (
        depseudonymize(documents(spark, [pseudonymized[:2]]), SECRET).first().text
        == text
    )


def test_replaces_only_selected_pii_types_and_requires_secret(spark):
    docs_df = documents(spark, [(1, f"{SSN} {ADDRESS}")])
    ssn, address = pseudonymize(docs_df, SECRET, ["ssn"]).first().text.split()
    assert ssn != SSN and address == ADDRESS
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(docs_df, "")
