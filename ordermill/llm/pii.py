"""Replacing personal data by pseudonyms of the same format, with built-in functions only.

A value is first validated, by its check digits, its ranges or the calendar, and then permuted among
the valid values of its kind. Equal values so get equal pseudonyms in every document, without a
shuffle or a table of values, and only the holder of the secret can undo it. A permutation may map a
value to itself, with a chance of one in the number of values of that format.

Keys derived from the secret are part of the query plan, so guard plans and event logs like the
secret.
"""

import re
from collections.abc import Callable, Collection
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.functions.sql import evaluate_once, literal
from ordermill.llm.feistel import FeistelCipher, replace_matches
from ordermill.llm.frames import wrap_rows, let, unwrap_with_text

# The days from 1900-01-01 to 2100-01-01 are 150 times 487.
_FIRST_DAY = "DATE '1900-01-01'"
_DAY_RADICES = (150, 487)

_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"

# A date is read in the first of these formats that fits.
_DATE_FORMATS = (
    *(
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "dd.MM.yyyy",
        "dd-MM-yyyy",
        "dd/MM/yyyy",
        "MM/dd/yyyy",
    ),
    *("d.M.yyyy", "d-M-yyyy", "d/M/yyyy", "M/d/yyyy"),
    *("d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy", "MMM d, yyyy"),
)

_MONTHS = "January February March April May June July August September October November December"

# How each field of a date format is written.
_DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MMMM": f"(?:{'|'.join(_MONTHS.split())})",
    "MMM": f"(?:{'|'.join(name[:3] for name in _MONTHS.split())})",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    ".": r"\.",
}


def _extract_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _extract_numbers(text: str) -> str:
    return f"CAST(regexp_extract_all({text}, '[0-9]+', 0) AS ARRAY<INT>)"


def _replace_digits(layout: str, new_digits: str) -> str:
    return replace_matches(
        layout, "'[0-9]'", f"regexp_extract_all({new_digits}, '[0-9]', 0)"
    )


def _pseudonymize_card(cipher: FeistelCipher) -> str:
    """The first digit names the network and stays; the last is made right again."""
    middle = cipher.permute_characters(
        "substr(number, 2, length(number) - 2)", (digits,), "card"
    )
    endings = "transform(sequence(0, 9), last -> body || string(last))"
    completed = f"filter({endings}, whole -> luhn_check(whole))[0]"
    pseudonym = _replace_digits(
        "value", let("body", f"left(number, 1) || {middle}", completed)
    )
    valid = "length(number) BETWEEN 13 AND 19 AND luhn_check(number)"
    return let("number", _extract_digits("value"), f"IF({valid}, {pseudonym}, NULL)")


def _pseudonymize_iban(cipher: FeistelCipher) -> str:
    """The country and any letters stay; the two check digits are made right again."""

    def remainder(account: str, head: str) -> str:
        symbols = f"regexp_extract_all({account} || {head}, '[0-9A-Z]', 0)"
        step = "(rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97"
        return f"aggregate({symbols}, 0, (rest, symbol) -> {step})"

    check = "98 - " + remainder("account", "left(value, 2) || '00'")
    account = cipher.permute_characters("substr(value, 5)", (digits,), "iban")
    pseudonym = let(
        "account", account, f"left(value, 2) || lpad({check}, 2, '0') || account"
    )
    return (
        f"IF({remainder('substr(value, 5)', 'left(value, 4)')} = 1, {pseudonym}, NULL)"
    )


def _pseudonymize_ssn(cipher: FeistelCipher) -> str:
    """Areas run from 001 to 899 without 666, and no part is zero."""
    valid = "part[0] < 900 AND part[0] != 666 AND NOT array_contains(part, 0)"
    ranks = "array(part[0] - IF(part[0] > 666, 2, 1), part[1] - 1, part[2] - 1)"
    parts = "image[0] + IF(image[0] < 665, 1, 2), image[1] + 1, image[2] + 1"
    image = cipher.permute(ranks, "array(898, 99, 9999)", "ssn")
    pseudonym = let("image", image, f"format_string('%03d-%02d-%04d', {parts})")
    return let("part", _extract_numbers("value"), f"IF({valid}, {pseudonym}, NULL)")


def _pseudonymize_phone(cipher: FeistelCipher) -> str:
    """A country code that is set apart stays, so a number matches with and without it."""
    country = r"regexp_extract(value, r'^(\+1|\+\d{1,3}(?=\D)|1(?=[ .-])|)', 1)"
    national = cipher.permute_characters(
        "substr(value, length(country) + 1)", (digits,), "phone"
    )
    pseudonym = let("country", country, f"country || {national}")
    return f"IF(length({_extract_digits('value')}) BETWEEN 8 AND 15, {pseudonym}, NULL)"


def _pseudonymize_ipv4(cipher: FeistelCipher) -> str:
    image = cipher.permute("octets", "array_repeat(256, 4)", "ipv4")
    pseudonym = f"array_join(CAST({image} AS ARRAY<STRING>), '.')"
    return let(
        "octets",
        _extract_numbers("value"),
        f"IF(array_max(octets) < 256, {pseudonym}, NULL)",
    )


def _build_date_pattern(*formats: str) -> str:
    return re.sub(
        r"y+|M+|d+|\.", lambda field: _DATE_FIELDS[field[0]], "|".join(formats)
    )


def _pseudonymize_date(cipher: FeistelCipher) -> str:
    """The day is permuted, not its digits, so it gets one pseudonym however it is written."""
    high, low = _DAY_RADICES
    readings = {
        form: f"try_to_date(regexp_substr(value, r'^{_build_date_pattern(form)}$'), '{form}')"
        for form in _DATE_FORMATS
    }
    day = f"datediff(coalesce({', '.join(readings.values())}), {_FIRST_DAY})"
    image = cipher.permute(
        f"array(day DIV {low}, day % {low})", f"array({high}, {low})", "date"
    )
    moved = let("image", image, f"date_add({_FIRST_DAY}, image[0] * {low} + image[1])")
    cases = " ".join(
        f"WHEN {reading} IS NOT NULL THEN date_format(moved, '{form}')"
        for form, reading in readings.items()
    )
    pseudonym = let("moved", moved, f"CASE {cases} END")
    return let("day", day, f"IF(day BETWEEN 0 AND {high * low - 1}, {pseudonym}, NULL)")


def _pseudonymize_email(cipher: FeistelCipher) -> str:
    """Only the top-level domain stays. Case is kept and plays no part."""
    alphabets = (digits, ascii_lowercase, ascii_uppercase, _ACCENTED, _ACCENTED.upper())
    rest = cipher.permute_characters(
        "left(value, length(value) - length(top))", alphabets, "email"
    )
    return let("top", "substring_index(value, '.', -1)", f"{rest} || top")


def _pseudonymize_access_token(cipher: FeistelCipher) -> str:
    pseudonym = cipher.permute_characters(
        "value", (digits, "abcdef", "ABCDEF"), "access_token"
    )
    return f"IF(value RLIKE '[0-9]' AND value RLIKE '[^0-9]', {pseudonym}, NULL)"


class PiiType(NamedTuple):
    """How values are written, and SQL for the pseudonym of `value`, or null if it isn't valid."""

    pattern: str
    pseudonym: Callable[[FeistelCipher], str]


PII_TYPES = {
    "email": PiiType(
        r"[\w\p{L}][\w\p{L}.%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "access_token": PiiType(r"[0-9a-fA-F]{32,128}+", _pseudonymize_access_token),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": PiiType(
        rf"(?=[0-9A-Z])(?<!\d\.)(?:{_build_date_pattern(*_DATE_FORMATS)})",
        _pseudonymize_date,
    ),
    "ipv4": PiiType(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "phone": PiiType(
        r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
        _pseudonymize_phone,
    ),
}


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Collection[str] = tuple(PII_TYPES),
    counts: bool = True,
) -> DataFrame:
    """The documents with pseudonyms in `text`; with `counts`, also their number as `n_replaced`.

    Whatever fails validation stays, as does all other text. A null text stays null, with 0
    replaced.
    """
    return _replace_pii(docs, FeistelCipher(secret), kinds, counts)


def depseudonymize(
    docs: DataFrame, secret: str, kinds: Collection[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Undo `pseudonymize`, but for month-first dates whose pseudonym also reads day-first.

    Where a pseudonym fits two spellings, as 12.11.2001 and 7 May 2001 do, the right day comes back
    with leading zeros or with its month in full.
    """
    return _replace_pii(docs, FeistelCipher(secret, inverse=True), kinds, counts=False)


def _replace_pii(
    docs: DataFrame, cipher: FeistelCipher, names: Collection[str], counts: bool
) -> DataFrame:
    if not cipher.secret or not names or not set(names) <= set(PII_TYPES):
        raise ValueError(f"Give a secret, and some of the kinds {', '.join(PII_TYPES)}")
    kinds = [kind for name, kind in PII_TYPES.items() if name in names]
    # A value isn't part of a longer word or number, though a time of day may follow a date.
    anywhere = "|".join(kind.pattern for kind in kinds)
    pattern = literal(rf"(?<![0-9A-Za-z])(?:{anywhere})(?:(?![0-9A-Za-z])|(?=T\d\d:))")
    cases = " ".join(
        f"WHEN value RLIKE {literal(f'^(?:{kind.pattern})$')} THEN {kind.pseudonym(cipher)}"
        for kind in kinds
    )
    values = f"IF(row.text RLIKE '[0-9@]', regexp_extract_all(row.text, {pattern}, 0), array())"
    judged = f"struct(value AS value, CASE {cases} END AS pseudonym)"
    found = evaluate_once({"found": f"transform({values}, value -> {judged})"})
    replacements = "transform(found, one -> coalesce(one.pseudonym, one.value))"
    rewritten = replace_matches("row.text", pattern, replacements)
    counted = (
        {"n_replaced": "bigint(size(array_compact(found.pseudonym)))"} if counts else {}
    )
    rows = wrap_rows(docs).selectExpr("row", found)
    return unwrap_with_text(
        rows, f"IF(size(found) = 0, row.text, {rewritten})", **counted
    )
