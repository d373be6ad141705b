"""SQL expressions that parse numbers, dates and postal codes from raw strings.

Unparseable input returns null. These expressions never raise on any input, with or without ANSI
mode, and none of them depends on the session time zone.

The expressions are deliberately short. Whole-stage codegen compiles a stage into one method, and
the JVM only JIT-compiles methods of up to 8000 bytes.
"""

from ordermill.rules import POSTAL_CODE_LENGTH

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_YEAR = r"((?!0000)\d{4})"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Source date formats, each mapped to a regex and the replacement that produces an ISO date.
DATE_FORMATS = {
    "d-M-yyyy": (rf"(\d\d?)-(\d\d?)-{_YEAR}", "$3-$2-$1"),
    "d/M/yyyy": (rf"(\d\d?)/(\d\d?)/{_YEAR}", "$3-$2-$1"),
    "d.M.yyyy": (rf"(\d\d?)\.(\d\d?)\.{_YEAR}", "$3-$2-$1"),
    "d-M-yy": (r"(\d\d?)-(\d\d?)-(\d\d)", "20$3-$2-$1"),
    "yyyy-MM-dd": (rf"{_YEAR}-(\d\d)-(\d\d)", "$1-$2-$3"),
    "yyyy/MM/dd": (rf"{_YEAR}/(\d\d)/(\d\d)", "$1-$2-$3"),
    "yyyy-MM-dd HH:mm:ss": (rf"{_YEAR}-(\d\d)-(\d\d) {_TIME}", "$1-$2-$3"),
}


def number(text: str) -> str:
    """Decimal text with optional sign, point, exponent and outer spaces, as decimal(24,4).

    Exponents of more than five digits never reach the cast, which would try to expand them. Such a
    number is too large, unless the exponent is negative or all of its digits are zeros.
    """
    castable_pattern = rf"r'^ *+{_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})? *+\z'"
    zero_pattern = (
        rf"r'^ *+(?=[+-]?[0.]++[eE]|.*-0*+\d{{6,}} *\z){_MANTISSA}[eE][+-]?\d++ *+\z'"
    )
    return f"""coalesce(
        CASE WHEN {text} RLIKE {castable_pattern} THEN try_cast({text} AS DECIMAL(24, 4)) END,
        CASE WHEN {text} RLIKE {zero_pattern} THEN CAST(0 AS DECIMAL(24, 4)) END)"""


def whole_number(text: str) -> str:
    """Parse a `number` as bigint if it is integral and in range: '2.0' is 2 and '2.5' is null."""
    digits = f"substring_index(CAST({number(text)} AS STRING), '.0000', 1)"
    return rf"try_cast(IF({text} RLIKE r'^\d++\z', {text}, {digits}) AS BIGINT)"


def _parse_date_with_regex(text: str, pattern: str, replacement: str) -> str:
    anchored_pattern = rf"r'^{pattern}\z'"
    iso_date = f"regexp_replace({text}, {anchored_pattern}, '{replacement}')"
    return f"CASE WHEN {text} RLIKE {anchored_pattern} THEN try_cast({iso_date} AS DATE) END"


def parse_date(text: str, date_format: str) -> str:
    """Parse text that fully matches the given `DATE_FORMATS` entry. Invalid dates return null."""
    return _parse_date_with_regex(text, *DATE_FORMATS[date_format])


def strict_date(text: str) -> str:
    """Parse a date in the expected d-M-yyyy format, allowing one space before a single-digit day.

    Nearly all dates use this format, so fields are extracted by substring to avoid a second match.
    """
    pattern, _ = DATE_FORMATS["d-M-yyyy"]
    day = f"ltrim(substring_index({text}, '-', 1))"
    year = f"substring_index({text}, '-', -1)"
    month = f"substring_index(substring_index({text}, '-', 2), '-', -1)"
    return rf"""CASE WHEN {text} RLIKE r'^(?! \d\d) ?+{pattern}\z'
        THEN try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE) END"""


def parse_fallback_date(text: str) -> str:
    """Parse a date in d/M/yyyy or yyyy-MM-dd, formats that are nonconforming but unambiguous."""
    pattern = "|".join(
        DATE_FORMATS[date_format][0] for date_format in ("d/M/yyyy", "yyyy-MM-dd")
    )
    return _parse_date_with_regex(text, f"(?:{pattern})", "$3$4-$2$5-$1$6")


def format_date(date_expr: str) -> str:
    """Format a date as dd-MM-yyyy."""
    return f"date_format({date_expr}, 'dd-MM-yyyy')"


def has_wrong_postal_length(code: str) -> str:
    return f"length({code}) IS DISTINCT FROM {POSTAL_CODE_LENGTH}"


def padded_postal_code(code: str) -> str:
    """Left-pad a postal code to restore leading zeros. Longer codes are never truncated."""
    width = POSTAL_CODE_LENGTH
    return f"IF(length({code}) < {width}, lpad({code}, {width}, '0'), {code})"


# The parser for each non-string order column, in schema order.
COLUMN_PARSERS = {
    "row_id": whole_number,
    "order_date": strict_date,
    "ship_date": strict_date,
    "sales": number,
    "quantity": whole_number,
    "discount": number,
    "profit": number,
}


def parse_column(column: str) -> str:
    """Parse a raw column to its target type using `COLUMN_PARSERS`."""
    return COLUMN_PARSERS[column](column)
