"""Column expressions that turn raw event lines into typed fields.

All of them are built-in Spark expressions, so they run inside whole-stage code generation; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.schema import PRICE_TYPE

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


# Byte ranges of the characters beyond ASCII in well-formed UTF-8, one list for each form.
_UTF8_FORMS = (
    (r"\xC2-\xDF", r"\x80-\xBF"),
    (r"\xE0", r"\xA0-\xBF", r"\x80-\xBF"),
    (r"\xE1-\xEC\xEE\xEF", r"\x80-\xBF", r"\x80-\xBF"),
    (r"\xED", r"\x80-\x9F", r"\x80-\xBF"),
    (r"\xF0", r"\x90-\xBF", r"\x80-\xBF", r"\x80-\xBF"),
    (r"\xF1-\xF3", r"\x80-\xBF", r"\x80-\xBF", r"\x80-\xBF"),
    (r"\xF4", r"\x80-\x8F", r"\x80-\xBF", r"\x80-\xBF"),
)


def _stray_byte() -> str:
    """A pattern for bytes, read as Latin-1 characters, that are no part of a well-formed character.

    No byte that begins a character can continue one, so the three bytes around it tell.
    """
    forms = [[f"[{part}]" for part in form] for form in _UTF8_FORMS]
    places = ["".join(["(?<=", *form[:k], ")", *form[k:]]) for form in forms for k in range(len(form))]
    return f"(?!{'|'.join(places)})[\\x80-\\xFF]"


def decode_utf8(value: Column) -> Column:
    """Binary to text, each byte that is no part of a UTF-8 character replaced by U+FFFD."""
    text = value.cast("string")
    mark = "\ufffd".encode().decode("latin-1")
    repaired = F.regexp_replace(F.decode(value, "ISO-8859-1"), _stray_byte(), mark)
    return F.when(F.is_valid_utf8(text), text).otherwise(F.decode(F.encode(repaired, "ISO-8859-1"), "UTF-8"))


def strip_trailing_commas(text: Column) -> Column:
    """Drop all trailing commas, as Java's String.split drops trailing empty fields.

    Only commas at the very end go: a line ending in ",\\r" keeps them before the carriage return.
    """
    return F.rtrim(text, F.lit(","))


def split_fields(text: Column) -> Column:
    """Fields of a line after trailing commas are removed.

    Text that is empty after the removal has no fields at all; null text stays null.
    """
    stripped = strip_trailing_commas(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def parse_whole_number(text: Column) -> Column:
    """INT from text such as ``' 31'`` or ``'-1'``; null for ``'25.5'``, ``'abc'`` or overflow.

    Spark's cast to INT accepts exactly an optional sign and ASCII digits with surrounding white
    space, so no pattern check is needed.
    """
    return text.try_cast("int")


def parse_price(text: Column) -> Column:
    """DECIMAL(18,2) rounded half-up; null when not a finite number or over 16 integer digits.

    The pattern keeps the number to ASCII digits: the decimal cast alone would also read other
    scripts' digits. Numbers that round to 0.00 don't reach that cast, which would spell out a huge
    negative exponent digit by digit.
    """
    tiny = F.abs(text.try_cast("double")) < 0.001
    number = F.when(tiny, F.lit(0).cast(PRICE_TYPE)).otherwise(text.try_cast(PRICE_TYPE))
    return F.when(text.rlike(_DECIMAL_NUMBER), number)


def strip_line_ending(text: Column) -> Column:
    """Remove one trailing carriage return, as a text reader does with CRLF files."""
    return F.regexp_replace(text, r"\r\z", "")


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, "^\\x{FEFF}", "")
