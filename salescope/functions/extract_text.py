"""Strict typing of delivered extract text, as Column expressions.

Extract files are ``;``-separated text.  A field is trimmed of ASCII white space; one of
the missing-value tokens becomes null; anything else must match its column's form exactly
or it is reported as untypable (never guessed):

* integers: an optional ``-`` and ASCII digits, optionally ``.`` followed by zeros only
  (``3.0`` is 3); a value that does not fit the column type is untypable;
* money: an optional ``-``, ASCII digits and an optional ``.`` fraction, rounded half away
  from zero to the column scale;
* dates: ``d.M.yy`` (one or two digit day and month); two-digit years 69-99 are 19yy and
  00-68 are 20yy; an impossible date such as ``31.02.21`` is untypable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing, exactly as written (case-sensitive); '-' is a value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")
# ASCII white space trimmed around every field.
ASCII_WHITESPACE = " \t\n\r\f\u000b"

_INT_FORM = r"^(-?[0-9]+)(\.0+)?\z"
_MONEY_FORM = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE_FORM = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2}\z"


def strip_one_cr(text: Column) -> Column:
    """Drop one trailing carriage return, if present."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def clean_field(value: Column) -> Column:
    """Trim ASCII white space and turn missing tokens into null."""
    trimmed = F.btrim(value, F.lit(ASCII_WHITESPACE))
    return F.when(trimmed.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(trimmed)


def parse_integer(text: Column, data_type: T.DataType) -> Column:
    """Typed integer, or null when the text is null, malformed or out of range."""
    return F.regexp_extract(text, _INT_FORM, 1).try_cast(data_type)


def parse_money(text: Column, data_type: T.DecimalType) -> Column:
    """Typed decimal rounded half away from zero, or null when malformed or too large."""
    return F.when(text.rlike(_MONEY_FORM), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Date from ``d.M.yy`` with the 69-99 century rule, or null when not a real date."""
    parsed = F.try_to_date(text, "d.M.yy")
    fixed = F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(text.rlike(_DATE_FORM), fixed)


def parse_field(text: Column, data_type: T.DataType) -> Column:
    """Dispatch on the target type."""
    if isinstance(data_type, T.DecimalType):
        return parse_money(text, data_type)
    if isinstance(data_type, T.DateType):
        return parse_date(text)
    return parse_integer(text, data_type)
