"""Strict parsers for string columns. Each returns null for invalid input.

Spark's built-in casts are too lenient here: they trim whitespace and accept exponents, signs and
partial dates. These parsers validate the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ludomart.functions.times import HOUR, MINUTE, add_micros

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Rounding to cents needs only three decimal places, so further digits are not captured.
_AMOUNT_PATTERN = r"\A(-?[0-9]+(?:\.[0-9]{1,3}+|\z))[0-9]*\z"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:[+-]{_HOUR_MINUTE_PATTERN})?\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a smallint."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("smallint"))


def parse_amount(text: Column, decimal_type: DecimalType) -> Column:
    """Parse ASCII digits with an optional minus sign and fraction, rounding half away from zero to cents."""
    return F.regexp_extract(text, _AMOUNT_PATTERN, 1).try_cast(decimal_type)


def parse_boolean(text: Column) -> Column:
    """Parse 'true', 't', 'false' or 'f' as a boolean, ignoring case."""
    return F.when(text.rlike(r"(?i)\At(rue)?\z"), True).when(
        text.rlike(r"(?i)\Af(alse)?\z"), False
    )


def parse_date(text: Column) -> Column:
    """Parse a date in 'YYYY-MM-DD' format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a 'YYYY-MM-DD HH:MM:SS' timestamp, assuming UTC unless a '+HH:MM' or '-HH:MM' offset follows."""
    local_timestamp = F.concat(text.substr(1, 19), F.lit("Z")).try_cast("timestamp")
    offset_micros = (
        text.substr(21, 2).try_cast("long") * HOUR
        + text.substr(24, 2).try_cast("long") * MINUTE
    )
    sign = text.substr(20, 1)
    signed_offset_micros = (
        F.when(sign == "+", offset_micros)
        .when(sign == "-", -offset_micros)
        .otherwise(0)
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        add_micros(local_timestamp, -signed_offset_micros),
    )


def parse_code(text: Column, max_length: int) -> Column:
    """Return the string unchanged if it has at most ``max_length`` characters, otherwise null."""
    return F.when(F.char_length(text) <= max_length, text)
