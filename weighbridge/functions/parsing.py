"""Parse numbers from free text. Invalid input returns null, regardless of ANSI mode.

A plain cast is not enough: it accepts "12d", "0x1p3" and "NaN", and it rejects "2017.0".
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    nanvl,
    regexp_extract,
    substring_index,
    translate,
    when,
)

KG_PER_POUND = 0.45359237

_INTEGER = r"\A *+([+-]?[0-9]++)(?:\.[0-9]*+)? *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_QUOTED_POUNDS = r" kg \(([0-9]++(?:\.[0-9]++)?) pounds\)\z"

# A comma before exactly three digits may be a thousands separator, so it does not match.
_LENIENT_WEIGHT = (
    r"(?i)\A[ \xA0]*+([0-9]++(?:\.[0-9]++|,(?![0-9]{3}(?![0-9]))[0-9]++)?)"
    r"[ \xA0]*+(kg|lbs?|pounds)[ \xA0]*+(?:\(|\z)"
)


def parse_int(text: Column) -> Column:
    """Parse ASCII digits as a 32-bit integer, truncating any fractional part.

    A sign and surrounding spaces are allowed.
    """
    return when(text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, allowing surrounding spaces."""
    return _null_if_infinite(when(text.rlike(_NUMBER), text).try_cast("double"))


def _null_if_infinite(number: Column) -> Column:
    """Replace infinite values with null, evaluating `number` only once.

    Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    """
    return nanvl(number % math.inf, lit(None))


def parse_quantity(text: Column, unit: str | Column) -> Column:
    """Parse the number before the first " <unit>", or the whole string if the unit is absent.

    Units are case-sensitive and are not converted: with "kg", "265 pounds" returns null.
    """
    delimiter = concat(lit(" "), lit(unit))
    return parse_number(call_function("substring_index", text, delimiter, lit(1)))


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether `text` is non-empty but failed to parse. Never returns null."""
    return text.isNotNull() & (text != "") & parsed.isNull()


def quoted_pounds(text: Column) -> Column:
    """Extract the trailing pounds value from a string such as "187.4 kg (413.1 pounds)"."""
    digits = regexp_extract(text, _QUOTED_POUNDS, 1)
    return when(text.endswith(" pounds)"), digits.try_cast("double"))


def repair_weight_kg(text: Column) -> Column:
    """Parse a weight into kilograms, tolerating case, spacing, decimal commas and pounds."""
    digits = translate(regexp_extract(text, _LENIENT_WEIGHT, 1), ",", ".")
    is_kg = regexp_extract(text, _LENIENT_WEIGHT, 2).rlike("(?i)kg")
    return parse_number(digits) * when(is_kg, 1.0).otherwise(KG_PER_POUND)
