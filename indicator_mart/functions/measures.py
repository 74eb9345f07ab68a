"""Coercing cell texts into mart measures of type ``decimal(20,3)``.

A text is a measure when, untrimmed, it is a point-decimal number: optional
sign, digits with an optional point and fraction, optional exponent.  Its value
is rounded half away from zero to three places and must fit ``decimal(20,3)``.
Comma decimals (``85,5``), percentages (``12.5%``), words (``ND``, ``-``) and
overflowing values (``1e17``) are faults and give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(20,3)"

# A plain decimal number with optional sign and exponent.
MEASURE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# The usual form of such a number.  Its cast to a measure is exact but for one rounding.
_PLAIN_PATTERN = r"^[+-]?\d{1,17}(\.\d{1,20})?\z"

# Wide enough to hold every value that can still round into decimal(20,3).
# Further fraction digits are cut off first: rounding them would round twice.
_WIDE = "decimal(38,20)"
_INTEGER_DIGITS = 17             # of decimal(20,3)


def _parts(text: Column) -> tuple[Column, Column, Column]:
    """Sign, digits without leading zeros (empty for zero) and how many of them stand before the point."""
    sign, whole, fraction, exponent = (F.regexp_extract(text, r"^([+-]?)(\d*)\.?(\d*)(?:[eE]\+?(-?\d+))?", i) for i in range(1, 5))
    digits = F.concat(whole, fraction)
    significant = F.ltrim(digits, F.lit("0"))
    # An exponent beyond 64 bits decides by its sign alone.
    power = F.when(exponent == "", 0).otherwise(
        F.coalesce(exponent.try_cast("bigint"), F.when(exponent.startswith("-"), -10**12).otherwise(10**12)))
    return sign, significant, (F.length(whole) - F.length(digits) + F.length(significant)
                               + F.greatest(F.least(power, F.lit(10**12)), F.lit(-10**12)))


def _shifted(text: Column, moved: int = 0) -> Column:
    """The plain decimal text of a number, its point moved right by ``moved``, cut after four places.

    The fourth place decides how the third is rounded.  Null when the number has
    more integer digits than a measure.
    """
    sign, significant, point = _parts(text)
    point = point + moved
    places = F.greatest(point, F.lit(-4)).cast("int")        # integer digits; below 0, zeros after the point
    plain = F.when(places > 0, F.concat(F.rpad(F.substring(significant, F.lit(1), places), places, "0"), F.lit("."), F.substring(significant, places + 1, F.lit(4))))
    small = F.concat(F.lit("0."), F.substring(F.concat(F.repeat(F.lit("0"), -places), significant), 1, 4))
    return (F.when(significant == "", F.lit("0"))
            .when(point <= _INTEGER_DIGITS, F.concat(sign, F.coalesce(plain, small))))


def parse_percentage(text: Column) -> Column:
    """A hundred times the value of a measure text, rounded once after that; null for a fault."""
    return F.when(text.rlike(MEASURE_PATTERN), F.round(_shifted(text, 2).try_cast(_WIDE), 3).try_cast(MEASURE_TYPE))


def is_fraction(text: Column) -> Column:
    """Whether a measure text's exact value, not the rounded one, lies from 0 to 1."""
    sign, significant, point = _parts(text)
    return (significant == "") | ((sign != "-") & ((point <= 0) | ((point == 1) & significant.rlike("^10*$"))))


def is_zero(text: Column) -> Column:
    """Whether a measure text's exact value is 0."""
    return _parts(text)[1] == ""


def parse_measure(text: Column) -> Column:
    """``decimal(20,3)`` value of a measure text, or null for a fault.

    Plain numbers are cast as they are.  The long expression for all other texts is kept
    in an array function, which Spark runs apart: as part of the code generated for
    the whole stage it makes that too long for the JVM to compile, and every row slow.
    """
    other = F.get(F.transform(F.array(text), _parse_any_measure), F.lit(0))
    return F.when(text.rlike(_PLAIN_PATTERN), text.try_cast(MEASURE_TYPE)).otherwise(other)


def _parse_any_measure(text: Column) -> Column:
    plain = F.when(text.rlike(r"[eE]\S*\z") & text.rlike(MEASURE_PATTERN), _shifted(text)).otherwise(text)
    wide = F.regexp_replace(plain, r"(\.\d{20})\d+", "$1").try_cast(_WIDE)
    rounded = F.round(wide, 3).try_cast(MEASURE_TYPE)
    return F.when(text.rlike(MEASURE_PATTERN), rounded)


def is_valid_measure(text: Column) -> Column:
    return parse_measure(text).isNotNull()
