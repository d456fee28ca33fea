"""Column expressions shared by every job.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, so tabs, no-break spaces
# and ideographic spaces are stripped, not only ASCII blanks.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
               + "\u2028\u2029\u202f\u205f\u3000")

# In a Java regex with (?U), \s stands for the same characters.
_INNER_WS = r"(?U)\s+"

# A country code before 10 or 11 digits, then a trunk 0 before 10 or 11 digits.
_DIALLING_PREFIX = r"^(?:55(?=[0-9]{10,11}$))?(?:0(?=[0-9]{10,11}$))?"

# Business shifts of the dialler, by hour of the call.
SHIFT_MORNING = "Manhã (8-11)"
SHIFT_AFTERNOON = "Tarde (12-17)"
SHIFT_OUTSIDE = "Fora do expediente"

# Business hours, inclusive.
FIRST_BUSINESS_HOUR = 8
LAST_BUSINESS_HOUR = 17


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip all Unicode white space at both ends (``trim`` keeps tabs and NBSP)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def collapse_ws(c: Column | str) -> Column:
    """Strip both ends and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), _INNER_WS, " ")


def round1(x: Column) -> Column:
    """Round to one decimal, halves to even (1 of 16 -> 6.2, not 6.3)."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def ratio_pct(num: Column, den: Column) -> Column:
    """100 * num / den, unrounded; null when den is 0 or null. Divides first."""
    return F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)


def pct1(num: Column, den: Column) -> Column:
    """Percentage rounded to one decimal with halves to even."""
    return round1(ratio_pct(num, den))


def null_if_token(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null when the whole, untrimmed field equals one of the null tokens."""
    c = col(c)
    toks = list(tokens)
    if not toks:
        return c
    return F.when(c.isin(toks), F.lit(None).cast("string")).otherwise(c)


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]+", "")


def area_code(numero: Column | str) -> Column:
    """First two digits of the phone number; '' when the number is null."""
    return F.substring(digits_only(F.coalesce(col(numero), F.lit(""))), 1, 2)


def phone_key(numero: Column | str) -> Column:
    """Phone number reduced to a comparable key.

    Non-digits are removed; a leading country code 55 is dropped from 12- or
    13-digit numbers, then a leading trunk 0 from 11- or 12-digit numbers.
    Null stays null; an all-punctuation number becomes ''. The number is named
    once here, as Spark works out a repeated expression anew in each branch.
    """
    return F.regexp_replace(digits_only(numero), _DIALLING_PREFIX, "")


def shift_of(hour: Column | str, has_date: Column | None = None) -> Column:
    """Morning 8-11, afternoon 12-17, anything else (null included) outside."""
    h = col(hour)
    shift = (
        F.when(h.between(8, 11), F.lit(SHIFT_MORNING))
        .when(h.between(12, 17), F.lit(SHIFT_AFTERNOON))
        .otherwise(F.lit(SHIFT_OUTSIDE))
    )
    if has_date is None:
        return shift
    return F.when(has_date, shift)


def any_of(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def contains_any(c: Column, terms: Iterable[str]) -> Column:
    """True when ``c`` contains any of the terms (substring match)."""
    return any_of(c.contains(t) for t in terms)


def isin_or_false(c: Column, values: Iterable[str]) -> Column:
    vals = list(values)
    if not vals:
        return F.lit(False)
    return F.coalesce(c.isin(vals), F.lit(False))


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(col(d), "week")


def iso_weekday(d: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(col(d)) + F.lit(1)
