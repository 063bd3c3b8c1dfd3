"""Money: reading amount text and exact decimal arithmetic on amounts.

Amounts arrive as text such as ``$1,234.56``, ``₹9,00,000`` or ``1e6``.  The symbol and
grouping are dropped **without currency conversion**: rupee and dollar figures are
summed as they are, as the deal job always did.

Aggregates follow one money rule: each double is taken as a decimal with 6 places, sums
and means are computed exactly in decimal, and results are rounded to cents with halves
away from zero.  Rounding binary doubles directly would disagree on ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundsift.functions.text import WHITESPACE, blank_to_null

# Exact decimal type for money arithmetic: 22 integer digits and 6 places.
MONEY = "decimal(28,6)"

# What remains of an amount after symbols, grouping commas and white space are removed
# must be a plain decimal number: optional sign, digits with an optional fraction (or a
# point and digits), optional exponent.  Rejects 'NaN', 'inf', '1_000', '0x1p3', '5d'.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Deleted anywhere in an amount before it is read: dollar sign, rupee sign, comma and
# every white-space character.
_DELETED = "$₹," + WHITESPACE

# Amounts at or beyond this magnitude are refused: they would overflow MONEY.
_MAX_MAGNITUDE = 1e22


def amount_digits(text: Column | str) -> Column:
    """Amount text with currency signs, grouping commas and white space deleted."""
    return F.translate(F.col(text) if isinstance(text, str) else text, _DELETED, "")


def read_amount(digits: Column | str) -> Column:
    """Digits left by ``amount_digits`` -> double when they form a plain decimal number."""
    d = F.col(digits) if isinstance(digits, str) else digits
    return F.when(d.rlike(_NUMBER), d.try_cast("double"))


def bound_amount(value: Column | str) -> Column:
    """Null for magnitudes of 1e22 and beyond; minus zero becomes zero."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(v) < F.lit(_MAX_MAGNITUDE), v + F.lit(0.0))


def parse_money(c: Column | str) -> Column:
    """Amount text -> double, or null when the text is missing or cannot be read.

    Null tokens and blanks are missing.  Otherwise ``$``, ``₹``, commas and white space are
    deleted anywhere in the value and the rest must be a plain decimal number below 1e22
    in magnitude.  Minus zero is returned as zero.

    This single expression repeats its inner steps inside conditional branches; over
    large tables use ``cleaning.normalise_deals``, which evaluates each step once per row
    in its own projection.
    """
    return bound_amount(read_amount(amount_digits(blank_to_null(F.col(c) if isinstance(c, str) else c))))


def money(c: Column | str) -> Column:
    """A double amount as an exact 6-place decimal."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def money_round(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(c, places).cast("double")


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts, rounded to cents."""
    return money_round(F.sum(money(c)))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded to cents, halves away from zero, with no intermediate
    rounding: the quotient is split into whole cents and a remainder, and the remainder
    decides the last cent.  ``total`` is an exact decimal sum, ``count`` a row count.
    """
    n = count.cast("decimal(20,0)")
    cents = total * F.lit(100)
    rest = cents % n
    whole = (cents - rest) / n
    step = F.when(F.lit(2) * F.abs(rest) >= n, F.signum(cents)).otherwise(F.lit(0))
    return F.when(count > 0, ((whole + step) / F.lit(100)).cast("double"))


def money_avg(c: Column | str) -> Column:
    """Exact mean of amounts, rounded to cents."""
    m = money(c)
    return exact_mean(F.sum(m), F.count(m))


def money_millions(c: Column | str) -> Column:
    """Exact sum rounded to the nearest 10,000 (halves away from zero), in millions."""
    return (F.round(F.sum(money(c)), -4) / F.lit(1_000_000)).cast("double")
