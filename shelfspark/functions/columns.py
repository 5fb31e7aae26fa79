"""Column expressions shared by the jobs.

Every helper returns a built-in Spark ``Column``, so it stays inside generated
code on the executors; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_POW_32 = 4294967296.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col(c), F.lit(" "))


def is_blank(c: str | Column) -> Column:
    """True for a non-NULL value that is empty after stripping spaces; NULL stays NULL."""
    return trim_spaces(c) == F.lit("")


def is_missing(c: str | Column) -> Column:
    """NULL or blank; never NULL itself."""
    return col(c).isNull() | F.coalesce(is_blank(c), F.lit(False))


def round2(c: str | Column, precision: int = 18) -> Column:
    """Round half away from zero to 2 places, as decimal(precision, 2)."""
    return F.round(col(c), 2).cast(T.DecimalType(precision, 2))


def exact_percent(numer: str | Column, denom: str | Column, scale: int = 4,
                  precision: int = 20) -> Column:
    """numer / denom x 100, rounded to 2 places half away from zero, exactly.

    Both inputs are decimals of the given scale.  They are taken as whole
    numbers of 10^-scale units and divided as integers, so no intermediate
    rounding of a long decimal quotient can flip a tie, however large the sums.
    NULL when either input is NULL or the denominator is 0.
    """
    unit = 10 ** scale
    p = (col(numer) * F.lit(unit)).cast(T.DecimalType(38, 0))
    s = (col(denom) * F.lit(unit)).cast(T.DecimalType(38, 0))
    num = F.abs(p) * F.lit(20000) + F.abs(s)
    den = F.abs(s) * F.lit(2)
    # floor of the decimal quotient can only come out one too high, where the
    # quotient was rounded up to a whole number; an integer comparison fixes it.
    q = F.floor(num / den).cast(T.DecimalType(38, 0))
    q = F.when(q * den > num, q - F.lit(1)).otherwise(q)
    signed = F.when(F.signum(p) * F.signum(s) < 0, -q).otherwise(q)
    hundredth = F.lit(Decimal("0.01"))
    return F.when(s != 0, (signed.cast(T.DecimalType(36, 0)) * hundredth)
                  .cast(T.DecimalType(precision, 2)))


def line_margin(profit: str | Column = "profit", sales: str | Column = "sales",
                precision: int = 20) -> Column:
    """profit / sales x 100 for one line of decimal(10,4) values, half away from zero to 2 places.

    The decimal quotient keeps 15 places, while a value that is not a tie lies
    at least 5e-13 from one (sales have at most 10 digits), so the single
    decimal division rounds exactly; each input is referenced once, which keeps
    the expression small when Spark inlines the inputs' own expressions.
    NULL on zero sales or a NULL input.
    """
    s = col(sales)
    return F.round(col(profit) / F.when(s != 0, s) * F.lit(100), 2).cast(T.DecimalType(precision, 2))


def margin_percent(profit: str | Column = "profit", sales: str | Column = "sales") -> Column:
    """Line margin: profit / sales x 100 to 2 places; NULL on zero sales or NULL profit."""
    return line_margin(profit, sales)


def profit_status(profit: str | Column = "profit") -> Column:
    """Loss below 0, Break-even at 0, otherwise Profit (a NULL profit included)."""
    p = col(profit)
    return (F.when(p < 0, F.lit("Loss"))
            .when(p == 0, F.lit("Break-even"))
            .otherwise(F.lit("Profit")))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(col(later), col(earlier))


def seeded_uniform(seed: str, *parts: str | Column) -> Column:
    """A repeatable draw in [0, 1) for each row.

    The first 8 hex digits of the MD5 digest of ``seed|part|...`` read as an
    unsigned integer over 2^32.  It depends only on the row's own values, so it
    is the same at any partitioning and on any retry of a lost task.
    """
    pieces: list[Column] = [F.lit(seed)]
    for p in parts:
        pieces += [F.lit("|"), col(p).cast("string")]
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def formatted_key(prefix: str, number: str | Column) -> Column:
    """``prefix`` followed by the number zero-padded to at least 6 digits."""
    return F.concat(F.lit(prefix), F.format_string("%06d", col(number).cast("long")))


def key_number(key: str | Column, prefix: str) -> Column:
    """The number of a key of the form ``prefix`` + digits, else NULL."""
    digits = F.regexp_extract(col(key), "^" + prefix + "([0-9]+)\\z", 1)
    return F.when(digits != "", digits.try_cast("long"))


def as_text(c: str | Column) -> Column:
    return col(c).cast("string")
