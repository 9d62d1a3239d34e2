"""Month keys: ``YYYYMM`` values, first-of-month dates and month ordinals.

A month ordinal is ``year * 12 + month - 1``; consecutive months differ by
one, which makes gap filling and horizons plain integer sequences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymm(c: Column | str, what: str = "month") -> Column:
    """First day of a ``YYYYMM`` month given as an integer or a string.

    Null stays null. Any other value that is not six digits with a month
    part of 01 to 12 raises an error for the whole query.
    """
    text = _col(c).cast("string")
    valid = text.rlike("^[0-9]{6}$") & F.substring(text, 5, 2).between("01", "12")
    parsed = F.make_date(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 5, 2).cast("int"), F.lit(1)
    )
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(valid, parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid YYYYMM {what}: "), text)).cast("date"))
    )


def date_to_ordinal(c: Column | str) -> Column:
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1


def yyyymm_to_ordinal(value: int) -> int:
    """Ordinal of a ``YYYYMM`` integer, for parameters."""
    year, month = divmod(int(value), 100)
    if not 1 <= month <= 12:
        raise ValueError(f"invalid YYYYMM month {value}")
    return year * 12 + month - 1


def ordinal_to_date(c: Column | str) -> Column:
    o = _col(c)
    return F.make_date(F.floor(o / 12).cast("int"), (o % 12 + 1).cast("int"), F.lit(1))


def to_yyyymm_string(c: Column | str) -> Column:
    """Six-character ``YYYYMM`` text of a date."""
    return F.date_format(_col(c), "yyyyMM")
