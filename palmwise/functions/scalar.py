"""Column functions for parsing, conversion and rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dirty text never raises: it becomes NULL.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period patterns of the landed files: the price sheet writes 2015M01 (always
# a two-digit month), the price index writes 2015-01 or 2015-1.
SHEET_PERIOD = r"^(\d{4})M(0[1-9]|1[0-2])$"
INDEX_PERIOD = r"^(\d{4})-(0?[1-9]|1[0-2])$"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(col: Column | str, pattern: str = SHEET_PERIOD) -> Column:
    """Text period -> first day of its month; text not matching ``pattern`` -> NULL.

    ``pattern`` captures the year as group 1 and the month as group 2.
    """
    c = _col(col)
    year = F.regexp_extract(c, pattern, 1).try_cast("int")
    month = F.regexp_extract(c, pattern, 2).try_cast("int")
    return F.when(c.rlike(pattern), F.make_date(year, month, F.lit(1)))


def coerce_numeric(col: Column | str) -> Column:
    """Text -> double when it is a plain decimal number, else NULL ('…', 'n/a', notes)."""
    c = _col(col)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """NaN is a missing value: turn it into NULL so comparisons stay sound."""
    c = _col(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def month_start(col: Column | str) -> Column:
    """Any date or timestamp -> the first day of its month, as a date."""
    return F.trunc(_col(col).cast("date"), "MM")


def marketing_year_start(year: Column | str, start_month: int = 10) -> Column:
    """Marketing year -> the first day of its first month (1 October by default)."""
    return F.make_date(_col(year), F.lit(start_month), F.lit(1))


def marketing_year_of(date: Column | str, start_month: int = 10) -> Column:
    """Date -> marketing year that contains it (inverse of ``marketing_year_start``)."""
    return F.year(F.add_months(_col(date), -(start_month - 1)))


def map_codes(col: Column | str, mapping: Mapping) -> Column:
    """Code -> name through a literal map; unknown codes give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(col))


def convert_units(col: Column | str, multiply: str | float | None = None, divide: str | float | None = None) -> Column:
    """Unit conversion by a factor. Decimal factors given as strings keep decimal arithmetic."""
    c = _col(col)
    if multiply is not None:
        c = c * (F.lit(Decimal(multiply)) if isinstance(multiply, str) else F.lit(multiply))
    if divide is not None:
        c = F.try_divide(c, F.lit(Decimal(divide)) if isinstance(divide, str) else F.lit(divide))
    return c


def invert_rate(col: Column | str) -> Column:
    """US dollars per local unit -> local units per US dollar; 0 or NULL gives NULL."""
    return F.try_divide(F.lit(1.0), _col(col).cast("double"))


def round_half_even(col: Column | str, scale: int) -> Column:
    """Round a double by scaling and rounding half to even, as array libraries do."""
    factor = float(10**scale)
    return F.rint(_col(col) * F.lit(factor)) / F.lit(factor)


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero (decimal semantics)."""
    return F.round(_col(col), scale)


def share_pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """part / whole x 100, rounded half to even; NULL when either is NULL or whole is 0."""
    return round_half_even(F.try_divide(_col(part), _col(whole)) * F.lit(100.0), scale)


def to_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Cast to a fixed decimal, rounding half away from zero; overflow raises."""
    return _col(col).cast(f"decimal({precision},{scale})")
