"""Market signals and classifiers as Column expressions.

Labels are ordered ``when`` chains; the first matching branch wins.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from palmwise.functions.scalar import _col, round_half_even
from palmwise.params import PRE_MANDATE_LABEL


def pogo_spread(price: Column | str, crude: Column | str, factor: str = "7.3") -> Column:
    """Palm oil minus gas oil: price per tonne minus crude per barrel x barrels per tonne.

    On decimals the factor is a decimal literal, so the result stays exact.
    """
    c = _col(crude)
    return _col(price) - c * F.lit(Decimal(factor))


def pogo_spread_double(price: Column | str, crude: Column | str, factor: str = "7.3") -> Column:
    """Palm oil minus gas oil on doubles, unrounded."""
    return _col(price) - F.lit(float(factor)) * _col(crude)


def pogo_zone(spread: Column | str, bound: float = 150.0, null_label: str | None = "UNKNOWN") -> Column:
    """Below 0 PROFITABLE, below ``bound`` MARGINAL, else COSTLY.

    A NULL spread gets ``null_label``; with ``null_label=None`` it falls
    through to COSTLY.
    """
    s = _col(spread)
    chain = F.when(s < 0, F.lit("PROFITABLE")).when(s < bound, F.lit("MARGINAL")).otherwise(F.lit("COSTLY"))
    if null_label is None:
        return chain
    return F.when(s.isNull(), F.lit(null_label)).otherwise(chain)


def price_cycle(z: Column | str, band: float = 1.0) -> Column:
    """Rounded z-score -> EXPENSIVE above ``band``, CHEAP below ``-band``, else FAIR."""
    c = _col(z)
    return (
        F.when(c.isNull(), F.lit("INSUFFICIENT DATA"))
        .when(c > band, F.lit("EXPENSIVE"))
        .when(c < -band, F.lit("CHEAP"))
        .otherwise(F.lit("FAIR"))
    )


def substitution_spread(price: Column | str, substitute: Column | str, scale: int = 4) -> Column:
    """Palm oil minus a substitute oil, rounded half to even."""
    return round_half_even(_col(price) - _col(substitute), scale)


def substitution_risk(spread: Column | str, high: float = -50.0, moderate: float = -100.0) -> Column:
    """Rounded soy spread -> HIGH above ``high``, MODERATE above ``moderate``, else LOW."""
    s = _col(spread)
    return (
        F.when(s.isNull(), F.lit("UNKNOWN"))
        .when(s > high, F.lit("HIGH"))
        .when(s > moderate, F.lit("MODERATE"))
        .otherwise(F.lit("LOW"))
    )


def avg_substitute_spread(*spreads: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Mean of the spreads as a decimal rounded half away from zero; NULL if any is NULL."""
    cols = [_col(s) for s in spreads]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return (total / F.lit(float(len(cols)))).cast(f"decimal({precision},{scale})")


def overall_signal(zone: Column | str, risk: Column | str) -> Column:
    """Five-level verdict from zone and risk; tailwinds win mixed signals."""
    z, r = _col(zone), _col(risk)
    return (
        F.when((z == "PROFITABLE") & (r == "LOW"), F.lit("STRONG TAILWIND"))
        .when((z == "COSTLY") & (r == "HIGH"), F.lit("STRONG HEADWIND"))
        .when(z == "PROFITABLE", F.lit("MODERATE TAILWIND"))
        .when(r == "LOW", F.lit("MODERATE TAILWIND"))
        .when(z == "COSTLY", F.lit("MODERATE HEADWIND"))
        .when(r == "HIGH", F.lit("MODERATE HEADWIND"))
        .otherwise(F.lit("NEUTRAL"))
    )


def dual_support_flag(soy_spread: Column | str, pogo: Column | str, soy_bound: float = -50.0) -> Column:
    """Palm oil far cheaper than soy oil and dearer than gas oil; NULL inputs give false."""
    return F.coalesce((_col(soy_spread) < soy_bound) & (_col(pogo) > 0), F.lit(False))


def currency_gap(a: Column | str, b: Column | str) -> Column:
    """Difference of two indices; NULL when either is NULL."""
    return _col(a) - _col(b)


def label_regime(time: Column | str, milestones: Sequence[tuple[str, dt.date]], default: str = PRE_MANDATE_LABEL) -> Column:
    """Label of the latest milestone starting on or before ``time``, else ``default``."""
    t = _col(time)
    ordered = sorted(milestones, key=lambda m: m[1], reverse=True)
    chain = None
    for label, start in ordered:
        cond = t >= F.lit(start)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    if chain is None:
        return F.lit(default)
    return chain.otherwise(F.lit(default))
