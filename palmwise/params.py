"""Job parameters with their standard values.

Every threshold used by the clean tables and marts is a field here, so a caller
can run the same jobs for another market by passing a different ``Params``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Daily tickers of the raw quote table and the column each one fills.
# FX tickers are quoted in US dollars per local unit; ZS=F in US cents per
# bushel; BZ=F in US dollars per barrel.
CORE_TICKERS: dict[str, str] = {
    "MYRUSD=X": "usd_myr",
    "IDRUSD=X": "usd_idr",
    "INRUSD=X": "usd_inr",
    "CNYUSD=X": "usd_cny",
    "BZ=F": "brent_crude_usd",
    "ZS=F": "soybean_futures_usd",
}

# Header text of the price-sheet columns that must be present, and the
# column each becomes.
PRICE_SHEET_COLUMNS: dict[str, str] = {
    "Palm oil": "cpo_price",
    "Soybean oil": "soyoil_price",
    "Sunflower oil": "sunflower_price",
    "Rapeseed oil": "rapeseed_price",
}

# Supply-and-demand attribute codes and the columns they become.
SUPPLY_ATTRIBUTES: dict[int, str] = {
    28: "production_1000mt",
    140: "industrial_consumption_1000mt",
    88: "exports_1000mt",
    176: "ending_stocks_1000mt",
}

# Start month of each biodiesel blending mandate, in order.
MANDATES: tuple[tuple[str, dt.date], ...] = (
    ("B20", dt.date(2016, 1, 1)),
    ("B30", dt.date(2020, 1, 1)),
    ("B35", dt.date(2023, 2, 1)),
    ("B40", dt.date(2024, 10, 1)),
)
PRE_MANDATE_LABEL = "Pre-B20"

# Label sets of the signal columns.
POGO_ZONES = ("PROFITABLE", "MARGINAL", "COSTLY")
PRICE_CYCLE_LABELS = ("CHEAP", "FAIR", "EXPENSIVE", "INSUFFICIENT DATA")
SUBSTITUTION_RISKS = ("HIGH", "MODERATE", "LOW", "UNKNOWN")
OVERALL_SIGNALS = (
    "STRONG TAILWIND",
    "MODERATE TAILWIND",
    "NEUTRAL",
    "MODERATE HEADWIND",
    "STRONG HEADWIND",
)


@dataclass(frozen=True)
class Params:
    """Parameters of the monthly job; defaults are the standard values."""

    start_date: dt.date = dt.date(2015, 1, 1)
    first_market_year: int = 2015
    tickers: dict[str, str] = field(default_factory=lambda: dict(CORE_TICKERS))
    price_columns: dict[str, str] = field(default_factory=lambda: dict(PRICE_SHEET_COLUMNS))
    price_sheet: str = "Monthly Prices"
    header_row: int = 4
    units_row: int = 5
    supply_commodity: int = 4243000
    supply_country: str = "ID"
    supply_attributes: dict[int, str] = field(default_factory=lambda: dict(SUPPLY_ATTRIBUTES))
    marketing_year_start_month: int = 10
    barrels_per_tonne: str = "7.3"
    zscore_window: int = 36
    cycle_band: float = 1.0
    pogo_marginal_bound: float = 150.0
    substitution_high: float = -50.0
    substitution_moderate: float = -100.0
    dual_support_soy_spread: float = -50.0
    index_base_date: dt.date = dt.date(2015, 1, 1)
    mandates: tuple[tuple[str, dt.date], ...] = MANDATES
    min_reliable_tonnes: float = 500_000.0
    trade_cmd_code: str = "151110"
    spot_check_date: dt.date = dt.date(2026, 5, 1)
    spot_check_tolerance: float = 1.0
    # Expected values of the master table in the spot-check month.
    spot_checks: tuple[tuple[str, float], ...] = (
        ("cpo_price", 1139.94),
        ("pogo_spread", 467.97),
        ("fao_veg_oil_index", 185.00),
        ("cpo_vs_soy_spread", -635.32),
    )
    # Expected NULL counts of the master table.
    expected_nulls: tuple[tuple[str, int], ...] = (
        ("cpo_zscore", 35),
        ("industrial_consumption_1000mt", 9),
        ("exports_1000mt", 9),
        ("biodiesel_share_pct", 9),
    )

    @property
    def barrels_per_tonne_float(self) -> float:
        return float(self.barrels_per_tonne)


DEFAULT = Params()
