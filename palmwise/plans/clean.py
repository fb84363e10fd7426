"""Clean monthly tables and the master spreads table.

Each function takes raw-layer DataFrames and returns a clean one; writing is
left to the table store. The monthly tables are small once reduced, so the
joins between them are cheap; the heavy work is the daily reduction.

Columns named in ``keys`` part the input into independent series of tables, such
as the states of the sources at several runs; every result carries them first.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from palmwise.functions.scalar import invert_rate, month_start
from palmwise.functions.signals import (
    pogo_spread_double,
    pogo_zone,
    price_cycle,
    substitution_risk,
    substitution_spread,
)
from palmwise.operators.relational import spine_join
from palmwise.operators.timeseries import annual_to_monthly, rebase_index, resample_monthly, rolling_zscore
from palmwise.params import DEFAULT, Params

PRICE_COLUMNS = ["cpo_price", "soyoil_price", "sunflower_price", "rapeseed_price"]
FX_COLUMNS = ["usd_myr", "usd_idr", "usd_inr", "usd_cny"]
SUPPLY_COLUMNS = [
    "production_1000mt",
    "industrial_consumption_1000mt",
    "exports_1000mt",
    "ending_stocks_1000mt",
    "biodiesel_share_pct",
]

ALL_SPREADS_COLUMNS = [
    "month_date",
    "cpo_price",
    "soyoil_price",
    "sunflower_price",
    "rapeseed_price",
    "brent_crude_usd",
    "usd_myr",
    "usd_idr",
    "usd_inr",
    "usd_cny",
    "myr_indexed",
    "idr_indexed",
    "pogo_spread",
    "pogo_zone",
    "cpo_zscore",
    "price_cycle_position",
    "cpo_vs_soy_spread",
    "cpo_vs_sunflower_spread",
    "cpo_vs_rapeseed_spread",
    "substitution_risk",
    "industrial_consumption_1000mt",
    "exports_1000mt",
    "biodiesel_share_pct",
    "fao_veg_oil_index",
]


def commodity_prices(prices: DataFrame, daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Monthly oil prices on their own month spine, plus month-end Brent and soybean futures.

    Each futures column takes its value on the latest day of the month where
    it is not NULL, so the two may come from different days. The daily table
    is reduced to months before the join.
    """
    month_end = resample_monthly(
        daily,
        "date",
        {"brent_crude_usd": ("last", "brent_crude_usd"), "soybean_futures_usd": ("last", "soybean_futures_usd")},
        keys,
        dense=False,
    )
    spine = prices.select(*keys, "month_date", *PRICE_COLUMNS)
    joined = spine_join(spine, month_end, on=[*keys, "month_date"])
    return joined.select(*keys, "month_date", *PRICE_COLUMNS, "brent_crude_usd", "soybean_futures_usd")


def currency_rates(daily: DataFrame, params: Params = DEFAULT, keys: Sequence[str] = ()) -> DataFrame:
    """Monthly rates in local units per US dollar, and ringgit and rupiah indices.

    Daily rates are inverted first and then averaged (the mean of inverses,
    never the inverse of a mean), on a dense calendar from the first to the
    last month with a daily row. Indices are rebased to 100 at the base month.
    """
    inverted = daily.select(*keys, "date", *[invert_rate(c).alias(c) for c in FX_COLUMNS])
    monthly = resample_monthly(inverted, "date", {c: ("mean", c) for c in FX_COLUMNS}, keys)
    indexed = rebase_index(monthly, {"usd_myr": "myr_indexed", "usd_idr": "idr_indexed"}, params.index_base_date, keys=keys)
    return indexed.select(*keys, "month_date", *FX_COLUMNS, "myr_indexed", "idr_indexed")


def indonesia_supply(annual: DataFrame, prices: DataFrame, params: Params = DEFAULT, keys: Sequence[str] = ()) -> DataFrame:
    """Annual balance on the price spine: each marketing year from its first month, carried forward.

    Volumes are annual figures repeated each month, not divided by 12.
    """
    spine = prices.select(*keys, "month_date")
    monthly = annual_to_monthly(
        annual.select(*keys, "market_year", *SUPPLY_COLUMNS),
        spine,
        "market_year",
        SUPPLY_COLUMNS,
        start_month=params.marketing_year_start_month,
        keys=keys,
    )
    return monthly.select(*keys, "month_date", "market_year", *SUPPLY_COLUMNS)


def price_index_monthly(index: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Index passthrough keyed by the first day of its month."""
    return index.select(*keys, month_start("month_date").alias("month_date"), "fao_veg_oil_index")


def all_spreads(
    prices: DataFrame,
    fx: DataFrame,
    supply: DataFrame,
    index: DataFrame,
    params: Params = DEFAULT,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Master monthly table: sources joined on the price spine, plus spreads and labels.

    * ``pogo_spread`` = palm oil - barrels per tonne x Brent, unrounded; its zone
      is UNKNOWN when missing.
    * ``cpo_zscore`` over the current and 35 previous spine rows; its label
      uses the rounded value.
    * Substitute spreads are rounded to 4 decimals; the risk label uses the
      rounded soy spread.
    """
    on = [*keys, "month_date"]
    spine = prices.select(*on, *PRICE_COLUMNS, "brent_crude_usd")
    joined = spine_join(
        spine,
        fx.select(*on, *FX_COLUMNS, "myr_indexed", "idr_indexed"),
        supply.select(*on, "industrial_consumption_1000mt", "exports_1000mt", "biodiesel_share_pct"),
        index.select(*on, "fao_veg_oil_index"),
        on=on,
    )
    pogo = pogo_spread_double("cpo_price", "brent_crude_usd", params.barrels_per_tonne)
    derived = joined.withColumns(
        {
            "pogo_spread": pogo,
            "cpo_vs_soy_spread": substitution_spread("cpo_price", "soyoil_price"),
            "cpo_vs_sunflower_spread": substitution_spread("cpo_price", "sunflower_price"),
            "cpo_vs_rapeseed_spread": substitution_spread("cpo_price", "rapeseed_price"),
        }
    )
    derived = rolling_zscore(derived, "cpo_price", "month_date", "cpo_zscore", params.zscore_window, keys)
    labelled = derived.withColumns(
        {
            "pogo_zone": pogo_zone("pogo_spread", params.pogo_marginal_bound),
            "price_cycle_position": price_cycle("cpo_zscore", params.cycle_band),
            "substitution_risk": substitution_risk("cpo_vs_soy_spread", params.substitution_high, params.substitution_moderate),
        }
    )
    return labelled.select(*keys, *ALL_SPREADS_COLUMNS)
