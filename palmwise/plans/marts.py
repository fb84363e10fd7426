"""Staging views and reporting marts.

Staging fixes decimal types on the clean tables; casts round half away from
zero and raise on overflow (ANSI mode). Marts join staging and the master
table on a spine; arithmetic on decimals uses decimal literals so it stays
exact.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palmwise.functions.signals import (
    avg_substitute_spread,
    label_regime,
    overall_signal,
    pogo_spread,
    pogo_zone,
)
from palmwise.operators.relational import spine_join
from palmwise.params import DEFAULT, Params

# Column types of the three staging views, in order.
STG_COMMODITY_PRICES = [
    ("month_date", "date"),
    ("cpo_price", "decimal(10,2)"),
    ("soyoil_price", "decimal(10,2)"),
    ("sunflower_price", "decimal(10,2)"),
    ("rapeseed_price", "decimal(10,2)"),
    ("brent_crude_usd", "decimal(10,2)"),
    ("soybean_futures_usd", "decimal(10,4)"),
]
STG_CURRENCY_RATES = [
    ("month_date", "date"),
    ("usd_myr", "decimal(10,4)"),
    ("usd_idr", "decimal(12,2)"),
    ("usd_inr", "decimal(10,4)"),
    ("usd_cny", "decimal(10,4)"),
    ("myr_indexed", "decimal(10,4)"),
    ("idr_indexed", "decimal(10,4)"),
]
STG_INDONESIA_SUPPLY = [
    ("month_date", "date"),
    ("market_year", "int"),
    ("production_1000mt", "decimal(10,2)"),
    ("industrial_consumption_1000mt", "decimal(10,2)"),
    ("exports_1000mt", "decimal(10,2)"),
    ("ending_stocks_1000mt", "decimal(10,2)"),
    ("biodiesel_share_pct", "decimal(6,2)"),
]

STAGING = {
    "stg_commodity_prices": ("commodity_prices", STG_COMMODITY_PRICES),
    "stg_currency_rates": ("currency_rates", STG_CURRENCY_RATES),
    "stg_indonesia_supply": ("indonesia_supply", STG_INDONESIA_SUPPLY),
}


def staging(df: DataFrame, columns: list[tuple[str, str]], keys: Sequence[str] = ()) -> DataFrame:
    """Cast each column to its staging type; ``keys`` come first, unchanged."""
    return df.select(*keys, *[F.col(c).cast(t).alias(c) for c, t in columns])


def staging_sql(source_table: str, columns: list[tuple[str, str]]) -> str:
    """The same staging projection as SQL text, for a view that follows its table."""
    cols = ", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in columns)
    return f"SELECT {cols} FROM {source_table}"


def stg_commodity_prices(prices: DataFrame) -> DataFrame:
    return staging(prices, STG_COMMODITY_PRICES)


def stg_currency_rates(fx: DataFrame) -> DataFrame:
    return staging(fx, STG_CURRENCY_RATES)


def stg_indonesia_supply(supply: DataFrame) -> DataFrame:
    return staging(supply, STG_INDONESIA_SUPPLY)


def _mmt(col: str) -> F.Column:
    """Thousand tonnes (decimal) -> million tonnes, 3 decimals, half away from zero."""
    return F.round(F.col(col) / F.lit(Decimal("1000")), 3).cast("decimal(10,3)")


def mart_policy_tracker(stg_supply: DataFrame, stg_prices: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Supply volumes in million tonnes, share, prices, decimal palm-gasoil spread, mandate."""
    joined = spine_join(stg_supply, stg_prices.select("month_date", "cpo_price", "brent_crude_usd"))
    spread = pogo_spread("cpo_price", "brent_crude_usd", params.barrels_per_tonne)
    return joined.select(
        "month_date",
        "market_year",
        _mmt("production_1000mt").alias("production_mmt"),
        _mmt("industrial_consumption_1000mt").alias("biodiesel_allocation_mmt"),
        _mmt("exports_1000mt").alias("exports_mmt"),
        _mmt("ending_stocks_1000mt").alias("ending_stocks_mmt"),
        "biodiesel_share_pct",
        "cpo_price",
        "brent_crude_usd",
        F.round(spread, 2).cast("decimal(12,2)").alias("pogo_spread"),
        pogo_zone(spread, params.pogo_marginal_bound, null_label=None).alias("pogo_zone"),
        label_regime("month_date", params.mandates).alias("active_mandate"),
    )


def mart_demand_signal(stg_prices: DataFrame, spreads: DataFrame, stg_fx: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Prices, gas-oil equivalent, spread and zone, z-score, index and currencies per price month."""
    joined = spine_join(
        stg_prices.select("month_date", "cpo_price", "brent_crude_usd"),
        spreads.select("month_date", "pogo_spread", "pogo_zone", "cpo_zscore", "price_cycle_position", "fao_veg_oil_index"),
        stg_fx.select("month_date", "usd_myr", "usd_idr", "myr_indexed", "idr_indexed"),
    )
    gasoil = F.round(F.col("brent_crude_usd") * F.lit(Decimal(params.barrels_per_tonne)), 2).cast("decimal(12,2)")
    return joined.select(
        "month_date",
        "cpo_price",
        "brent_crude_usd",
        gasoil.alias("gasoil_equiv_usd_per_tonne"),
        "pogo_spread",
        "pogo_zone",
        "cpo_zscore",
        "price_cycle_position",
        "fao_veg_oil_index",
        "usd_myr",
        "usd_idr",
        "myr_indexed",
        "idr_indexed",
    )


def mart_substitution_spreads(stg_prices: DataFrame, spreads: DataFrame) -> DataFrame:
    """Palm oil against soy, sunflower and rapeseed oil, with risk and the average spread."""
    joined = spine_join(
        stg_prices.select("month_date", "cpo_price", "soyoil_price", "sunflower_price", "rapeseed_price"),
        spreads.select(
            "month_date",
            "cpo_vs_soy_spread",
            "cpo_vs_sunflower_spread",
            "cpo_vs_rapeseed_spread",
            "substitution_risk",
            "pogo_spread",
            "pogo_zone",
        ),
    )
    avg = avg_substitute_spread("cpo_vs_soy_spread", "cpo_vs_sunflower_spread", "cpo_vs_rapeseed_spread")
    return joined.select(
        "month_date",
        "cpo_price",
        "soyoil_price",
        "sunflower_price",
        "rapeseed_price",
        "cpo_vs_soy_spread",
        "cpo_vs_sunflower_spread",
        "cpo_vs_rapeseed_spread",
        "substitution_risk",
        "pogo_spread",
        "pogo_zone",
        avg.alias("avg_substitute_spread"),
    )


def mart_competitiveness(
    spreads: DataFrame, stg_supply: DataFrame, stg_fx: DataFrame, params: Params = DEFAULT, keys: Sequence[str] = ()
) -> DataFrame:
    """Every monthly signal in one row, with mandate, supply, decimal currencies and a verdict."""
    on = [*keys, "month_date"]
    supply = stg_supply.select(
        *on,
        F.col("market_year").alias("_market_year"),
        _mmt("industrial_consumption_1000mt").alias("biodiesel_allocation_mmt"),
        _mmt("exports_1000mt").alias("exports_mmt"),
        F.col("biodiesel_share_pct").alias("_share"),
    )
    fx = stg_fx.select(
        *on,
        F.col("usd_myr").alias("_usd_myr"),
        F.col("usd_idr").alias("_usd_idr"),
        F.col("myr_indexed").alias("_myr_indexed"),
        F.col("idr_indexed").alias("_idr_indexed"),
    )
    joined = spine_join(spreads, supply, fx, on=on)
    return joined.select(
        *on,
        F.col("_market_year").alias("market_year"),
        "biodiesel_allocation_mmt",
        "exports_mmt",
        F.col("_share").alias("biodiesel_share_pct"),
        label_regime("month_date", params.mandates).alias("active_mandate"),
        "cpo_price",
        "brent_crude_usd",
        "pogo_spread",
        "pogo_zone",
        "cpo_zscore",
        "price_cycle_position",
        "fao_veg_oil_index",
        F.col("_usd_myr").alias("usd_myr"),
        F.col("_usd_idr").alias("usd_idr"),
        F.col("_myr_indexed").alias("myr_indexed"),
        F.col("_idr_indexed").alias("idr_indexed"),
        "soyoil_price",
        "sunflower_price",
        "rapeseed_price",
        "cpo_vs_soy_spread",
        "cpo_vs_sunflower_spread",
        "cpo_vs_rapeseed_spread",
        "substitution_risk",
        overall_signal("pogo_zone", "substitution_risk").alias("overall_signal"),
    )


def marts(clean_tables: dict[str, DataFrame], params: Params = DEFAULT) -> dict[str, DataFrame]:
    """The three staging views and four marts from the clean tables."""
    stg_p = stg_commodity_prices(clean_tables["commodity_prices"])
    stg_f = stg_currency_rates(clean_tables["currency_rates"])
    stg_s = stg_indonesia_supply(clean_tables["indonesia_supply"])
    spreads = clean_tables["all_spreads"]
    return {
        "stg_commodity_prices": stg_p,
        "stg_currency_rates": stg_f,
        "stg_indonesia_supply": stg_s,
        "mart_policy_tracker": mart_policy_tracker(stg_s, stg_p, params),
        "mart_demand_signal": mart_demand_signal(stg_p, spreads, stg_f, params),
        "mart_substitution_spreads": mart_substitution_spreads(stg_p, spreads),
        "mart_competitiveness": mart_competitiveness(spreads, stg_s, stg_f, params),
    }
