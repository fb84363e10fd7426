"""What followed from signals and mandates, what palm oil costs abroad, and balances completed from their own sums."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palmwise.functions.scalar import nan_to_null
from palmwise.operators.profile import select_quantiles
from palmwise.operators.timeseries import rebase_index
from palmwise.params import DEFAULT, Params
from palmwise.session import materialize


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def _change_pct(now: str, before: Column) -> Column:
    return F.lit(100.0) * (F.try_divide(F.col(now), before) - F.lit(1.0))


def price_cycle_track_record(cycles: DataFrame, horizons: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """How prices moved in the months after each price-cycle label, over every ticker and month.

    ``cycles`` has ticker, month_date, last_close and cycle. A month counts for a horizon if its
    close is above 0 and the month that many months later has a close too.
    """
    by_month = Window.partitionBy("ticker").orderBy(_month_number("month_date"))
    later = [F.struct(F.lit(h).alias("horizon_months"), F.max("last_close").over(by_month.rangeBetween(h, h)).alias("later")) for h in horizons]
    ahead = cycles.withColumn("ahead", F.array(*later)).where("last_close > 0").select("ticker", "cycle", "last_close", F.inline("ahead"))
    cases = materialize(ahead.where("later is not null").withColumn("change", _change_pct("later", F.col("last_close"))))
    keys = ["cycle", "horizon_months"]
    totals = cases.groupBy(*keys).agg(
        F.count("*").alias("cases"),
        F.count_distinct("ticker").alias("tickers"),
        F.avg("change").alias("mean_change_pct"),
        (F.lit(100.0) * F.count_if(F.col("later") > F.col("last_close")) / F.count("*")).alias("rises_pct"),
    )
    medians = select_quantiles(cases, "change", [0.5], keys, ["median_change_pct"]).drop("n")
    return totals.join(medians, keys).select(*keys, "cases", "tickers", "mean_change_pct", "median_change_pct", "rises_pct")


def palm_price_by_currency(prices: DataFrame, mixed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The palm oil price in every quoted currency, its index and its change over a year beside the dollar price's.

    ``prices`` has cpo_price per month, ``mixed`` each ticker's monthly value; those of currencies are
    local units per dollar. A figure is NULL if a value that it needs is missing or divides by 0.
    """
    year_before = Window.orderBy(_month_number("month_date")).rangeBetween(-12, -12)
    dollars = prices.select("month_date", "cpo_price", _change_pct("cpo_price", F.max("cpo_price").over(year_before)).alias("usd_change_pct"))
    local = mixed.where(F.col("ticker").endswith("=X")).join(dollars, "month_date").withColumn("local_price", F.col("cpo_price") * F.col("value"))
    indexed = rebase_index(local, {"local_price": "indexed"}, params.index_base_date, keys=["ticker"])
    own_year_before = Window.partitionBy("ticker").orderBy(_month_number("month_date")).rangeBetween(-12, -12)
    change = _change_pct("local_price", F.max("local_price").over(own_year_before))
    return indexed.select("ticker", "month_date", "local_price", "indexed", change.alias("local_change_pct"), "usd_change_pct")


def mandate_subsidy_bill(policy: DataFrame) -> DataFrame:
    """The subsidy that covers palm oil's price above gas oil, per marketing year and biodiesel mandate.

    ``policy`` is the policy tracker; its allocation is a yearly figure in million tonnes. Months in
    which palm oil is the cheaper one need no subsidy and don't reduce that of others.
    """
    tonnes = F.col("biodiesel_allocation_mmt").cast("double") * 1_000_000 / 12
    months = policy.where("biodiesel_allocation_mmt is not null and pogo_spread is not null").select(
        "market_year", "active_mandate", tonnes.alias("tonnes"), F.greatest(F.col("pogo_spread").cast("double"), F.lit(0.0)).alias("gap")
    )
    bill = months.groupBy("market_year", "active_mandate").agg(
        F.count("*").alias("months"), F.sum("tonnes").alias("biodiesel_tonnes"), F.sum(F.col("gap") * F.col("tonnes")).alias("subsidy_usd")
    )
    return bill.withColumn("subsidy_per_tonne", F.try_divide("subsidy_usd", "biodiesel_tonnes"))


#: Sums that hold in every supply balance: name, the whole, its parts; each figure as (years later, attribute).
#: 20 beginning stocks, 28 production, 57 imports, 86 total supply, 88 exports, 125 domestic consumption,
#: 130, 140 and 149 its uses, 176 ending stocks, 178 total distribution.
BALANCE_SUMS = (
    ("supply", (0, 86), ((0, 20), (0, 28), (0, 57))),
    ("distribution", (0, 178), ((0, 88), (0, 125), (0, 176))),
    ("consumption", (0, 125), ((0, 130), (0, 140), (0, 149))),
    ("balance", (0, 86), ((0, 178),)),
    ("carry_in", (0, 20), ((-1, 176),)),
)


def fill_figures(reported: dict[tuple[int, int], float]) -> dict[tuple[int, int], tuple[float, str, int]]:
    """(value, source, round) of every figure (year, attribute) that is reported or follows from the sums."""
    known = {cell: (value, "reported", 0) for cell, value in reported.items()}
    years, step = sorted({year for year, _ in reported}), 0
    while True:
        found, step = {}, step + 1
        for name, whole, parts in BALANCE_SUMS:
            for year in years:
                cells = [(year + later, attribute) for later, attribute in (whole, *parts)]
                missing = [c for c in cells if c not in known]
                if len(missing) != 1 or missing[0][0] not in years:
                    continue
                total = sum(known[c][0] for c in cells[1:] if c in known)
                value = total if missing[0] == cells[0] else known[cells[0]][0] - total
                found.setdefault(missing[0], (round(value, 2), name, step))
        if not found:
            return known
        known |= found


def complete_supply_balance(psd: DataFrame) -> DataFrame:
    """Every known figure of every supply balance, gaps filled with what the balance's own sums imply.

    Reported figures are the latest lines of the bulk file and never change. In each round, a sum
    with one figure missing gives it; rounds go on until none does. ``source`` names the sum. One
    commodity of one country is completed at a time: a few figures for each of its marketing years.
    """
    attributes = sorted({a for _, whole, parts in BALANCE_SUMS for _, a in (whole, *parts)})
    names = {"Commodity_Code": "commodity_code", "Country_Code": "country_code", "Market_Year": "market_year", "Attribute_ID": "attribute_id"}
    lines = psd.where(F.col("Attribute_ID").isin(attributes) & nan_to_null("Value").isNotNull())
    latest = lines.groupBy(*[F.col(c).alias(name) for c, name in names.items()]).agg(F.max_by("Value", "row_no").alias("value"))

    def complete(series: pd.DataFrame) -> pd.DataFrame:
        cells = zip(series["market_year"].tolist(), series["attribute_id"].tolist())
        figures = fill_figures(dict(zip(cells, series["value"].tolist())))
        rows = [(series["commodity_code"].iloc[0], series["country_code"].iloc[0], *cell, *figure) for cell, figure in figures.items()]
        return pd.DataFrame(rows, columns=[*names.values(), "value", "source", "round"])

    return latest.groupBy("commodity_code", "country_code").applyInPandas(
        complete, "commodity_code int, country_code string, market_year int, attribute_id int, value double, source string, round int"
    )
