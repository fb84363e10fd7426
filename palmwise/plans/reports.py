"""Analyses built on the raw and clean tables: quote profiles, supply revisions,
price-sheet vintages, trade-flow masks and signal summaries."""

from __future__ import annotations

from collections.abc import Callable
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palmwise.functions.scalar import invert_rate, marketing_year_start, nan_to_null, round_half_even
from palmwise.functions.signals import currency_gap, dual_support_flag, price_cycle
from palmwise.operators import profile
from palmwise.operators.quality import Identity, check_identities
from palmwise.operators.relational import (
    common_months_join,
    flag_reliable,
    keep_first_per_value,
    search_codes,
    union_labelled,
    values_at_milestones,
)
from palmwise.operators.timeseries import (
    latest_periods,
    missing_months,
    number_runs,
    rebase_index,
    resample_monthly,
    rolling_zscore,
    upsample_monthly,
)
from palmwise.params import DEFAULT, Params
from palmwise.plans.clean import PRICE_COLUMNS, SUPPLY_COLUMNS

# ---------------------------------------------------------------- master-table views


def dual_support_months(spreads: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Months where palm oil is far below soy oil yet above gas oil."""
    return spreads.select(
        "month_date",
        "cpo_vs_soy_spread",
        "pogo_spread",
        dual_support_flag("cpo_vs_soy_spread", "pogo_spread", params.dual_support_soy_spread).alias("dual_support"),
    )


def pogo_zone_spells(spreads: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Unbroken sequences of months in one subsidy zone, and which price tipped the spread into it.

    The changes lead from the month before a spell to its first month. Months without
    a row don't break a spell.
    """
    before = Window.orderBy("month_date")
    gasoil = F.lit(params.barrels_per_tonne_float) * F.col("brent_crude_usd")
    priced = spreads.select("month_date", "pogo_zone", "pogo_spread", "cpo_price", gasoil.alias("gasoil"))
    changed = priced.withColumns({f"{c}_change": round_half_even(F.col(c) - F.lag(c).over(before), 4) for c in ("cpo_price", "gasoil")})
    spells = number_runs(changed, "month_date", lambda previous: ~F.col("pogo_zone").eqNullSafe(previous("pogo_zone")))
    first = [F.min_by(F.struct("pogo_zone", "cpo_price_change", "gasoil_change"), "month_date").alias("first")]
    rows = spells.groupBy("run").agg(
        F.min("month_date").alias("first_month"),
        F.max("month_date").alias("last_month"),
        F.count("*").alias("months"),
        F.min("pogo_spread").alias("min_spread"),
        F.max("pogo_spread").alias("max_spread"),
        *first,
    )
    palm, gas = F.abs("first.cpo_price_change"), F.abs("first.gasoil_change")
    return rows.select(
        "first_month",
        "last_month",
        "first.pogo_zone",
        "months",
        "min_spread",
        "max_spread",
        F.col("first.cpo_price_change").alias("cpo_change"),
        F.col("first.gasoil_change").alias("gasoil_change"),
        F.when(palm > gas, "PALM OIL").when(palm < gas, "GAS OIL").when(palm == gas, "BOTH").alias("driver"),
    )


def currency_gap_table(fx: DataFrame) -> DataFrame:
    """Rupiah index minus ringgit index, and whether the rupiah weakened more."""
    gap = currency_gap("idr_indexed", "myr_indexed")
    return fx.select("month_date", "idr_indexed", "myr_indexed", gap.alias("currency_gap"), (gap > 0).alias("idr_weaker"))


def supply_at_milestones(supply: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Supply position in the month each biodiesel mandate began."""
    at = values_at_milestones(supply, params.mandates)
    return at.select(
        "milestone",
        "month_date",
        "biodiesel_share_pct",
        "industrial_consumption_1000mt",
        "exports_1000mt",
        (F.col("industrial_consumption_1000mt") + F.col("exports_1000mt")).alias("total_1000mt"),
    )


def index_price_overlap(index: DataFrame, prices: DataFrame) -> DataFrame:
    """Months present in both the index and the price table."""
    joined = common_months_join(index.select("month_date", "fao_veg_oil_index"), prices.select("month_date", *PRICE_COLUMNS))
    return joined.select("month_date", "fao_veg_oil_index", *PRICE_COLUMNS)


def index_price_correlation(overlap: DataFrame) -> DataFrame:
    """Pearson correlation of the index with each oil price over complete pairs."""
    return profile.correlate(overlap, "fao_veg_oil_index", PRICE_COLUMNS)


def label_distribution(spreads: DataFrame) -> DataFrame:
    return profile.label_distribution(spreads, ["pogo_zone", "price_cycle_position", "substitution_risk"])


def describe_prices(prices: DataFrame) -> DataFrame:
    return profile.describe_columns(prices, PRICE_COLUMNS)


# ---------------------------------------------------------------- quotes per ticker


def monthly_quote_means(latest: DataFrame) -> DataFrame:
    """Monthly mean close and day count per ticker on a dense month calendar."""
    out = resample_monthly(latest, "quote_date", {"mean_close": ("mean", "close"), "days": ("count", "close")}, keys=["ticker"])
    return out.select("ticker", "month_date", "mean_close", F.col("days").cast("bigint").alias("days"))


def monthly_quote_last(latest: DataFrame) -> DataFrame:
    """Month-end last non-NULL close and its date per ticker on a dense calendar."""
    out = resample_monthly(
        latest, "quote_date", {"last_close": ("last", "close"), "last_date": ("last_date", "close")}, keys=["ticker"]
    )
    return out.select("ticker", "month_date", "last_close", "last_date")


def monthly_quotes_mixed(latest: DataFrame) -> DataFrame:
    """Monthly value per ticker: mean inverted rate for currencies, last close otherwise.

    Both reductions run in one aggregate; soybean futures go from cents to dollars.
    """
    inv = invert_rate("close")
    out = resample_monthly(
        latest.withColumn("_inv", inv),
        "quote_date",
        {"_mean_inv": ("mean", "_inv"), "_last": ("last", "close")},
        keys=["ticker"],
    )
    is_fx = F.col("ticker").endswith("=X")
    last = F.when(F.col("ticker") == "ZS=F", F.col("_last") / F.lit(100.0)).otherwise(F.col("_last"))
    return out.select(
        "ticker",
        "month_date",
        F.when(is_fx, F.lit("mean_inverse")).otherwise(F.lit("last")).alias("method"),
        F.when(is_fx, F.col("_mean_inv")).otherwise(last).alias("value"),
    )


def rebase_quote_indices(mixed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every ticker's monthly value rebased to 100 at the base month."""
    out = rebase_index(mixed, {"value": "indexed"}, params.index_base_date, keys=["ticker"])
    return out.select("ticker", "month_date", "value", "indexed")


def price_cycle_by_ticker(last: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rolling z-score of each ticker's month-end close and its cycle label."""
    z = rolling_zscore(last, "last_close", "month_date", "zscore", params.zscore_window, keys=["ticker"])
    return z.select("ticker", "month_date", "last_close", "zscore", price_cycle("zscore", params.cycle_band).alias("cycle"))


def latest_months_per_ticker(last: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` latest monthly rows of every ticker, numbered from the latest."""
    return latest_periods(last, "month_date", n, keys=["ticker"]).select("ticker", "month_date", "last_close", "recency")


def missing_months_by_ticker(latest: DataFrame) -> DataFrame:
    """Months with no quote row between each ticker's first and last quoted month."""
    return missing_months(latest.select("ticker", "quote_date"), "quote_date", keys=["ticker"]).select(
        "ticker", F.col("quote_date").alias("month_date")
    )


def quote_coverage_by_ticker(latest: DataFrame, late_days: int = 30) -> DataFrame:
    """Per ticker: quotes, date range, NULL closes, close range and late fetches.

    A fetch is late when it comes more than ``late_days`` after midnight (UTC)
    of its quote date; epoch arithmetic keeps this independent of time zones.
    """
    late = F.unix_micros(F.col("fetched_at")) > (F.unix_date(F.col("quote_date")).cast("long") + late_days) * 86_400_000_000
    return latest.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.count_if(late).alias("late_fetches"),
    )


def describe_quotes_by_ticker(latest: DataFrame) -> DataFrame:
    """Summary statistics of each ticker's non-NULL daily closes."""
    return profile.describe_series(latest, "close", ["ticker"]).where(F.col("n") >= 1)


def fetch_delay_by_ticker(quotes: DataFrame) -> DataFrame:
    """How many hours after its day each ticker's quotes are fetched, over all fetches ever made."""
    hours = (F.unix_seconds("fetched_at") - F.unix_date("quote_date") * 86_400) / 3600
    delays = quotes.select("ticker", hours.alias("hours"))
    return profile.select_quantiles(delays, "hours", [0.5, 0.95, 0.99], ["ticker"], ["median_hours", "p95_hours", "p99_hours"]).withColumnRenamed("n", "fetches")


def approx_quote_quartiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each ticker's closes with exact count, min and max."""
    return profile.approx_quantiles(latest, "close", ["ticker"], [0.25, 0.5, 0.75], ["q25", "median", "q75"], accuracy)


# ---------------------------------------------------------------- supply bulk rows


def search_commodity_codes(psd: DataFrame, pattern: str = "palm") -> DataFrame:
    return search_codes(psd, "Commodity_Code", "Commodity_Description", pattern, "commodity_code", "commodity_description")


def search_partner_codes(entries: DataFrame, pattern: str = "sor") -> DataFrame:
    matched = entries.where(F.col("description").rlike(f"(?iu){pattern}"))
    return matched.select("list_name", "code", "description").distinct()


def supply_attribute_catalog(psd: DataFrame) -> DataFrame:
    cat = profile.distinct_catalog(psd, ["Attribute_ID", "Attribute_Description", "Unit_Description"])
    return cat.select(
        F.col("Attribute_ID").alias("attribute_id"),
        F.col("Attribute_Description").alias("attribute_description"),
        F.col("Unit_Description").alias("unit_description"),
        "rows",
    )


CELL_KEYS = ["Commodity_Code", "Country_Code", "Market_Year", "Attribute_ID"]


def supply_revision_summary(psd: DataFrame) -> DataFrame:
    """Per supply cell: lines, releases, first and last file value and value range."""
    v = psd.withColumn("Value", nan_to_null("Value")).where(F.col("Value").isNotNull())
    agg = v.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        # A release is a (year, month) pair, packed into one integer for a cheap distinct count.
        F.count_distinct(F.col("Calendar_Year") * 100 + F.col("Month")).alias("releases"),
        F.min_by("Value", "row_no").alias("first_value"),
        F.max_by("Value", "row_no").alias("last_value"),
        F.min("Value").alias("min_value"),
        F.max("Value").alias("max_value"),
    )
    return agg.select(
        F.col("Commodity_Code").alias("commodity_code"),
        F.col("Country_Code").alias("country_code"),
        F.col("Market_Year").alias("market_year"),
        F.col("Attribute_ID").alias("attribute_id"),
        "lines",
        "releases",
        "first_value",
        "last_value",
        "min_value",
        "max_value",
    )


def supply_revision_drift(psd: DataFrame) -> DataFrame:
    """Per supply cell and release month, the figure and its change since the cell's previous release.

    A release's figure is its last non-NULL line in file order. Releases are
    ordered by (Calendar_Year, Month); the window holds one cell's releases,
    a few dozen rows at most.
    """
    v = psd.withColumn("Value", nan_to_null("Value")).where(F.col("Value").isNotNull())
    per_release = v.groupBy(*CELL_KEYS, "Calendar_Year", "Month").agg(F.max_by("Value", "row_no").alias("value"))
    release = F.when(F.col("Month").between(1, 12), F.make_date(F.col("Calendar_Year"), F.col("Month"), F.lit(1)))
    w = Window.partitionBy(*CELL_KEYS).orderBy("release")
    drift = per_release.withColumn("release", release).withColumn("previous_value", F.lag("value").over(w))
    return drift.select(
        F.col("Commodity_Code").alias("commodity_code"),
        F.col("Country_Code").alias("country_code"),
        F.col("Market_Year").alias("market_year"),
        F.col("Attribute_ID").alias("attribute_id"),
        "release",
        "value",
        "previous_value",
        (F.col("value") - F.col("previous_value")).alias("change"),
    )


def approx_distinct_cells(psd: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact line count and an estimate of distinct supply cells (HyperLogLog)."""
    cell = F.xxhash64("Commodity_Code", "Market_Year", "Attribute_ID")
    agg = psd.groupBy(F.col("Country_Code").alias("country_code")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(cell, rsd).alias("_cells"),
    )
    return agg.select("country_code", "lines", F.least(F.greatest(F.col("_cells"), F.lit(1)), F.col("lines")).cast("bigint").alias("cells"))


def upsample_supply_monthly(annual: DataFrame, params: Params = DEFAULT) -> DataFrame:
    out = upsample_monthly(annual.select("market_year", *SUPPLY_COLUMNS), "market_year", start_month=params.marketing_year_start_month)
    return out.select("month_date", "market_year", *SUPPLY_COLUMNS)


def recover_annual_supply(monthly: DataFrame, subset: Sequence[str] = ("production_1000mt",)) -> DataFrame:
    return keep_first_per_value(monthly, list(subset), "month_date")


# ---------------------------------------------------------------- price-sheet editions


def price_revision_summary(rows: DataFrame) -> DataFrame:
    """How each monthly price changed across editions.

    ``rows`` are the per-workbook rows; a workbook repeating a month counts
    once, with its last row.
    """
    last_row = rows.groupBy("file", "month_date").agg(
        F.max_by(F.struct(*PRICE_COLUMNS), F.col("row_no")).alias("_r")
    ).select("file", "month_date", *[F.col(f"_r.{c}").alias(c) for c in PRICE_COLUMNS])
    long = last_row.unpivot(["file", "month_date"], PRICE_COLUMNS, "price_column", "value").where(F.col("value").isNotNull())
    return long.groupBy("month_date", "price_column").agg(
        F.count(F.lit(1)).alias("editions"),
        F.min_by("value", "file").alias("first_value"),
        F.max_by("value", "file").alias("last_value"),
        (F.max("value") - F.min("value")).alias("max_change"),
    )


def spreads_by_vintage(rows: DataFrame, accepted: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The palm-oil price cycle as each accepted workbook's vintage would have shown it.

    The vintage of workbook F is the price table built from workbooks named at
    most F. A month first published by workbook f_i and next by f_j stays
    valid for the vintages from f_i up to, not including, f_j, so each
    per-workbook row is expanded to exactly the vintages that show it: no
    pairing of every workbook with every month.
    """
    # One row per accepted workbook: its position in name order and the count.
    files = accepted.select("file").distinct()
    ranked_files = files.withColumn("_rank", F.row_number().over(Window.orderBy("file"))).withColumn(
        "_n_files", F.count(F.lit(1)).over(Window.partitionBy())
    )
    per_file = rows.groupBy("file", "month_date").agg(F.max_by(F.col("cpo_price"), F.col("row_no")).alias("cpo_price"))
    with_rank = per_file.join(ranked_files, "file", "inner")
    w = Window.partitionBy("month_date").orderBy("_rank")
    spans = with_rank.withColumn("_next", F.lead("_rank").over(w))
    last_vintage = F.coalesce(F.col("_next") - 1, F.col("_n_files"))
    expanded = spans.select("month_date", "cpo_price", F.explode(F.sequence(F.col("_rank"), last_vintage)).alias("_rank"))
    vintages = expanded.join(ranked_files.select(F.col("file").alias("vintage"), "_rank"), "_rank", "inner")
    z = rolling_zscore(vintages, "cpo_price", "month_date", "cpo_zscore", params.zscore_window, keys=["vintage"])
    return z.select(
        F.col("vintage").alias("file"),
        "month_date",
        "cpo_price",
        "cpo_zscore",
        price_cycle("cpo_zscore", params.cycle_band).alias("price_cycle_position"),
    )


# ---------------------------------------------------------------- trade flows


def mask_unreliable_flows(flows: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Trade flows with volumes below the reliability minimum blanked; every row kept."""
    masked = flag_reliable(flows.drop("is_reliable"), "export_qty_tonnes", params.min_reliable_tonnes, mask=True)
    return masked.select("reporter_code", "partner_code", "year", "export_qty_tonnes", "export_value_usd", "is_reliable")


def trade_flow_shares(flows: DataFrame, world_code: int = 0) -> DataFrame:
    """Each partner's share of a reporter's yearly export volume.

    The world aggregate partner is left out, so shares of a reporter and
    year add up to 100 over its named partners. A reporter and year have at
    most one row per partner area, so totals are a window over those rows.
    """
    named = flows.where(F.col("partner_code") != F.lit(world_code))
    total = F.sum("export_qty_tonnes").over(Window.partitionBy("reporter_code", "year"))
    share = F.try_divide(F.col("export_qty_tonnes") * F.lit(100.0), F.col("reporter_total_tonnes"))
    return named.withColumn("reporter_total_tonnes", total).select(
        "reporter_code",
        "year",
        "partner_code",
        "export_qty_tonnes",
        "reporter_total_tonnes",
        share.alias("share_pct"),
    )


def stocks_to_use_ratio(wide: DataFrame) -> DataFrame:
    """Ending stocks as a percentage of use per commodity, country and marketing year.

    Use is industrial use plus exports, the two offtake attributes the wide
    balance carries; a year missing either, or with no use at all, gets a
    NULL ratio. A row-wise projection: no shuffle.
    """
    use = F.col("industrial_consumption_1000mt") + F.col("exports_1000mt")
    return wide.select(
        "commodity_code",
        "country_code",
        "market_year",
        "ending_stocks_1000mt",
        use.alias("use_1000mt"),
        F.try_divide(F.col("ending_stocks_1000mt") * F.lit(100.0), use).alias("stocks_to_use_pct"),
    )


def _year_before(keys: list[str], year: str) -> Callable[[str], Column]:
    """Value of a column in the row of the year before, NULL if the series has no such row."""
    w = Window.partitionBy(*keys).orderBy(year)
    return lambda c: F.when(F.lag(year).over(w) == F.col(year) - 1, F.lag(c).over(w))


def trade_partner_changes(shares: DataFrame) -> DataFrame:
    """Year-over-year change of each named partner's export volume and share per reporter.

    Takes the partner shares (one row per reporter, year and partner). The
    previous year is matched by value (year - 1), so a destination new that
    year, or one after a gap year, gets NULL changes rather than a comparison
    with an older year. A reporter and partner have one row a year.
    """
    before = _year_before(["reporter_code", "partner_code"], "year")
    return shares.withColumns({f"prev_{c}": before(c) for c in ("export_qty_tonnes", "share_pct")}).select(
        "reporter_code",
        "year",
        "partner_code",
        "export_qty_tonnes",
        "prev_export_qty_tonnes",
        (F.col("export_qty_tonnes") - F.col("prev_export_qty_tonnes")).alias("export_change_tonnes"),
        "share_pct",
        "prev_share_pct",
        (F.col("share_pct") - F.col("prev_share_pct")).alias("share_change_pct"),
    )


SUPPLY_CHANGE_COLUMNS = {
    "production_1000mt": "production_change",
    "industrial_consumption_1000mt": "industrial_consumption_change",
    "exports_1000mt": "exports_change",
    "ending_stocks_1000mt": "ending_stocks_change",
}


def supply_balance_changes(wide: DataFrame) -> DataFrame:
    """Year-over-year change of each attribute per commodity and country.

    The previous year is matched by value (market_year - 1), not by row, so a
    gap year gives NULL changes instead of comparing with an older year.
    """
    keys = ["commodity_code", "country_code"]
    before = _year_before(keys, "market_year")
    return wide.select(
        *keys,
        "market_year",
        *[(F.col(c) - before(c)).alias(out) for c, out in SUPPLY_CHANGE_COLUMNS.items()],
    )


# ---------------------------------------------------------------- coverage


def raw_coverage(raw: dict[str, DataFrame], params: Params = DEFAULT) -> DataFrame:
    """Coverage of the four raw tables: rows, NULLs, value range and period range per column."""
    parts = [
        profile.coverage_profile(raw["raw_prices"], "raw_prices", F.col("month_date"), PRICE_COLUMNS),
        profile.coverage_profile(
            raw["raw_daily"],
            "raw_daily",
            F.col("date"),
            ["usd_myr", "usd_idr", "usd_inr", "usd_cny", "brent_crude_usd", "soybean_futures_usd"],
        ),
        profile.coverage_profile(
            raw["raw_supply"],
            "raw_supply",
            marketing_year_start("market_year", params.marketing_year_start_month),
            SUPPLY_COLUMNS,
        ),
        profile.coverage_profile(raw["raw_price_index"], "raw_price_index", F.col("month_date"), ["fao_veg_oil_index"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_months_clean(tables: dict[str, DataFrame]) -> DataFrame:
    """Calendar months absent from each clean monthly table between its first and last month."""
    gaps = {name: missing_months(df.select("month_date"), "month_date") for name, df in tables.items()}
    return union_labelled(gaps, "table_name").select("table_name", "month_date")


# ---------------------------------------------------------------- supply balances that must add up

BALANCE_FIGURES = {
    20: "beginning_stocks",
    28: "production",
    57: "imports",
    86: "total_supply",
    88: "exports",
    125: "domestic_consumption",
    176: "ending_stocks",
    178: "total_distribution",
}
BALANCE_IDENTITIES = (
    Identity("supply", ("beginning_stocks", "production", "imports"), ("total_supply",)),
    Identity("distribution", ("exports", "domestic_consumption", "ending_stocks"), ("total_distribution",)),
    Identity("balance", ("total_supply",), ("total_distribution",)),
    Identity("carry_in", ("stocks_before",), ("beginning_stocks",)),
)


def audit_supply_balance(psd: DataFrame) -> DataFrame:
    """Whether every commodity's and country's balance adds up in each marketing year, and carries its stocks over.

    The figures of a balance are the latest lines of the bulk file, which can come from different releases.
    """
    lines = psd.where(F.col("Attribute_ID").isin(list(BALANCE_FIGURES)) & nan_to_null("Value").isNotNull())
    latest = [F.max_by("Value", F.when(F.col("Attribute_ID") == a, F.col("row_no"))).alias(name) for a, name in BALANCE_FIGURES.items()]
    keys = [F.col("Commodity_Code").alias("commodity_code"), F.col("Country_Code").alias("country_code"), F.col("Market_Year").alias("market_year")]
    balances = lines.groupBy(*keys).agg(*latest)
    by_year = Window.partitionBy("commodity_code", "country_code").orderBy("market_year")
    is_next = F.lag("market_year").over(by_year) == F.col("market_year") - 1
    carried = balances.withColumn("stocks_before", F.when(is_next, F.lag("ending_stocks").over(by_year)))
    return check_identities(carried, ["commodity_code", "country_code", "market_year"], BALANCE_IDENTITIES)
