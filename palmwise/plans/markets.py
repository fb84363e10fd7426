"""The master spreads table for many markets at once.

A market pairs one oil price column of the price sheets with a currency
ticker and a supply country for that oil. All markets run in one plan: the
time-series operators take ``keys=["market"]``, so each market's fill,
rebasing and rolling window stay within its own partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palmwise.functions.scalar import invert_rate
from palmwise.functions.signals import pogo_spread_double, pogo_zone, price_cycle
from palmwise.operators.timeseries import annual_to_monthly, rebase_index, resample_monthly, rolling_zscore
from palmwise.params import DEFAULT, Params
from palmwise.plans.clean import PRICE_COLUMNS, SUPPLY_COLUMNS


@dataclass(frozen=True)
class Market:
    market: str
    price_column: str
    fx_ticker: str
    commodity_code: int
    country_code: str | None = None  # None: the largest producer of the commodity in the data


# Default markets: each oil with a producing or consuming country's currency.
MARKETS: tuple[Market, ...] = (
    Market("palm_oil_idr", "cpo_price", "IDRUSD=X", 4243000, "ID"),
    Market("palm_oil_myr", "cpo_price", "MYRUSD=X", 4243000, "MY"),
    Market("soybean_oil_cny", "soyoil_price", "CNYUSD=X", 4232000, "CN"),
    Market("rapeseed_oil_inr", "rapeseed_price", "INRUSD=X", 4239100, "IN"),
)

MARKET_COLUMNS = [
    "market",
    "month_date",
    "oil_price",
    "brent_crude_usd",
    "local_per_usd",
    "fx_indexed",
    "pogo_spread",
    "pogo_zone",
    "price_zscore",
    "price_cycle_position",
    "supply_country",
    "production_1000mt",
    "industrial_consumption_1000mt",
    "exports_1000mt",
    "biodiesel_share_pct",
    "fao_veg_oil_index",
]


def market_table(spark: SparkSession, supply_wide: DataFrame, markets: tuple[Market, ...] = MARKETS) -> DataFrame:
    """Markets as a small table, with unset supply countries resolved to the commodity's
    largest producer (total of its latest production figures; ties to the smaller code)."""
    given = spark.createDataFrame(
        [(m.market, m.price_column, m.fx_ticker, m.commodity_code, m.country_code) for m in markets],
        "market string, price_column string, fx_ticker string, commodity_code int, country_code string",
    )
    producers = supply_wide.groupBy("commodity_code", "country_code").agg(F.sum("production_1000mt").alias("_total"))
    best = producers.groupBy("commodity_code").agg(
        F.min(F.struct(F.negative(F.coalesce(F.col("_total"), F.lit(0.0))).alias("_neg"), F.col("country_code"))).alias("_b")
    )
    top = best.select("commodity_code", F.col("_b.country_code").alias("_top"))
    resolved = F.broadcast(given).join(top, "commodity_code", "left")
    return resolved.select(
        "market",
        "price_column",
        "fx_ticker",
        "commodity_code",
        F.coalesce(F.col("country_code"), F.col("_top")).alias("supply_country"),
    )


def all_spreads_by_market(
    prices: DataFrame,
    latest_quotes: DataFrame,
    supply_wide: DataFrame,
    index: DataFrame,
    markets: DataFrame,
    params: Params = DEFAULT,
) -> DataFrame:
    """Per market and month of its price spine: price, Brent, currency and index,
    palm-gasoil style spread and zone, rolling z-score and label, and supply."""
    long = prices.unpivot(["month_date"], PRICE_COLUMNS, "price_column", "oil_price")
    spine = F.broadcast(markets).join(long, "price_column", "inner")

    quotes = latest_quotes.where(F.col("quote_date") >= F.lit(params.start_date))
    brent = resample_monthly(
        quotes.where(F.col("ticker") == "BZ=F"), "quote_date", {"brent_crude_usd": ("last", "close")}, dense=False
    )
    tickers = markets.select(F.col("fx_ticker").alias("ticker")).distinct()
    fx_daily = quotes.join(F.broadcast(tickers), "ticker", "left_semi").withColumn("_inv", invert_rate("close"))
    fx = resample_monthly(fx_daily, "quote_date", {"local_per_usd": ("mean", "_inv")}, keys=["ticker"])
    fx = rebase_index(fx, {"local_per_usd": "fx_indexed"}, params.index_base_date, keys=["ticker"])
    fx = fx.withColumnRenamed("ticker", "fx_ticker")

    annual = (
        supply_wide.where(F.col("market_year") >= F.lit(params.first_market_year))
        .join(
            F.broadcast(markets.select("market", "commodity_code", F.col("supply_country").alias("country_code"))),
            ["commodity_code", "country_code"],
            "inner",
        )
        .select("market", "market_year", *SUPPLY_COLUMNS)
    )
    supply = annual_to_monthly(
        annual, spine.select("market", "month_date"), "market_year", SUPPLY_COLUMNS, start_month=params.marketing_year_start_month, keys=["market"]
    )

    joined = (
        spine.join(brent, "month_date", "left")
        .join(fx, ["fx_ticker", "month_date"], "left")
        .join(supply.drop("market_year"), ["market", "month_date"], "left")
        .join(index.select("month_date", "fao_veg_oil_index"), "month_date", "left")
    )
    derived = joined.withColumn("pogo_spread", pogo_spread_double("oil_price", "brent_crude_usd", params.barrels_per_tonne))
    derived = rolling_zscore(derived, "oil_price", "month_date", "price_zscore", params.zscore_window, keys=["market"])
    labelled = derived.withColumns(
        {
            "pogo_zone": pogo_zone("pogo_spread", params.pogo_marginal_bound),
            "price_cycle_position": price_cycle("price_zscore", params.cycle_band),
        }
    )
    return labelled.select(*MARKET_COLUMNS)



SIGNAL_COLUMNS = ["pogo_zone", "price_cycle_position"]


def market_signal_summary(by_market: DataFrame, trailing_months: int = DEFAULT.zscore_window) -> DataFrame:
    """Per market, months in each spread zone and price-cycle label, over the whole spine and
    over the market's latest ``trailing_months`` calendar months, with the share of each.

    A NULL label (no spread, or a z-score still warming up) is kept as its own row, so each
    column's months add up to the market's spine. A market's rows are its monthly spine, which
    the calendar bounds, so the latest month per market comes from a window keyed by market;
    the counts are a map-side combined aggregate.
    """
    latest = F.max("month_date").over(Window.partitionBy("market"))
    tagged = by_market.select(
        "market",
        (F.col("month_date") > F.add_months(latest, -trailing_months)).alias("_recent"),
        *[F.col(c).cast("string").alias(c) for c in SIGNAL_COLUMNS],
    )
    long = tagged.unpivot(["market", "_recent"], SIGNAL_COLUMNS, "column_name", "label")
    counts = long.groupBy("market", "column_name", "label").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("_recent")).alias("trailing_months"),
    )
    per_column = Window.partitionBy("market", "column_name")
    return counts.select(
        "market",
        "column_name",
        "label",
        F.col("months").cast("bigint").alias("months"),
        (F.lit(100.0) * F.col("months") / F.sum("months").over(per_column)).alias("share_pct"),
        F.col("trailing_months").cast("bigint").alias("trailing_months"),
        (F.lit(100.0) * F.col("trailing_months") / F.sum("trailing_months").over(per_column)).alias("trailing_share_pct"),
    )
