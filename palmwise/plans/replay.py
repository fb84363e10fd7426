"""Past monthly runs, replayed with only the data that each of them could see.

Sources are revised, so today's tables say what a month looked like only in hindsight. Here every
version of a source row gets the span of runs that took it for the latest one. Spreading the
versions over their spans gives the sources as each run saw them, and the usual clean tables and
marts are then built for all runs in one plan, keyed by run.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palmwise.functions.scalar import month_start, nan_to_null, parse_period
from palmwise.params import DEFAULT, Params
from palmwise.plans import clean, marts
from palmwise.session import materialize_all
from palmwise.sources import normalize

#: Year and month in the name of a workbook or index file.
EDITION = r"(\d{4})_(0[1-9]|1[0-2])"
#: Stands for a run that sees everything.
TODAY = dt.date(9999, 1, 1)
RUN = "run_month"


def first_run_after(fetched_at: Column | str) -> Column:
    """Month of the first run (day 5, 06:00 UTC) after a moment; one at that very moment comes too late."""
    since_run = (F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at) - F.expr("INTERVAL '4 06:00:00' DAY TO SECOND")
    return F.add_months(month_start(since_run), 1)


def as_runs_saw(rows: DataFrame, seen_from: Column, key: Sequence[str], order: Sequence[str], first: dt.date, last: dt.date, months: DataFrame | None = None) -> DataFrame:
    """For each monthly run from ``first`` to ``last``, and for today, the latest version of each key it saw.

    ``seen_from`` is the month of the first run that sees a row; rows that no run saw count today only.
    Of the versions seen, the one with the greatest ``order`` counts. ``months`` (run_month, month_date)
    restricts the result to those months of ``quote_date``, before versions are spread over runs.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    start = F.when(seen_from <= F.lit(last), F.greatest(seen_from, F.lit(first))).otherwise(F.lit(TODAY))
    version = F.struct(*order, *rest)
    arrived = rows.groupBy(*key, start.alias("_from")).agg(F.max(version).alias("_new"))
    in_time = Window.partitionBy(*key).orderBy("_from")
    best = arrived.withColumn("_row", F.max("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    spans = best.withColumn("_until", F.lead("_from").over(in_time))
    if months is None:
        end = F.least(F.add_months("_until", -1), F.lit(last))
        runs = F.when(F.col("_from") <= F.lit(last), F.sequence("_from", end, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
        today = F.when(F.col("_until").isNull(), F.array(F.lit(TODAY))).otherwise(F.array().cast("array<date>"))
        seen = spans.withColumn(RUN, F.explode(F.concat(runs, today)))
    else:
        in_span = (F.col(RUN) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(RUN) < F.col("_until")))
        seen = spans.join(F.broadcast(months), (month_start("quote_date") == F.col("month_date")) & in_span)
    return seen.select(RUN, *key, "_row.*")


def replay_runs(sources: Mapping[str, DataFrame], params: Params = DEFAULT) -> DataFrame:
    """The latest month of the competitiveness mart as each past run would have published it.

    One run a month, from the edition of the oldest accepted workbook to the month of the last quote
    fetched. ``final_signal`` is the verdict on the same month from all rows, ``revised`` tells whether
    it differs. Runs that saw no price month have no row.
    """
    edition = parse_period("file", EDITION)
    accepted = normalize.price_sheet_layout(sources["sheet_cells"], params)
    first = accepted.agg(F.min(edition)).first()[0]
    last = sources["quotes_daily"].agg(month_start(F.max("fetched_at"))).first()[0]
    if first is None or last is None or first > last:
        first = last = TODAY - dt.timedelta(days=366)

    prices = as_runs_saw(normalize.price_sheet_rows(sources["sheet_cells"], params), edition, ["month_date"], ["file", "row_no"], first, last)
    index = as_runs_saw(normalize.price_index_lines(sources["index_lines"], params), edition, ["month_date"], ["file", "line_no"], first, last)
    release = F.add_months(F.make_date("Calendar_Year", F.lit(1), F.lit(1)), F.col("Month") - 1)
    lines = sources["psd_rows"].where(
        (F.col("Commodity_Code") == params.supply_commodity)
        & (F.col("Country_Code") == params.supply_country)
        & F.col("Attribute_ID").isin(list(params.supply_attributes))
        & nan_to_null("Value").isNotNull()
    )
    cell = ["Commodity_Code", "Country_Code", "Market_Year", "Attribute_ID"]
    seen_lines = as_runs_saw(lines.select(*cell, "row_no", "Value", "Calendar_Year", "Month"), release, cell, ["row_no"], first, last)
    reduced = materialize_all({"prices": prices, "index": index, "supply": normalize.supply_table(seen_lines, params, (RUN,))})

    # Of the quotes only the latest price month and the base month of the indices matter.
    latest = reduced["prices"].groupBy(RUN).agg(F.max("month_date").alias("month_date"))
    today = latest.select(F.lit(TODAY).alias(RUN), "month_date")
    base = latest.select(RUN, F.lit(params.index_base_date).alias("month_date"))
    quotes = sources["quotes_daily"].where(F.col("ticker").isin(list(params.tickers)) & (F.col("quote_date") >= F.lit(params.start_date)))
    quotes = quotes.select("quote_date", "ticker", "fetched_at", nan_to_null("close").alias("close"))
    seen_quotes = as_runs_saw(
        quotes, first_run_after("fetched_at"), ["quote_date", "ticker"], ["fetched_at", "close"], first, last, latest.union(today).union(base).distinct()
    )
    daily = materialize_all({"daily": normalize.daily_quote_table(seen_quotes, params, (RUN,))})["daily"]

    keys = (RUN,)
    fx = clean.currency_rates(daily, params, keys)
    supply = clean.indonesia_supply(reduced["supply"], reduced["prices"], params, keys)
    spreads = clean.all_spreads(
        clean.commodity_prices(reduced["prices"], daily, keys), fx, supply, clean.price_index_monthly(reduced["index"], keys), params, keys
    )
    published = marts.mart_competitiveness(
        spreads, marts.staging(supply, marts.STG_INDONESIA_SUPPLY, keys), marts.staging(fx, marts.STG_CURRENCY_RATES, keys), params, keys
    )
    by_run = Window.partitionBy(RUN)
    month = Window.partitionBy("month_date")
    # Every row learns today's verdict on its month before the latest month of each run is picked.
    judged = published.withColumn("final_signal", F.max(F.when(F.col(RUN) == F.lit(TODAY), F.col("overall_signal"))).over(month))
    newest = judged.withColumn("_newest", F.max("month_date").over(by_run)).where((F.col("month_date") == F.col("_newest")) & (F.col(RUN) != F.lit(TODAY)))
    return newest.select(
        RUN,
        "month_date",
        "cpo_price",
        "pogo_spread",
        "pogo_zone",
        "cpo_zscore",
        "price_cycle_position",
        "substitution_risk",
        "biodiesel_share_pct",
        "idr_indexed",
        "fao_veg_oil_index",
        "overall_signal",
        "final_signal",
        (~F.col("overall_signal").eqNullSafe(F.col("final_signal"))).alias("revised"),
    )
