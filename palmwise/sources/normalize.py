"""Source normalizers: landed tables -> raw-layer tables.

Each function is a pure DataFrame transformation. Filters on codes, tickers
and dates come first so they reach the Parquet scan; every "latest version
wins" rule is a struct ``max``/``max_by`` aggregate, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palmwise.functions.scalar import (
    INDEX_PERIOD,
    SHEET_PERIOD,
    coerce_numeric,
    convert_units,
    map_codes,
    nan_to_null,
    parse_period,
    share_pct,
)
from palmwise.operators.relational import drop_missing, filter_codes, filter_period
from palmwise.params import DEFAULT, Params
from palmwise.schemas import TRADE_BODY

QUOTE_FIELDS = ("open", "high", "low", "close", "volume", "fetched_at")


# ---------------------------------------------------------------- quotes


def _quote_version() -> Column:
    """Ordering of competing fetches of one quote: latest fetch, then greatest
    close (NULL lowest), then greatest volume; the prices settle exact ties."""
    return F.struct(
        F.col("fetched_at"),
        nan_to_null("close").alias("close"),
        F.col("volume"),
        F.col("open"),
        F.col("high"),
        F.col("low"),
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Replay all fetches as upserts keyed by (quote_date, ticker).

    The stored version of a quote is the one fetched last; NaN closes become
    NULL. Order and batching of the input do not matter, and exact repeats
    change nothing.
    """
    best = F.max(_quote_version()).alias("v")
    return quotes.groupBy("quote_date", "ticker").agg(best).select(
        "quote_date",
        "ticker",
        *[F.col(f"v.{c}").alias(c) for c in QUOTE_FIELDS],
    )


def daily_quote_table(quotes: DataFrame, params: Params = DEFAULT, keys: tuple[str, ...] = ()) -> DataFrame:
    """Raw daily table: the latest close of each core ticker per date, one column per ticker.

    FX closes stay in US dollars per local unit; soybean futures go from
    cents to dollars. Dates whose values are all NULL are dropped. Winner
    selection and the pivot share one shuffle on the date. Of fetches made at
    the same time the greatest close wins, as in ``latest_quotes``. ``keys`` name
    columns that part the quotes into tables of their own.
    """
    tickers = params.tickers
    picked = quotes.where(F.col("ticker").isin(list(tickers)) & (F.col("quote_date") >= F.lit(params.start_date)))
    version = F.struct("fetched_at", nan_to_null("close").alias("close"))
    aggs = [
        F.max(F.when(F.col("ticker") == F.lit(t), version)).alias(out)
        for t, out in tickers.items()
    ]
    wide = picked.groupBy(*keys, F.col("quote_date").alias("date")).agg(*aggs)
    values = {}
    for t, out in tickers.items():
        close = F.col(f"{out}.close")
        values[out] = convert_units(close, divide=100.0) if t == "ZS=F" else close
    cols = list(tickers.values())
    result = wide.select(*keys, "date", *[values[c].alias(c) for c in cols])
    return drop_missing(result, cols, how="all")


# ---------------------------------------------------------------- price sheets


def price_sheet_headers(cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Required header columns found in each workbook's price sheet: (file, col_no, name)."""
    wanted = params.price_columns
    header = cells.where(
        (F.col("sheet") == F.lit(params.price_sheet))
        & (F.col("row_no") == F.lit(params.header_row))
        & F.col("value").isin(list(wanted))
    )
    name = map_codes("value", wanted)
    return header.select("file", "col_no", name.alias("name"))


def price_sheet_rejections(cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Workbooks lacking a required header: (file, missing_headers), to quarantine."""
    found = price_sheet_headers(cells, params).groupBy("file").agg(F.collect_set("name").alias("found"))
    files = cells.select("file").distinct()
    required = F.array(*[F.lit(v) for v in params.price_columns.values()])
    by_text = {v: k for k, v in params.price_columns.items()}
    text_map = F.create_map(*[x for out, text in by_text.items() for x in (F.lit(out), F.lit(text))])
    missing = F.array_except(required, F.coalesce(F.col("found"), F.array().cast("array<string>")))
    return (
        files.join(found, "file", "left")
        .select("file", F.transform(missing, lambda m: text_map[m]).alias("missing_headers"))
        .where(F.size("missing_headers") > 0)
    )


def price_sheet_layout(cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per accepted workbook: its file name and, per required price
    column, the sheet column holding it (``_col_<name>``). A workbook lacking a
    required header has no row. Copies of header cells change nothing."""
    outs = list(params.price_columns.values())
    headers = price_sheet_headers(cells, params)
    per_file = headers.groupBy("file").agg(
        *[F.min(F.when(F.col("name") == F.lit(o), F.col("col_no"))).alias(f"_col_{o}") for o in outs]
    )
    return per_file.dropna(how="any", subset=[f"_col_{o}" for o in outs])


def price_sheet_rows(cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Each accepted workbook's own monthly rows: (file, row_no, month_date, four prices).

    The header row names the columns; data rows are those whose first cell is
    a period like 2015M01. Prices are plain decimal numbers, anything else is
    NULL. Months before the start date and months whose four prices are all
    NULL are dropped. Workbooks lacking a required header are left out.

    The workbook layout has one row per workbook. Adaptive execution sends it to
    the cells if it is small, and otherwise splits the join of large workbooks.
    """
    outs = list(params.price_columns.values())
    layout = price_sheet_layout(cells, params)
    body = cells.where((F.col("sheet") == F.lit(params.price_sheet)) & (F.col("row_no") > F.lit(params.units_row)))
    tagged = body.select("file", "row_no", "col_no", "value").join(layout, "file", "inner")
    name = F.when(F.col("col_no") == 0, F.lit("period"))
    for out in outs:
        name = name.when(F.col("col_no") == F.col(f"_col_{out}"), F.lit(out))
    labelled = tagged.select("file", "row_no", "value", name.alias("name")).where(F.col("name").isNotNull())
    rows = labelled.groupBy("file", "row_no").agg(
        F.max(F.when(F.col("name") == "period", F.col("value"))).alias("period"),
        *[F.max(F.when(F.col("name") == F.lit(o), coerce_numeric("value"))).alias(o) for o in outs],
    )
    dated = rows.select("file", "row_no", parse_period("period", SHEET_PERIOD).alias("month_date"), *outs)
    return drop_missing(filter_period(dated, "month_date", params.start_date), outs, how="all")


def combine_editions(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Apply editions in order: per key, the whole row of the latest edition that has it."""
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("_row")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def price_sheet_table(cells: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Raw monthly price table: accepted workbooks applied in file-name order."""
    outs = list(params.price_columns.values())
    return combine_editions(price_sheet_rows(cells, params), "month_date", ["file", "row_no"], outs)


# ---------------------------------------------------------------- price index


def price_index_lines(lines: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Parsed data lines of every index file: (file, line_no, month_date, fao_veg_oil_index).

    The first four lines (preamble and header) are skipped; field 1 is the
    period, field 6 the vegetable-oil index. Lines whose period or index do
    not parse are dropped, as are months before the start date.
    """
    fields = F.split(F.col("line"), ",", -1)
    parsed = lines.where(F.col("line_no") > 3).select(
        "file",
        "line_no",
        parse_period(F.get(fields, 0), INDEX_PERIOD).alias("month_date"),
        coerce_numeric(F.get(fields, 5)).alias("fao_veg_oil_index"),
    )
    return filter_period(drop_missing(parsed, ["month_date", "fao_veg_oil_index"]), "month_date", params.start_date)


def price_index_table(lines: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Raw index table: files applied in name order, lines in line order."""
    return combine_editions(price_index_lines(lines, params), "month_date", ["file", "line_no"], ["fao_veg_oil_index"])


# ---------------------------------------------------------------- supply balance


def supply_balance(
    psd: DataFrame,
    params: Params = DEFAULT,
    commodity: int | None = None,
    country: str | None = None,
    first_year: int | None = None,
    keys: tuple[str, ...] = ("commodity_code", "country_code"),
) -> DataFrame:
    """Wide supply balance: per (commodity, country, market year) the latest file
    value of each attribute, plus the industrial-use share of production.

    Lines with NULL Value are dropped before picking the line with the
    largest ``row_no``; descriptions are ignored. Optional filters on
    commodity, country and first year are pushed to the scan. ``keys`` other than
    the two codes are columns of ``psd``.
    """
    attrs = params.supply_attributes
    codes: dict[str, object] = {"Attribute_ID": list(attrs)}
    if commodity is not None:
        codes["Commodity_Code"] = commodity
    if country is not None:
        codes["Country_Code"] = country
    kept = drop_missing(filter_codes(psd, codes).withColumn("Value", nan_to_null("Value")), ["Value"])
    if first_year is not None:
        kept = filter_period(kept, "Market_Year", first_year)
    aggs = [
        F.max_by(F.col("Value"), F.when(F.col("Attribute_ID") == F.lit(a), F.col("row_no"))).alias(out)
        for a, out in attrs.items()
    ]
    group = {"commodity_code": F.col("Commodity_Code"), "country_code": F.col("Country_Code")}
    wide = kept.groupBy(*[group.get(k, F.col(k)).alias(k) for k in keys], F.col("Market_Year").alias("market_year")).agg(*aggs)
    share = share_pct("industrial_consumption_1000mt", "production_1000mt")
    return wide.withColumn("biodiesel_share_pct", share)


def supply_table(psd: DataFrame, params: Params = DEFAULT, keys: tuple[str, ...] = ()) -> DataFrame:
    """Raw annual supply table of one commodity and country from the first marketing year."""
    return supply_balance(
        psd,
        params,
        commodity=params.supply_commodity,
        country=params.supply_country,
        first_year=params.first_market_year,
        keys=keys,
    )


def supply_matches(psd: DataFrame, params: Params = DEFAULT) -> bool:
    """Whether any line belongs to the configured commodity and country."""
    hit = psd.where(
        (F.col("Commodity_Code") == F.lit(params.supply_commodity)) & (F.col("Country_Code") == F.lit(params.supply_country))
    )
    return bool(hit.select(F.lit(1)).take(1))


# ---------------------------------------------------------------- trade


def trade_records(responses: DataFrame) -> DataFrame:
    """Every record of every response body as a typed row, keeping sub-records and repeats."""
    body = F.from_json(F.col("body"), TRADE_BODY)
    exploded = responses.select("response_id", "status", F.posexplode(body["data"]).alias("record_no", "r"))
    return exploded.select(
        "response_id",
        "status",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("r.period").alias("period"),
        F.col("r.reporterCode").alias("reporter_code"),
        F.col("r.partnerCode").alias("partner_code"),
        F.col("r.partnerDesc").alias("partner_desc"),
        F.col("r.cmdCode").alias("cmd_code"),
        F.col("r.flowCode").alias("flow_code"),
        nan_to_null("r.qty").alias("qty"),
        nan_to_null("r.altQty").alias("alt_qty"),
        nan_to_null("r.fobvalue").alias("fobvalue"),
        F.col("r.isReported").alias("is_reported"),
        F.col("r.isAggregate").alias("is_aggregate"),
        F.col("r.classificationCode").alias("classification_code"),
    )


def trade_flows(responses: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Yearly export flows per (reporter, partner, year), keeping the total record.

    Only status-200 bodies count and only records of the configured
    commodity code. Per key the record with the largest quantity wins (NULL
    last, ties to the larger value); it is never summed with its sub-records.
    """
    recs = trade_records(responses.where(F.col("status") == 200))
    recs = recs.where(F.col("cmd_code") == F.lit(params.trade_cmd_code)).select(
        "reporter_code",
        "partner_code",
        F.col("period").try_cast("int").alias("year"),
        "qty",
        "fobvalue",
    )
    best = F.max(F.struct("qty", "fobvalue")).alias("b")
    flows = recs.groupBy("reporter_code", "partner_code", "year").agg(best)
    tonnes = convert_units("b.qty", divide=1000.0)
    return flows.select(
        "reporter_code",
        "partner_code",
        "year",
        tonnes.alias("export_qty_tonnes"),
        F.col("b.fobvalue").alias("export_value_usd"),
        F.coalesce(tonnes >= F.lit(params.min_reliable_tonnes), F.lit(False)).alias("is_reliable"),
    )


def trade_response_status(responses: DataFrame) -> DataFrame:
    """Counts of responses per outcome: ok, rate_limited (429), failed (other)."""
    outcome = (
        F.when(F.col("status") == 200, F.lit("ok")).when(F.col("status") == 429, F.lit("rate_limited")).otherwise(F.lit("failed"))
    )
    return responses.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("responses"))
