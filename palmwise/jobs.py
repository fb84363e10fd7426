"""Published queries: one function per query, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the landed source tables as
``<name>.parquet``. Every function returns a lazy DataFrame over the whole
tables; jobs that store tables write under the session's storage root
(``spark.checkpoint.dir``) in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palmwise.operators import quality
from palmwise.params import DEFAULT
from palmwise.plans import clean, markets, marts, outcomes, replay, reports, runs, trade
from palmwise.session import materialize, materialize_all, new_run_dir
from palmwise.sources import normalize, scans
from palmwise.sources.scans import read_source
from palmwise.sources.store import TableStore
from palmwise.schemas import SOURCES as SOURCES_FOR_STREAMS
from palmwise.streaming import upserts as streaming


def _src(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_source(spark, base_dir, name)


# ---------------------------------------------------------------- raw layer


def replay_quote_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest fetched version of every (quote_date, ticker), NaN closes as NULL."""
    return normalize.latest_quotes(_src(spark, base_dir, "quotes_daily"))


def ingest_daily_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw daily table of the six core tickers, one column per ticker."""
    return normalize.daily_quote_table(_src(spark, base_dir, "quotes_daily"))


def ingest_price_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw monthly table of four vegetable-oil prices from all accepted workbooks."""
    return normalize.price_sheet_table(_src(spark, base_dir, "sheet_cells"))


def ingest_supply_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw annual palm-oil balance of one country; fails if nothing matches."""
    psd = _src(spark, base_dir, "psd_rows")
    if not normalize.supply_matches(psd, DEFAULT):
        raise ValueError(f"no supply rows for commodity {DEFAULT.supply_commodity} and country {DEFAULT.supply_country}")
    return normalize.supply_table(psd)


def ingest_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw monthly vegetable-oil index from all index files in edition order."""
    return normalize.price_index_table(_src(spark, base_dir, "index_lines"))


def ingest_trade_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly export flows per reporter, partner and year."""
    return normalize.trade_flows(_src(spark, base_dir, "trade_responses"))


def flatten_trade_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every trade response body as a typed row."""
    return normalize.trade_records(_src(spark, base_dir, "trade_responses")).drop("status")


# ---------------------------------------------------------------- clean layer


def raw_from_sources(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four raw tables from source DataFrames keyed by source table name."""
    return {
        "prices": normalize.price_sheet_table(sources["sheet_cells"]),
        "daily": normalize.daily_quote_table(sources["quotes_daily"]),
        "supply": normalize.supply_table(sources["psd_rows"]),
        "index": normalize.price_index_table(sources["index_lines"]),
    }


def _sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: _src(spark, base_dir, n) for n in ("sheet_cells", "quotes_daily", "psd_rows", "index_lines")}


def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return raw_from_sources(_sources(spark, base_dir))


def transform_commodity_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return clean.commodity_prices(raw["prices"], raw["daily"])


def transform_currency_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.currency_rates(ingest_daily_quotes(spark, base_dir))


def transform_indonesia_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return clean.indonesia_supply(raw["supply"], raw["prices"])


def transform_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.price_index_monthly(ingest_price_index(spark, base_dir))


def clean_tables(spark: SparkSession, base_dir: str, materialize_clean: bool = False) -> dict[str, DataFrame]:
    """The five clean tables computed from the landed sources.

    The four raw tables are each read by more than one clean table, so they
    are reduced once and checkpointed; with ``materialize_clean`` the clean
    tables are too, for plans that fan out further (marts, quality checks).
    """
    raw = materialize_all(_raw(spark, base_dir))
    tables = clean_from_raw(raw)
    if materialize_clean:
        first = materialize_all({k: v for k, v in tables.items() if k != "all_spreads"})
        first["all_spreads"] = materialize(clean.all_spreads(first["commodity_prices"], first["currency_rates"], first["indonesia_supply"], first["price_index"]))
        tables = {k: first[k] for k in tables}
    return tables


def clean_from_raw(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five clean tables from the four raw tables."""
    prices = clean.commodity_prices(raw["prices"], raw["daily"])
    fx = clean.currency_rates(raw["daily"])
    supply = clean.indonesia_supply(raw["supply"], raw["prices"])
    index = clean.price_index_monthly(raw["index"])
    return {
        "commodity_prices": prices,
        "currency_rates": fx,
        "indonesia_supply": supply,
        "price_index": index,
        "all_spreads": clean.all_spreads(prices, fx, supply, index),
    }


def transform_all_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_tables(spark, base_dir)["all_spreads"]


# ---------------------------------------------------------------- staging views and marts


def _marts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return marts.marts(clean_tables(spark, base_dir))


def stg_commodity_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.stg_commodity_prices(transform_commodity_prices(spark, base_dir))


def stg_currency_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.stg_currency_rates(transform_currency_rates(spark, base_dir))


def stg_indonesia_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.stg_indonesia_supply(transform_indonesia_supply(spark, base_dir))


def mart_policy_tracker(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir)["mart_policy_tracker"]


def mart_demand_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir)["mart_demand_signal"]


def mart_substitution_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir)["mart_substitution_spreads"]


def mart_competitiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    return _marts(spark, base_dir)["mart_competitiveness"]


def mandate_subsidy_bill(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each biodiesel mandate costs in subsidies per marketing year."""
    return outcomes.mandate_subsidy_bill(mart_policy_tracker(spark, base_dir))


def replay_monthly_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every past monthly run would have published with the data of its time, against today's verdict."""
    return replay.replay_runs(_sources(spark, base_dir))


def validate_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.validate_spreads(transform_all_spreads(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = clean_tables(spark, base_dir, materialize_clean=True)
    built = marts.marts(tables)
    checked = {
        "commodity_prices": tables["commodity_prices"],
        "currency_rates": tables["currency_rates"],
        "indonesia_supply": tables["indonesia_supply"],
        "all_spreads": tables["all_spreads"],
        **{k: v for k, v in built.items() if k.startswith("mart_")},
    }
    return quality.run_checks(checked, quality_checks())


def quality_checks() -> list[quality.Check]:
    """The declared tests of the clean tables and marts."""
    from palmwise.params import OVERALL_SIGNALS, POGO_ZONES, PRICE_CYCLE_LABELS, SUBSTITUTION_RISKS

    from palmwise.params import PRE_MANDATE_LABEL

    mandates = (PRE_MANDATE_LABEL, *[m for m, _ in DEFAULT.mandates])
    labels = {
        "pogo_zone": POGO_ZONES,
        "price_cycle_position": PRICE_CYCLE_LABELS,
        "substitution_risk": SUBSTITUTION_RISKS,
        "active_mandate": mandates,
        "overall_signal": OVERALL_SIGNALS,
    }
    tables = [
        "commodity_prices",
        "currency_rates",
        "indonesia_supply",
        "all_spreads",
        "mart_policy_tracker",
        "mart_demand_signal",
        "mart_substitution_spreads",
        "mart_competitiveness",
    ]
    checks = []
    for t in tables:
        checks += [quality.Check(t, "unique", "month_date"), quality.Check(t, "not_null", "month_date")]
    required = {
        "commodity_prices": ["cpo_price"],
        "currency_rates": ["usd_myr"],
        "mart_policy_tracker": ["pogo_zone", "active_mandate"],
        "mart_demand_signal": ["cpo_price", "price_cycle_position", "pogo_zone"],
        "mart_substitution_spreads": ["cpo_price", "substitution_risk"],
        "mart_competitiveness": ["cpo_price", "overall_signal", "pogo_zone", "substitution_risk", "price_cycle_position"],
    }
    for t, cols in required.items():
        checks += [quality.Check(t, "not_null", c) for c in cols]
    for t, cols in required.items():
        checks += [quality.Check(t, "accepted_values", c, tuple(labels[c])) for c in cols if c in labels]
    return checks


# ---------------------------------------------------------------- analyses of the master table


def dual_support_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dual_support_months(transform_all_spreads(spark, base_dir))


def pogo_zone_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each subsidy zone lasted and which price tipped the spread into it."""
    return reports.pogo_zone_spells(transform_all_spreads(spark, base_dir))


def currency_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.currency_gap_table(transform_currency_rates(spark, base_dir))


def supply_at_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.supply_at_milestones(transform_indonesia_supply(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.label_distribution(transform_all_spreads(spark, base_dir))


def index_price_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.index_price_overlap(transform_price_index(spark, base_dir), transform_commodity_prices(spark, base_dir))


def index_price_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.index_price_correlation(index_price_overlap(spark, base_dir))


def describe_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.describe_prices(ingest_price_sheets(spark, base_dir))


def missing_months_clean_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missing_months_clean(clean_tables(spark, base_dir))


def coverage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return reports.raw_coverage(
        {"raw_prices": raw["prices"], "raw_daily": raw["daily"], "raw_supply": raw["supply"], "raw_price_index": raw["index"]}
    )


# ---------------------------------------------------------------- quotes per ticker


def monthly_quote_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_quote_means(replay_quote_fetches(spark, base_dir))


def monthly_quote_last(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_quote_last(replay_quote_fetches(spark, base_dir))


def monthly_quotes_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_quotes_mixed(replay_quote_fetches(spark, base_dir))


def rebase_quote_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rebase_quote_indices(monthly_quotes_mixed(spark, base_dir))


def price_cycle_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_cycle_by_ticker(monthly_quote_last(spark, base_dir))


def price_cycle_track_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the price-cycle labels are worth: price changes in the months after each label."""
    return outcomes.price_cycle_track_record(price_cycle_by_ticker(spark, base_dir))


def palm_price_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """What palm oil earns producers and costs buyers in every quoted currency."""
    return outcomes.palm_price_by_currency(ingest_price_sheets(spark, base_dir), monthly_quotes_mixed(spark, base_dir))


def latest_months_per_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_months_per_ticker(monthly_quote_last(spark, base_dir))


def missing_months_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missing_months_by_ticker(replay_quote_fetches(spark, base_dir))


def quote_coverage_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quote_coverage_by_ticker(replay_quote_fetches(spark, base_dir))


def describe_quotes_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.describe_quotes_by_ticker(replay_quote_fetches(spark, base_dir))


def fetch_delay_by_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and tails of the delay between a quote's day and its fetches, to choose how long to refetch."""
    return reports.fetch_delay_by_ticker(_src(spark, base_dir, "quotes_daily"))


def approx_quote_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_quote_quartiles(replay_quote_fetches(spark, base_dir))


# ---------------------------------------------------------------- supply bulk rows


def search_commodity_codes(spark: SparkSession, base_dir: str, pattern: str = "palm") -> DataFrame:
    return reports.search_commodity_codes(_src(spark, base_dir, "psd_rows"), pattern)


def search_partner_codes(spark: SparkSession, base_dir: str, pattern: str = "sor") -> DataFrame:
    return reports.search_partner_codes(scans.code_list_entries(_src(spark, base_dir, "code_lists")), pattern)


def supply_attribute_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.supply_attribute_catalog(_src(spark, base_dir, "psd_rows"))


def supply_balance_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.supply_balance(_src(spark, base_dir, "psd_rows"))


def audit_supply_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every supply balance adds up, as its figures can come from different releases."""
    return reports.audit_supply_balance(_src(spark, base_dir, "psd_rows"))


def complete_supply_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every supply balance with its gaps filled by the figures that its own sums imply."""
    return outcomes.complete_supply_balance(_src(spark, base_dir, "psd_rows"))


def supply_revision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.supply_revision_summary(_src(spark, base_dir, "psd_rows"))


def supply_revision_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each supply cell's figure moved from one release to the next."""
    return reports.supply_revision_drift(_src(spark, base_dir, "psd_rows"))


def approx_distinct_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_cells(_src(spark, base_dir, "psd_rows"))


def upsample_supply_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.upsample_supply_monthly(ingest_supply_balance(spark, base_dir))


def recover_annual_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.recover_annual_supply(upsample_supply_monthly(spark, base_dir))


# ---------------------------------------------------------------- price sheets and trade


def sheet_grid_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return scans.sheet_grid_to_table(_src(spark, base_dir, "sheet_cells"))


def price_revision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_revision_summary(normalize.price_sheet_rows(_src(spark, base_dir, "sheet_cells")))


def spreads_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = _src(spark, base_dir, "sheet_cells")
    rows = normalize.price_sheet_rows(cells)
    accepted = normalize.price_sheet_layout(cells).select("file")
    return reports.spreads_by_vintage(rows, accepted)


def trade_flow_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each partner's share of a reporter's yearly palm-oil export volume."""
    return reports.trade_flow_shares(ingest_trade_flows(spark, base_dir))


def trade_partner_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change of each partner's export volume and share, to see destinations gained or lost."""
    return reports.trade_partner_changes(trade_flow_shares(spark, base_dir))


def trade_refetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trade requests to repeat: ranges of years asked for but never answered."""
    return trade.refetch_plan(_src(spark, base_dir, "trade_responses"))


def reconcile_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Palm-oil exports of the trade records against those of the supply balance."""
    return trade.reconcile_exports(
        _src(spark, base_dir, "trade_responses"),
        scans.code_list_entries(_src(spark, base_dir, "code_lists")),
        _src(spark, base_dir, "psd_rows"),
    )


def stocks_to_use_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ending stocks over industrial use plus exports, a tightness measure of each supply balance."""
    return reports.stocks_to_use_ratio(supply_balance_wide(spark, base_dir))


def supply_balance_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year change of the supply balance per commodity and country."""
    return reports.supply_balance_changes(supply_balance_wide(spark, base_dir))


def mask_unreliable_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mask_unreliable_flows(ingest_trade_flows(spark, base_dir))


def all_spreads_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master spreads table for several markets at once."""
    # Prices, quotes and supply each feed two branches of the plan: reduce each source once.
    reduced = materialize_all(
        {
            "prices": ingest_price_sheets(spark, base_dir),
            "quotes": replay_quote_fetches(spark, base_dir),
            "supply": supply_balance_wide(spark, base_dir),
        }
    )
    return markets.all_spreads_by_market(
        reduced["prices"],
        reduced["quotes"],
        reduced["supply"],
        ingest_price_index(spark, base_dir),
        markets.market_table(spark, reduced["supply"]),
    )


def market_signal_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months per spread zone and price-cycle label for every market, whole spine and latest three years."""
    return markets.market_signal_summary(all_spreads_by_market(spark, base_dir))


# ---------------------------------------------------------------- stored runs


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def raw_batches(spark: SparkSession, base_dir: str) -> dict:
    """Builders of the four raw batches; each runs (and may fail) on its own."""
    return {
        "raw_prices": lambda: ingest_price_sheets(spark, base_dir),
        "raw_daily": lambda: ingest_daily_quotes(spark, base_dir),
        "raw_supply": lambda: ingest_supply_balance(spark, base_dir),
        "raw_price_index": lambda: ingest_price_index(spark, base_dir),
    }


def load_trade_flows(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the trade-flow table, which is returned, and the count of responses per outcome
    (failed and rate-limited ones are skipped, and counted)."""
    store = store or _store(spark, "load_trade_flows")
    responses = _src(spark, base_dir, "trade_responses")
    store.replace("trade_flows", normalize.trade_flows(responses))
    store.replace("trade_response_outcomes", normalize.trade_response_status(responses))
    return store.read("trade_flows")


def load_quote_table(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply all quote fetches to the keyed quote table; reapplying the same fetches leaves it unchanged."""
    store = store or _store(spark, "load_quote_table")
    fetches, stored = normalize.latest_quotes(_src(spark, base_dir, "quotes_daily")), store.read("quotes")
    store.replace("quotes", fetches if stored is None else normalize.latest_quotes(stored.unionByName(fetches)))
    return store.read("quotes")


def _quarantine(spark: SparkSession, base_dir: str):
    return lambda: normalize.price_sheet_rejections(_src(spark, base_dir, "sheet_cells"))


def load_raw_tables(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or _store(spark, "load_raw_tables")
    return runs.load_raw_tables(store, raw_batches(spark, base_dir), _quarantine(spark, base_dir))


def run_transforms(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load raw tables into a fresh store (unless given one), then rebuild the clean tables."""
    if store is None:
        store = _store(spark, "run_transforms")
        runs.load_raw_tables(store, raw_batches(spark, base_dir), _quarantine(spark, base_dir))
    return runs.run_transforms(store)


def monthly_full_run(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or _store(spark, "monthly_full_run")
    return runs.monthly_full_run(store, raw_batches(spark, base_dir), _quarantine(spark, base_dir))


def build_marts(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    if store is None:
        store = _store(spark, "build_marts")
        runs.monthly_full_run(store, raw_batches(spark, base_dir), _quarantine(spark, base_dir))
    return runs.build_marts(store)


def publish_marts(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the marts, test all published tables and report on each; a failed test raises nothing yet."""
    if store is None:
        store = _store(spark, "publish_marts")
        runs.monthly_full_run(store, raw_batches(spark, base_dir), _quarantine(spark, base_dir))
    return runs.publish_marts(store, quality_checks())


def publish_or_fail(spark: SparkSession, base_dir: str, store: TableStore) -> DataFrame:
    """The scheduled publish job: as ``publish_marts``, but it ends as failed if an error test failed."""
    report = publish_marts(spark, base_dir, store)
    runs.enforce_quality(store.read("data_tests"))
    return report


def csv_snapshots(spark: SparkSession, base_dir: str) -> dict:
    """The four cleaned snapshots and their column lists."""
    mixed = monthly_quotes_mixed(spark, base_dir)
    core = {"INRUSD=X": "usd_inr", "CNYUSD=X": "usd_cny", "IDRUSD=X": "usd_idr", "MYRUSD=X": "usd_myr", "ZS=F": "soybean_futures_usd", "BZ=F": "brent_crude_usd"}
    fx = mixed.where(F.col("ticker").isin(list(core))).groupBy("month_date").agg(
        *[F.max(F.when(F.col("ticker") == t, F.col("value"))).alias(c) for t, c in core.items()]
    )
    return {
        "prices": (ingest_price_sheets(spark, base_dir), ["month_date", *clean.PRICE_COLUMNS]),
        "fx_monthly": (fx, ["month_date", *core.values()]),
        "supply_monthly": (
            upsample_supply_monthly(spark, base_dir),
            ["month_date", "ending_stocks_1000mt", "exports_1000mt", "industrial_consumption_1000mt", "production_1000mt", "biodiesel_share_pct"],
        ),
        "index": (ingest_price_index(spark, base_dir), ["month_date", "fao_veg_oil_index"]),
    }


def export_csv_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "csv_snapshots")
    return runs.export_csv_snapshots(spark, out_dir, csv_snapshots(spark, base_dir))


# ---------------------------------------------------------------- streams


def _stream_dir(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    store = _store(spark, label)
    return store, f"{store.root}/_checkpoints/{label}"


def _source_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    # As a pattern, unlike as a plain path, it may name a single file as well as a folder of files.
    return streaming.file_stream(spark, f"{base_dir.rstrip('/')}/{{{name}}}.parquet", SOURCES_FOR_STREAMS[name])


def stream_quote_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    store, ckpt = _stream_dir(spark, "stream_quote_upserts")
    streaming.quote_upserts(store, _source_stream(spark, base_dir, "quotes_daily"), ckpt)
    return store.read("quotes")


def stream_monthly_quote_means(spark: SparkSession, base_dir: str) -> DataFrame:
    store, ckpt = _stream_dir(spark, "stream_monthly_quote_means")
    streaming.monthly_quote_means_stream(store, _source_stream(spark, base_dir, "quotes_daily"), ckpt)
    return streaming.dense_monthly_means(store.read("quote_month_means"))


def stream_supply_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    store, ckpt = _stream_dir(spark, "stream_supply_releases")
    streaming.supply_release_stream(store, _source_stream(spark, base_dir, "psd_rows"), ckpt)
    return store.read("supply_cells")


def stream_trade_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    store, ckpt = _stream_dir(spark, "stream_trade_flows")
    streaming.trade_flow_stream(store, _source_stream(spark, base_dir, "trade_responses"), ckpt)
    return streaming.flows_from_best(store.read("trade_best"))


def stream_price_sheet_editions(spark: SparkSession, base_dir: str) -> DataFrame:
    store, ckpt = _stream_dir(spark, "stream_price_sheet_editions")
    streaming.price_sheet_stream(store, _source_stream(spark, base_dir, "sheet_cells"), ckpt, all_arrived=True)
    return store.read("raw_prices")


# ---------------------------------------------------------------- landed files


def ingest_price_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw index table from landed price-index CSV files (same rules as the line table)."""
    return normalize.price_index_table(scans.text_lines(spark, folder))


INDEX_COLUMNS = ["food_price_index", "meat", "dairy", "cereals", "oils"]


def scan_price_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """Month and five indices of every line of landed price-index CSV files, taken by position."""
    return scans.csv_preamble_scan(spark, folder, INDEX_COLUMNS)


def land_supply_archives(spark: SparkSession, archive_dir: str, store: TableStore, member: str = "psd_oilseeds.csv") -> DataFrame:
    """Parse every supply archive in ``archive_dir`` once into the stored table
    ``supply_rows_landed``; archives without a usable member go to
    ``unusable_archives``. Returns the landed rows."""
    from palmwise.schemas import PSD_ROWS

    body = T.StructType([f for f in PSD_ROWS.fields if f.name != "row_no"])
    store.replace("supply_rows_landed", scans.zipped_csv_scan(spark, archive_dir, member, body))
    listing = scans.archive_members(spark, archive_dir, member)
    store.replace("unusable_archives", listing.where(F.col("used_member").isNull()))
    return store.read("supply_rows_landed")
