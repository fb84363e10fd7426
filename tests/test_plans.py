"""Plan shape: built-in expressions only, keyed windows, filters at the scan."""

import pytest

from palmwise import jobs
from palmwise.sources import normalize
from palmwise.sources.scans import read_source

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _groups(text: str) -> list[str]:
    """Top-level bracket groups of one plan line: Window [functions], [partition], [order]."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                out.append(text[start:i])
    return out


def window_partitions(text: str) -> list[str]:
    return [_groups(line.split("Window ", 1)[1])[1] for line in text.split("\n") if "Window [" in line]


@pytest.mark.parametrize(
    "name",
    [
        "ingest_price_sheets",
        "ingest_daily_quotes",
        "ingest_supply_balance",
        "ingest_price_index",
        "ingest_trade_flows",
        "transform_all_spreads",
        "mart_competitiveness",
        "monthly_quote_means",
        "describe_quotes_by_ticker",
        "supply_revision_summary",
        "search_partner_codes",
        "market_signal_summary",
        "trade_partner_changes",
        "stocks_to_use_ratio",
    ],
)
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize(
    "name",
    [
        "price_cycle_by_ticker",
        "rebase_quote_indices",
        "latest_months_per_ticker",
        "all_spreads_by_market",
        "market_signal_summary",
    ],
)
def test_keyed_windows_are_partitioned(spark, sf001, name):
    parts = window_partitions(plan_text(getattr(jobs, name)(spark, sf001)))
    assert parts and all(p.strip() for p in parts), parts


def test_filters_reach_the_scan(spark, sf001):
    supply = plan_text(jobs.ingest_supply_balance(spark, sf001))
    assert "EqualTo(Commodity_Code,4243000)" in supply and "EqualTo(Country_Code,ID)" in supply
    quotes = plan_text(jobs.ingest_daily_quotes(spark, sf001))
    assert "In(ticker" in quotes and "GreaterThanOrEqual(quote_date" in quotes
    assert "ReadSchema: struct<quote_date:date,ticker:string,close:double,fetched_at:timestamp>" in quotes


@pytest.mark.parametrize(
    "name",
    [
        "monthly_quote_means",
        "monthly_quotes_mixed",
        "missing_months_by_ticker",
        "describe_quotes_by_ticker",
        "transform_currency_rates",
        "trade_flow_shares",
        "trade_partner_changes",
        "supply_balance_changes",
    ],
)
def test_source_is_read_once(spark, sf001, name):
    assert plan_text(getattr(jobs, name)(spark, sf001)).count("FileScan parquet") == 1


def test_planning_price_sheets_starts_no_job(spark, sf001):
    cells = read_source(spark, sf001, "sheet_cells")
    spark.sparkContext.setJobGroup("planning", "price sheet plan")
    normalize.price_sheet_table(cells)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("tests", "")
    assert not list(started)
