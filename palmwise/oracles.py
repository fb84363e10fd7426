"""Reference SQL (DuckDB dialect) stating what each query returns.

Each building block is its own ``.sql`` file beside the module that computes
the same table (``sources/sql`` and ``plans/sql``). A block reads the landed
tables (registered as views under their names) or other blocks by name; the
resolver turns a query into one ``WITH`` statement of the blocks it needs.
Tests compare every query with its reference result.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_DIRS = [Path(__file__).parent / "sources" / "sql", Path(__file__).parent / "plans" / "sql"]

# Published query -> the block holding its result.
QUERY_BLOCKS: dict[str, str] = {
    "ingest_price_sheets": "raw_prices",
    "ingest_daily_quotes": "raw_daily",
    "ingest_supply_balance": "raw_supply",
    "ingest_price_index": "raw_price_index",
    "ingest_trade_flows": "trade_flows",
    "flatten_trade_records": "flatten_trade_records",
    "replay_quote_fetches": "latest_quotes",
    "sheet_grid_to_table": "sheet_grid",
    "supply_balance_wide": "supply_balance_wide",
    "transform_commodity_prices": "commodity_prices",
    "transform_currency_rates": "currency_rates",
    "transform_indonesia_supply": "indonesia_supply",
    "transform_price_index": "price_index",
    "transform_all_spreads": "all_spreads",
    "stg_commodity_prices": "stg_commodity_prices",
    "stg_currency_rates": "stg_currency_rates",
    "stg_indonesia_supply": "stg_indonesia_supply",
    "mart_policy_tracker": "mart_policy_tracker",
    "mart_demand_signal": "mart_demand_signal",
    "mart_substitution_spreads": "mart_substitution_spreads",
    "mart_competitiveness": "mart_competitiveness",
    "validate_spreads": "validate_spreads",
    "dual_support_months": "dual_support_months",
    "currency_gap": "currency_gap",
    "supply_at_milestones": "supply_at_milestones",
    "label_distribution": "label_distribution",
    "index_price_overlap": "index_price_overlap",
    "index_price_correlation": "index_price_correlation",
    "describe_prices": "describe_prices",
    "missing_months_clean_tables": "missing_months_clean_tables",
    "monthly_quote_means": "monthly_quote_means",
    "monthly_quote_last": "monthly_quote_last",
    "monthly_quotes_mixed": "monthly_quotes_mixed",
    "rebase_quote_indices": "rebase_quote_indices",
    "price_cycle_by_ticker": "price_cycle_by_ticker",
    "latest_months_per_ticker": "latest_months_per_ticker",
    "missing_months_by_ticker": "missing_months_by_ticker",
    "quote_coverage_by_ticker": "quote_coverage_by_ticker",
    "describe_quotes_by_ticker": "describe_quotes_by_ticker",
    "search_commodity_codes": "search_commodity_codes",
    "supply_attribute_catalog": "supply_attribute_catalog",
    "supply_revision_summary": "supply_revision_summary",
    "upsample_supply_monthly": "upsample_supply_monthly",
    "recover_annual_supply": "recover_annual_supply",
    "price_revision_summary": "price_revision_summary",
    "mask_unreliable_flows": "mask_unreliable_flows",
    "trade_flow_shares": "trade_flow_shares",
    "trade_partner_changes": "trade_partner_changes",
    "supply_balance_changes": "supply_balance_changes",
    "stocks_to_use_ratio": "stocks_to_use_ratio",
    "supply_revision_drift": "supply_revision_drift",
    "fetch_delay_by_ticker": "fetch_delay_by_ticker",
    "pogo_zone_spells": "pogo_zone_spells",
    "audit_supply_balance": "audit_supply_balance",
    "mandate_subsidy_bill": "mandate_subsidy_bill",
    "palm_price_by_currency": "palm_price_by_currency",
    "price_cycle_track_record": "price_cycle_track_record",
    "trade_refetch_plan": "trade_refetch_plan",
    "reconcile_exports": "reconcile_exports",
}


@lru_cache(maxsize=None)
def blocks() -> dict[str, str]:
    found = {}
    for d in _DIRS:
        for p in sorted(d.glob("*.sql")):
            found[p.stem] = p.read_text().strip().rstrip(";")
    return found


def _deps(name: str) -> list[str]:
    text = blocks()[name]
    return [b for b in blocks() if b != name and re.search(rf"\b{re.escape(b)}\b", text)]


def compose(name: str) -> str:
    """One statement computing block ``name`` with every block it reads as a CTE."""
    order: list[str] = []

    def visit(b: str) -> None:
        for d in _deps(b):
            if d not in order:
                visit(d)
        if b not in order:
            order.append(b)

    visit(name)
    ctes = ",\n".join(f"{b} AS (\n{blocks()[b]}\n)" for b in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def oracle_queries() -> dict[str, str]:
    """Reference SQL per published query name."""
    return {query: compose(block) for query, block in QUERY_BLOCKS.items()}
