"""Trade requests still to be answered, and trade records against the supply balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palmwise.operators.timeseries import number_runs
from palmwise.params import DEFAULT, Params
from palmwise.sources.normalize import supply_balance, trade_records

#: Crude palm oil and its refined fractions.
PALM_OIL_CODES = ("151110", "151190")


def refetch_plan(responses: DataFrame) -> DataFrame:
    """Requests to repeat, as the longest ranges of years that were asked for and never answered.

    A response answers its years if its status is 200 and its body holds a ``data`` array, even an
    empty one. An answer counts whenever it came; a later failure reopens nothing. A range comes with
    the number of failed requests for any of its years and the time of the latest.
    """
    request = ["reporter_code", "partner_code", "cmd_code"]
    data = F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")
    answered = (F.col("status") == 200) & data.isNotNull()
    asked = responses.where("period_from <= period_to").select(
        *request, "period_from", "requested_at", F.coalesce(answered, F.lit(False)).alias("answered"), F.explode(F.sequence("period_from", "period_to")).alias("year")
    )
    years = asked.groupBy(*request, "year").agg(
        F.max("answered").alias("answered"),
        F.count("*").alias("failures"),
        F.count_if(F.col("year") == F.col("period_from")).alias("first_failures"),
        F.max("requested_at").alias("failed_at"),
    )
    ranges = number_runs(years.where("not answered"), "year", lambda previous: F.col("year") != previous("year") + 1, request)
    # A request counts in the first of its years that lies in the range.
    starting = F.sum("first_failures") + F.min_by(F.col("failures") - F.col("first_failures"), "year")
    found = ranges.groupBy(*request, "run").agg(
        F.min("year").alias("year_from"), F.max("year").alias("year_to"), starting.alias("failed_requests"), F.max("failed_at").alias("last_failed_at")
    )
    return found.drop("run")


def reconcile_exports(responses: DataFrame, areas: DataFrame, psd: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Tonnes of palm oil exported a year by trade records and by the supply balance, per reporter.

    ``areas`` are the entries of the area code lists. Countries have no common code, so a country belongs
    to a reporter if any of its names is the reporter's. Of the marketing years, three quarters of one and
    a quarter of the next fall into a calendar year.
    """
    records = trade_records(responses.where("status = 200")).withColumn("year", F.col("period").try_cast("int"))
    records = records.where(F.col("cmd_code").isin(list(PALM_OIL_CODES)) & (F.col("partner_code") != 0)).dropna(subset=["reporter_code", "year"])
    totals = records.groupBy("reporter_code", "partner_code", "cmd_code", "year").agg(F.max("qty").alias("kg")).dropna(subset=["kg"])
    by_partner = totals.groupBy("reporter_code", "partner_code", "year").agg(F.sum("kg").alias("kg"))
    trade = by_partner.groupBy("reporter_code", "year").agg(F.count("*").alias("partners"), (F.sum("kg") / 1000).alias("trade_tonnes"))

    reporters = areas.where("list_name = 'reporters'").select(F.col("code").alias("reporter_code"), F.lower(F.trim("description")).alias("name"))
    countries = psd.select(F.col("Country_Code").alias("country_code"), F.lower(F.trim("Country_Name")).alias("name")).distinct()
    matches = countries.join(reporters.distinct(), "name").select("reporter_code", "country_code").distinct()

    exports = supply_balance(psd, params, commodity=params.supply_commodity, keys=("country_code",)).dropna(subset=["exports_1000mt"])
    parts = F.array(
        F.struct(F.col("market_year").alias("year"), (250 * F.col("exports_1000mt")).alias("tonnes")),
        F.struct((F.col("market_year") + 1).alias("year"), (750 * F.col("exports_1000mt")).alias("tonnes")),
    )
    balance = exports.select("country_code", F.inline(parts)).groupBy("country_code", "year").agg(F.sum("tonnes").alias("balance_tonnes"), F.count("*").alias("parts"))
    joined = trade.join(matches, "reporter_code", "left").join(balance.where("parts = 2"), ["country_code", "year"], "left")
    coverage = F.try_divide(100 * F.col("trade_tonnes"), F.col("balance_tonnes"))
    return joined.select("reporter_code", "country_code", "year", "partners", "trade_tonnes", "balance_tonnes", coverage.alias("coverage_pct"))
