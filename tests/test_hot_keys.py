"""A key holding a third of the rows, with repeats and late revisions, against a pandas brute force
(the quotes below are generated for the test)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from palmwise.plans import reports
from palmwise.schemas import QUOTES_DAILY
from palmwise.sources import normalize


@pytest.fixture(scope="module")
def quotes(spark):
    rng = np.random.default_rng(11)
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=int(d)) for d in range(400)]
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        ticker = "HOT=F" if hot else f"T{i % 40:02d}=F"
        day = days[int(rng.integers(0, 60 if hot else 400))]
        fetched = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=int(rng.integers(1, 24 * 300)))
        close = None if rng.random() < 0.05 else float(np.round(rng.normal(100, 5), 2))
        rows.append((day, ticker, None, None, None, close, int(rng.integers(0, 5)), fetched))
    rows += rows[:500]  # exact repeats
    return spark.createDataFrame(rows, QUOTES_DAILY).repartition(7)


def brute_latest(pdf):
    pdf = pdf.copy()
    pdf["c"] = pdf["close"].fillna(-np.inf)
    pdf = pdf.sort_values(["quote_date", "ticker", "fetched_at", "c", "volume"])
    return pdf.groupby(["quote_date", "ticker"], as_index=False).tail(1).drop(columns="c")


def test_latest_and_monthly_means_under_a_hot_key(spark, quotes):
    pdf = quotes.toPandas()
    expected = brute_latest(pdf)
    got = normalize.latest_quotes(quotes).toPandas()
    merged = expected.merge(got, on=["quote_date", "ticker"], suffixes=("_e", "_g"))
    assert len(merged) == len(expected) == len(got)
    assert ((merged["close_e"] == merged["close_g"]) | (merged["close_e"].isna() & merged["close_g"].isna())).all()
    assert (merged["fetched_at_e"] == merged["fetched_at_g"]).all()

    expected["month_date"] = pd.to_datetime(expected["quote_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    want = expected.groupby(["ticker", "month_date"]).agg(mean_close=("close", "mean"), days=("close", "count")).reset_index()
    means = reports.monthly_quote_means(normalize.latest_quotes(quotes)).toPandas()
    present = means.merge(want, on=["ticker", "month_date"], suffixes=("_g", "_e"))
    assert len(present) == len(want)
    assert np.allclose(present["mean_close_g"].fillna(-1), present["mean_close_e"].fillna(-1))
    assert (present["days_g"] == present["days_e"]).all()
    keys = set(zip(want["ticker"], want["month_date"]))
    empty = means[[(t, m) not in keys for t, m in zip(means["ticker"], means["month_date"])]]
    assert (empty["days"] == 0).all() and empty["mean_close"].isna().all()
