"""Scans of landed files and profiles checked against brute-force results on small built inputs."""

import io
import os
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palmwise import jobs
from palmwise.operators import profile
from palmwise.sources import scans

SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_scan_matches_columns_by_header_name(spark, scratch):
    write(f"{scratch}/a.csv", 'row_no,name,value\n1,"Oil, Palm  ",1.5\n2,,\n')
    write(f"{scratch}/b.csv", 'value,row_no,name\n2.5,3,plain\n,4,"say ""hi"""\n')
    got = sorted(tuple(r) for r in scans.csv_scan(spark, scratch, SCHEMA).collect())
    assert got == [(1, "Oil, Palm  ", 1.5), (2, None, None), (3, "plain", 2.5), (4, 'say "hi"', None)]


def test_csv_scan_fails_on_missing_column_or_bad_field(spark, scratch):
    write(f"{scratch}/a.csv", "row_no,name\n1,x\n")
    with pytest.raises(ValueError, match="a.csv"):
        scans.csv_scan(spark, scratch, SCHEMA)
    other = f"{scratch}/bad"
    os.makedirs(other)
    write(f"{other}/c.csv", "row_no,name,value\nx1,y,1.0\n")
    with pytest.raises(Exception, match="c.csv"):
        scans.csv_scan(spark, other, SCHEMA).collect()


def test_zipped_scan_member_choice(spark, scratch):
    body = "name,value\nfirst,1.0\nsecond,\n"

    def archive(name, members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for m, text in members:
                zf.writestr(m, text)
        with open(f"{scratch}/{name}", "wb") as fh:
            fh.write(buf.getvalue())

    archive("named.zip", [("notes.csv", "x\n1\n"), ("data.csv", body)])
    archive("other.zip", [("readme.txt", "hello"), ("export.csv", body)])
    archive("none.zip", [("readme.txt", "hello")])
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
    got = sorted(tuple(r) for r in scans.zipped_csv_scan(spark, scratch, "data.csv", schema).collect())
    assert got == [("named.zip", 1, "first", 1.0), ("named.zip", 2, "second", None), ("other.zip", 1, "first", 1.0), ("other.zip", 2, "second", None)]
    unusable = [r["archive"] for r in scans.archive_members(spark, scratch, "data.csv").where(F.col("used_member").isNull()).collect()]
    assert unusable == ["none.zip"]


def test_exact_quantiles_match_numpy_with_a_hot_series(spark):
    rng = np.random.default_rng(7)
    hot = rng.normal(100, 20, 20000).round(1)  # many repeated values
    rows = [("hot", float(v)) for v in hot] + [("tiny", 5.0)] + [("pair", 1.0), ("pair", 3.0)] + [("flat", 2.0)] * 50
    df = spark.createDataFrame(rows + [("hot", None)], "k string, v double")
    got = {r["k"]: r for r in profile.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["k"], names=["a", "b", "c"]).collect()}
    for key in ("hot", "tiny", "pair", "flat"):
        values = np.array([v for k, v in rows if k == key])
        expected = np.quantile(values, [0.25, 0.5, 0.75])
        assert got[key]["n"] == len(values)
        assert [got[key]["a"], got[key]["b"], got[key]["c"]] == pytest.approx(list(expected), rel=1e-12)


def test_archives_beyond_memory_are_read_by_position(spark, scratch):
    path = os.path.join(scratch, "large.zip")
    with open(path, "wb") as f:
        f.truncate(3 * 2**30)  # a hole, which takes no disk
    with zipfile.ZipFile(path, "a") as zf:
        zf.writestr("data.csv", "name,value\nfirst,1\n")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
    assert [tuple(r) for r in scans.zipped_csv_scan(spark, scratch, "data.csv", schema).collect()] == [("large.zip", 1, "first", 1.0)]


def test_preamble_files_are_read_by_position(spark, scratch):
    for name, header in (("a.csv", "Date,Food,Meat,,"), ("b.csv", "anything")):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(f"title\n2014=100\n\n{header}\n2015-01,1.5,n.a.,,,,\n2015-2,2,-3\n2015-13,1,1\n\nNote: 2015-03,1\n")
    got = scans.csv_preamble_scan(spark, scratch, ["food", "meat", "dairy"]).orderBy("file", "month_date").collect()
    months = [("2015-01-01", 1.5, None, None), ("2015-02-01", 2.0, -3.0, None)]
    assert [(r["file"], str(r["month_date"]), *r[2:]) for r in got] == [(f, *m) for f in ("a.csv", "b.csv") for m in months]


@pytest.mark.parametrize("accuracy", [100_000, 200])
def test_selected_quantiles_match_numpy_on_a_series_without_repeats(spark, accuracy):
    rng = np.random.default_rng(8)
    hot = rng.permutation(60_000) ** 1.5  # all different
    rows = [("hot", float(v)) for v in hot] + [("tiny", 5.0), ("pair", 1.0), ("pair", 3.0), (None, 4.0), ("none", None)]
    rows += [("flat", 2.0)] * 3000 + [("few", float(v)) for v in range(7)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    got = {r["k"]: tuple(r)[1:] for r in profile.select_quantiles(df, "v", probs, ["k"], list("abcde"), accuracy).collect()}
    assert set(got) == {"hot", "tiny", "pair", None, "flat", "few"}
    for key, (n, *quantiles) in got.items():
        values = np.array([v for k, v in rows if k == key])
        assert n == len(values) and quantiles == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


def test_approx_quartiles_within_rank_bound(spark, sf001):
    approx = {r["ticker"]: r for r in jobs.approx_quote_quartiles(spark, sf001).collect()}
    closes = {}
    for r in jobs.replay_quote_fetches(spark, sf001).where(F.col("close").isNotNull()).select("ticker", "close").collect():
        closes.setdefault(r["ticker"], []).append(r["close"])
    for ticker, values in closes.items():
        values = np.sort(np.array(values))
        n = len(values)
        row = approx[ticker]
        assert row["n"] == n and row["min"] == values[0] and row["max"] == values[-1]
        for p, col in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            ranks = np.nonzero(values == row[col])[0]
            assert len(ranks) and min(abs(ranks - p * n)) <= 0.01 * n + 1


def test_approx_distinct_cells_within_five_percent(spark, sf001):
    psd = scans.read_source(spark, sf001, "psd_rows")
    exact = {
        r["Country_Code"]: (r["lines"], r["cells"])
        for r in psd.groupBy("Country_Code")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("Commodity_Code", "Market_Year", "Attribute_ID").alias("cells"))
        .collect()
    }
    for r in jobs.approx_distinct_cells(spark, sf001).collect():
        lines, cells = exact[r["country_code"]]
        assert r["lines"] == lines and 1 <= r["cells"] <= lines
        assert abs(r["cells"] - cells) <= 0.05 * cells


def test_correlation_matches_numpy(spark, sf001):
    overlap = jobs.index_price_overlap(spark, sf001).toPandas()
    got = {r["price_column"]: r for r in jobs.index_price_correlation(spark, sf001).collect()}
    for c in ("cpo_price", "soyoil_price", "sunflower_price", "rapeseed_price"):
        pair = overlap[["fao_veg_oil_index", c]].dropna()
        assert got[c]["pairs"] == len(pair)
        assert got[c]["correlation"] == pytest.approx(np.corrcoef(pair.iloc[:, 0], pair.iloc[:, 1])[0, 1], rel=1e-9)


def test_search_partner_codes_ignores_case_of_pattern(spark, sf001):
    lower = {tuple(r) for r in jobs.search_partner_codes(spark, sf001, "sor").collect()}
    upper = {tuple(r) for r in jobs.search_partner_codes(spark, sf001, "SOR").collect()}
    assert lower == upper and lower and all("sor" in d.lower() for _, _, d in lower)


def test_index_files_read_like_the_line_table(spark, sf001, scratch):
    from palmwise.sources.scans import read_source

    lines = read_source(spark, sf001, "index_lines").dropDuplicates(["file", "line_no"]).orderBy("file", "line_no").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file"], []).append(r["line"])
    for name, body in by_file.items():
        write(f"{scratch}/{name}", "\n".join(body) + "\n")
    from_files = jobs.ingest_price_index_files(spark, scratch)
    from_table = jobs.ingest_price_index(spark, sf001)
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0
    numbered = scans.text_lines(spark, scratch).groupBy("file").agg(F.max("line_no").alias("m")).collect()
    assert all(r["m"] == len(by_file[r["file"]]) - 1 for r in numbered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_partner_codes_matches_plain_json_parsing(spark, data_root, scale):
    import json
    import re

    base = f"{data_root}/{scale}"
    expected = set()
    for row in scans.read_source(spark, base, "code_lists").collect():
        try:
            body = json.loads(row["body"])
        except (TypeError, ValueError):
            continue
        for entry in (body.get("results") or []) if isinstance(body, dict) else []:
            for code_key, desc_key in (("reporterCode", "reporterDesc"), ("PartnerCode", "PartnerDesc")):
                if code_key in entry or desc_key in entry:
                    desc = entry.get(desc_key)
                    if isinstance(desc, str) and re.search("sor", desc, re.IGNORECASE):
                        code = entry.get(code_key)
                        expected.add((row["list_name"], int(code) if code is not None else None, desc))
    got = {tuple(r) for r in jobs.search_partner_codes(spark, base, "sor").collect()}
    assert got == expected


def test_csv_scan_fails_on_a_number_with_a_type_suffix(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write("name,amount\na,1.5\nb,1d\n")
    with pytest.raises(Exception, match="cannot read amount"):
        scans.csv_scan(spark, scratch, T.StructType([T.StructField("name", T.StringType()), T.StructField("amount", T.DoubleType())])).collect()
