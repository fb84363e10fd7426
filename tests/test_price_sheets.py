"""Price-sheet editions on hand-built workbooks (all cells below are made up for the test)."""

import datetime as dt

from palmwise.schemas import SHEET_CELLS
from palmwise.sources import normalize

HEADER = ["", "Palm oil", "Coconut oil", "Soybean oil", "Sunflower oil", "Rapeseed oil"]


def workbook(file, rows, header=HEADER, sheet="Monthly Prices"):
    cells = [(file, sheet, i, 0, f"title {i}") for i in range(4)]
    cells += [(file, sheet, 4, c, h) for c, h in enumerate(header) if h]
    cells += [(file, sheet, 5, c, "($/mt)") for c in range(1, len(header))]
    for r, row in enumerate(rows, start=6):
        cells += [(file, sheet, r, c, v) for c, v in enumerate(row) if v is not None]
    cells.append((file, sheet, 6 + len(rows), 0, "Note: … denotes a value not yet available."))
    return cells


def table(spark, cells):
    df = spark.createDataFrame(cells, SHEET_CELLS)
    out = normalize.price_sheet_table(df).orderBy("month_date").collect()
    return [tuple(r) for r in out]


def test_editions_replace_whole_rows_and_placeholders_are_dropped(spark):
    first = workbook("sheet_2024_01.xlsx", [["2014M12", "1", "9", "2", "3", "4"], ["2015M01", "10", "9", "20", "30", "40"], ["2015M02", "11", "9", "21", "31", "41"]])
    second = workbook(
        "sheet_2024_02.xlsx",
        [["2015M02", "12", "9", "n/a", "…", "42"], ["2015M03", "…", "9", "…", "…", "…"], ["2015M3", "13", "9", "1", "1", "1"]],
    )
    got = table(spark, first + second + first[:3])  # repeated cells are copies
    assert got == [
        (dt.date(2015, 1, 1), 10.0, 20.0, 30.0, 40.0),
        (dt.date(2015, 2, 1), 12.0, None, None, 42.0),
    ]


def test_workbook_missing_a_header_is_rejected_whole_and_quarantined(spark):
    renamed = ["", "Palm oil", "Soybean oil", "Sunflower oil, EU", "Rapeseed oil"]
    good = workbook("sheet_2024_01.xlsx", [["2015M01", "10", "9", "20", "30", "40"]])
    bad = workbook("sheet_2024_02.xlsx", [["2015M01", "99", "99", "99", "99"]], header=renamed)
    cells = spark.createDataFrame(good + bad, SHEET_CELLS)
    assert [tuple(r) for r in normalize.price_sheet_table(cells).collect()] == [(dt.date(2015, 1, 1), 10.0, 20.0, 30.0, 40.0)]
    rejected = [(r["file"], r["missing_headers"]) for r in normalize.price_sheet_rejections(cells).collect()]
    assert rejected == [("sheet_2024_02.xlsx", ["Sunflower oil"])]


def test_columns_are_found_by_header_text_in_any_order(spark):
    shuffled = ["", "Rapeseed oil", "Sunflower oil", "Maize", "Soybean oil", "Palm oil"]
    cells = workbook("sheet_2024_01.xlsx", [["2015M01", "4", "3", "7", "2", "1"]], header=shuffled)
    cells += [("sheet_2024_01.xlsx", "Monthly Indices", 4, 1, "Palm oil"), ("sheet_2024_01.xlsx", "Monthly Indices", 6, 1, "555")]
    assert table(spark, cells) == [(dt.date(2015, 1, 1), 1.0, 2.0, 3.0, 4.0)]
