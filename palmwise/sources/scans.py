"""Scans of landed inputs: Parquet source tables, header CSV, preamble CSV,
zip archives, price-sheet cell grids and JSON API bodies."""

from __future__ import annotations

import csv as _csv
import io
import zipfile
from typing import Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palmwise.functions.scalar import INDEX_PERIOD, coerce_numeric, parse_period
from palmwise.schemas import CODE_LIST_BODY, SOURCES


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landed source table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- header CSV


def _list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in system.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            found.append(status.getPath().toString())
    return sorted(found)


def _first_line(spark: SparkSession, file: str) -> str:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(system.open(path), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def csv_scan(spark: SparkSession, folder: str, schema: T.StructType, suffix: str = ".csv") -> DataFrame:
    """Header CSV files read with a declared schema, columns matched by header name.

    Each file's header may list the columns in any order. Only the header
    lines are read up front (as a schema check would); files sharing a column
    order are then read together as text columns and cast to the declared
    types, never inferred. A header lacking a declared column fails at once;
    a field that does not parse as its type fails the scan naming the file.
    White space inside fields is kept, quoted commas stay in the text, and
    empty fields are NULL. Each line is one row, so large files are split
    over several tasks.
    """
    names = [f.name for f in schema.fields]
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in _list_files(spark, folder, suffix):
        header = next(_csv.reader([_first_line(spark, file)]), [])
        missing = [n for n in names if n not in header]
        if missing:
            raise ValueError(f"{file}: header lacks declared columns {missing}")
        groups.setdefault(tuple(header), []).append(file)
    if not groups:
        return spark.createDataFrame([], schema)
    parts = []
    for header, files in groups.items():
        text_schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
        raw = (
            spark.read.schema(text_schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(files)
            .withColumn("_file", F.input_file_name())
        )
        cols = []
        for f in schema.fields:
            text = F.col(f.name)
            typed = text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)
            if isinstance(f.dataType, T.FractionalType):  # a cast also takes Java's suffixes, as in 1d
                typed = F.when(~F.trim(text).rlike("[0-9.][dDfF]$"), typed)
            bad = text.isNotNull() & typed.isNull()
            message = F.concat(F.lit(f"cannot read {f.name} as {f.dataType.simpleString()} in "), F.col("_file"))
            cols.append(F.when(bad, F.raise_error(message).cast(f.dataType)).otherwise(typed).alias(f.name))
        parts.append(raw.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- preamble CSV


def text_lines(spark: SparkSession, folder: str, file_glob: str = "*.csv") -> DataFrame:
    """Landed text files as (file, line_no, line), line numbers from 0 within each file.

    Each file is read whole (one row per file, so one task per file) and split
    into numbered lines; this is the shape of the index-line table, so the
    index normalizer runs on landed CSV files unchanged.
    """
    whole = spark.read.option("pathGlobFilter", file_glob).text(folder, wholetext=True)
    named = whole.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file"),
        F.split(F.regexp_replace("value", "\r\n", "\n"), "\n", -1).alias("_lines"),
    )
    lines = named.select("file", F.size("_lines").alias("_n"), F.posexplode("_lines").alias("line_no", "line"))
    # A trailing newline ends the last line; it does not start another.
    trailing = (F.col("line_no") == F.col("_n") - 1) & (F.col("line") == "")
    return lines.where(~trailing).select("file", F.col("line_no").cast("int"), "line")


def csv_preamble_scan(spark: SparkSession, folder: str, names: Sequence[str], skip: int = 4, file_glob: str = "*.csv") -> DataFrame:
    """Text files whose first ``skip`` lines are a preamble and header: (file, month_date, ``names`` as doubles).

    Fields are taken by position, whatever the header says: the first is the month (2015-01 or 2015-1), the
    others are plain decimal numbers. Other text and missing fields give NULL, further fields are ignored, and
    lines that don't begin with a month are left out.
    """
    fields = F.split(F.col("line"), ",", -1)
    lines = text_lines(spark, folder, file_glob).where(F.col("line_no") >= skip)
    values = [coerce_numeric(F.get(fields, i)).alias(name) for i, name in enumerate(names, 1)]
    return lines.select("file", parse_period(F.get(fields, 0), INDEX_PERIOD).alias("month_date"), *values).where("month_date is not null")


# ---------------------------------------------------------------- zip archives


def _member_choice(names: list[str], member: str) -> str | None:
    if member in names:
        return member
    for n in names:
        if n.lower().endswith(".csv"):
            return n
    return None


def archive_paths(spark: SparkSession, path: str) -> DataFrame:
    """The zip archives under ``path``; their content is not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Where a path as Spark names it leads to on a worker: a file system and the path there."""
    scheme, colon, name = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (name if colon else path).lstrip("/")
    return fs.FileSystem.from_uri(path)


def open_by_position(path: str) -> io.BufferedReader:
    """A landed file as Spark names it, open for reading any part of it on a worker."""
    system, name = file_system(path)
    return io.BufferedReader(system.open_input_file(name), 1 << 20)


def zipped_csv_scan(
    spark: SparkSession,
    path: str,
    member: str,
    schema: T.StructType,
    chunk_rows: int = 50_000,
) -> DataFrame:
    """Rows of the CSV member of every zip archive under ``path``.

    Per archive the member is ``member`` if present, else the first member
    whose name ends in ``.csv``, else none (no rows). Each output row carries
    ``archive`` and ``line``, the 1-based data line inside the member, which
    keeps the file order. Archives are decoded in parallel. Of each only the
    directory and the chosen member are read, in chunks, so an archive may be
    larger than a worker's memory; the result should be landed as a table once.
    """
    out_schema = T.StructType(
        [T.StructField("archive", T.StringType()), T.StructField("line", T.LongType()), *schema.fields]
    )
    names = [f.name for f in schema.fields]
    dtypes = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            dtypes[f.name] = "string"
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            dtypes[f.name] = "Int64"
        else:
            dtypes[f.name] = "float64"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive_path in pdf["path"]:
                archive = archive_path.rsplit("/", 1)[-1]
                with zipfile.ZipFile(open_by_position(archive_path)) as zf:
                    chosen = _member_choice(zf.namelist(), member)
                    if chosen is None:
                        continue
                    with zf.open(chosen) as fh:
                        reader = pd.read_csv(
                            fh,
                            dtype=dtypes,
                            keep_default_na=False,
                            na_values=[""],
                            chunksize=chunk_rows,
                        )
                        first = 1
                        for chunk in reader:
                            missing = [n for n in names if n not in chunk.columns]
                            if missing:
                                raise ValueError(f"{archive}:{chosen} lacks columns {missing}")
                            chunk = chunk[names]
                            chunk.insert(0, "line", range(first, first + len(chunk)))
                            chunk.insert(0, "archive", archive)
                            first += len(chunk)
                            yield chunk

    return archive_paths(spark, path).mapInPandas(decode, out_schema)


def archive_members(spark: SparkSession, path: str, member: str) -> DataFrame:
    """Per archive under ``path``: its members and the member that would be used (NULL if none)."""
    schema = T.StructType(
        [
            T.StructField("archive", T.StringType()),
            T.StructField("members", T.ArrayType(T.StringType())),
            T.StructField("used_member", T.StringType()),
        ]
    )

    def list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for archive_path in pdf["path"]:
                with zipfile.ZipFile(open_by_position(archive_path)) as zf:
                    names = zf.namelist()
                rows.append((archive_path.rsplit("/", 1)[-1], names, _member_choice(names, member)))
            yield pd.DataFrame(rows, columns=["archive", "members", "used_member"])

    return archive_paths(spark, path).mapInPandas(list_members, schema)


# ---------------------------------------------------------------- cell grids


def sheet_grid_to_table(
    cells: DataFrame,
    sheet: str = "Monthly Prices",
    header_row: int = 4,
    skip_after: int = 5,
    period_col: int = 0,
) -> DataFrame:
    """Cell grid -> labelled data cells.

    One row per cell below the units row, right of the period column, whose
    column has a non-empty header: (file, row_no, col_no, period, column_name,
    value). Nothing is parsed or filtered by value.
    """
    grid = cells.where(F.col("sheet") == F.lit(sheet)).select("file", "row_no", "col_no", "value").dropDuplicates(
        ["file", "row_no", "col_no"]
    )
    headers = grid.where((F.col("row_no") == header_row) & (F.col("value") != "")).select(
        "file", "col_no", F.col("value").alias("column_name")
    )
    periods = grid.where((F.col("col_no") == period_col) & (F.col("row_no") > skip_after)).select(
        "file", "row_no", F.col("value").alias("period")
    )
    data = grid.where((F.col("row_no") > skip_after) & (F.col("col_no") > period_col))
    labelled = data.join(headers, ["file", "col_no"], "inner").join(periods, ["file", "row_no"], "left")
    return labelled.select("file", "row_no", "col_no", "period", "column_name", "value")


# ---------------------------------------------------------------- JSON bodies


def json_records_scan(df: DataFrame, col: str, field: str, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``field`` array of JSON bodies into one row per element.

    A body without the field, an empty array or a NULL body gives no rows.
    ``schema`` is the body's declared schema; element fields come out as columns.
    """
    parsed = df.select(*keep, F.from_json(F.col(col), schema)[field].alias("_items"))
    return parsed.select(*keep, F.inline("_items"))


def code_list_entries(code_lists: DataFrame) -> DataFrame:
    """Area code list entries: (list_name, code, description) over all pages.

    Reporter entries use ``reporterCode``/``reporterDesc`` and partner entries
    ``PartnerCode``/``PartnerDesc``; both spellings are read exactly.
    """
    entries = json_records_scan(code_lists, "body", "results", CODE_LIST_BODY, keep=["list_name"])
    reporters = entries.where(F.col("reporterCode").isNotNull() | F.col("reporterDesc").isNotNull()).select(
        "list_name", F.col("reporterCode").alias("code"), F.col("reporterDesc").alias("description")
    )
    partners = entries.where(F.col("PartnerCode").isNotNull() | F.col("PartnerDesc").isNotNull()).select(
        "list_name", F.col("PartnerCode").alias("code"), F.col("PartnerDesc").alias("description")
    )
    return reporters.unionByName(partners)
