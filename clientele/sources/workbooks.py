"""Reading experiment workbooks (.xlsx) as sheet rows.

A workbook is one value: its name and the bytes of its file.  Each is opened by
the task that holds it, with ``zipfile`` and ``xml.etree``, so many workbooks
spread over many tasks.  The first row of a sheet holds the headings; a later
row is numbered by its place in the sheet, so blank rows leave gaps.  A file
that cannot be opened becomes one row that says why.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources.tables import load_table, write_table
from clientele.sources.trials import METRICS, sort_out

# What a cut-off, encrypted or otherwise damaged file raises while it is opened.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError,
              AttributeError, RuntimeError, TypeError)


def _column_index(ref: str) -> int:
    index = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        index = index * 26 + (ord(letter) - 64)
    return index - 1


def _text(item) -> str:
    """Plain or formatted text, without phonetic hints."""
    return "".join(t.text or "" for t in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")])


def _cell_value(cell, shared: list[str]) -> float | str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return _text(cell.find("{*}is"))
    value = cell.findtext("{*}v")
    if not value:
        return None
    if kind == "s":
        return shared[int(value)]
    return float(value) if kind == "n" else value


def _sheet_rows(root, shared: list[str]) -> dict[int, dict[int, float | str | None]]:
    rows, number = {}, 0
    for row in root.findall("{*}sheetData/{*}row"):
        number = int(row.get("r", number + 1))
        rows[number], column = {}, -1
        for cell in row.findall("{*}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            rows[number][column] = _cell_value(cell, shared)
    return rows


def sheets_of(content: bytes) -> dict[str, dict[int, dict[int, float | str | None]]]:
    """{sheet name: {row number: {column index: value}}} of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(s) for s in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).findall("{*}si")]
        links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        parts = {link.get("Id"): posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
                 for link in links}
        sheets = {}
        for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet"):
            link = next(value for name, value in sheet.items() if name.endswith("}id"))
            sheets[sheet.get("name")] = _sheet_rows(ElementTree.fromstring(book.read(parts[link])), shared)
        return sheets


def _records(workbook: str, content: bytes, columns: Sequence[str]) -> list[tuple]:
    records = []
    for sheet, rows in sheets_of(content).items():
        places = {heading: at for at, heading in rows.get(1, {}).items()}
        for number, row in rows.items():
            if number > 1:
                values = [row.get(places.get(c)) for c in columns]
                records.append((workbook, sheet, number - 1, *[v if isinstance(v, float) else None for v in values], None))
    return records


def read_workbooks(files: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Rows (workbook, sheet, row_no, *columns, problem) of every sheet of ``files`` (workbook, content).

    Columns are found by their exact heading; a cell that holds no number is
    null.  ``problem`` is set on the single row of a file that cannot be opened.
    """
    names = ["workbook", "sheet", "row_no", *columns, "problem"]
    schema = "workbook string, sheet string, row_no int, " + "".join(f"`{c}` double, " for c in columns) + "problem string"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for workbook, content in zip(batch["workbook"], batch["content"]):
                try:
                    records = _records(workbook, bytes(content), columns)
                except UNREADABLE as error:
                    records = [(workbook, None, None, *[None] * len(columns), f"cannot be opened: {error}")]
                yield pd.DataFrame(records, columns=names).astype({"row_no": "Int32"} | {c: "float64" for c in columns})

    return files.select("workbook", "content").mapInPandas(parse, schema)


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks (workbook, content) that lie as files in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("workbook"), "content")


def validate_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean observations, quarantined rows and files with a reason)."""
    rows = read_workbooks(files)
    clean, rejected = sort_out(rows.filter(F.col("problem").isNull()).drop("problem"))
    broken = rows.filter(F.col("problem").isNotNull()).withColumnRenamed("problem", "reason")
    return clean, rejected.unionByName(broken, allowMissingColumns=True)


def workbook_ingest(spark: SparkSession, tables_dir: str, output: str | None = None,
                    quarantine_output: str | None = None) -> DataFrame:
    """Control and test observations of all uploaded workbooks; damaged files are set aside."""
    clean, quarantine = validate_workbooks(load_table(spark, tables_dir, "trial_workbooks"))
    if output:
        write_table(clean, output)
    if quarantine_output:
        write_table(quarantine, quarantine_output)
    return clean
