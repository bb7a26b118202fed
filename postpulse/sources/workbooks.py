"""Reader for exported ``.xlsx`` workbooks, decoded on the executors.

A folder of workbooks is listed with Spark's ``binaryFile`` source, so each
file is read by the task that holds it and nothing passes through the
driver. ``mapInPandas`` opens the zip archive and streams the wanted sheet's
XML with ``iterparse``, emitting bounded batches of rows: memory per task is
the compressed file plus one batch, not the decoded sheet.

Cells become text, like the decoded ``post_rows`` table, so the same
cleaning applies to both sources: shared and inline strings as written,
numbers as stored, booleans as ``TRUE``/``FALSE``, error cells as their
code, and numbers in a date or time format as ``yyyy-MM-dd HH:mm:ss``.
The first row of a sheet names the columns; a post column the header lacks
is null.

A workbook is a zip archive and cannot be split, so one file is one task.
Files get ``export_id`` by the rank of their path (one row per file, a small
listing), and rows get ``row_id = export_id * 2^21 + sheet_row``: a sheet
holds at most 2^20 rows, so ``row_id`` orders rows by file, then by sheet
row, without a window over all rows.
"""

from __future__ import annotations

import datetime
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.sources.exports import (
    POST_SHEET,
    POST_TEXT_COLUMNS,
    RAW_POST_COLUMNS,
    files_missing_sheet,
)

# The decoder travels with the tasks instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_ID_SHIFT = 21
BATCH_ROWS = 4096

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a date or time (ECMA-376, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

WORKBOOK_SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

# A file that cannot be opened as a workbook: not a zip archive, or without
# the workbook part or its sheet list.
UNREADABLE = (zipfile.BadZipFile, KeyError, ElementTree.ParseError)

WORKBOOK_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in POST_TEXT_COLUMNS],
    ]
)


# ------------------------------------------------------------ decoding one archive

# Characters XML cannot hold are written as _xHHHH_ (a literal "_" before
# such a pattern as _x005F_).
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _text(element) -> str:
    """Text of a string item: a plain ``t`` or the runs of rich text."""
    text = "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _sheet_paths(archive: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> archive member, in workbook order."""
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    paths = {}
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"), "")
        # Sheet names are unique in a workbook; should one repeat, the first counts.
        paths.setdefault(sheet.get("name"), target.lstrip("/") if target.startswith("/") else f"xl/{target}")
    return paths


def _epoch(archive: zipfile.ZipFile) -> datetime.datetime:
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    pr = book.find(f"{_MAIN}workbookPr")
    if pr is not None and pr.get("date1904") in ("1", "true"):
        return datetime.datetime(1904, 1, 1)
    return datetime.datetime(1899, 12, 30)


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    with archive.open("xl/sharedStrings.xml") as stream:
        out = []
        for _, el in ElementTree.iterparse(stream):
            if el.tag == f"{_MAIN}si":
                out.append(_text(el))
                el.clear()
        return out


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    styles = ElementTree.fromstring(archive.read("xl/styles.xml"))
    dated = set(BUILTIN_DATE_FORMATS)
    for fmt in styles.iter(f"{_MAIN}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", fmt.get("formatCode", "")).lower()
        if re.search(r"[dmyhs]", code):
            dated.add(int(fmt.get("numFmtId")))
    xfs = styles.find(f"{_MAIN}cellXfs")
    if xfs is None:
        return set()
    return {i for i, xf in enumerate(xfs.iter(f"{_MAIN}xf")) if int(xf.get("numFmtId", "0")) in dated}


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _serial_text(value: str, epoch: datetime.datetime) -> str:
    """A date serial as ``yyyy-MM-dd HH:mm:ss``. The 1900 system counts a
    29 February 1900 that never was (serial 60): serials before it shift by
    a day, and 60 itself reads as 28 February."""
    serial = float(value)
    if epoch.year == 1899 and serial < 60:
        serial += 1
    moment = epoch + datetime.timedelta(microseconds=round(serial * 86_400_000_000))
    moment = moment.replace(microsecond=0) + datetime.timedelta(seconds=round(moment.microsecond / 1e6))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(cell, strings: list[str], dated: set[int], epoch: datetime.datetime) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return _text(inline) if inline is not None else ""
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind == "n" and int(cell.get("s", "0")) in dated:
        return _serial_text(v.text, epoch)
    return v.text


def _sheet_rows(archive: zipfile.ZipFile, member: str) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(sheet row number, {column index: text}) for every row in the sheet."""
    strings, dated, epoch = _shared_strings(archive), _date_styles(archive), _epoch(archive)
    previous = 0
    with archive.open(member) as stream:
        for _, el in ElementTree.iterparse(stream):
            if el.tag != f"{_MAIN}row":
                continue
            number = int(el.get("r", previous + 1))
            previous = number
            cells, col = {}, -1
            for cell in el.iter(f"{_MAIN}c"):
                ref = cell.get("r")
                col = _column_index(ref) if ref else col + 1
                cells[col] = _cell_text(cell, strings, dated, epoch)
            el.clear()
            yield number, cells


def decode_sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return list(_sheet_paths(archive))


def decode_listing(content: bytes) -> tuple[list[str] | None, str | None]:
    """(sheet names, None), or (None, why the file cannot be opened)."""
    try:
        return decode_sheet_names(content), None
    except UNREADABLE as e:
        return None, f"{type(e).__name__}: {e}"


def decode_sheet(content: bytes, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
    """(sheet row, post cells) for each data row of ``sheet``; nothing if the
    workbook has no such sheet or cannot be opened (``read_workbook_files``
    reports those). Columns are bound by the header row."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = _sheet_paths(archive).get(sheet)
    except UNREADABLE:
        return
    with archive:
        if member is None:
            return
        rows = _sheet_rows(archive, member)
        header = next(rows, None)
        if header is None:
            return
        names = {(text or "").strip(): col for col, text in header[1].items()}
        where = [names.get(c) for c in POST_TEXT_COLUMNS]
        for number, cells in rows:
            yield number, [None if col is None else cells.get(col) for col in where]


# ------------------------------------------------------------ Spark side

def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def _sheet_names_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        listed = [decode_listing(bytes(c)) for c in batch["content"]]
        yield pd.DataFrame({"file_name": batch["path"], "sheet_names": [n for n, _ in listed],
                            "error": [e for _, e in listed]})


def _rows_batches(sheet: str):
    columns = [f.name for f in WORKBOOK_ROWS_SCHEMA.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                out = []
                try:
                    for number, cells in decode_sheet(bytes(content), sheet):
                        out.append((path, sheet, number, *cells))
                        if len(out) >= BATCH_ROWS:
                            yield pd.DataFrame(out, columns=columns)
                            out = []
                except Exception as e:
                    # Part of the sheet may already be out: fail, naming the file.
                    raise ValueError(f"workbook {path}: sheet {sheet!r} is damaged") from e
                if out:
                    yield pd.DataFrame(out, columns=columns)

    return decode


def _file_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``export_id`` and ``file_name`` of every workbook.

    The id is a hash of path and write time (42 bits, so that a row number fits
    beside it): it stays the same whatever else lies in the folder, differs
    between folders, and changes when the file is written anew. Only paths
    are selected, so no file content is read.
    """
    paths = _list_files(spark, folder).select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("loaded_at"),
    )
    lasting = F.pmod(F.xxhash64("file_name", "loaded_at"), F.lit(1 << 42))
    return paths.select(lasting.alias("export_id"), "file_name", "loaded_at")


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workbook under ``folder``: ``export_id`` (a lasting
    hash), ``file_name`` (the path), its ``sheet_names`` in order, and
    ``error``, why the file cannot be opened (then it has no sheets and
    gives no rows), else null."""
    files = _list_files(spark, folder).select("path", "content")
    sheets = files.mapInPandas(_sheet_names_batches, WORKBOOK_SHEETS_SCHEMA)
    return _file_ids(spark, folder).join(sheets, "file_name").select(
        "export_id", "file_name", "sheet_names", "error"
    )


def read_workbook_rows(spark: SparkSession, folder: str, sheet: str = POST_SHEET) -> DataFrame:
    """Every data row of sheet ``sheet`` (exact name) of every workbook under
    ``folder``, as text cells of the post columns."""
    files = _list_files(spark, folder).select("path", "content")
    return files.mapInPandas(_rows_batches(sheet), WORKBOOK_ROWS_SCHEMA)


def load_workbook_posts(spark: SparkSession, folder: str, sheet: str = POST_SHEET,
                        keep_loaded_at: bool = False) -> DataFrame:
    """Raw posts from a folder of workbooks, in the schema of exported posts.

    The file listing (one row per workbook) gives each file its id and is
    joined to the decoded rows by path; AQE broadcasts it while it is small.
    With ``keep_loaded_at``, ``loaded_at`` is the time the file was last
    written (wall clock of the session time zone), so later exports win in
    the current-posts table.
    """
    rows = read_workbook_rows(spark, folder, sheet).join(_file_ids(spark, folder), "file_name")
    row_id = F.shiftleft(F.col("export_id"), ROW_ID_SHIFT) + F.col("sheet_row")
    cols = list(RAW_POST_COLUMNS) + (["loaded_at"] if keep_loaded_at else [])
    return rows.withColumn("row_id", row_id).select(*cols)


def workbooks_missing_sheet(spark: SparkSession, folder: str, sheet: str = POST_SHEET) -> DataFrame:
    """Workbooks under ``folder`` without sheet ``sheet``, with the sheets
    they have (null for a file that cannot be opened) and the reason it
    cannot be: they contribute no posts, and this report says which."""
    files = read_workbook_files(spark, folder)
    missing = files_missing_sheet(files, sheet)
    return missing.join(files.select("export_id", "error"), "export_id")
