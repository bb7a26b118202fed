"""The workbook reader on small hand-written workbooks.

Every workbook here is made up for the test: its XML is written out by hand
so that each cell kind (shared, inline and rich strings, numbers, booleans,
errors, date serials in both date systems, escaped characters) and each
layout quirk (reordered or absent columns, sparse cells, missing sheets)
is decoded from a known archive.
"""

from __future__ import annotations

import os
import re
import tempfile
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.sources import workbooks as wb
from postpulse.sources.exports import POST_TEXT_COLUMNS

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_workbook(path, sheets, shared=(), styles=None, date1904=False):
    """``sheets`` is a list of (name, sheetData XML)."""
    book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/s{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{"".join(shared)}</sst>')
        if styles:
            z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>')
        for i, (_, data) in enumerate(sheets):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


# Header in another order than the post columns, without videoUrl and with
# an extra column the reader ignores.
HEADER = (
    '<row r="1">' + inline("A1", "likesCount") + inline("B1", "id") + inline("C1", "timestamp")
    + inline("D1", "extra") + inline("E1", "caption") + inline("F1", "ownerUsername") + "</row>"
)
STYLES = (
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/></numFmts>'
    '<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs>'
)


def cells_of(rows):
    return {n: dict(zip(POST_TEXT_COLUMNS, cells)) for n, cells in rows}


def test_cell_kinds_and_header_binding():
    shared = ["<si><t>alice</t></si>", "<si><r><t>rich </t></r><r><t>text</t></r></si>", "<si><t>a_x000D_b</t></si>"]
    data = HEADER + (
        '<row r="2"><c r="A2"><v>760</v></c><c r="B2" t="s"><v>0</v></c>'
        '<c r="C2" s="2"><v>45292.5</v></c><c r="E2" t="s"><v>1</v></c><c r="F2" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3" t="b"><v>1</v></c><c r="B3" t="e"><v>#N/A</v></c>'
        '<c r="C3" s="1"><v>60</v></c><c r="E3" t="s"><v>2</v></c></row>'
        '<row r="5"><c r="A5" s="3"><v>1.5</v></c><c r="C5" t="str"><v>2024-01-01 07:51:45</v></c>'
        + inline("E5", "x &amp; &lt;y&gt; _x005F_x0041_") + "</row>"
    )
    with tempfile.TemporaryDirectory() as d:
        make_workbook(f"{d}/a.xlsx", [("Sheet1", HEADER), ("videos", data)], shared, STYLES)
        content = open(f"{d}/a.xlsx", "rb").read()
    assert wb.decode_sheet_names(content) == ["Sheet1", "videos"]
    rows = cells_of(wb.decode_sheet(content, "videos"))
    assert sorted(rows) == [2, 3, 5]
    assert rows[2]["likesCount"] == "760" and rows[2]["id"] == "alice"
    assert rows[2]["timestamp"] == "2024-01-01 12:00:00"
    assert rows[2]["caption"] == "rich text" and rows[2]["ownerUsername"] == "alice"
    assert rows[2]["videoUrl"] is None and rows[2]["hashtags"] is None
    assert rows[3]["likesCount"] == "TRUE" and rows[3]["id"] == "#N/A"
    # Serial 60 is the 29 February 1900 that the 1900 date system counts.
    assert rows[3]["timestamp"] == "1900-02-28 00:00:00"
    assert rows[3]["caption"] == "a\rb" and rows[3]["ownerUsername"] is None
    # A number in a non-date format stays as stored.
    assert rows[5]["likesCount"] == "1.5"
    assert rows[5]["timestamp"] == "2024-01-01 07:51:45"
    assert rows[5]["caption"] == "x & <y> _x0041_"


def test_1904_dates_sparse_cells_and_missing_sheet():
    data = (
        '<row><c t="inlineStr"><is><t>id</t></is></c><c t="inlineStr"><is><t>timestamp</t></is></c></row>'
        '<row><c><v>7</v></c><c s="1"><v>0</v></c></row>'
    )
    with tempfile.TemporaryDirectory() as d:
        make_workbook(f"{d}/b.xlsx", [("videos", data)], styles=STYLES, date1904=True)
        content = open(f"{d}/b.xlsx", "rb").read()
    rows = cells_of(wb.decode_sheet(content, "videos"))
    assert rows == {2: {**dict.fromkeys(POST_TEXT_COLUMNS), "id": "7", "timestamp": "1904-01-01 00:00:00"}}
    assert list(wb.decode_sheet(content, "Videos")) == []


def test_damaged_sheet_fails_naming_the_file(spark):
    d = tempfile.mkdtemp(prefix="run-damaged-")
    make_workbook(f"{d}/bad.xlsx", [("videos", '<row r="1">' + inline("A1", "id") + "</row><row r=")])
    try:
        wb.load_workbook_posts(spark, d).collect()
    except Exception as e:
        assert "bad.xlsx" in str(e) and "damaged" in str(e)
    else:
        raise AssertionError("a damaged sheet was read without an error")


def test_empty_sheet_gives_no_rows():
    with tempfile.TemporaryDirectory() as d:
        make_workbook(f"{d}/c.xlsx", [("videos", "")])
        content = open(f"{d}/c.xlsx", "rb").read()
    assert list(wb.decode_sheet(content, "videos")) == []


def test_folder_of_workbooks(spark):
    head = '<row r="1">' + inline("A1", "id") + inline("B1", "likesCount") + "</row>"

    def rows(n):
        return head + "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}"><v>{10 * r}</v></c></row>'
                              for r in range(2, n + 2))

    d = tempfile.mkdtemp(prefix="run-workbooks-")
    make_workbook(f"{d}/2024/one.xlsx", [("videos", rows(3))])
    make_workbook(f"{d}/2024/two.xlsx", [("stories", rows(2))])
    make_workbook(f"{d}/2025/three.xlsx", [("Sheet1", ""), ("videos", rows(2000))])
    with open(f"{d}/2025/notes.txt", "w") as fh:
        fh.write("not a workbook\n")
    # Made up for the test: a file named .xlsx that is not a zip archive.
    with open(f"{d}/2025/truncated.xlsx", "wb") as fh:
        fh.write(b"PK\x03\x04 cut short")

    files = {r["file_name"].rsplit("/", 1)[1]: r for r in wb.read_workbook_files(spark, d).collect()}
    assert {k: r["sheet_names"] for k, r in files.items()} == {
        "one.xlsx": ["videos"], "two.xlsx": ["stories"], "three.xlsx": ["Sheet1", "videos"], "truncated.xlsx": None,
    }
    one, two, three, cut = (files[f"{n}.xlsx"]["export_id"] for n in ("one", "two", "three", "truncated"))
    assert len({one, two, three, cut}) == 4
    # A part of the folder gives its files the same ids.
    assert {r["export_id"] for r in wb.read_workbook_files(spark, f"{d}/2025").collect()} == {three, cut}
    assert files["truncated.xlsx"]["error"].startswith("BadZipFile")
    assert all(r["error"] is None for k, r in files.items() if k != "truncated.xlsx")
    missing = {r["export_id"]: (r["sheet_names"], r["error"] is None) for r in wb.workbooks_missing_sheet(spark, d).collect()}
    assert missing == {two: (["stories"], True), cut: (None, False)}

    posts = wb.load_workbook_posts(spark, d)
    got = sorted((r["export_id"], r["sheet_row"], r["row_id"], r["id"], r["likesCount"]) for r in posts.collect())
    want = [(one, r, (one << 21) + r, str(r), str(10 * r)) for r in range(2, 5)]
    want += [(three, r, (three << 21) + r, str(r), str(10 * r)) for r in range(2, 2002)]
    assert got == sorted(want)
    assert posts.columns[:3] == ["row_id", "export_id", "sheet_row"]


def _excel_escape(text: str) -> str:
    """Text as Excel stores it in a cell: characters XML cannot hold as
    _xHHHH_, a literal "_" before such a pattern as _x005F_, then XML
    escapes (a carriage return by reference, or parsing would drop it)."""
    out = re.sub(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)",
                 lambda m: "_x005F_" if m.group() == "_" else f"_x{ord(m.group()):04X}_", text)
    return out.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\r", "&#13;")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=("Cs",)), max_size=12), min_size=1, max_size=4))
def test_any_text_round_trips(texts):
    head = '<row r="1">' + inline("A1", "caption") + "</row>"
    shared = [f'<si><t xml:space="preserve">{_excel_escape(t)}</t></si>' for t in texts]
    body = "".join(
        f'<row r="{i + 2}"><c r="A{i + 2}" t="s"><v>{i}</v></c></row>'
        f'<row r="{i + 100}"><c r="A{i + 100}" t="inlineStr"><is><t xml:space="preserve">'
        f"{_excel_escape(t)}</t></is></c></row>"
        for i, t in enumerate(texts)
    )
    with tempfile.TemporaryDirectory() as d:
        make_workbook(f"{d}/p.xlsx", [("videos", head + body)], shared)
        content = open(f"{d}/p.xlsx", "rb").read()
    got = {n: dict(zip(POST_TEXT_COLUMNS, cells))["caption"] for n, cells in wb.decode_sheet(content, "videos")}
    assert got == {**{i + 2: t for i, t in enumerate(texts)}, **{i + 100: t for i, t in enumerate(texts)}}


def test_file_numbering_reads_no_content(spark):
    d = tempfile.mkdtemp(prefix="run-workbook-plan-")
    make_workbook(f"{d}/one.xlsx", [("videos", '<row r="1">' + inline("A1", "id") + "</row>")])
    plan = wb.load_workbook_posts(spark, d)._jdf.queryExecution().executedPlan().toString()
    schemas = sorted(line.split("ReadSchema: ")[1].strip() for line in plan.splitlines() if "ReadSchema" in line)
    # One scan decodes the files; the other only lists paths to number them.
    assert schemas == ["struct<path:string,content:binary>", "struct<path:string,modificationTime:timestamp>"]


def test_extension_in_any_case(spark):
    d = tempfile.mkdtemp(prefix="run-workbook-case-")
    data = '<row r="1">' + inline("A1", "id") + '</row><row r="2"><c r="A2"><v>5</v></c></row>'
    make_workbook(f"{d}/upper.XLSX", [("videos", data)])
    make_workbook(f"{d}/mixed.Xlsx", [("videos", data)])
    assert wb.load_workbook_posts(spark, d).count() == 2


def test_workbook_load_time_feeds_the_current_table(spark):
    from postpulse.sources import current_posts as cp

    d = tempfile.mkdtemp(prefix="run-workbook-loaded-")
    head = '<row r="1">' + inline("A1", "id") + inline("B1", "likesCount") + "</row>"
    make_workbook(f"{d}/a_old.xlsx", [("videos", head + '<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>10</v></c></row>')])
    make_workbook(f"{d}/b_new.xlsx", [("videos", head + '<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>25</v></c></row>')])
    # The first file by name is the newer export.
    os.utime(f"{d}/a_old.xlsx", (2_000_000_000, 2_000_000_000))
    os.utime(f"{d}/b_new.xlsx", (1_900_000_000, 1_900_000_000))
    raw = wb.load_workbook_posts(spark, d, keep_loaded_at=True)
    assert raw.columns[-1] == "loaded_at" and raw.filter("loaded_at IS NULL").count() == 0
    table = tempfile.mkdtemp(prefix="run-workbook-current-")
    cp.apply_export_batch(spark, table, raw)
    row = cp.read_current_posts(spark, table).collect()
    assert [(r["id"], r["likesCount"], r["versions"]) for r in row] == [("7", 10.0, 2)]
