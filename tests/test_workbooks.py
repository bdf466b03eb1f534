import zipfile

from clientele.sources.workbooks import read_workbooks, sheets_of, validate_workbooks, workbook_files, workbook_ingest


def _write_xlsx(path, sheets):
    """A minimal workbook with shared strings for text cells (made up for the test)."""
    shared, index = [], {}

    def ref(col, row):
        return f"{chr(65 + col)}{row}"

    def cell(col, row, value):
        if value is None:
            return ""
        if isinstance(value, str):
            if value not in index:
                index[value] = len(shared)
                shared.append(value)
            return f'<c r="{ref(col, row)}" t="s"><v>{index[value]}</v></c>'
        return f'<c r="{ref(col, row)}"><v>{value}</v></c>'

    sheet_xml = []
    for rows in sheets.values():
        body = "".join(f'<row r="{r + 1}">' + "".join(cell(c, r + 1, v) for c, v in enumerate(row)) + "</row>"
                       for r, row in enumerate(rows))
        sheet_xml.append('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                         f"<sheetData>{body}</sheetData></worksheet>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
         'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    book = f"<workbook {ns}><sheets>" + "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, name in enumerate(sheets)) + \
        "</sheets></workbook>"
    rels = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))) + "</Relationships>"
    strings = '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + "".join(
        f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", strings)
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_reads_sheets_and_sets_damaged_files_aside(spark, tmp_path):
    header = ["Impression", "Click", "Purchase", "Earning"]
    _write_xlsx(tmp_path / "exp1.xlsx", {
        "Control Group": [header, [100.5, 5, 1, 10.25], [None] * 4, [200, 6, 2, None]],
        " test group ": [header[::-1], [12, 3, 7, 150], [13, 4, "n/a", 160]],
        "Notes": [["Impression"], [1]],
    })
    _write_xlsx(tmp_path / "exp2.xlsx", {"Control Group": [header, [1, 2, 3, 4]], "Test Group": [header, [5, 6, 7, 8]]})
    # Made up for the test: an upload that broke off, and two without content.
    (tmp_path / "cut.xlsx").write_bytes((tmp_path / "exp2.xlsx").read_bytes()[:300])
    blank = spark.createDataFrame([("empty.xlsx", b""), ("null.xlsx", None)], "workbook string, content binary")
    assert list(sheets_of((tmp_path / "exp1.xlsx").read_bytes())) == ["Control Group", " test group ", "Notes"]
    files = workbook_files(spark, str(tmp_path)).union(blank)
    assert read_workbooks(files).filter("problem is null").count() == 8
    clean, quarantine = validate_workbooks(files)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in clean.collect()}
    assert got == {("exp1.xlsx", "control", 1): (100.5, 5, 1, 10.25), ("exp1.xlsx", "control", 3): (200, 6, 2, None),
                   ("exp1.xlsx", "test", 1): (150, 7, 3, 12), ("exp1.xlsx", "test", 2): (160, None, 4, 13),
                   ("exp2.xlsx", "control", 1): (1, 2, 3, 4), ("exp2.xlsx", "test", 1): (5, 6, 7, 8)}
    reasons = {(r.workbook, r.reason.split(":")[0]) for r in quarantine.collect()}
    assert reasons == {("exp1.xlsx", "blank row"), ("exp1.xlsx", "unknown sheet"), ("cut.xlsx", "cannot be opened"),
                       ("empty.xlsx", "cannot be opened"), ("null.xlsx", "cannot be opened")}


def test_uploaded_workbooks_are_written(spark, tables, tmp_path):
    clean = workbook_ingest(spark, tables, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    written = spark.read.parquet(str(tmp_path / "clean"))
    assert written.count() == clean.count() == clean.select("workbook", "arm", "row_no").distinct().count() > 0
    assert spark.read.parquet(str(tmp_path / "quarantine")).filter("reason like 'cannot be opened%'").count() > 0
