"""Zipped workbooks: archives written by the test are loaded back."""

import datetime
import io
import zipfile
from decimal import Decimal

from tablewright.plans import workbook_load as wl
from tablewright.plans.sales_analysis import ORDER_LINE_COLUMNS
from tablewright.sources import archives

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _col(i):
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def make_xlsx(rows, inline_text=False):
    """A minimal workbook: row dicts of column index -> value (str, int, float)."""
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in sorted(row.items()):
            ref_ = f"{_col(c)}{r}"
            if isinstance(value, str):
                if inline_text:
                    cells.append(f'<c r="{ref_}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>')
                else:
                    strings.append(value)
                    cells.append(f'<c r="{ref_}" t="s"><v>{len(strings) - 1}</v></c>')
            elif value is None:
                cells.append(f'<c r="{ref_}"/>')
            else:
                cells.append(f'<c r="{ref_}"><v>{value}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{NS}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
    return buf.getvalue()


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


# Made-up order line for the test workbooks.
HEADER = {i: c for i, c in enumerate(ORDER_LINE_COLUMNS)}
ROW = {0: 9000000001, 1: 900000001, 2: "ember_l", 3: 2, 4: 44936, 5: 0.8558564815,
       6: 16.5, 7: 33.004, 8: "L", 9: "Classic", 10: "Crème Fraîche, Jalapeño", 11: "The Ember Pizza "}


def files_frame(spark):
    good = make_xlsx([HEADER, ROW, {0: 9000000002, 1: 900000001, 2: "a", 4: 45000, 5: 0.5}])
    inline = make_xlsx([HEADER, {0: 7, 1: 8, 11: "X"}], inline_text=True)
    rows = [
        ("/landing/a.xlsx.zip", make_zip([("a.xlsx", good), ("__MACOSX/._a.xlsx", b"\x00\x05"),
                                          ("README.txt", b"notes")])),
        ("/landing/b.xlsx.zip", make_zip([("sub/b.xlsx", inline)])),
        ("/landing/c.xlsx.zip", make_zip([("c.xlsx", good)])[:40]),
        ("/landing/d.xlsx.zip", make_zip([("d.xlsx", b"not a workbook")])),
    ]
    now = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(p, now, len(c), c) for p, c in rows],
        "path string, modification_time timestamp, length bigint, content binary")


def test_members_and_unreadable(spark):
    files = files_frame(spark)
    members = sorted((r.path, r.member, r.uncompressed_size)
                     for r in archives.list_archive_members(files, 4).collect())
    assert [m[:2] for m in members] == [
        ("/landing/a.xlsx.zip", "README.txt"), ("/landing/a.xlsx.zip", "__MACOSX/._a.xlsx"),
        ("/landing/a.xlsx.zip", "a.xlsx"), ("/landing/b.xlsx.zip", "sub/b.xlsx"),
        ("/landing/d.xlsx.zip", "d.xlsx")]
    bad = {r.path: r for r in wl.unreadable_workbook_archives(files, 4).collect()}
    assert sorted(bad) == ["/landing/c.xlsx.zip", "/landing/d.xlsx.zip"]
    assert bad["/landing/c.xlsx.zip"].length == 40


def test_typed_rows(spark):
    rows = {(r.source_path, r.sheet_row): r for r in wl.load_order_workbooks(files_frame(spark), 4).collect()}
    assert sorted(rows) == [("/landing/a.xlsx.zip", 2), ("/landing/a.xlsx.zip", 3),
                            ("/landing/b.xlsx.zip", 2)]
    r = rows[("/landing/a.xlsx.zip", 2)]
    assert (r.order_details_id, r.order_id, r.pizza_id, r.quantity) == (9000000001, 900000001, "ember_l", 2)
    assert r.order_date == datetime.date(2023, 1, 10) and r.order_time == "20:32:26"
    assert (r.unit_price, r.total_price) == (Decimal("16.50"), Decimal("33.00"))
    assert r.pizza_ingredients == "Crème Fraîche, Jalapeño" and r.pizza_name == "The Ember Pizza "
    assert r.member == "a.xlsx"
    r3 = rows[("/landing/a.xlsx.zip", 3)]
    assert r3.quantity is None and r3.total_price is None and r3.order_time == "12:00:00"
    b = rows[("/landing/b.xlsx.zip", 2)]
    assert (b.order_details_id, b.pizza_name, b.order_date) == (7, "X", None)


def test_batch_job_rerun(spark, scratch_dir):
    path = f"{scratch_dir}/files"
    files_frame(spark).write.parquet(path)
    args = (spark, path, f"{scratch_dir}/lines", f"{scratch_dir}/bad", f"{scratch_dir}/work", 4)
    first = sorted(wl.run_load_order_workbooks(*args).collect())
    assert sorted(wl.run_load_order_workbooks(*args).collect()) == first
    assert spark.read.parquet(f"{scratch_dir}/bad").count() == 2


def damage(content, member, how):
    """Spoil one member of a ZIP made for this test: its data or its encryption flag."""
    raw = bytearray(content)
    name = member.encode()
    local, listed = raw.find(name), raw.rfind(name)
    if how == "encrypted":
        raw[local - 24] |= 1
        raw[listed - 38] |= 1
    else:
        start = local + len(name)
        raw[start:start + 12] = b"\xff" * 12
    return bytes(raw)


def test_damaged_members_leave_the_rest_readable(spark):
    good = make_xlsx([HEADER, ROW])
    wide = make_xlsx([HEADER, {**ROW, 4: 1e300, 6: 1e25}])
    rows = [(f"/landing/{how}.zip", damage(make_zip([("good.xlsx", good), ("zbad.xlsx", good)]), "zbad.xlsx", how))
            for how in ("encrypted", "stream")] + [("/landing/wide.zip", make_zip([("wide.xlsx", wide)]))]
    files = spark.createDataFrame([(p, len(c), c) for p, c in rows], "path string, length bigint, content binary")
    listed = {(r.path, r.member) for r in archives.list_archive_members(files).collect()}
    assert listed == {("/landing/encrypted.zip", "good.xlsx"), ("/landing/stream.zip", "good.xlsx"),
                      ("/landing/wide.zip", "wide.xlsx")}
    bad = {(r.path, r.member) for r in archives.unreadable_archives(files).collect()}
    assert bad == {("/landing/encrypted.zip", "zbad.xlsx"), ("/landing/stream.zip", "zbad.xlsx")}
    lines = {r.source_path: r for r in wl.load_order_workbooks(files).collect()}
    assert len(lines) == 3
    assert (lines["/landing/wide.zip"].order_date, lines["/landing/wide.zip"].unit_price) == (None, None)
    assert {r.path for r in wl.unreadable_workbook_archives(files).collect()} == {p for p, _ in bad}
