"""Landed files round-trip through the readers into the plans."""

import json
import os
import tempfile
import zipfile
from decimal import Decimal

import pandas as pd

from tradelens.plans import prices
from tradelens.sources import landed


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tradelens-landed-")


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_trade_responses_keep_file_and_position(spark):
    root = _scratch()
    rec = {"period": "202312", "reporterCode": 288, "partnerCode": 156, "flowCode": "M",
           "cmdCode": "TOTAL", "primaryValue": 100.5}
    _write(f"{root}/landed=1/a.json", json.dumps({"data": [rec, {**rec, "flowCode": "X"}]}))
    _write(f"{root}/landed=2/b.json", json.dumps({"data": None}))
    _write(f"{root}/landed=3/c.json", json.dumps({"count": 0}))
    rows = landed.read_trade_records(spark, root).orderBy("pos").collect()
    assert [(r.pos, r.flowCode) for r in rows] == [(0, "M"), (1, "X")]
    assert rows[0].delivery.endswith("landed=1/a.json")
    assert rows[0].primaryValue == Decimal("100.500000")


def test_partner_areas_from_response(spark):
    root = _scratch()
    _write(f"{root}/areas.json", json.dumps({"results": [
        {"PartnerCode": 156, "PartnerCodeIsoAlpha3": "CHN", "isGroup": False},
        {"PartnerCode": 97, "PartnerCodeIsoAlpha3": "EUR", "isGroup": True}]}))
    rows = landed.read_partner_areas(spark, root).orderBy("pos").collect()
    assert [(r.pos, r.PartnerCode, r.isGroup) for r in rows] == [(0, 156, False), (1, 97, True)]


def test_news_bodies_reject_empty_html_and_malformed(spark):
    root = _scratch()
    # Made-up article bodies for the test.
    _write(f"{root}/a.json", json.dumps({"articles": [
        {"url": "https://x.example/1", "title": "Strike at Tema port", "seendate": "20240105T101500Z",
         "language": "English"}]}))
    _write(f"{root}/b.json", "")
    _write(f"{root}/c.json", "<html><body>rate limited</body></html>")
    _write(f"{root}/d.json", '{"articles": [')
    status = {os.path.basename(r.delivery): r.status
              for r in landed.news_delivery_status(landed.landed_bodies(spark, root)).collect()}
    # Zero-length files are never listed by Spark's file sources, so they
    # contribute no rows and no status; blank bodies do.
    assert status.pop("b.json", "empty") == "empty"
    assert status == {"a.json": "ok", "c.json": "malformed", "d.json": "malformed"}
    rows = landed.read_news_articles(spark, root).collect()
    assert len(rows) == 1 and rows[0].pos == 0 and rows[0].title == "Strike at Tema port"


def test_weather_location_from_folder(spark):
    root = _scratch()
    body = {"current": {"time": "2024-01-05T10:15", "temperature_2m": 29.5,
                        "wind_speed_10m": 50.5, "precipitation": 15.35, "weather_code": 42}}
    _write(f"{root}/location=TEMA/20240105T101700.json", json.dumps(body, indent=2))
    row = landed.read_weather_readings(spark, root).collect()[0]
    assert (row.location, row.time, row.weather_code) == ("TEMA", "2024-01-05T10:15", 42)


def test_port_stats_csv_lines(spark):
    root = _scratch()
    _write(f"{root}/release-2024-06.csv",
           "port_code,year,metric,value,unit\n TEMA ,2024,vessel_calls,1736,calls\n"
           "tema,2024.0,cargo_tonnes,n/a,\n")
    rows = landed.read_port_stats_csv(spark, root).orderBy("line").collect()
    assert [(r.line, r.port_code, r.year, r.value) for r in rows] == [
        (2, " TEMA ", "2024", "1736"), (3, "tema", "2024.0", "n/a")]


def _xlsx(path: str, grid: dict[tuple[int, int], str]) -> None:
    """A minimal workbook with one 'Monthly Prices' sheet holding shared strings."""
    strings = sorted(set(grid.values()))
    index = {s: i for i, s in enumerate(strings)}
    rows: dict[int, list] = {}
    for (r, c), text in grid.items():
        rows.setdefault(r, []).append((c, text))
    sheet_rows = "".join(
        f'<row r="{r + 1}">' + "".join(
            f'<c r="{chr(65 + c)}{r + 1}" t="s"><v>{index[t]}</v></c>' for c, t in sorted(cells))
        + "</row>" for r, cells in sorted(rows.items()))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="Description" sheetId="1" r:id="rId1"/>'
                    '<sheet name="Monthly Prices" sheetId="2" r:id="rId2"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                    '<row r="1"><c r="A1" t="inlineStr"><is><t>Cocoa</t></is></c></row>'
                    "</sheetData></worksheet>")
        zf.writestr("xl/worksheets/sheet2.xml",
                    f'<worksheet xmlns="{main}"><sheetData>{sheet_rows}</sheetData></worksheet>')


def test_workbook_to_prices(spark):
    root = _scratch()
    grid = {(0, 0): "Monthly prices", (1, 1): "CRUDE OIL, BRENT", (1, 2): "Cocoa",
            (1, 3): "Gold", (2, 1): "($/bbl)", (2, 2): "($/kg)", (2, 3): "($/troy oz)",
            (3, 0): "2023M10", (3, 1): "90", (3, 2): "4", (3, 3): "…",
            (4, 0): "note", (4, 1): "1", (4, 2): "1", (4, 3): "1",
            (5, 0): "2023M12", (5, 2): "5", (5, 3): "2000"}
    _xlsx(f"{root}/release=2023-12/workbook.xlsx", grid)
    cells = landed.read_workbook_cells(spark, root)
    layout = prices.sheet_layout(cells).collect()[0]
    assert (layout.header_row, layout.unit_row, layout.data_start) == (1, 2, 3)
    got = sorted((r.commodity, str(r.period), r.price_usd, r.unit)
                 for r in prices.extracted_prices(cells).collect())
    assert got == [("cocoa", "2023-10-01", Decimal("4.000000"), "$/kg"),
                   ("cocoa", "2023-12-01", Decimal("5.000000"), "$/kg"),
                   ("crude_brent", "2023-10-01", Decimal("90.000000"), "$/bbl"),
                   ("gold", "2023-12-01", Decimal("2000.000000"), "$/troy oz")]
    report = prices.price_ingest_report(cells).collect()[0]
    assert (report.status, report.rows, report.series, report.unmatched) == (
        "loaded", 4, 3, ["rice"])
    latest = {r.commodity: r for r in prices.commodity_price_latest(
        prices.price_batch(cells)).collect()}
    assert latest["cocoa"].prior_period_price == Decimal("4.000000")
    assert latest["cocoa"].pct_change_mom == Decimal("25.00")
    assert latest["gold"].prior_period_price is None


def test_damaged_workbooks_stop_no_other(tmp_path):
    """One byte of a workbook is changed, each time another: it is read or it fails, but never ends the batch."""
    _xlsx(str(tmp_path / "release" / "book.xlsx"), {(0, 0): "Cocoa"})
    whole = (tmp_path / "release" / "book.xlsx").read_bytes()
    books = [("whole", whole)]
    books += [(f"byte {at}", whole[:at] + bytes([whole[at] ^ 0x55]) + whole[at + 1:]) for at in range(0, len(whole), 7)]
    books += [("cut", whole[:-30]), ("empty", b""), ("none", None)]
    found = list(landed.read_cells([pd.DataFrame(books, columns=["file", "content"])], "Monthly Prices"))
    assert {(cell.file, cell.text) for part in found for cell in part.itertuples()} >= {("whole", "Cocoa")}
