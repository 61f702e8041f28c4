"""Readers for landed provider responses: JSON bodies, CSV releases and XLSX workbooks.

Each feed has a function that turns landed files, held as rows ``(delivery,
body)``, into the row-per-record layout the plans take, and a reader that does
so for a folder. Both keep the file name (``delivery``, ``release`` or
``file``) and the position in the file as arrival order. File names sort by
landing time, so the greatest name is the latest delivery.
"""

from __future__ import annotations

import csv
import io
import logging
import re
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.functions.columns import is_blank, strip
from tradelens.schemas import (
    AREAS_RESPONSE, NEWS_RESPONSE, PORT_STATS_CSV, PRICE_CELLS, TRADE_RESPONSE, WEATHER_RESPONSE,
)

log = logging.getLogger(__name__)


def landed_bodies(spark: SparkSession, path: str) -> DataFrame:
    """One row per file below a folder, empty ones included: ``(delivery, body)``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select(F.col("path").alias("delivery"),
                    F.col("content").cast("string").alias("body")))


# JSON as its standard defines it; Spark's reader is more lenient by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body) -> Column:
    """Whether a text is exactly one complete JSON object, white space around it aside.

    Spark's JSON functions stop after the first value and ignore what follows.
    So the text is read as the first element of a list whose second element is
    the text's own hash: only if nothing else follows the object does the list
    have these two elements.
    """
    text = strip(body)
    mark = F.md5(text)
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')),
                        "array<string>", _STRICT)
    return F.coalesce(text.startswith("{") & (F.size(parts) == 2)
                      & (F.try_element_at(parts, F.lit(2)) == mark), F.lit(False))


def body_status(body) -> Column:
    """``empty`` (nothing but white space), ``malformed`` (not one JSON object) or ``ok``."""
    return (F.when(is_blank(body), F.lit("empty"))
            .when(is_json_object(body), F.lit("ok")).otherwise(F.lit("malformed")))


def _elements(bodies: DataFrame, schema: StructType, field: str) -> DataFrame:
    """One row per element of a list in each readable JSON body, with its position from 0."""
    return (bodies.filter(is_json_object("body"))
            .select("delivery", F.posexplode(F.from_json("body", schema)[field]).alias("pos", "_e"))
            .select("delivery", F.col("pos").cast("int"), "_e.*"))


def trade_records(bodies: DataFrame) -> DataFrame:
    """One row per element of ``data[]``; unreadable bodies and a missing or NULL list give none."""
    return _elements(bodies, TRADE_RESPONSE, "data")


def news_articles(bodies: DataFrame) -> DataFrame:
    """One row per element of ``articles[]``; empty, HTML or malformed bodies give none."""
    return _elements(bodies, NEWS_RESPONSE, "articles")


def news_delivery_status(bodies: DataFrame) -> DataFrame:
    """Per news file whether its body is ok, empty or malformed, and how many articles it lists."""
    listed = F.from_json("body", "articles array<string>")["articles"]
    return (bodies.select("delivery", "body", body_status("body").alias("status"))
            .select("delivery", "status",
                    F.when(F.col("status") == "ok", F.coalesce(F.array_size(listed), F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("articles")))


def weather_readings(bodies: DataFrame) -> DataFrame:
    """The ``current`` object of each readable response, with its location from the
    ``location=<PORT>`` folder that the file landed in."""
    location = F.regexp_extract("delivery", "location=([^/]*)/", 1)
    return (bodies.filter(is_json_object("body"))
            .select("delivery", F.nullif(location, F.lit("")).alias("location"),
                    F.from_json("body", WEATHER_RESPONSE)["current"].alias("_current"))
            .filter(F.col("_current").isNotNull())
            .select("delivery", "location", "_current.*"))


def port_stats_rows(bodies: DataFrame) -> DataFrame:
    """CSV releases as text columns, with release name and the record's number in its file.

    The first record names the columns, in any order; other columns are
    ignored. Every value stays text so validation sees what landed; an empty
    field is NULL. Blank lines are skipped. A quoted field may span lines, so
    a release is parsed as one text.
    """
    wanted = PORT_STATS_CSV.names[2:]

    def parse(batches):
        csv.field_size_limit(2**31 - 1)
        for pdf in batches:
            for release, body in zip(pdf["delivery"], pdf["body"]):
                records = csv.reader(io.StringIO(body or "", newline=""))
                names = [n.strip("\ufeff \t") for n in next(records, [])]
                rows = []
                for line, record in enumerate(records, start=2):
                    if len(record) > 1 or "".join(record).strip():
                        fields = dict(zip(names, record))
                        rows.append((release, line, *[fields.get(c) or None for c in wanted]))
                yield pd.DataFrame(rows, columns=PORT_STATS_CSV.names)

    return bodies.select("delivery", "body").mapInPandas(parse, PORT_STATS_CSV)


def read_trade_records(spark: SparkSession, path: str) -> DataFrame:
    """The trade records of a folder of JSON responses."""
    return trade_records(landed_bodies(spark, path))


def read_news_articles(spark: SparkSession, path: str) -> DataFrame:
    """The articles of a folder of JSON responses."""
    return news_articles(landed_bodies(spark, path))


def read_weather_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings of a folder of JSON responses, one folder for each location."""
    return weather_readings(landed_bodies(spark, path))


def read_port_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a folder of CSV releases."""
    return port_stats_rows(landed_bodies(spark, path))


def read_partner_areas(spark: SparkSession, path: str) -> DataFrame:
    """The area list as ``(pos, PartnerCode, PartnerCodeIsoAlpha3, isGroup)``."""
    return _elements(landed_bodies(spark, path), AREAS_RESPONSE, "results").drop("delivery")


# Workbooks ---------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_cells(content: bytes, sheet: str) -> list[tuple[int, int, str]]:
    """Non-empty cells of one sheet of an XLSX file as (row, col, text), 0-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        rel_id = next((s.get(f"{{{_NS['r']}}}id") for s in book.iter(f"{{{_NS['m']}}}sheet")
                       if s.get("name") == sheet), None)
        if rel_id is None:
            return []
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['p']}}}Relationship")
                      if r.get("Id") == rel_id)
        target = target.lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
                      for si in sst.iter(f"{{{_NS['m']}}}si")]
        cells = []
        for c in ElementTree.fromstring(zf.read(target)).iter(f"{{{_NS['m']}}}c"):
            m = _REF.match(c.get("r", ""))
            if not m:
                continue
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                text = shared[int(v.text)] if kind == "s" else v.text
            cells.append((int(m.group(2)) - 1, _col_index(m.group(1)), text))
        return cells


def read_cells(batches: Iterable[pd.DataFrame], sheet: str) -> Iterator[pd.DataFrame]:
    """The cells of one sheet of each workbook (file, content); unreadable ones are logged and left out."""
    for pdf in batches:
        for file, content in zip(pdf["file"], pdf["content"]):
            try:
                cells = workbook_cells(bytes(content or b""), sheet)
            except Exception as error:  # a damaged file can fail anywhere in the readers
                log.warning("workbook %s cannot be read: %r", file, error)
                continue
            yield pd.DataFrame([(file, *cell) for cell in cells], columns=PRICE_CELLS.names)


def price_cells(workbooks: DataFrame, sheet: str = "Monthly Prices") -> DataFrame:
    """The cells of one sheet of each workbook ``(file, content)`` as ``(file, row, col, text)``.

    A workbook that cannot be read or lacks the sheet gives no cells.
    """
    return workbooks.select("file", "content").mapInPandas(lambda batches: read_cells(batches, sheet), PRICE_CELLS)


def read_workbook_cells(spark: SparkSession, path: str, sheet: str = "Monthly Prices"
                        ) -> DataFrame:
    """A folder of XLSX releases as one cell table, parsed in parallel."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(path))
    return price_cells(files.select(F.col("path").alias("file"), "content"), sheet)
