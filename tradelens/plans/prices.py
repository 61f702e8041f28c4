"""Commodity prices: workbook cells to monthly series, latest prices and history.

Workbooks arrive as a long cell table ``(file, row, col, text)``. The layout
of each file (header row, unit row, first data row) is found with per-file
aggregates, so any number of workbooks is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradelens.functions import rules
from tradelens.functions.columns import pct_change, strip
from tradelens.operators.merge import merge_by_key
from tradelens.operators.series import keep_last, latest_with_history
from tradelens.schemas import MONEY, PRICE_KEY, point_type

PRICE_COLUMNS = ["commodity", "period", "price_usd", "unit"]


def _period_label(text) -> tuple:
    """(is a valid ``YYYYMmm`` label, first day of that month).

    The parts are parsed with ``try_cast``: Spark may evaluate a shared
    subexpression before the pattern test that guards it, and a plain cast
    of the empty text of a non-matching label would fail.
    """
    year = F.regexp_extract(text, rules.PERIOD_LABEL, 1).try_cast("int")
    month = F.regexp_extract(text, rules.PERIOD_LABEL, 2).try_cast("int")
    valid = F.coalesce(text.rlike(rules.PERIOD_LABEL) & month.between(1, 12), F.lit(False))
    period = F.when(valid, F.make_date(year, month, F.lit(1)))
    return valid, period


def sheet_outline(cells: DataFrame, marker: str = rules.HEADER_MARKER,
                  search_rows: int = rules.HEADER_SEARCH_ROWS,
                  candidates: dict[str, list[str]] | None = None) -> DataFrame:
    """Per workbook its header row, first data row and the column of each commodity.

    One pass over the cells. A header stands in the first ``search_rows`` rows,
    so besides two row numbers only the cells of those rows and the one below
    are gathered for a workbook; header and unit texts are then looked up in
    them. For a commodity the earliest candidate text with any match wins, then
    the leftmost column. A workbook without a header has NULLs and no series.
    """
    row, text = F.col("row"), F.col("text")
    label = (F.col("col") == 0) & _period_label(text)[0]
    outline = cells.groupBy("file").agg(
        F.min(F.when((row < search_rows) & text.contains(marker), row)).alias("header_row"),
        F.collect_set(F.when(label & (row < search_rows), row)).alias("_early"),
        F.min(F.when(label & (row >= search_rows), row)).alias("_late"),
        F.collect_list(F.when(row <= search_rows, F.struct("row", "col", "text"))).alias("_top"))
    header_row = F.col("header_row")
    head = F.filter("_top", lambda c: c["row"] == header_row)

    def unit_below(col):
        below = F.filter("_top", lambda c: (c["row"] == header_row + 1) & (c["col"] == col))
        return F.nullif(F.regexp_replace(strip(F.try_element_at(below, F.lit(1))["text"]),
                                         r"^[()]+|[()]+$", ""), F.lit(""))

    def best_column(texts):
        return F.array_min(F.concat(*[
            F.transform(F.filter(head, lambda c: F.lower(c["text"]).contains(wanted.lower())),
                        lambda c: F.struct(F.lit(priority).alias("priority"), c["col"].alias("col"),
                                           c["text"].alias("header")))
            for priority, wanted in enumerate(texts)]))

    found = F.filter(F.array(*[
        F.struct(F.lit(key).alias("commodity"), best_column(texts).alias("best"))
        for key, texts in (candidates or rules.SERIES_CANDIDATES).items()]),
        lambda s: s["best"].isNotNull())
    series = F.transform(found, lambda s: F.struct(
        s["commodity"].alias("commodity"), s["best"]["col"].cast("int").alias("col"),
        s["best"]["header"].alias("header"), unit_below(s["best"]["col"]).alias("unit")))
    first_data = F.least(F.array_min(F.filter("_early", lambda r: r > header_row)), F.col("_late"))
    return outline.select(
        "file", header_row.cast("int").alias("header_row"),
        F.when(header_row.isNotNull(), first_data).cast("int").alias("data_start"),
        series.alias("series"))


def sheet_layout(cells: DataFrame) -> DataFrame:
    """Header row, unit row and first data row of each workbook that has a header."""
    return (sheet_outline(cells).filter(F.col("header_row").isNotNull())
            .select("file", "header_row", (F.col("header_row") + 1).alias("unit_row"), "data_start"))


def series_columns(cells: DataFrame) -> DataFrame:
    """Column, header text and unit of each commodity that a workbook's header names."""
    return sheet_outline(cells).select("file", F.inline("series"))


def extracted_prices(cells: DataFrame, outline: DataFrame | None = None) -> DataFrame:
    """Long monthly prices per workbook, before merging across files.

    Blank and non-numeric cells give no row. The cells are read twice: for the
    outline of each workbook, and for the labels and prices of its data rows,
    which are brought together by sheet row, so a large workbook is spread over
    many tasks.
    """
    outline = sheet_outline(cells) if outline is None else outline
    valid, period = _period_label(F.col("text"))
    data = (cells.join(outline.select("file", "data_start", "series"), "file")
            .filter(F.col("row") >= F.col("data_start"))
            .select("file", "row", F.when((F.col("col") == 0) & valid, period).alias("_label"),
                    F.filter("series", lambda s: s["col"] == F.col("col")).alias("_series"),
                    strip("text").try_cast(MONEY).alias("_price"))
            .filter(F.col("_label").isNotNull()
                    | (F.col("_price").isNotNull() & (F.size("_series") > 0))))
    priced = F.when(F.col("_price").isNotNull(), F.struct("_price", "_series"))
    rows = (data.groupBy("file", "row")
            .agg(F.max("_label").alias("period"), F.collect_list(priced).alias("_prices"))
            .filter(F.col("period").isNotNull())
            .select("file", "row", "period", F.inline("_prices"))
            .select("file", "row", "period", F.col("_price").alias("price_usd"), F.inline("_series")))
    # A label repeated within one file: its lowest row is kept.
    return (keep_last(rows.select("file", "commodity", "period", "price_usd", "unit",
                                  (-F.col("row")).alias("_neg_row")),
                      ["file", "commodity", "period"], "_neg_row")
            .select("file", "commodity", "period", "price_usd", "unit"))


def price_ingest_report(cells: DataFrame,
                        catalog: Sequence[str] = tuple(rules.COMMODITY_KEYS),
                        extracted: DataFrame | None = None,
                        files: DataFrame | None = None) -> DataFrame:
    """Per workbook: status (loaded, no_header, no_data, no_series), rows, matched series
    and unmatched catalog commodities.

    ``extracted`` are the workbooks' prices, if they are at hand. ``files``
    names all workbooks, so that those without any cell are reported too.
    """
    outline = sheet_outline(cells)
    if extracted is None:
        extracted = extracted_prices(cells, outline)
    if files is not None:
        outline = files.select("file").join(outline, "file", "left")
    counts = extracted.groupBy("file").agg(F.count(F.lit(1)).alias("_rows"))
    matched = F.coalesce(F.transform("series", lambda s: s["commodity"]),
                         F.array().cast("array<string>"))
    status = (F.when(F.col("header_row").isNull(), F.lit("no_header"))
              .when(F.col("data_start").isNull(), F.lit("no_data"))
              .when(F.size(matched) == 0, F.lit("no_series"))
              .otherwise(F.lit("loaded")))
    return outline.join(counts, "file", "left").select(
        "file", status.alias("status"),
        F.when(status == "loaded", F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("rows"),
        F.size(matched).cast("long").alias("series"),
        F.array_except(F.array(*[F.lit(c) for c in sorted(catalog)]), matched).alias("unmatched"))


def latest_release_prices(extracted: DataFrame) -> DataFrame:
    """One row per (commodity, period) across files: the greatest file name wins."""
    return keep_last(extracted, PRICE_KEY, "file").select(*PRICE_COLUMNS)


def price_batch(cells: DataFrame) -> DataFrame:
    """The prices that an ingest of these workbook cells upserts."""
    return latest_release_prices(extracted_prices(cells))


def price_sheet_ingest(stored: DataFrame, cells: DataFrame) -> DataFrame:
    """The stored price table after upserting the prices of all workbooks."""
    return merge_by_key(stored.select(*PRICE_COLUMNS), price_batch(cells), PRICE_KEY)


def price_history(prices: DataFrame,
                  commodities: Sequence[str] = tuple(rules.COMMODITY_KEYS)) -> DataFrame:
    """Full ascending history of the chosen commodities."""
    return (prices.filter(F.col("commodity").isin(*commodities)).select(*PRICE_COLUMNS)
            .orderBy("commodity", "period"))


def price_range_years(prices: DataFrame, years: int = 5) -> DataFrame:
    """Each series from ``years`` calendar years before its own latest month onward.

    A series holds one row per month (the table's key is commodity and
    period), so the window over one series is bounded by its months however
    many series there are.
    """
    latest = F.max("period").over(Window.partitionBy("commodity"))
    return (prices.select(*PRICE_COLUMNS).withColumn("_latest", latest)
            .filter(F.col("period") >= F.add_months("_latest", -12 * years))
            .select(*PRICE_COLUMNS))


def commodity_price_latest(prices: DataFrame, points: int = 12) -> DataFrame:
    """Per commodity: latest row, the prior row's price, percent change and sparkline."""
    latest = latest_with_history(prices.select(*PRICE_COLUMNS), ["commodity"], "period",
                                 "price_usd", points, "sparkline_12m")
    return latest.select(
        "commodity", "period", "price_usd", "unit",
        F.col("_prior_value").alias("prior_period_price"),
        pct_change("price_usd", "_prior_value").alias("pct_change_mom"),
        F.col("sparkline_12m").cast(ArrayType(point_type())))


def kpi_commodity_price(prices: DataFrame, commodity: str = "cocoa") -> DataFrame:
    """Latest versus prior price of one commodity as exactly one row."""
    latest = commodity_price_latest(prices.filter(F.col("commodity") == commodity))
    zero = F.lit(0).cast(MONEY)
    return latest.agg(
        F.coalesce(F.max("price_usd"), zero).cast(MONEY).alias("current_value"),
        F.coalesce(F.max("prior_period_price"), zero).cast(MONEY).alias("prior_value"),
        F.first("sparkline_12m", ignorenulls=True).alias("sparkline"))


def catalog_frame(spark) -> DataFrame:
    """The commodity catalog as a dimension: key and display label."""
    return spark.createDataFrame([(c[0], c[1]) for c in rules.COMMODITIES],
                                 "commodity string, label string")


def commodity_bundles(prices: DataFrame, history_years: int = 2) -> DataFrame:
    """One display bundle per catalog commodity, present even without price rows."""
    catalog = catalog_frame(prices.sparkSession)
    latest = commodity_price_latest(prices)
    history = (price_range_years(prices, history_years).groupBy("commodity")
               .agg(F.array_sort(F.collect_list(F.struct("period", "price_usd", "unit")))
                    .alias("_h")))
    empty = F.array().cast("array<struct<period:date,value:decimal(22,6)>>")
    hist_points = F.transform(F.col("_h"), lambda r: F.struct(r["period"].alias("period"),
                                                              r["price_usd"].alias("value")))
    return (catalog.join(latest, "commodity", "left").join(history, "commodity", "left")
            .select("commodity", "label", "period", "price_usd",
                    F.coalesce(F.col("unit"), F.try_element_at(F.col("_h"), F.lit(-1))["unit"])
                    .alias("unit"),
                    "pct_change_mom",
                    F.coalesce(F.col("sparkline_12m"), empty).alias("sparkline_12m"),
                    F.coalesce(hist_points, empty).alias("history"))
            .orderBy("commodity"))


def commodity_drilldown(prices: DataFrame, trade_pivot: DataFrame, commodity: str,
                        years: int = 5) -> DataFrame:
    """A commodity page: its five-year price range beside its pivoted World trade.

    One row per month present on either side; the two are aligned by period
    and never summed together.
    """
    price_side = (price_range_years(prices.filter(F.col("commodity") == commodity), years)
                  .select("period", "price_usd", "unit"))
    return (price_side.join(trade_pivot, "period", "full_outer")
            .select(F.lit(commodity).alias("commodity"), "period", "price_usd", "unit",
                    "import_usd", "export_usd")
            .orderBy("period"))


def wide_price_load(stored: DataFrame, sheets: DataFrame) -> DataFrame:
    """The stored price table after the prices of wide releases, which name no units.

    A stored price is replaced and its unit stays; new rows have no unit.
    """
    priced = wide_price_history(sheets).select(*PRICE_KEY, "price_usd")
    return merge_by_key(stored.select(*PRICE_COLUMNS), priced, PRICE_KEY)


def price_profile(price_rows: DataFrame) -> DataFrame:
    """Rows, first and last month per commodity."""
    return (price_rows.groupBy("commodity")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("period").alias("first_period"),
                 F.max("period").alias("last_period")))


def wide_price_history(sheets: DataFrame) -> DataFrame:
    """One price per commodity and month from all wide releases, with the release it is from.

    Every column but ``release`` and ``period`` is a series. The greatest
    release name with a price for a month wins, so a later release without one
    removes nothing.
    """
    series = [c for c in sheets.columns if c not in ("release", "period")]
    valid, period = _period_label(F.col("period"))
    # Names may hold any character, so the columns are numbered while they are unpivoted.
    numbers = [f"_{n}" for n in range(len(series))]
    texts = [F.col("`" + c.replace("`", "``") + "`").cast("string").alias(n) for c, n in zip(series, numbers, strict=True)]
    names = F.array(*map(F.lit, series))
    long = (sheets.filter(valid).select("release", period.alias("period"), *texts)
            .unpivot(["release", "period"], numbers, "_number", "_text")
            .withColumn("commodity", F.get(names, F.substring("_number", 2, 9).cast("int"))))
    priced = (long.select("commodity", "period", strip("_text").try_cast(MONEY).alias("price_usd"), "release")
              .filter(F.col("price_usd").isNotNull()))
    return (keep_last(priced, ["commodity", "period"], "release")
            .select("commodity", "period", "price_usd", "release"))
