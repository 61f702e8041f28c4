"""Trade flows: from landed customs records to rankings, shares and KPIs.

The stored table mixes two grains: all-commodity totals per partner
(``hs_code = 'TOTAL'``) and World totals per tracked commodity
(``partner = 'W00'``). Rankings and KPIs read the ``TOTAL`` grain only, so
nothing is counted twice. "Trade value" is imports plus exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions import rules
from tradelens.functions.columns import (
    blank_to_null, pct_change, points_or_null, strip, yyyymm_to_date,
)
from tradelens.operators.joins import broadcast_if_small
from tradelens.operators.merge import merge_by_key
from tradelens.operators.quality import combine_rows, constraint_report, profile
from tradelens.operators.series import keep_last, with_share_of_total
from tradelens.schemas import MONEY, TRADE_KEY

TRADE_COLUMNS = ["period", "reporter", "partner", "flow", "hs_code", "commodity_name",
                 "value_usd", "qty", "qty_unit"]


# Reference data ------------------------------------------------------------

def partner_lookup(areas: DataFrame) -> DataFrame:
    """Area code -> ISO3. Groups and rows lacking a code or ISO are skipped; the
    highest ``pos`` wins for a repeated code; code 0 always maps to ``W00``."""
    usable = areas.filter(
        ~F.coalesce(F.col("isGroup"), F.lit(False))
        & F.col("PartnerCode").isNotNull()
        & F.col("PartnerCodeIsoAlpha3").isNotNull()
        & (F.col("PartnerCodeIsoAlpha3") != F.lit(""))
        & (F.col("PartnerCode") != F.lit(rules.WORLD_CODE)))
    latest = keep_last(usable.select(F.col("PartnerCode").alias("partner_code"),
                                     F.col("PartnerCodeIsoAlpha3").alias("iso3"), "pos"),
                       "partner_code", "pos").drop("pos")
    world = areas.sparkSession.createDataFrame(
        [(rules.WORLD_CODE, rules.WORLD_ISO)], "partner_code int, iso3 string")
    return latest.unionByName(world)


def month_spine(spark: SparkSession, end: str = rules.DEFAULT_END_MONTH,
                n: int = rules.DEFAULT_MONTHS) -> DataFrame:
    """The ``n`` months ending at ``end`` inclusive, as ``month`` date and ``yyyymm`` text."""
    months = F.explode(F.sequence(F.add_months(F.to_date(F.lit(end)), 1 - n),
                                  F.to_date(F.lit(end)), F.expr("interval 1 month")))
    return (spark.range(1).select(months.alias("month"))
            .select("month", F.date_format("month", "yyyyMM").alias("yyyymm")))


# Record-level rules --------------------------------------------------------

def canonical_trade_records(raw: DataFrame) -> DataFrame:
    """Keeps the all-subcategory rows: no second partner, customs procedure or mode."""
    return raw.filter(
        F.coalesce(F.col("partner2Code"), F.lit(0)) == 0) \
        .filter(F.coalesce(F.col("motCode"), F.lit(0)) == 0) \
        .filter(F.coalesce(F.col("customsCode"), F.lit("C00")) == "C00")


def _with_partner(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``partner``: stripped non-empty ``partnerISO``, else the code's lookup ISO.

    ``lookup`` comes from ``broadcast_if_small``: one row per area code, so
    the records are never shuffled for it.
    """
    lk = lookup.select(F.col("partner_code").alias("_code"), F.col("iso3").alias("_iso"))
    joined = raw.join(lk, raw["partnerCode"] == lk["_code"], "left")
    return (joined.withColumn("partner", F.coalesce(blank_to_null("partnerISO"), F.col("_iso")))
            .drop("_code", "_iso"))


def resolve_partner(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records whose partner resolves, with ``delivery``, ``pos``, code and partner."""
    return (_with_partner(raw, broadcast_if_small(lookup)).filter(F.col("partner").isNotNull())
            .select("delivery", "pos", "partnerCode", "partner"))


def scope_trade_records(raw: DataFrame, months: DataFrame, reporter_code: int | None = None,
                        hs_codes: Sequence[str] = tuple(rules.TRACKED_HS)) -> DataFrame:
    """Tags records of the two grains inside the month range with ``pass``.

    Pass 1: all-commodity rows (``cmdCode`` TOTAL, empty or NULL) of every
    partner but World. Pass 2: World rows of a tracked HS code. A record is of
    World if its ISO says so or, without an ISO, if its partner code is 0. The
    month list holds one row per month of the range (``month_spine``), so the
    range test is a broadcast semi join once its size is checked.
    """
    cmd = strip("cmdCode")
    iso = F.nullif(strip("partnerISO"), F.lit(""))
    is_world = F.coalesce(iso == rules.WORLD_ISO, F.col("partnerCode") == rules.WORLD_CODE, F.lit(False))
    pass1 = (F.col("cmdCode").isNull() | (F.col("cmdCode") == "") | (cmd == rules.TOTAL_HS)) & ~is_world
    pass2 = is_world & cmd.isin(*hs_codes)
    scoped = raw.join(broadcast_if_small(months.select(F.col("yyyymm").alias("period"))),
                      "period", "left_semi")
    if reporter_code is not None:
        scoped = scoped.filter(F.col("reporterCode").isNull()
                               | (F.col("reporterCode") == reporter_code))
    return (scoped.withColumn("pass", F.when(pass1, F.lit(1)).when(pass2, F.lit(2)))
            .filter(F.col("pass").isNotNull()))


def normalize_trade(raw: DataFrame, lookup: DataFrame, hs_default=rules.TOTAL_HS,
                    allow_world=False) -> DataFrame:
    """Raw records -> trade rows with ``delivery`` and ``pos`` as arrival order.

    ``hs_default`` and ``allow_world`` may be Columns, so one pass over the
    records can apply per-grain settings. Records failing any field rule are
    dropped; repeated records give repeated rows.
    """
    hs_default_col = hs_default if not isinstance(hs_default, str) else F.lit(hs_default)
    allow_col = allow_world if not isinstance(allow_world, bool) else F.lit(allow_world)
    # The area lookup (a code list) is size-checked once; the hint holds
    # for both of its joins, partner and reporter.
    lookup = broadcast_if_small(lookup)
    rep = lookup.select(F.col("partner_code").alias("_rcode"), F.col("iso3").alias("reporter"))
    flow = F.col("flowCode")
    flow_name = F.when(flow == "M", F.lit(rules.FLOW_CODES["M"])) \
        .when(flow == "X", F.lit(rules.FLOW_CODES["X"]))
    hs_code = strip(F.coalesce(F.nullif(F.col("cmdCode"), F.lit("")), hs_default_col))
    hs_names = F.create_map(*[x for hs, name in rules.HS_NAMES.items()
                              for x in (F.lit(hs), F.lit(name))])
    rows = (canonical_trade_records(raw).transform(lambda d: _with_partner(d, lookup))
            .filter(F.col("partner").isNotNull())
            .filter(F.col("partner") != rules.UNKNOWN_ISO)
            .filter((F.col("partner") != rules.WORLD_ISO) | allow_col)
            .withColumn("_rc", F.coalesce(F.col("reporterCode"),
                                          F.lit(rules.DEFAULT_REPORTER_CODE)))
            .join(rep, F.col("_rc") == F.col("_rcode"), "inner")
            .select(
                "delivery", "pos",
                yyyymm_to_date("period").alias("period"),
                "reporter", "partner",
                flow_name.alias("flow"),
                hs_code.alias("hs_code"),
                F.coalesce(F.nullif(F.col("cmdDesc"), F.lit("")),
                           F.try_element_at(hs_names, hs_code)).alias("commodity_name"),
                F.col("primaryValue").cast(MONEY).alias("value_usd"),
                F.col("qty").cast(MONEY).alias("qty"),
                F.col("qtyUnitAbbr").alias("qty_unit")))
    return rows.filter(F.col("period").isNotNull() & F.col("flow").isNotNull()
                       & (F.col("hs_code") != "") & F.col("value_usd").isNotNull())


def scoped_normalized(raw: DataFrame, areas: DataFrame, months: DataFrame,
                      hs_codes: Sequence[str] = tuple(rules.TRACKED_HS)) -> DataFrame:
    """Both grains normalized in one pass over the records (before deduplication)."""
    lookup = partner_lookup(areas)
    scoped = scope_trade_records(raw, months, None, hs_codes)
    is_world_pass = F.col("pass") == 2
    return normalize_trade(scoped, lookup,
                           hs_default=F.when(is_world_pass, strip("cmdCode"))
                           .otherwise(F.lit(rules.TOTAL_HS)),
                           allow_world=is_world_pass)


def dedupe_trade_rows(rows: DataFrame) -> DataFrame:
    """One row per trade key: the latest delivery, then the highest position, wins.

    ``max_by`` aggregates partially on each map task, so a hot key is reduced
    before the shuffle.
    """
    return counted_trade_rows(rows).select(*TRADE_COLUMNS)


def counted_trade_rows(rows: DataFrame) -> DataFrame:
    """The deduplicated trade rows, with the number of records behind each as ``copies``."""
    return keep_last(rows, TRADE_KEY, ["delivery", "pos"], "copies")


def trade_flow_batch(raw: DataFrame, areas: DataFrame, months: DataFrame) -> DataFrame:
    """The deduplicated rows an ingest upserts."""
    return dedupe_trade_rows(scoped_normalized(raw, areas, months))


def trade_ingest(stored: DataFrame, raw: DataFrame, areas: DataFrame,
                 months: DataFrame) -> DataFrame:
    """The stored trade table after upserting the batch built from ``raw``."""
    return merge_by_key(stored.select(*TRADE_COLUMNS),
                        trade_flow_batch(raw, areas, months), TRADE_KEY)


def trade_ingest_report(raw: DataFrame, areas: DataFrame, months: DataFrame) -> DataFrame:
    """Rows read, dropped, deduplicated and kept, and distinct partners and HS codes.

    The batch keeps one row per trade key, so every figure after the read
    comes from one count per key (partially aggregated before the shuffle);
    partners and HS codes are key columns, so they are counted on the keys.
    Counting the landed rows reads no columns.
    """
    per_key = (scoped_normalized(raw, areas, months).groupBy(*TRADE_KEY)
               .agg(F.count(F.lit(1)).alias("_copies")))
    counts = combine_rows(
        raw.agg(F.count(F.lit(1)).alias("rows_read")),
        per_key.agg(F.sum("_copies").alias("normalized"),
                    F.count(F.lit(1)).alias("rows_kept"),
                    F.count_distinct("partner").alias("distinct_partners"),
                    F.count_distinct("hs_code").alias("distinct_hs_codes")))
    return counts.select(
        "rows_read",
        (F.col("rows_read") - F.col("normalized")).alias("rows_dropped"),
        (F.col("normalized") - F.col("rows_kept")).alias("rows_deduplicated"),
        "rows_kept", "distinct_partners", "distinct_hs_codes")


# Views over the stored table ----------------------------------------------

def _totals(flows: DataFrame, reporter: str | None = None) -> DataFrame:
    rows = flows.filter(F.col("hs_code") == rules.TOTAL_HS)
    if reporter is not None:
        rows = rows.filter(F.col("reporter") == reporter)
    return rows


def _ranked(agg: DataFrame, by: list[str]) -> DataFrame:
    return with_share_of_total(agg, "total_value_usd", by)


def trailing_months(flows: DataFrame, months: int) -> DataFrame:
    """All-commodity rows of the ``months`` months up to each reporter's latest, kept as ``_latest``.

    A first pass reads only the reporter and month columns. Its result, the
    (reporter, month) pairs wanted, is bounded by reporters and ``months``; it
    is broadcast once counted, and Spark then skips the other months' partitions
    or row groups when it reads the values.
    """
    latest = _totals(flows).groupBy("reporter").agg(F.max("period").alias("_latest"))
    wanted = latest.select("reporter", "_latest", F.explode(F.sequence(
        F.add_months("_latest", 1 - months), F.col("_latest"), F.expr("interval 1 month"))).alias("period"))
    return _totals(flows).join(broadcast_if_small(wanted), ["reporter", "period"])


def top_partners_trailing(flows: DataFrame, months: int = 12) -> DataFrame:
    """Value and share per reporter and partner over the 12 months ending at the
    reporter's latest all-commodity month."""
    agg = (trailing_months(flows, months).groupBy("reporter", "partner")
           .agg(F.sum("value_usd").cast(MONEY).alias("total_value_usd")))
    return (_ranked(agg, ["reporter"])
            .orderBy("reporter", F.desc_nulls_first("total_value_usd"), "partner"))


def top_partners_calendar_ytd(flows: DataFrame, as_of) -> DataFrame:
    """Value and share per reporter and partner from 1 January of the as-of year on."""
    start = F.trunc(F.to_date(F.lit(as_of)), "year")
    agg = (_totals(flows).filter(F.col("period") >= start)
           .groupBy("reporter", "partner")
           .agg(F.sum("value_usd").cast(MONEY).alias("total_value_usd")))
    return (_ranked(agg, ["reporter"])
            .orderBy("reporter", F.desc_nulls_first("total_value_usd"), "partner"))


def top_partners_by_year(flows: DataFrame) -> DataFrame:
    """All-commodity value and within-year share per reporter, year and partner."""
    agg = (_totals(flows).groupBy("reporter", F.year("period").alias("year"), "partner")
           .agg(F.sum("value_usd").cast(MONEY).alias("total_value_usd")))
    return (_ranked(agg, ["reporter", "year"])
            .select("reporter", "year", "partner", "total_value_usd", "share_pct")
            .orderBy(F.desc("year"), F.desc_nulls_first("total_value_usd"), "partner",
                     "reporter"))


def top_n_partners(flows: DataFrame, reporter: str = rules.DEFAULT_REPORTER,
                   year: int | None = None, n: int = 10) -> DataFrame:
    """The n largest partners of a year (default the latest), shares relative to all."""
    rows = _totals(flows, reporter)
    if year is None:  # only the latest year's months are read
        first_day = F.trunc(rows.agg(F.max("period")).scalar(), "year")
    else:
        first_day = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    rows = rows.filter((F.col("period") >= first_day) & (F.col("period") < F.add_months(first_day, 12)))
    yearly = _ranked(rows.groupBy("partner").agg(F.sum("value_usd").cast(MONEY).alias("total_value_usd")), [])
    # A top-n sort keeps n rows per task before merging them, so only the n
    # winners are numbered.
    order = [F.coalesce(F.col("total_value_usd"), F.lit(0)).desc(), F.col("partner")]
    top = yearly.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select(F.col("rank").cast("int"), "partner", "total_value_usd", "share_pct")
            .orderBy("rank"))


def trade_data_window(flows: DataFrame) -> DataFrame:
    """Latest all-commodity month per reporter and the start of its 12-month window."""
    return (_totals(flows).groupBy("reporter").agg(F.max("period").alias("latest_period"))
            .withColumn("window_start", F.add_months("latest_period", -11)))


def partner_years(flows: DataFrame, reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    """Years with all-commodity rows for a reporter, newest first."""
    return (_totals(flows, reporter).select(F.year("period").cast("int").alias("year"))
            .distinct().orderBy(F.desc("year")))


def _commodity_hs(commodity: str) -> str:
    if commodity not in rules.COMMODITY_HS:
        raise ValueError(f"unknown commodity {commodity!r}; expected one of "
                         f"{sorted(rules.COMMODITY_HS)}")
    return rules.COMMODITY_HS[commodity]


def commodity_trade(flows: DataFrame, commodity: str,
                    reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    """World trade rows of one catalog commodity, by period."""
    hs = _commodity_hs(commodity)
    return (flows.filter((F.col("partner") == rules.WORLD_ISO) & (F.col("reporter") == reporter)
                         & (F.col("hs_code") == hs))
            .select("period", "flow", "value_usd", "qty", "qty_unit")
            .orderBy("period", "flow"))


def pivot_trade_flows(flows: DataFrame, commodity: str,
                      reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    """One row per period with import and export values; 0 when missing or NULL."""
    rows = commodity_trade(flows, commodity, reporter)
    zero = F.lit(0).cast(MONEY)
    return (rows.groupBy("period")
            .agg(F.max(F.when(F.col("flow") == "import", F.col("value_usd"))).alias("i"),
                 F.max(F.when(F.col("flow") == "export", F.col("value_usd"))).alias("e"))
            .select("period", F.coalesce("i", zero).cast(MONEY).alias("import_usd"),
                    F.coalesce("e", zero).cast(MONEY).alias("export_usd"))
            .orderBy("period"))


def _monthly_totals(flows: DataFrame, reporter: str) -> DataFrame:
    """All-commodity value per month of one reporter (one row per month)."""
    return (_totals(flows, reporter).groupBy("period")
            .agg(F.sum("value_usd").cast(MONEY).alias("value")))


def _kpi_row(monthly: DataFrame, current, prior, spark_from) -> DataFrame:
    point = F.struct(F.col("period").alias("period"), F.col("value").alias("value"))
    zero = F.lit(0).cast(MONEY)
    return monthly.agg(
        F.coalesce(F.sum(F.when(current, F.col("value"))), zero).cast(MONEY)
        .alias("current_value"),
        F.coalesce(F.sum(F.when(prior, F.col("value"))), zero).cast(MONEY)
        .alias("prior_value"),
        points_or_null(F.array_sort(F.collect_list(F.when(spark_from, point))))
        .alias("sparkline"))


def kpi_trade_trailing(flows: DataFrame, reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    """Latest 12 months versus the 12 before, with a monthly sparkline of the current window.

    The latest month is looked up first, so only the values of 24 months are
    read. The window runs over their monthly totals.
    """
    latest = _totals(flows, reporter).agg(F.max("period")).scalar()
    recent = flows.filter(F.col("period") > F.add_months(latest, -24))
    monthly = _monthly_totals(recent, reporter).withColumn(
        "_m", F.max("period").over(Window.partitionBy()))
    cur = (F.col("period") > F.add_months("_m", -12)) & (F.col("period") <= F.col("_m"))
    pri = (F.col("period") > F.add_months("_m", -24)) & (F.col("period") <= F.add_months("_m", -12))
    return _kpi_row(monthly, cur, pri, cur)


def kpi_trade_calendar_ytd(flows: DataFrame, as_of,
                           reporter: str = rules.DEFAULT_REPORTER) -> DataFrame:
    """This year so far versus the whole previous year, sparkline from 11 months back."""
    day = F.to_date(F.lit(as_of))
    year_start = F.trunc(day, "year")
    cur = F.col("period") >= year_start
    pri = (F.col("period") >= F.add_months(year_start, -12)) & (F.col("period") < year_start)
    since = F.col("period") >= F.add_months(F.trunc(day, "month"), -11)
    return _kpi_row(_monthly_totals(flows, reporter), cur, pri, since)


def trade_constraint_check(flows: DataFrame) -> DataFrame:
    """NOT NULL and unique-key violations of the stored trade table."""
    return constraint_report(flows, TRADE_KEY, TRADE_KEY, "unique_key")


def trade_profile(flows: DataFrame) -> DataFrame:
    """Row counts and period range per reporter and HS code."""
    return profile(flows, ["reporter", "hs_code"],
                   [F.min("period").alias("first_period"), F.max("period").alias("last_period")])


# Landed records for each task that compares the deliveries of its trade keys.
RECORDS_PER_TASK = 500_000


def trade_revisions(raw: DataFrame, areas: DataFrame, months: DataFrame) -> DataFrame:
    """Trade keys whose value differs between the first and the latest delivery that holds them.

    Within one delivery the row of the highest position counts, as in the
    ingest. A delivery seldom repeats a key, so reducing rows before the
    shuffle would only hold them in memory. They are shuffled once, by key,
    to a number of tasks that grows with the records.
    """
    tasks = max(1, -(-raw.count() // RECORDS_PER_TASK))
    rows = scoped_normalized(raw, areas, months).select(*TRADE_KEY, "delivery", "pos", "value_usd")
    keys = rows.repartition(tasks, *TRADE_KEY).groupBy(*TRADE_KEY).agg(
        F.min_by("value_usd", F.struct("delivery", -F.col("pos"))).alias("first_value_usd"),
        F.max_by("value_usd", F.struct("delivery", "pos")).alias("latest_value_usd"),
        F.count_distinct("delivery").alias("deliveries"))
    return (keys.filter(F.col("first_value_usd") != F.col("latest_value_usd"))
            .withColumn("pct_change", pct_change("latest_value_usd", "first_value_usd")))
