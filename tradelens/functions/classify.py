"""Rule-based classification of weather readings and news headlines."""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType

from tradelens.functions import rules
from tradelens.functions.columns import col_of, strip


def _rule_test(measure: Column, test: str, arg) -> Column:
    if test == "in":
        return measure.isin(*arg)
    if test == ">=":
        return measure >= F.lit(arg)
    raise ValueError(f"unknown rule test {test!r}")


def classify_weather(code, wind, precip, rule_table=None) -> Column:
    """First matching rule as ``struct<event_type, severity>``; NULL fields when none.

    ``code`` NULL counts as 0; a NULL wind or precipitation never matches.
    """
    measures = {"code": F.coalesce(col_of(code), F.lit(0)),
                "wind": col_of(wind), "precip": col_of(precip)}
    event_type, severity = F.lit(None).cast("string"), F.lit(None).cast(ShortType())
    for measure, test, arg, etype, sev in reversed(rule_table or rules.WEATHER_RULES):
        hit = F.coalesce(_rule_test(measures[measure], test, arg), F.lit(False))
        event_type = F.when(hit, F.lit(etype)).otherwise(event_type)
        severity = F.when(hit, F.lit(sev).cast(ShortType())).otherwise(severity)
    return F.struct(event_type.alias("event_type"), severity.alias("severity"))


def wmo_label(code, labels=None) -> Column:
    """Label of a WMO weather code, ``code N`` when unlisted; NULL code counts as 0."""
    table = labels or rules.WMO_LABELS
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in table.items()))
    c = F.coalesce(col_of(code), F.lit(0))
    return F.coalesce(F.try_element_at(lookup, c), F.concat(F.lit("code "), c.cast("string")))


def format_fixed(c, pattern: str) -> Column:
    """Decimal text of a double with half-even rounding on its binary value."""
    return F.call_function("format_number", col_of(c), F.lit(pattern))


def weather_headline(conditions, location, wind, precip) -> Column:
    """``<conditions> at <Location>``, plus wind and precipitation parts at alert levels."""
    loc = col_of(location)
    place = F.concat(F.upper(F.substring(loc, 1, 1)), F.lower(F.substr(loc, F.lit(2))))
    w, p = col_of(wind), col_of(precip)
    return F.concat_ws(
        " — ",
        F.concat(col_of(conditions), F.lit(" at "), place),
        F.when(w >= rules.HEADLINE_WIND_KPH,
               F.concat(F.lit("wind "), format_fixed(w, "0"), F.lit(" kph"))),
        F.when(p >= rules.HEADLINE_PRECIP_MM,
               F.concat(F.lit("precip "), format_fixed(p, "0.0"), F.lit(" mm/h"))),
    )


def _any_substring(text: Column, terms) -> Column:
    return reduce(lambda acc, t: acc | text.contains(t), terms[1:], text.contains(terms[0]))


def normalized_title(title) -> Column:
    """Lower-cased, stripped title that keyword rules match against."""
    return F.lower(strip(title))


def headline_severity(title, tiers=None, default=rules.DEFAULT_SEVERITY) -> Column:
    """Severity of the first keyword tier that any term hits, else ``default``."""
    text = normalized_title(title)
    out = F.lit(default)
    for severity, terms in reversed(tiers or rules.SEVERITY_TIERS):
        out = F.when(_any_substring(text, terms), F.lit(severity)).otherwise(out)
    return out.cast(ShortType())


def headline_event_type(title, type_rules=None, default=rules.DEFAULT_EVENT_TYPE) -> Column:
    """Event type of the first rule whose terms hit, else ``default``."""
    text = normalized_title(title)
    out = F.lit(default)
    for etype, terms in reversed(type_rules or rules.EVENT_TYPE_RULES):
        out = F.when(_any_substring(text, terms), F.lit(etype)).otherwise(out)
    return out


def headline_location(title, gazetteer=None, default=rules.DEFAULT_LOCATION) -> Column:
    """Location of the first gazetteer term in the title, else ``default``."""
    text = normalized_title(title)
    out = F.lit(default)
    for term, code in reversed(gazetteer or rules.LOCATION_RULES):
        out = F.when(text.contains(term), F.lit(code)).otherwise(out)
    return out


def parse_seendate(c) -> Column:
    """``yyyyMMddTHHmmssZ`` or ``yyyyMMddHHmmss`` (UTC) to a timestamp; NULL otherwise."""
    s = col_of(c)
    return F.coalesce(F.try_to_timestamp(s, F.lit("yyyyMMdd'T'HHmmss'Z'")),
                      F.try_to_timestamp(s, F.lit("yyyyMMddHHmmss")))


def phrase_pattern(phrases) -> str:
    """Case-insensitive whole-word regex matching any of ``phrases`` literally."""
    alternatives = "|".join(map(re.escape, phrases))
    return rf"(?iU)(?<!\w)(?:{alternatives})(?!\w)"
