"""Gaps of stored series, incidents and their effect on arrivals, against plain Python over the same tables."""

import datetime as dt
from collections import defaultdict

from tradelens.plans import jobs
from tradelens.sources.tables import Tables


def test_gaps_are_the_steps_that_no_row_has(spark, small_dir):
    t = Tables(spark, small_dir)
    series = defaultdict(set)
    for row in t.commodity_prices.collect():
        series["commodity_prices", row.commodity, "price_usd"].add(12 * row.period.year + row.period.month - 1)
    for row in t.trade_flows.collect():
        series["trade_flows", row.reporter, row.hs_code].add(12 * row.period.year + row.period.month - 1)
    for row in t.port_stats.collect():
        series["port_stats", row.port_code, row.metric].add(row.year)
    latest = {name: max(max(own) for key, own in series.items() if key[0] == name) for name, *_ in series}
    missing = {(*key, step) for key, own in series.items() for step in range(min(own), latest[key[0]] + 1) if step not in own}
    got = set()
    for row in jobs.series_gaps(spark, small_dir).collect():
        first, last = ((day.year if row.dataset == "port_stats" else 12 * day.year + day.month - 1)
                       for day in (row.first_missing, row.last_missing))
        assert row.missing == last - first + 1
        assert {(*row[:3], first - 1), (*row[:3], last + 1)}.isdisjoint(missing)
        got |= {(*row[:3], step) for step in range(first, last + 1)}
    assert got == missing and missing


def test_incidents_join_events_at_most_a_day_apart(spark, small_dir):
    groups = defaultdict(list)
    for row in Tables(spark, small_dir).disruption_events.filter("severity >= 3").collect():
        groups[row.location, row.event_type].append(row)
    want = []
    for (location, kind), rows in groups.items():
        rows.sort(key=lambda row: (row.ts, row.id))
        incidents = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row.ts - before.ts > dt.timedelta(hours=24):
                incidents.append([])
            incidents[-1].append(row)
        want += [(location, kind, own[0].ts, own[-1].ts, len(own), sorted({row.source for row in own}),
                  max(row.severity for row in own), own[0].headline) for own in incidents]
    got = [tuple(row) for row in jobs.disruption_incidents(spark, small_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_impact_compares_days_with_and_without(spark, small_dir):
    t = Tables(spark, small_dir)
    days, arrivals = defaultdict(set), defaultdict(int)
    for row in t.port_events.selectExpr("port_code", "to_date(ts) day").distinct().collect():
        days[row.port_code].add(row.day)
    for row in jobs.port_throughput_daily(spark, small_dir).collect():
        arrivals[row.port_code, row.day] = row.arrivals
    hit = defaultdict(set)
    for row in t.disruption_events.filter("severity >= 3").selectExpr("location", "event_type", "to_date(ts) day").collect():
        if row.location in days and min(days[row.location]) <= row.day <= max(days[row.location]):
            hit[row.location, row.event_type].add(row.day)
    want = {}
    for (port, kind), own in hit.items():
        every = {min(days[port]) + dt.timedelta(n) for n in range((max(days[port]) - min(days[port])).days + 1)}
        on, off = (sum(arrivals[port, day] for day in some) / len(some) if some else None for some in (own, every - own))
        want[port, kind] = (len(own), len(every - own), on, off, (on - off) * 100 / off if off else None)
    got = {(row.port_code, row.event_type): tuple(row)[2:] for row in jobs.disruption_impact(spark, small_dir).collect()}
    assert got.keys() == want.keys() and got
    for key, figures in got.items():
        assert all(a == b or abs(a - b) < 1e-6 for a, b in zip(figures, want[key]))
