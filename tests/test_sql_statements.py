"""Each query equals its DuckDB restatement on the small and the odd tables."""

import pytest

from tests.compare import diff, duck, duck_rows, same_rows, spark_rows
from tradelens.plans import jobs
from tradelens.plans.disruptions_sql import EVENT_MERGES
from tradelens.plans.sql_statements import STATEMENTS

NAMES = sorted(STATEMENTS)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, small_dir, odd_dir, name, which):
    base = small_dir if which == "small" else odd_dir
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = duck_rows(duck(base), STATEMENTS[name])
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(EVENT_MERGES))
def test_event_merge_matches_statement(spark, small_dir, odd_dir, name, which):
    """Event merges match their statement on every column but the id of new rows."""
    base = small_dir if which == "small" else odd_dir
    merged = getattr(jobs, name)(spark, base)
    got = spark_rows(merged.select(*[c for c in merged.columns if c != "id"])
                     .select("source", "event_type", "ts", "location", "headline", "url",
                             "severity", "event_key"))
    want = duck_rows(duck(base), EVENT_MERGES[name])
    assert same_rows(got, want), diff(got, want)
    assert merged.select("id").distinct().count() == merged.count()
