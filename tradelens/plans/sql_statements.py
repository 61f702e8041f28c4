"""All DuckDB restatements, by query name."""

from tradelens.plans import disruptions_sql, overview_sql, ports_sql, prices_sql, trade_sql

STATEMENTS: dict[str, str] = {}
for _module in (trade_sql, prices_sql, ports_sql, disruptions_sql, overview_sql):
    STATEMENTS.update(_module.STATEMENTS)
