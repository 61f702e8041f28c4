"""Trade, commodity-price, port and disruption analytics as Spark DataFrame jobs.

Landed feeds (customs records, price workbooks, port statistics releases,
weather readings and news search results) are normalized into keyed tables;
views over those tables compute partner rankings and shares, price and
throughput trends, period-over-period KPIs and rule-based disruption alerts.

Subpackages:

- ``functions``: Column expressions (rules as data, classification, rounding).
- ``operators``: reusable DataFrame -> DataFrame building blocks (latest row
  per key, sparklines, trailing windows, shares, keyed merges, quality checks).
- ``sources``: typed readers for stored tables and landed files, and writers.
- ``plans``: the domain queries (trade, prices, ports, disruptions, KPIs) and
  ``plans.jobs``, which runs each of them over a folder of tables.
- ``streaming``: incremental ingestion of newly landed files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
