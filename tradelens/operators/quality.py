"""Table checks: NOT NULL, unique keys, value ranges, and row profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.merge import any_null


def _stack(wide: DataFrame, rules: list[str]) -> DataFrame:
    """Turns one wide row of counts into (rule, violations) rows."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"),
                 F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
        for r in rules]))
    return wide.select(stacked.alias("r")).select("r.rule", "r.violations")


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows whose (fully non-NULL) key occurs more than once, as one row.

    Counts per key are partially aggregated map-side before the shuffle.
    """
    non_null = df.filter(~any_null(keys))
    return (non_null.groupBy(*keys).count().filter(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("dups")))


def constraint_report(df: DataFrame, not_null: list[str], key: list[str], key_rule: str,
                      ranges: dict[str, tuple[str, int, int]] | None = None) -> DataFrame:
    """One row per rule with its violation count; zero when clean.

    Rules: ``not_null_<column>`` for each listed column, ``key_rule`` for rows
    whose key is repeated, and one rule per ``ranges`` entry
    ``name: (column, low, high)`` counting non-NULL values outside the range.
    """
    range_rules = ranges or {}
    counts = ([F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null]
              + [F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).alias(name)
                 for name, (c, lo, hi) in range_rules.items()])
    dups = duplicate_key_rows(df, key).select(F.lit(key_rule).alias("rule"),
                                              F.col("dups").alias("violations"))
    if not counts:
        return dups
    singles = _stack(df.agg(*counts), [f"not_null_{c}" for c in not_null] + list(range_rules))
    return singles.unionByName(dups)


def assert_clean(report: DataFrame) -> None:
    """Raises when any rule of a constraint report has violations."""
    bad = report.filter(F.col("violations") > 0).collect()
    if bad:
        details = ", ".join(f"{r['rule']}={r['violations']}" for r in bad)
        raise ValueError(f"constraint violations: {details}")


def profile(df: DataFrame, by: list[str], extra=()) -> DataFrame:
    """Row counts per group, plus any extra aggregate columns."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *extra)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Combines one-row aggregates with distinct column names into one row.

    The rows are padded to the union of the columns, unioned and folded by
    one global aggregate, so no join between them is needed. Values are
    counts: long, 0 where an aggregate gave NULL.
    """
    names = [c for df in frames for c in df.columns]
    padded = [df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast("long").alias(c)
                          for c in names]) for df in frames]
    stacked = padded[0]
    for df in padded[1:]:
        stacked = stacked.unionByName(df)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in names])

