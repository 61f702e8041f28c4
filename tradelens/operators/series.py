"""Time-series building blocks: latest rows, newest-n histories and shares.

Series keys (a commodity, a port and metric, a reporter) are few and can be
very large, so these operators aggregate before they shuffle: the latest row
of a key comes from ``max_by`` (partial aggregation on every map task), and
the newest-n rows from a ``row_number`` filter that Spark turns into a group
limit applied before the exchange. No operator sorts a whole series in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import col_of, share_pct


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def last_n_per_key(df: DataFrame, keys, order: str, n: int) -> DataFrame:
    """The ``n`` newest rows of each key (all of them when fewer)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def latest_with_history(df: DataFrame, keys, period: str, value: str,
                        last_n: int | None, points_out: str) -> DataFrame:
    """Latest row per key, the previous row's value and a sorted history of points.

    The prior value is the second-to-last point of the history, which avoids
    a second window over the series.
    """
    key_cols = _cols(keys)
    rows = df if last_n is None else last_n_per_key(df, key_cols, period, max(last_n, 2))
    point = F.struct(F.col(period).alias("period"), F.col(value).alias("value"))
    rest = [c for c in df.columns if c not in key_cols]
    agg = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(period)).alias("_latest"),
        F.array_sort(F.collect_list(point)).alias("_points"),
    )
    history = F.col("_points")
    if last_n is not None:
        history = F.slice(history, F.greatest(F.size(history) - F.lit(last_n) + 1, F.lit(1)),
                          last_n)
    prior = F.try_element_at(F.col("_points"), F.lit(-2))["value"]
    return agg.select(*key_cols, "_latest.*", prior.alias("_prior_value"),
                      history.alias(points_out))


def with_share_of_total(df: DataFrame, value: str, by: Sequence[str] = (),
                        out: str = "share_pct") -> DataFrame:
    """Share of each row's ``value`` in its group's total, for already aggregated rows."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(out, share_pct(F.col(value), F.sum(value).over(w)))


def keep_last(df: DataFrame, keys, order, copies: str | None = None) -> DataFrame:
    """One row per key: the greatest ``order`` (a name, list of names or Column) wins.

    ``copies`` names a column for the number of rows that the key had.
    """
    key_cols = _cols(keys)
    rank: Column = order if isinstance(order, Column) else F.struct(
        *[col_of(c) for c in _cols(order)])
    rest = [c for c in df.columns if c not in key_cols]
    figures = [F.max_by(F.struct(*[F.col(c) for c in rest]), rank).alias("_best")]
    if copies is not None:
        figures.append(F.count(F.lit(1)).alias(copies))
    return (df.groupBy(*key_cols).agg(*figures)
            .select(*key_cols, "_best.*", *([copies] if copies else [])))


def missing_steps(steps: DataFrame, series: Sequence[str], step: str, months: int = 1) -> DataFrame:
    """Unbroken runs of missing steps of each series, up to the latest step of any.

    ``step`` is a date, and steps lie ``months`` apart. A series has one row
    for each step after duplicates are removed, so its window is short.
    """
    latest = steps.agg(F.add_months(F.max(step), months).alias("_end"))
    order = Window.partitionBy(*series).orderBy(step)
    after = F.coalesce(F.lead(step).over(order), F.col("_end"))
    return (steps.select(*series, step).distinct().join(F.broadcast(latest))  # one row
            .withColumn("_next", after)
            .select(*series, F.add_months(step, months).alias("first_missing"),
                    F.add_months("_next", -months).alias("last_missing"),
                    (F.round(F.months_between("_next", step) / months) - 1).cast("long").alias("missing"))
            .filter(F.col("missing") > 0))
