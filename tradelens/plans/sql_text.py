"""Shared fragments for the DuckDB statements that restate queries in SQL.

The statements run over the stored and landed tables registered as views
under their table names. Tests compare each Spark query with its statement.
"""

from __future__ import annotations

# White space at both ends of a text, in the Unicode sense used by the jobs.
WS = r"[\s\x{0b}\x{85}\p{Z}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def units(expr: str) -> str:
    """A decimal(22,6) value as an exact integer count of millionths."""
    return f"CAST(CAST({expr} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"


def _round_cents(num_units: str, den_units: str) -> str:
    """``num * 100 / den`` rounded half away from zero to 2 places, exactly."""
    return (f"CAST(CAST(sign({num_units}) * sign({den_units}) * "
            f"((abs({num_units}) * 20000 + abs({den_units})) // (2 * abs({den_units}))) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))")


def share(value: str, total: str) -> str:
    """Share in percent to 2 places; 0 unless the total is positive."""
    return (f"CASE WHEN {total} > 0 THEN {_round_cents(units(value), units(total))} "
            f"ELSE CAST(0 AS DECIMAL(22,2)) END")


def pct(current: str, prior: str) -> str:
    """Percent change to 2 places; NULL when prior is NULL or 0."""
    diff = units(f"({current}) - ({prior})")
    return (f"CASE WHEN {prior} IS NULL OR {prior} = 0 OR {current} IS NULL THEN NULL "
            f"ELSE {_round_cents(diff, units(prior))} END")


def utc(ts: str) -> str:
    """A zoned timestamp as UTC wall-clock time."""
    return f"timezone('UTC', {ts})"


def points(period: str, value: str, order: str | None = None) -> str:
    """Ordered list of ``{period, value}`` points (an aggregate)."""
    return (f"list(struct_pack(period := {period}, value := {value}) "
            f"ORDER BY {order or period})")


AS_OF = "TIMESTAMPTZ '2024-01-30 12:00:00+00'"
