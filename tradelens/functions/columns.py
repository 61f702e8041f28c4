"""Text, number and date helpers as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.schemas import MONEY, PCT

# Characters Python's str.strip() removes by default: ASCII controls and
# space, and the Unicode white space separators (no-break space included).
# Spark's trim removes only the ASCII space, so feed text is stripped with
# btrim over this set.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space at both ends."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Stripped text, NULL when nothing is left."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c) -> Column:
    """True for NULL or white-space-only text."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def pct_change(current, prior) -> Column:
    """``(current - prior) * 100 / prior`` rounded half away from zero to 2 places.

    NULL when prior is NULL or zero; the divisor keeps its sign. Computed on
    decimals, multiplying before dividing so the quotient is rounded once.
    """
    cur, pri = col_of(current).cast(MONEY), col_of(prior).cast(MONEY)
    return F.round(F.try_divide((cur - pri) * F.lit(100), pri), 2).cast(PCT)


def share_pct(value, total) -> Column:
    """``value * 100 / total`` rounded to 2 places, 0 unless total is positive."""
    val, tot = col_of(value).cast(MONEY), col_of(total).cast(MONEY)
    return (F.when(tot > 0, F.round(val * F.lit(100) / tot, 2))
            .otherwise(F.lit(0)).cast(PCT))


def yyyymm_to_date(c) -> Column:
    """``YYYYMM`` text to the first day of that month; NULL for 0, blank or month 13."""
    return F.try_to_date(strip(c), "yyyyMM")


def points_or_null(points) -> Column:
    """An empty point array becomes NULL, as an aggregate over no rows is."""
    p = col_of(points)
    return F.when(F.size(p) > 0, p)
