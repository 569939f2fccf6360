"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens import config


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_MICROS_PER_DAY = 86_400_000_000


def _time_of_day_micros(ts: Column) -> Column:
    whole = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
    return whole + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (zone-free timestamps), truncated toward zero.

    36 hours early is -1 and 23 hours late is 0. ``datediff`` would count
    midnights instead, and ``timestamp_diff`` converts through the session
    time zone, where a daylight-saving change turns 24 hours into 23. Here the
    difference is taken on calendar dates and times of day, which no zone
    affects.
    """
    s, e = col_(start), col_(end)
    micros = (F.datediff(F.to_date(e), F.to_date(s)).cast("long") * _MICROS_PER_DAY
              + (_time_of_day_micros(e) - _time_of_day_micros(s)))
    days = micros.cast("double") / F.lit(float(_MICROS_PER_DAY))
    return F.when(days >= 0, F.floor(days)).otherwise(F.ceil(days)).cast("long")


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (also when it is NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ratio(numerator: str | Column, denominator: str | Column, default: float | None = 0.0) -> Column:
    """numerator / denominator as a double, or ``default`` when the denominator is not positive."""
    num = col_(numerator).cast("double")
    den = col_(denominator).cast("double")
    fallback = F.lit(default).cast("double")
    return F.when(den > 0, num / den).otherwise(fallback)


def is_valid_order(status: str | Column = "order_status",
                   invalid: Sequence[str] = config.INVALID_ORDER_STATUSES) -> Column:
    """A purchase counts unless its status is NULL or exactly one of ``invalid``."""
    s = col_(status)
    return s.isNotNull() & ~s.isin(*invalid)


def has_text(message: str | Column) -> Column:
    """True when the text is not NULL and keeps a character after trimming U+0020 spaces.

    Only spaces are trimmed, so a lone newline, tab or non-breaking space
    still counts as text.
    """
    m = col_(message)
    return m.isNotNull() & (F.length(F.trim(m)) > 0)


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def risk_tier(probability: str | Column,
              tiers: Sequence[tuple[float, float, str]] = config.RISK_TIERS) -> Column:
    """Right-closed tier of a probability: (lower, upper] -> name; NULL outside all tiers.

    Written as a ``when`` chain because ``Bucketizer`` is left-closed.
    """
    p = col_(probability)
    expr = None
    for lower, upper, name in tiers:
        cond = (p > F.lit(lower)) & (p <= F.lit(upper))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def lookup(key: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map a text key through a fixed dictionary, with a default for misses and NULL."""
    k = col_(key)
    expr = None
    for source, target in mapping.items():
        cond = k == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def tier_action(tier: str | Column, actions: Mapping[str, str] = config.TIER_ACTIONS,
                default: str = config.TIER_DEFAULT_ACTION) -> Column:
    return lookup(tier, actions, default)


def reason_action(reason: str | Column, actions: Mapping[str, str] = config.REASON_ACTIONS,
                  default: str = config.REASON_DEFAULT_ACTION) -> Column:
    return lookup(reason, actions, default)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round halves to even, as numpy and pandas do (``rint(x * 10^d) / 10^d``).

    Spark's ``round`` rounds halves up and ``bround`` works on the decimal
    form; scaling and ``rint`` gives the same digits as numpy's ``round``.
    """
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)
