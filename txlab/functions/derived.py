"""Derived (on-demand) feature expressions.

These are the row-wise transformations applied after retrieval.  They are
plain column arithmetic so they stay inside whole-stage code generation.
All arithmetic is in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _zero_if_missing(c: Column | str) -> Column:
    """Double value with NULL and NaN taken as 0."""
    v = _d(c)
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def _ln1p(x: Column) -> Column:
    """ln(1 + x), written as stated; NULL when 1 + x is not positive."""
    return F.log(F.lit(1.0) + x)


def plus(feature: Column | str, request_value: Column | str) -> Column:
    """feature + request value in double; NULL if either is NULL."""
    return _d(feature) + _d(request_value)


def request_features(
    conv_rate: Column | str = "conv_rate",
    val_to_add: Column | str = "val_to_add",
    val_to_add_2: Column | str = "val_to_add_2",
) -> dict[str, Column]:
    """``conv_rate_plus_val1`` and ``conv_rate_plus_val2``: the conversion rate
    shifted by the two request-time values."""
    return {
        "conv_rate_plus_val1": plus(conv_rate, val_to_add),
        "conv_rate_plus_val2": plus(conv_rate, val_to_add_2),
    }


def performance_metrics(
    conv_rate: Column | str = "conv_rate",
    acc_rate: Column | str = "acc_rate",
    avg_daily_trips: Column | str = "avg_daily_trips",
) -> dict[str, Column]:
    """``combined_rating = 0.6 conv + 0.4 acc`` and
    ``performance_score = combined_rating * ln(1 + trips)``; missing in, missing out."""
    combined = F.lit(0.6) * _d(conv_rate) + F.lit(0.4) * _d(acc_rate)
    return {
        "combined_rating": combined,
        "performance_score": combined * _ln1p(_d(avg_daily_trips)),
    }


def efficiency_metrics(
    conv_rate: Column | str = "conv_rate",
    acc_rate: Column | str = "acc_rate",
    avg_daily_trips: Column | str = "avg_daily_trips",
) -> dict[str, Column]:
    """``quality_index = 0.7 conv + 0.3 acc`` and
    ``efficiency_score = quality_index * ln(1 + trips)``, missing inputs taken as 0."""
    quality = F.lit(0.7) * _zero_if_missing(conv_rate) + F.lit(0.3) * _zero_if_missing(acc_rate)
    return {
        "quality_index": quality,
        "efficiency_score": quality * _ln1p(_zero_if_missing(avg_daily_trips)),
    }


def fill_missing(cols, value: float = 0.0) -> dict[str, Column]:
    """Replace NULL and NaN in numeric columns by ``value`` (types kept)."""
    out = {}
    for name, dtype in cols:
        c = F.col(name)
        if dtype in ("float", "double"):
            c = F.nanvl(c, F.lit(value).cast(dtype))
        out[name] = F.coalesce(c, F.lit(value).cast(dtype))
    return out
