"""Scoring expressions for co-rated movie pairs.

The cosine score covers co-raters only and is not mean-centred.  The
denominator is the product of the two square roots, never the root of the
product, so a strict threshold sees the same last bit in every engine.  A zero
denominator scores 0.0; a NaN rating makes the sums, and so the score, NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cosine(sum_xx: Column, sum_yy: Column, sum_xy: Column) -> Column:
    """``sum_xy / (sqrt(sum_xx) * sqrt(sum_yy))``, 0.0 for a zero denominator."""
    denominator = F.sqrt(sum_xx) * F.sqrt(sum_yy)
    return F.when(denominator == 0, F.lit(0.0)).otherwise(sum_xy / denominator)


def strictly_above(value: Column, threshold: float) -> Column:
    """``value > threshold`` where NaN never passes (Spark orders NaN highest)."""
    return (value > F.lit(float(threshold))) & ~F.isnan(value)


def at_least(value: Column, threshold: float) -> Column:
    """``value >= threshold`` where NaN never passes."""
    return (value >= F.lit(float(threshold))) & ~F.isnan(value)


def round_half_up(value: Column, digits: int = 4) -> Column:
    """Round half away from zero on the printed decimal, as ``%.4f`` does; NaN stays."""
    return F.round(value, digits)


def fixed_point(value: Column, digits: int = 4) -> Column:
    """The value printed with exactly ``digits`` decimals (``0.98`` -> ``0.9800``)."""
    return F.format_string(f"%.{digits}f", value)
