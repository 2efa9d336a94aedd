"""Column expressions for ownership shares, represented as fractions where 1 means 100%."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def is_finite(share: Column | str) -> Column:
    """Check whether the share is finite. Return false for null, NaN and infinity."""
    return F.coalesce(F.abs(share) < float("inf"), F.lit(False))


def finite_or_zero(share: Column | str) -> Column:
    return F.when(is_finite(share), _as_column(share)).otherwise(0.0)


def is_valid_share(share: Column | str) -> Column:
    """Check whether the share is in the range (0, 1]. Return null for null input."""
    return (_as_column(share) > 0) & (_as_column(share) <= 1)


def round_for_comparison(share: Column | str) -> Column:
    """Round off floating-point error from summation order before thresholding or ranking."""
    return F.round(share, COMPARISON_DECIMALS)


def rounding_lower_bound(threshold: float) -> float:
    """Return a lower bound on shares that ``round_for_comparison`` can round to ``threshold``."""
    return threshold - 10.0**-COMPARISON_DECIMALS


def round_for_report(share: Column | str, decimals: int = 2) -> Column:
    """Round the share for reporting. Ties round away from zero, so 0.125 becomes 0.13."""
    return F.round(round_for_comparison(share), decimals)


def _as_column(share: Column | str) -> Column:
    return F.col(share) if isinstance(share, str) else share
