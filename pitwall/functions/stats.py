"""Exact order statistics as aggregate expressions.

Pace features must be exact, so these use Spark's exact ``percentile`` (linear
interpolation between closest ranks) rather than ``percentile_approx``.  The
groups they are applied to are one driver's laps of one race, which are
bounded by the race distance, so holding a group's values is safe.  Cross-race
summaries over unbounded groups use the mergeable ``percentile_approx`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constant of the modified z-score (Iglewicz and Hoaglin): 0.6745 * (x - median) / MAD.
MODIFIED_Z_FACTOR = 0.6745
# Default modified z-score limit above which a lap is an outlier.
DEFAULT_OUTLIER_Z = 4.5


def median(x: Column) -> Column:
    """Exact median with linear interpolation; NULL for an empty group."""
    return F.median(x)


def quantile(x: Column, q: float) -> Column:
    """Exact ``q`` quantile with linear interpolation; NULL for an empty group."""
    return F.percentile(x, F.lit(float(q)))


def nth_smallest(x: Column, n: int) -> Column:
    """The ``n``-th smallest non-NULL value of the group; NULL with fewer values."""
    return F.try_element_at(F.array_sort(F.collect_list(x)), F.lit(n))


def best_k_median(x: Column, k: int = 5) -> Column:
    """Median of the ``k`` smallest values; NULL when the group has fewer than ``k``.

    For odd ``k`` this is simply the middle one of the ``k`` smallest values.
    """
    if k % 2 == 1:
        middle = nth_smallest(x, k // 2 + 1)
    else:
        sorted_values = F.array_sort(F.collect_list(x))
        middle = (
            F.try_element_at(sorted_values, F.lit(k // 2))
            + F.try_element_at(sorted_values, F.lit(k // 2 + 1))
        ) / 2
    return F.when(F.count(x) >= k, middle)


def modified_z_keep(x: Column, med: Column, mad: Column, z: float) -> Column:
    """True when ``x`` passes the MAD outlier test.

    A zero or missing MAD keeps every value, as does a missing value.
    """
    score = F.abs(F.try_divide(F.lit(MODIFIED_Z_FACTOR) * (x - med), mad))
    keep = (mad == 0) | mad.isNull() | (score <= F.lit(float(z)))
    return F.coalesce(keep, F.lit(True))
