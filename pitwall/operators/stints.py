"""Stint numbering, trimming and robust outlier flags.

Statistics are computed with unordered windows over a group key that starts
with the race, so they reuse the race clustering and need no shuffle of their
own.  Rows outside the population of a step (for example invalid laps) are
kept in the DataFrame but placed in a separate window partition through a
boolean key, so one DataFrame carries every stage and a funnel report is a
single aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import RACE
from pitwall.functions.stats import DEFAULT_OUTLIER_Z, modified_z_keep


def stint_key(race: Sequence[str] = RACE) -> list[str]:
    return [*race, "driver", "stint"]


def with_stint_lap_index(df: DataFrame, member: Column, key: Sequence[str]) -> DataFrame:
    """Number member rows of each ``key`` group 1, 2, ... by lap number, clock, lap time.

    Adds ``stint_lap_idx`` and ``stint_laps_n`` (both NULL for non-members).
    NULL lap numbers sort last; repeated rows get consecutive numbers, in
    their running order when ``running_rank`` is present.
    """
    part = [*key, "_member"]
    order = [F.asc_nulls_last(c) for c in ("lap_number", "time_ms", "lap_time_ms")]
    if "running_rank" in df.columns:
        order.append(F.asc_nulls_last("running_rank"))
    ordered = Window.partitionBy(*part).orderBy(*order)
    return (
        df.withColumn("_member", member)
        .withColumn("stint_lap_idx", F.when(F.col("_member"), F.row_number().over(ordered)))
        .withColumn(
            "stint_laps_n",
            F.when(F.col("_member"), F.count(F.lit(1)).over(Window.partitionBy(*part))),
        )
        .drop("_member")
    )


def trim_condition(drop_first: bool = True, drop_last: bool = False) -> Column:
    """Rows kept by the stint trim, given ``stint_lap_idx`` and ``stint_laps_n``."""
    keep = F.col("stint_lap_idx").isNotNull()
    if drop_first:
        keep = keep & (F.col("stint_lap_idx") > 1)
    if drop_last:
        keep = keep & (F.col("stint_lap_idx") < F.col("stint_laps_n"))
    return keep


def with_outlier_flags(
    df: DataFrame,
    member: Column,
    key: Sequence[str],
    value: str = "lap_time_s",
    z: float = DEFAULT_OUTLIER_Z,
) -> DataFrame:
    """MAD test within each ``key`` group of member rows.

    Adds ``median_s``, ``mad_s`` (median of absolute deviations from the median)
    and ``non_outlier`` = |0.6745 (x - median) / MAD| <= z, true when the MAD is 0
    or missing.  One pass, two-sided.  Non-member rows get NULLs.
    """
    part = Window.partitionBy(*key, "_member")
    x = F.col(value)
    staged = (
        df.withColumn("_member", member)
        .withColumn("_median", F.median(x).over(part))
        .withColumn("_mad", F.median(F.abs(x - F.col("_median"))).over(part))
    )
    return (
        staged.withColumn("median_s", F.when(F.col("_member"), F.col("_median")))
        .withColumn("mad_s", F.when(F.col("_member"), F.col("_mad")))
        .withColumn(
            "non_outlier",
            F.when(F.col("_member"), modified_z_keep(x, F.col("_median"), F.col("_mad"), z)),
        )
        .drop("_member", "_median", "_mad")
    )
