"""Time gaps between cars, from lap-end clock times.

All gaps are window functions whose partition starts with the race key, so a
DataFrame clustered by race (one shuffle) feeds all of them without another
exchange.  Gaps are computed from integer milliseconds, so a gap of exactly
2.000 s is exactly 2000 ms and never drifts across a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import RACE


# Columns that order rows tied on position, driver and clock, in this order.
# They are the columns the clean-air job reads anyway, so breaking ties costs
# no extra scan; copies that agree on all of them contribute identically.
TIE_BREAKERS = (
    "lap_time_ms",
    "team",
    "stint",
    "track_status",
    "is_accurate",
    "pit_in_time_ms",
    "pit_out_time_ms",
)


def running_order(df: DataFrame, extra_ties: Sequence[str] = ()) -> list[Column]:
    """Order of cars within one lap number: position (NULL last), driver, clock.

    Re-deliveries of a lap can tie on all three, so :data:`TIE_BREAKERS`
    (lap time first) break the ties; rows that still tie are interchangeable
    for every lap-pipeline result, which is therefore repeatable.
    """
    order = [F.asc_nulls_last("position"), F.asc_nulls_last("driver"), F.asc_nulls_last("time_ms")]
    for tie in (*TIE_BREAKERS, *extra_ties):
        if tie in df.columns:
            order.append(F.asc_nulls_last(tie))
    return order


def _has(df: DataFrame, cols: Sequence[str]) -> bool:
    return all(c in df.columns for c in cols)


def with_gap_to_ahead(
    df: DataFrame, race: Sequence[str] = RACE, extra_ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``gap_ahead_ms`` and ``gap_ahead_s``: gap to the previous car of the same lap.

    Within (race, lap_number) rows are ordered by :func:`running_order`; the gap
    is this row's clock minus the previous row's.  It is NULL for the first row,
    when either clock is NULL, or when lap_number is NULL.  Cars on different lap
    numbers are never compared, and the gap may be zero or negative.  Without a
    lap number, position or clock column every gap is NULL.

    Also adds ``running_rank``, the row's place in that order, which later
    steps use to order exact repeats of a lap the same way.
    """
    if not _has(df, ("lap_number", "position", "time_ms")):
        gap = F.lit(None).cast("bigint")
        rank = F.lit(None).cast("int")
    else:
        w = Window.partitionBy(*race, "lap_number").orderBy(*running_order(df, extra_ties))
        gap = F.when(
            F.col("lap_number").isNotNull(), F.col("time_ms") - F.lag("time_ms").over(w)
        )
        rank = F.row_number().over(w)
    return (
        df.withColumn("gap_ahead_ms", gap)
        .withColumn("gap_ahead_s", F.col("gap_ahead_ms") / F.lit(1000.0))
        .withColumn("running_rank", rank)
    )


def with_gap_to_leader(df: DataFrame, race: Sequence[str] = RACE) -> DataFrame:
    """Add ``gap_to_leader_s``: time behind the first car of the same lap number.

    The leader is the first row of :func:`running_order`; its own gap is 0.
    NULL when either clock or the lap number is NULL.
    """
    w = Window.partitionBy(*race, "lap_number").orderBy(*running_order(df))
    leader_ms = F.first("time_ms").over(w)
    gap = F.when(F.col("lap_number").isNotNull(), F.col("time_ms") - leader_ms)
    return df.withColumn("gap_to_leader_s", gap / F.lit(1000.0))


def with_gap_to_any_car(df: DataFrame, race: Sequence[str] = RACE) -> DataFrame:
    """Add ``gap_any_ms`` / ``gap_any_s``: time since any other car crossed the line.

    For a row with a driver and a clock, the crossing it is measured from is the latest
    crossing, at or before this one, of a *different* driver of the same race,
    whatever its lap number (lapped and lapping cars count).  Equal clocks give 0.

    This is an as-of self-join expressed with windows over the race's crossings
    in clock order, so no pairs are formed:

    * a clock shared by two or more drivers is answered by itself (gap 0);
    * otherwise consecutive crossings of the same single driver form a *run*,
      and every crossing of a run is answered by the crossing just before the
      run starts, which is necessarily another car (or nothing).
    """
    eligible = F.col("driver").isNotNull() & F.col("time_ms").isNotNull()
    key = [*race, "_any_eligible"]
    tick = Window.partitionBy(*key, "time_ms")
    order = Window.partitionBy(*key).orderBy("time_ms", "driver")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    staged = (
        df.withColumn("_any_eligible", eligible)
        .withColumn("_any_shared", F.min("driver").over(tick) != F.max("driver").over(tick))
        .withColumn("_any_prev_driver", F.lag("driver").over(order))
        .withColumn("_any_prev_shared", F.lag("_any_shared").over(order))
        .withColumn("_any_prev_time", F.lag("time_ms").over(order))
        .withColumn(
            "_any_break",
            F.col("_any_prev_driver").isNull()
            | F.col("_any_shared")
            | F.col("_any_prev_shared")
            | (F.col("driver") != F.col("_any_prev_driver")),
        )
        .withColumn("_any_run", F.sum(F.col("_any_break").cast("int")).over(upto))
        .withColumn(
            "_any_run_prev",
            F.max(F.when(F.col("_any_break"), F.col("_any_prev_time"))).over(
                Window.partitionBy(*key, "_any_run")
            ),
        )
    )
    other_ms = F.when(F.col("_any_shared"), F.col("time_ms")).otherwise(F.col("_any_run_prev"))
    gap = F.when(F.col("_any_eligible"), F.col("time_ms") - other_ms)
    return (
        staged.withColumn("gap_any_ms", gap)
        .withColumn("gap_any_s", F.col("gap_any_ms") / F.lit(1000.0))
        .drop(*[c for c in staged.columns if c.startswith("_any_")])
    )
