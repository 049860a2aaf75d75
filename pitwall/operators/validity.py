"""Which laps are representative of race pace.

A lap is valid when it is timed, accurately timed, neither a pit-in nor a
pit-out lap, and run under green flag throughout (status text exactly ``"1"``;
``" 1"``, ``"1.0"`` and ``"12"`` all fail).  A check whose column is absent
from the input is skipped, so feeds with fewer columns still work; a NULL in a
present column fails the lap (except the pit columns, where NULL means "no stop").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import ms_to_seconds

GREEN_FLAG = "1"


def valid_lap(df: DataFrame) -> Column:
    """Boolean column: the lap passes every validity check present in ``df``."""
    cond = F.col("lap_time_ms").isNotNull() if "lap_time_ms" in df.columns else F.lit(False)
    if "is_accurate" in df.columns:
        cond = cond & F.coalesce(F.col("is_accurate"), F.lit(False))
    for pit in ("pit_in_time_ms", "pit_out_time_ms"):
        if pit in df.columns:
            cond = cond & F.col(pit).isNull()
    if "track_status" in df.columns:
        cond = cond & F.coalesce(F.col("track_status").cast("string") == GREEN_FLAG, F.lit(False))
    return cond


def with_validity(df: DataFrame) -> DataFrame:
    """Add ``lap_time_s`` and the boolean ``is_valid``."""
    return df.withColumn("lap_time_s", ms_to_seconds("lap_time_ms")).withColumn(
        "is_valid", valid_lap(df)
    )


def race_laps(laps: DataFrame, session_type: str = "R") -> DataFrame:
    """Rows of the given session type (the race by default); pushed to the scan."""
    return laps.where(F.col("session_type") == F.lit(session_type))
