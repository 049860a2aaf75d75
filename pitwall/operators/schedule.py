"""Season calendars: merging the fresh and stored copies and choosing races.

A season is (series, year).  Calendars are small next to lap data (one row
per event), but they grow with the archive, so nothing here assumes they fit
on the driver; joins against them are left to Spark, whose adaptive planner
broadcasts them when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON = ("series", "year")
LIVE = "live"
CACHE = "cache"
DEFAULT_FIRST_YEAR = 2020
DEFAULT_LAST_YEAR = 2025
# Event formats (lower-cased substrings) that are raced and therefore selected.
RACE_FORMAT_WORDS = ("conventional", "sprint")

SCHEDULE_COLUMNS = [
    "event_id",
    "series",
    "year",
    "round_number",
    "event_name",
    "event_format",
    "event_date",
    "circuit_id",
    "source",
]


def merge_schedule(calendar_events: DataFrame) -> DataFrame:
    """Each season's live calendar when it has one, else its cached copy.

    Copies of an event (same ``event_id``) appear once; values are unchanged.
    """
    has_live = F.bool_or(F.col("source") == LIVE).over(Window.partitionBy(*SEASON))
    chosen = calendar_events.withColumn("_has_live", has_live).where(
        F.col("source") == F.when(F.col("_has_live"), F.lit(LIVE)).otherwise(F.lit(CACHE))
    )
    return chosen.dropDuplicates([*SEASON, "event_id"]).select(*SCHEDULE_COLUMNS)


def select_races(
    schedule: DataFrame,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    rounds: Sequence[int] | None = None,
) -> DataFrame:
    """Raced events with a round in the chosen seasons and rounds.

    Keeps formats containing "conventional" or "sprint" in any case (a NULL
    format is dropped).  Returns distinct (series, year, round, race_name); a
    round listed under two names gives two rows.
    """
    fmt = F.lower(F.col("event_format"))
    raced = F.lit(False)
    for word in RACE_FORMAT_WORDS:
        raced = raced | fmt.contains(word)
    keep = (
        F.coalesce(raced, F.lit(False))
        & F.col("round_number").isNotNull()
        & F.col("year").between(first_year, last_year)
    )
    if rounds:
        keep = keep & F.col("round_number").isin([int(r) for r in rounds])
    return (
        schedule.where(keep)
        .select(
            "series",
            "year",
            F.col("round_number").alias("round"),
            F.col("event_name").alias("race_name"),
        )
        .distinct()
    )


def schedule_copy_diff(calendar_events: DataFrame) -> DataFrame:
    """Events whose name, date or format differ between a season's live and cached copy.

    Only seasons with both copies are compared, matching on non-NULL round
    numbers; a round missing from one copy counts as differing.  Identical
    repeated rows count once; several rows of a round in one copy give one row
    per combination.  NULL equals NULL.
    """
    both = calendar_events.withColumn(
        "_copies", F.size(F.collect_set("source").over(Window.partitionBy(*SEASON)))
    )
    rows = both.where(
        (F.col("_copies") > 1) & F.col("round_number").isNotNull() & F.col("source").isin(LIVE, CACHE)
    )
    fields = ["event_name", "event_date", "event_format"]
    key = [*SEASON, "round_number"]

    def side(source: str, prefix: str) -> DataFrame:
        return (
            rows.where(F.col("source") == source)
            .select(*key, *fields)
            .distinct()
            .select(*key, *[F.col(f).alias(f"{prefix}_{f}") for f in fields], F.lit(True).alias(f"_{prefix}"))
        )

    live, cache = side(LIVE, "live"), side(CACHE, "cache")
    # Restrict to seasons having both copies on both sides, then compare.
    pairs = live.join(cache, key, "full_outer")
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"live_{f}").eqNullSafe(F.col(f"cache_{f}"))
    differs = F.col("_live").isNull() | F.col("_cache").isNull() | ~same
    return pairs.where(differs).select(
        *key,
        F.col("live_event_name").alias("live_name"),
        F.col("cache_event_name").alias("cache_name"),
        F.col("live_event_date").alias("live_date"),
        F.col("cache_event_date").alias("cache_date"),
        F.col("live_event_format").alias("live_format"),
        F.col("cache_event_format").alias("cache_format"),
    )


def calendar_reconciliation(selected: DataFrame, race_list: DataFrame) -> DataFrame:
    """Compare selected calendar races with the race list on (series, year, round)."""
    key = ["series", "year", "round"]
    left = selected.select(*key, F.col("race_name").alias("calendar_name"), F.lit(True).alias("_cal"))
    right = race_list.select(*key, F.col("race_name").alias("race_list_name"), F.lit(True).alias("_list"))
    joined = left.join(right, key, "full_outer")
    status = (
        F.when(F.col("_list").isNull(), "calendar_only")
        .when(F.col("_cal").isNull(), "race_list_only")
        .when(~F.col("calendar_name").eqNullSafe(F.col("race_list_name")), "name_differs")
        .otherwise("match")
    )
    return joined.select(*key, "calendar_name", "race_list_name", status.alias("status"))
