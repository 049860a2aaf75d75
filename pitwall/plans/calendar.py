"""Calendar jobs: merged schedules, race selection and coverage of the timing feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import RACE
from pitwall.operators import schedule as S
from pitwall.operators.validity import race_laps
from pitwall.sources import pages as P
from pitwall.sources.tables import (
    read_calendar_events,
    read_lap_pages,
    read_laps,
    read_season_pages,
)


def selected_races(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Races chosen from the merged calendars (see :func:`select_races`)."""
    return S.select_races(S.merge_schedule(read_calendar_events(spark, tables_dir)), **selection)


def feed_coverage(races: DataFrame, laps: DataFrame, timings: DataFrame) -> DataFrame:
    """Per selected race: rows in the rich feed and timings in the text feed.

    Both feeds are first reduced to one count per race (partial aggregation),
    so the joins only see per-race rows.
    """
    key = list(RACE)
    rich = race_laps(laps).groupBy(*key).agg(F.count(F.lit(1)).alias("rich_rows_n"))
    text = timings.groupBy(*key).agg(F.count(F.lit(1)).alias("text_timings_n"))
    out = races.join(rich, key, "left").join(text, key, "left")
    rich_n = F.coalesce("rich_rows_n", F.lit(0)).cast("bigint")
    text_n = F.coalesce("text_timings_n", F.lit(0)).cast("bigint")
    return out.select(
        *key,
        "race_name",
        rich_n.alias("rich_rows_n"),
        text_n.alias("text_timings_n"),
        (rich_n > 0).alias("has_rich"),
        (text_n > 0).alias("has_text"),
    )


# ---------------------------------------------------------------- jobs


def merge_schedule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.merge_schedule(read_calendar_events(spark, tables_dir))


def select_races_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selected_races(spark, tables_dir)


def flatten_season_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flatten_season_pages(read_season_pages(spark, tables_dir))


def schedule_copy_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.schedule_copy_diff(read_calendar_events(spark, tables_dir))


def calendar_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    race_list = P.flatten_season_pages(read_season_pages(spark, tables_dir))
    return S.calendar_reconciliation(selected_races(spark, tables_dir), race_list)


def feed_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    timings = P.flatten_pages(read_lap_pages(spark, tables_dir))
    return feed_coverage(selected_races(spark, tables_dir), read_laps(spark, tables_dir), timings)
