"""Stored JSON responses of the text timing feed and of the race lists.

Lap pages are clustered by race first and then parsed once, with ``from_json`` against
the typed shape of the page.  Choosing the current page of every (race, offset) and all
later work by race reuse that clustering.  Each body is parsed inside a small wrapper
object whose last field only appears when the body is one complete JSON value, so
validity is judged apart from shape: ``[]`` is valid but holds no race, and text after
the value makes a page unparseable.  Race-list pages are small and read through VARIANT
(``try_parse_json`` / ``try_variant_get``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.durations import parse_lap_time_text, plain_int
from pitwall.operators.clusters import cluster

PAGE_KEY = ("series", "year", "round", "page_offset")
RACE = ("series", "year", "round")
# A parsed page takes about 100 kB while its partition is sorted.
PAGES_PER_PARTITION = 2_000

SEASON_RACES_TYPE = (
    "array<struct<round:string,raceName:string,date:string,Circuit:struct<circuitId:string>>>"
)

_TIMING = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("driverId", "position", "time")]
)
_LAP = T.StructType(
    [T.StructField("number", T.StringType()), T.StructField("Timings", T.ArrayType(_TIMING))]
)
_RACES = T.ArrayType(T.StructType([T.StructField("Laps", T.ArrayType(_LAP))]))
PAGE_TYPE = (
    T.StructType()
    .add("total", T.StringType())
    .add("RaceTable", T.StructType().add("Races", _RACES))
)
WRAPPED_PAGE = (
    T.StructType()
    .add("page", T.StructType().add("MRData", PAGE_TYPE))
    .add("complete", T.BooleanType())
)
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}

REFUSED = "refused"
UNPARSEABLE = "unparseable"
NO_RACE = "no_race"
SUPERSEDED = "superseded"
OK = "ok"


def _json(body: str = "body") -> Column:
    return F.try_parse_json(F.col(body))


def timings_count(laps: Column) -> Column:
    """Number of timing elements over all laps of a page."""
    return F.aggregate(
        laps,
        F.lit(0),
        lambda acc, lap: acc + F.when(lap["Timings"].isNull(), 0).otherwise(F.size(lap["Timings"])),
    )


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per stored page with its facts and its typed laps, clustered by race.

    Columns: page_id, series, year, round, page_offset, fetched_at, http_status,
    parseable (HTTP 200 and valid JSON), has_race, timings_n, declared_total, current,
    laps.  ``current`` marks the latest fetch (ties: the largest page id) among the
    parseable pages of a (race, offset).  Facts of pages that aren't parseable are NULL.
    """
    wrapped = F.concat(F.lit('{"page":'), "body", F.lit(',"complete":true}'))
    # A body such as ``{...}, "x": 1`` isn't JSON, but would be more than one value here.
    alone = F.json_object_keys(wrapped) == F.array(F.lit("page"), F.lit("complete"))
    document = F.when((F.col("http_status") == 200) & alone, F.from_json(wrapped, WRAPPED_PAGE, STRICT_JSON))
    facts = ["page_id", *PAGE_KEY, "fetched_at", "http_status"]
    parseable = F.coalesce(F.col("_doc.complete"), F.lit(False))
    data = F.when(parseable, F.col("_doc.page.MRData"))
    races = data["RaceTable"]["Races"]
    latest = Window.partitionBy(*PAGE_KEY).orderBy(
        F.desc("parseable"), F.desc("fetched_at"), F.desc("page_id")
    )
    return (
        cluster(pages, RACE, PAGES_PER_PARTITION)
        .select(*facts, document.alias("_doc"))
        .select(
            *facts,
            parseable.alias("parseable"),
            F.coalesce(F.size(races) > 0, F.lit(False)).alias("has_race"),
            data["total"].try_cast("int").alias("declared_total"),
            F.get(races, 0)["Laps"].alias("laps"),
        )
        .withColumn("timings_n", F.when(F.col("parseable"), F.coalesce(timings_count(F.col("laps")), F.lit(0))))
        .withColumn("current", F.col("parseable") & (F.rank().over(latest) == 1))
    )


def page_verdicts(parsed: DataFrame) -> DataFrame:
    """One verdict per page: refused, unparseable, no_race, superseded or ok."""
    verdict = (
        F.when(~F.coalesce(F.col("http_status") == 200, F.lit(False)), REFUSED)
        .when(~F.col("parseable"), UNPARSEABLE)
        .when(~F.col("has_race"), NO_RACE)
        .when(~F.col("current"), SUPERSEDED)
        .otherwise(OK)
    )
    return parsed.select("page_id", *PAGE_KEY, verdict.alias("verdict"), "timings_n", "declared_total")


def page_timings(parsed: DataFrame) -> DataFrame:
    """One typed row per driver timing of the current pages.

    ``lap`` is the integer of the lap number; ``position`` the integer of a plain
    digit string (NULL if missing or empty), with ``position_malformed`` set for
    any other non-empty text; ``lap_time_s`` is the parsed lap-time text.
    Missing or empty arrays give no rows; repeats are kept.
    """
    laps = parsed.where("current").select("page_id", *RACE, F.explode("laps").alias("_lap"))
    timings = laps.select(
        "page_id",
        *RACE,
        F.col("_lap.number").try_cast("int").alias("lap"),
        F.explode(F.col("_lap.Timings")).alias("_t"),
    )
    pos = F.col("_t.position")
    return timings.select(
        "page_id",
        *RACE,
        "lap",
        F.col("_t.driverId").alias("driver_id"),
        plain_int(pos).alias("position"),
        F.coalesce((pos != "") & ~pos.rlike(r"^[0-9]+\z"), F.lit(False)).alias("position_malformed"),
        parse_lap_time_text(F.col("_t.time")).alias("lap_time_s"),
    )


def unusable_pages(parsed: DataFrame) -> DataFrame:
    """Pages that can never contribute timings, with the reason."""
    reason = F.when(F.coalesce(F.col("http_status") == 200, F.lit(False)), UNPARSEABLE).otherwise(REFUSED)
    return parsed.where(~F.col("parseable")).select(
        "page_id", *RACE, "page_offset", "http_status", "fetched_at", reason.alias("reason")
    )


def validate_lap_pages(pages: DataFrame) -> DataFrame:
    """:func:`page_verdicts` of stored pages."""
    return page_verdicts(parsed_pages(pages))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """:func:`page_timings` of stored pages."""
    return page_timings(parsed_pages(pages))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """:func:`unusable_pages` of stored pages."""
    return unusable_pages(parsed_pages(pages))


def lap_time_texts(pages: DataFrame) -> DataFrame:
    """Every present ``time`` text of every parseable page (superseded ones included)."""
    laps = parsed_pages(pages).select(F.explode("laps").alias("_lap"))
    timings = laps.select(F.explode("_lap.Timings").alias("_t"))
    return timings.select(F.col("_t.time").alias("time_text")).where(F.col("time_text").isNotNull())


def flatten_season_pages(season_pages: DataFrame) -> DataFrame:
    """One row per race listed in the latest race-list page of each (series, year)."""
    latest = season_pages.groupBy("series", "year").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("_latest")
    )
    chosen = season_pages.join(
        latest.select("series", "year", F.col("_latest.page_id").alias("page_id")),
        ["series", "year", "page_id"],
        "left_semi",
    )
    races = F.try_variant_get(_json(), "$.MRData.RaceTable.Races", SEASON_RACES_TYPE)
    rows = chosen.select("series", "year", F.explode(races).alias("_r"))
    return rows.select(
        "series",
        "year",
        F.col("_r.round").try_cast("int").alias("round"),
        F.col("_r.raceName").alias("race_name"),
        F.col("_r.Circuit.circuitId").alias("circuit_id"),
        F.col("_r.date").alias("race_date"),
    )
