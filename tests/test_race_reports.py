"""Hand-computed cases of the race reports, the backfill plan and the results audit."""

from __future__ import annotations

import datetime as dt

from pitwall.plans import clean_air, race_reports
from pitwall.plans.results_audit import compare_results
from pitwall.plans.season import COMBINED_SCHEMA
from tests.test_lap_rules import frame, lap


def test_pace_versus_result(spark):
    clock = {"A": 1000, "B": 1000, "C": 9000, "D": None}
    rows = [lap(d, n, i + 1, 90_000 + 1000 * i, 90_000 * n + 5000 * i) for i, d in enumerate("ABC") for n in (1, 2, 3)]
    rows = [r | {"time_ms": 300_000 + clock[r["driver"]]} if r["lap_number"] == 3 else r for r in rows]
    # D ends on the same lap without a clock, E a lap earlier, and a row without a driver counts for nobody.
    rows += [lap("D", 3, 4, None, None), lap("E", 2, 5, None, 180_000), lap(None, 9, 1, 90_000, 1)]
    rows += [rows[0], rows[2]]
    got = {r.driver: tuple(r)[4:] for r in race_reports.pace_versus_result(frame(spark, [r for r in rows if r["driver"]])).collect()}
    # laps_n, finish_rank, laps_behind, behind_s, pace_s, pace_rank, places_lost
    assert got == {
        "A": (3, 1, 0, 0.0, 90.0, 1, 0),
        "B": (3, 1, 0, 0.0, 91.0, 2, -1),
        "C": (3, 3, 0, 8.0, 92.0, 3, 0),
        "D": (3, 4, 0, None, None, None, None),
        "E": (2, 5, 1, None, None, None, None),
    }
    # The valid lap without a driver rejects the race's pace, not its result.
    got = {r.driver: (r.finish_rank, r.pace_rank) for r in race_reports.pace_versus_result(frame(spark, rows)).collect()}
    assert got == {"A": (1, None), "B": (1, None), "C": (3, None), "D": (4, None), "E": (5, None)}


def test_traffic_queues(spark):
    def race_lap(n, clocks, **extra):
        return [lap(d, n, i + 1, 90_000, 90_000 * n + ms, **extra) for i, (d, ms) in enumerate(clocks)]

    rows = race_lap(1, [("A", 0), ("B", 2000), ("C", 4000), ("D", 6001), ("E", 6000)])  # exactly 2 s follows, and so does less than 0
    rows += race_lap(2, [("A", 0), ("B", 1000), ("C", 9000)])
    rows += race_lap(3, [("A", 0), ("B", 1000)], track_status="4")
    rows += race_lap(4, [("A", 0), ("B", 500), ("C", 600)]) + [lap("D", 4, None, 90_000, 360_100)]
    got = sorted(tuple(r)[3:] for r in race_reports.traffic_queues(frame(spark, rows + rows[:3])).collect())
    assert got == [("A", 1, 2, 2, 3), ("A", 4, 4, 2, 2), ("D", 1, 1, 1, 1)]


def test_results_audit(spark):
    def row(driver, event="E", **values):
        known = dict(series="S", year=2024, event=event, round=1, dataset="x", Driver=driver, valid_laps_n=9, lap_time_median_s=90.1235) | values
        return tuple(known.get(f.name) for f in COMBINED_SCHEMA)

    stored = [row("same"), row("same", "other name"), row("gone"), row("less", valid_laps_n=8, clean_gap_s=2.0), row("two"), row("two", valid_laps_n=1),
              row(None, error="no laps"), row("slow", lap_time_median_s=90.1242)]
    fresh = [row("same", lap_time_median_s=90.1241), row("less"), row("new"), row(None, error="no_input"), row("slow")]
    tables = [spark.createDataFrame(rows, COMBINED_SCHEMA) for rows in (stored, fresh)]
    got = {r.Driver: (r.status, r.changed_columns) for r in compare_results(*tables).collect()}
    assert got == {
        "same": ("same", []), "gone": ("only_stored", []), "new": ("only_fresh", []), "two": ("ambiguous", []), None: ("same", []),
        "less": ("differs", ["valid_laps_n", "clean_gap_s"]), "slow": ("differs", ["lap_time_median_s"]),
    }


def test_durations_count_to_the_microsecond(spark):
    def records(more_us=0, gap_us=2_000_001, status=1):
        day = dt.timedelta(days=1)
        return [
            (d, "T", n, i + 1, 1, status, True, day + dt.timedelta(microseconds=90_000_000 + more_us),
             day * n + dt.timedelta(microseconds=i * gap_us))
            for i, d in enumerate("AB") for n in (1, 2, 3)
        ]

    schema = ("Driver string, Team string, LapNumber int, Position int, Stint int, TrackStatus int, IsAccurate boolean, "
              "LapTime interval day to second, Time interval day to second")

    def features(**changes):
        df = spark.createDataFrame(records(**changes), schema).selectExpr("'S' AS series", "2024 AS year", "1 AS round", "*")
        return {r.Driver: (r.valid_laps_n, r.clean_air_laps_n, r.lap_time_median_s) for r in clean_air.clean_air_features_from_durations(df).collect()}

    assert features() == {"A": (2, 2, 86490.0), "B": (2, 2, 86490.0)}
    assert features(more_us=400) == {"A": (2, 2, 86490.0004), "B": (2, 2, 86490.0004)}
    assert features(gap_us=2_000_000)["B"] == (2, 0, 86490.0)
    assert features(status=4) == {}
