"""The lap pipeline clusters races into more partitions as records grow in number."""

from __future__ import annotations

import contextlib
import io

import pytest

from pitwall.operators import clusters
from pitwall.plans import clean_air, lap_reports, race_reports, season_reports
from pitwall.sources.tables import LAPS_SCHEMA
from pitwall.streaming import jobs

ANY_CAR = clean_air.CleanAirSettings(traffic=clean_air.ANY_CAR)
TRIM_BOTH = clean_air.CleanAirSettings(drop_last_lap_in_stint=True)


def of_features(report):
    return lambda laps: report(clean_air.clean_air_features(laps))


REPORTS = {
    "any traffic": lambda laps: clean_air.clean_air_features(laps, ANY_CAR),
    "streaks": lap_reports.clean_air_streaks,
    "both ends trimmed": lambda laps: clean_air.clean_air_features(laps, TRIM_BOTH),
    "dirty-air penalty": of_features(season_reports.dirty_air_penalty),
    "threshold sweep": clean_air.gap_threshold_sweep,
    "team-mates": of_features(season_reports.teammate_comparison),
    "season pace": of_features(season_reports.season_driver_pace),
    "latest laps": jobs.latest_laps,
    "season ranking": of_features(season_reports.season_pace_ranking),
    "lap flags": lap_reports.clean_air_lap_flags,
    "features": clean_air.clean_air_features,
    "arrival monitor": jobs.ingest_monitor,
    "consistency": lap_reports.driver_consistency,
    "outlier flags": lap_reports.stint_outlier_flags,
    "filter funnel": lap_reports.filter_funnel,
    "pace and result": race_reports.pace_versus_result,
    "features of durations": clean_air.clean_air_features_from_durations,
    "form trend": of_features(season_reports.driver_form_trend),
}


@pytest.mark.parametrize("report", REPORTS)
@pytest.mark.parametrize("races", [4, 12])
def test_partitions_follow_the_rows(spark, monkeypatch, report, races):
    monkeypatch.setattr(clusters, "ROWS_PER_PARTITION", 10)
    empty = dict.fromkeys(LAPS_SCHEMA.names)
    rows = [
        empty | {"series": "a", "year": 2001, "round": r, "session_type": "R", "driver": "X", "lap_number": n}
        for r in range(races)
        for n in range(5)
    ]
    laps = spark.createDataFrame([tuple(r.values()) for r in rows], LAPS_SCHEMA)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        REPORTS[report](laps).explain()
    clustered = [x for x in plan.getvalue().splitlines() if "Exchange" in x and "REPARTITION_BY" in x]
    assert clustered and all(f", {races // 2}), REPARTITION_BY_NUM" in x for x in clustered)


def test_many_partitions_are_dealt_from_bounded_portions(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MOST_DEALT_AT_ONCE", 5)
    laps = spark.createDataFrame([("a", 2001, r) for r in range(60)], "series string, year int, round int")
    for partitions, gathered in ((5, 0), (6, 1)):
        dealt = clusters.cluster(laps, rows=60 // partitions)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            dealt.explain()
        assert plan.getvalue().count("REBALANCE_PARTITIONS_BY_COL") == gathered
        assert dealt.rdd.getNumPartitions() == partitions
        assert sorted(dealt.collect()) == sorted(laps.collect())
