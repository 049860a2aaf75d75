"""The driver pace index on hand-made medians."""

from __future__ import annotations

import pytest

from pitwall.plans.estimates import driver_pace_index


def test_unconnected_drivers_are_rated_apart(spark):
    # AAA, BBB and CCC are connected through BBB; series T shares no driver with S.
    medians = [
        ("S", 1, "AAA", 90.0), ("S", 1, "BBB", 91.0), ("S", 2, "BBB", 81.0), ("S", 2, "CCC", 83.0),
        ("T", 1, "AAA", 50.0), ("T", 1, "DDD", 54.0), ("T", 2, "DDD", None),
    ]
    rows = [(s, 2024, r, d, y) for s, r, d, y in medians]
    features = spark.createDataFrame(rows, "series string, year int, round int, Driver string, clean_air_lap_time_median_s double")
    got = {r.driver: r for r in driver_pace_index(features, tolerance_s=1e-7, max_iterations=200).collect()}
    assert {d: r.pace_group for d, r in got.items()} == {
        "S:AAA": "S:AAA", "S:BBB": "S:AAA", "S:CCC": "S:AAA", "T:AAA": "T:AAA", "T:DDD": "T:AAA",
    }
    want = {"S:AAA": -4 / 3, "S:BBB": -1 / 3, "S:CCC": 5 / 3, "T:AAA": -2.0, "T:DDD": 2.0}
    assert {d: r.pace_index_s for d, r in got.items()} == pytest.approx(want, abs=1e-5)
    assert all(r.converged for r in got.values())
