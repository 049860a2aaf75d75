"""Plan shape of the main jobs and the rank guarantee of the approximate quantiles."""

from __future__ import annotations

import contextlib
import io
import math

from pitwall.plans import clean_air, lap_reports, season_reports
from pitwall.sources.tables import read_laps


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _nodes(plan: str, name: str) -> int:
    """Operators named ``name`` in the formatted plan's numbered list."""
    return sum(1 for line in plan.splitlines() if line.startswith("(") and line.split(") ", 1)[-1].startswith(name))


def test_flagship_exchanges_and_no_python(spark, sf01):
    laps = read_laps(spark, sf01)
    # The race clustering is the only exchange.
    plan = _plan(clean_air.clean_air_features(laps))
    assert _nodes(plan, "Exchange") == 1
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(session_type), EqualTo(session_type,R)]" in plan
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    for unused in ("ingested_at", "compound", "tyre_life"):
        assert unused not in read_schema


def test_any_traffic_and_sweep_exchanges(spark, sf01):
    laps = read_laps(spark, sf01)
    any_car = clean_air.CleanAirSettings(traffic=clean_air.ANY_CAR)
    assert _nodes(_plan(clean_air.clean_air_features(laps, any_car)), "Exchange") == 1
    assert _nodes(_plan(clean_air.gap_threshold_sweep(laps)), "Exchange") == 1


def _rank_ok(values, value, q, slack=0.01):
    """``value`` has a rank within ``slack * n`` of ceil(q * n) in sorted ``values``."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * n


def test_approx_gap_quantiles_rank_bound(spark, sf01):
    laps = read_laps(spark, sf01)
    approx = season_reports.approx_gap_quantiles(laps).collect()
    gaps = lap_reports.gap_to_ahead(laps).where("gap_ahead_s IS NOT NULL").toPandas()
    for row in approx:
        values = sorted(gaps[(gaps.series == row.series) & (gaps.year == row.year)].gap_ahead_s)
        assert row.n == len(values)
        for q, v in ((0.1, row.p10_s), (0.5, row.p50_s), (0.9, row.p90_s)):
            assert _rank_ok(values, v, q), (row.series, row.year, q)


def test_approx_team_quantiles_rank_bound(spark, sf01):
    laps = read_laps(spark, sf01)
    approx = season_reports.approx_team_lap_quantiles(laps).collect()
    valid = lap_reports.filter_valid_laps(laps).toPandas()
    valid["median"] = valid.groupby(["series", "year", "round"]).lap_time_s.transform("median")
    valid["ratio"] = valid.lap_time_s / valid["median"]
    for row in approx:
        sel = valid.team.isna() if row.team is None else valid.team == row.team
        values = sorted(valid[sel].ratio)
        assert row.n == len(values)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(values, v, q), (row.team, q)
