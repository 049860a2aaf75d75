"""Independent SQL statements of the lap-pipeline queries, for DuckDB.

Each constant states in plain SQL what one query returns, over views named
after the archive tables (``laps``, ``lap_pages``, ...).  The test suite runs
them in DuckDB and compares the results with the Spark jobs.  They are not
used by the jobs themselves.
"""

from __future__ import annotations

# Race rows with lap time in seconds, gap to the car ahead in ms and validity.
_LAP_BASE = """
race AS (
  SELECT * FROM laps WHERE session_type = 'R'
), base AS (
  SELECT *,
    CAST(lap_time_ms AS DOUBLE) / 1000 AS lap_time_s,
    CASE WHEN lap_number IS NOT NULL THEN time_ms - lag(time_ms) OVER (
      PARTITION BY series, year, round, lap_number
      ORDER BY position ASC NULLS LAST, driver ASC NULLS LAST, time_ms ASC NULLS LAST,
               lap_time_ms ASC NULLS LAST, team ASC NULLS LAST, stint ASC NULLS LAST,
               track_status ASC NULLS LAST, is_accurate ASC NULLS LAST,
               pit_in_time_ms ASC NULLS LAST, pit_out_time_ms ASC NULLS LAST) END AS gap_ms,
    row_number() OVER (
      PARTITION BY series, year, round, lap_number
      ORDER BY position ASC NULLS LAST, driver ASC NULLS LAST, time_ms ASC NULLS LAST,
               lap_time_ms ASC NULLS LAST, team ASC NULLS LAST, stint ASC NULLS LAST,
               track_status ASC NULLS LAST, is_accurate ASC NULLS LAST,
               pit_in_time_ms ASC NULLS LAST, pit_out_time_ms ASC NULLS LAST) AS running_rank,
    (lap_time_ms IS NOT NULL AND coalesce(is_accurate, false)
      AND pit_in_time_ms IS NULL AND pit_out_time_ms IS NULL
      AND coalesce(track_status = '1', false)) AS is_valid
  FROM race
)"""

# Surviving rows of the stint-based pipeline; {drop_last} is a SQL boolean.
_STINT_SURVIVORS = (
    _LAP_BASE
    + """, indexed AS (
  SELECT *,
    row_number() OVER (PARTITION BY series, year, round, driver, stint
      ORDER BY lap_number ASC NULLS LAST, time_ms ASC NULLS LAST, lap_time_ms ASC NULLS LAST,
               running_rank) AS idx,
    count(*) OVER (PARTITION BY series, year, round, driver, stint) AS stint_n
  FROM base WHERE is_valid
), trimmed AS (
  SELECT * FROM indexed WHERE idx > 1 AND (NOT {drop_last} OR idx < stint_n)
), med AS (
  SELECT *, median(lap_time_s) OVER (PARTITION BY series, year, round, driver, stint) AS median_s
  FROM trimmed
), mad AS (
  SELECT *, median(abs(lap_time_s - median_s)) OVER (PARTITION BY series, year, round, driver, stint) AS mad_s
  FROM med
), rejected AS (
  SELECT DISTINCT series, year, round FROM base
  WHERE is_valid AND (stint IS NULL OR driver IS NULL OR lap_number IS NULL)
), kept AS (
  SELECT * FROM mad
  WHERE mad_s = 0 OR abs(0.6745 * (lap_time_s - median_s) / mad_s) <= 4.5
), survivors AS (
  SELECT k.* FROM kept k ANTI JOIN rejected r USING (series, year, round)
)"""
)

# Surviving rows when stints are ignored: one MAD test pooling the whole race.
_POOLED_SURVIVORS = (
    _LAP_BASE
    + """, valid AS (
  SELECT * FROM base WHERE is_valid
), med AS (
  SELECT *, median(lap_time_s) OVER (PARTITION BY series, year, round) AS median_s FROM valid
), mad AS (
  SELECT *, median(abs(lap_time_s - median_s)) OVER (PARTITION BY series, year, round) AS mad_s FROM med
), survivors AS (
  SELECT * FROM mad
  WHERE mad_s = 0 OR mad_s IS NULL OR abs(0.6745 * (lap_time_s - median_s) / mad_s) <= 4.5
)"""
)

_FEATURES = """
SELECT series, year, round, 'fastf1' AS dataset, driver AS "Driver", team AS "Team",
  count(*) AS valid_laps_n,
  count(*) FILTER (WHERE clean) AS clean_air_laps_n,
  quantile_cont(lap_time_s, 0.5) AS lap_time_median_s,
  quantile_cont(lap_time_s, 0.5) FILTER (WHERE clean) AS clean_air_lap_time_median_s,
  quantile_cont(lap_time_s, 0.25) FILTER (WHERE clean) AS clean_air_lap_time_p25_s,
  CASE WHEN count(*) FILTER (WHERE clean) >= 5
       THEN list_sort(list(lap_time_s) FILTER (WHERE clean))[3] END AS clean_air_best5_median_s,
  CAST({gap} AS DOUBLE) AS clean_gap_s
FROM flagged
GROUP BY series, year, round, driver, team
"""

_SAME_LAP_FLAG = """, flagged AS (
  SELECT *, (gap_ms IS NULL OR gap_ms / 1000.0 > {gap} OR coalesce(position = 1, false)) AS clean
  FROM {source}
)"""

CLEAN_AIR_FEATURES_SQL = (
    "WITH"
    + _STINT_SURVIVORS.format(drop_last="false")
    + _SAME_LAP_FLAG.format(gap="2.0", source="survivors")
    + _FEATURES.format(gap="2.0")
)

CLEAN_AIR_FEATURES_TRIM_BOTH_SQL = (
    "WITH"
    + _STINT_SURVIVORS.format(drop_last="true")
    + _SAME_LAP_FLAG.format(gap="2.0", source="survivors")
    + _FEATURES.format(gap="2.0")
)

CLEAN_AIR_FEATURES_WITHOUT_STINT_SQL = (
    "WITH" + _POOLED_SURVIVORS + _SAME_LAP_FLAG.format(gap="2.0", source="survivors") + _FEATURES.format(gap="2.0")
)

GAP_TO_AHEAD_SQL = (
    "WITH"
    + _LAP_BASE
    + """
SELECT series, year, round, driver, lap_number, position, time_ms, gap_ms / 1000.0 AS gap_ahead_s
FROM base"""
)

FILTER_VALID_LAPS_SQL = (
    "WITH"
    + _LAP_BASE
    + """
SELECT series, year, round, driver, team, lap_number, position, stint, lap_time_s,
  gap_ms / 1000.0 AS gap_ahead_s
FROM base WHERE is_valid"""
)

CLEAN_AIR_LAP_FLAGS_SQL = (
    "WITH"
    + _STINT_SURVIVORS.format(drop_last="false")
    + _SAME_LAP_FLAG.format(gap="2.0", source="kept")
    + """
SELECT series, year, round, driver, team, lap_number, lap_time_s, gap_ms / 1000.0 AS gap_ahead_s,
  clean AS is_clean_air
FROM flagged"""
)


def _with(*parts: str) -> str:
    return "WITH" + "".join(parts)


# Surviving rows of the lap reports (no race rejection), flagged for clean air.
_KEPT_FLAGGED = _STINT_SURVIVORS.format(drop_last="false") + _SAME_LAP_FLAG.format(
    gap="2.0", source="kept"
)

# The same, with the tyre columns added to the running-order tie-break.
_KEPT_FLAGGED_TYRES = _KEPT_FLAGGED.replace(
    "pit_out_time_ms ASC NULLS LAST)",
    "pit_out_time_ms ASC NULLS LAST, compound ASC NULLS LAST, tyre_life ASC NULLS LAST)",
)

GAP_TO_LEADER_SQL = _with(
    _LAP_BASE,
    """, led AS (
  SELECT *, first_value(time_ms) OVER (
      PARTITION BY series, year, round, lap_number
      ORDER BY position ASC NULLS LAST, driver ASC NULLS LAST, time_ms ASC NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS leader_ms
  FROM base
)
SELECT series, year, round, driver, lap_number, position,
  CASE WHEN lap_number IS NOT NULL THEN (time_ms - leader_ms) / 1000.0 END AS gap_to_leader_s
FROM led""",
)

# Brute force: the latest crossing of any other car at or before this one.
_ANY_GAP = """, anyg AS (
  SELECT r.*, CASE WHEN r.driver IS NOT NULL AND r.time_ms IS NOT NULL THEN r.time_ms - (
      SELECT max(o.time_ms) FROM race o
      WHERE o.series = r.series AND o.year = r.year AND o.round = r.round
        AND o.driver IS NOT NULL AND o.driver <> r.driver AND o.time_ms <= r.time_ms) END AS gap_any_ms
  FROM base r
)"""

GAP_TO_ANY_CAR_AHEAD_SQL = _with(
    _LAP_BASE,
    _ANY_GAP,
    """
SELECT series, year, round, driver, lap_number, time_ms, gap_any_ms / 1000.0 AS gap_any_s FROM anyg""",
)

CLEAN_AIR_FEATURES_ANY_TRAFFIC_SQL = _with(
    _LAP_BASE.replace("), base AS (", "), base0 AS (").replace("FROM race\n)", "FROM race\n)")
    + _ANY_GAP.replace("FROM base r", "FROM base0 r").replace(", anyg AS (", ", base AS ("),
    _STINT_SURVIVORS.format(drop_last="false")[len(_LAP_BASE):],
    """, flagged AS (
  SELECT *, (gap_any_ms IS NULL OR gap_any_ms / 1000.0 > 2.0) AS clean FROM survivors
)""",
    _FEATURES.format(gap="2.0"),
)

_LATEST_LAPS = """
SELECT * FROM laps WHERE driver IS NOT NULL AND lap_number IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY series, year, round, session_type, driver, lap_number ORDER BY ingested_at DESC) = 1
UNION ALL
SELECT DISTINCT * FROM laps WHERE driver IS NULL OR lap_number IS NULL"""

DEDUPE_LAPS_LATEST_SQL = _LATEST_LAPS

CLEAN_AIR_FEATURES_LATEST_SQL = (
    "WITH latest AS (" + _LATEST_LAPS + "\n),"
    + _STINT_SURVIVORS.format(drop_last="false").replace(
        "SELECT * FROM laps WHERE session_type = 'R'", "SELECT * FROM latest WHERE session_type = 'R'"
    )
    + _SAME_LAP_FLAG.format(gap="2.0", source="survivors")
    + _FEATURES.format(gap="2.0")
)

_SWEEP_ONE = """
SELECT series, year, round, driver AS "Driver", team AS "Team", CAST({gap} AS DOUBLE) AS clean_gap_s,
  count(*) AS valid_laps_n,
  count(*) FILTER (WHERE gap_ms IS NULL OR gap_ms / 1000.0 > {gap} OR coalesce(position = 1, false))
    AS clean_air_laps_n,
  quantile_cont(lap_time_s, 0.5) FILTER (
    WHERE gap_ms IS NULL OR gap_ms / 1000.0 > {gap} OR coalesce(position = 1, false))
    AS clean_air_lap_time_median_s
FROM survivors GROUP BY series, year, round, driver, team"""

GAP_THRESHOLD_SWEEP_SQL = _with(_STINT_SURVIVORS.format(drop_last="false")) + "\nUNION ALL".join(
    _SWEEP_ONE.format(gap=g) for g in ("0.5", "1.0", "1.5", "2.0", "3.0", "5.0")
)

STINT_LAP_INDEX_SQL = _with(
    _STINT_SURVIVORS.format(drop_last="false"),
    """
SELECT series, year, round, driver, stint, lap_number, lap_time_ms, CAST(idx AS INTEGER) AS stint_lap_idx,
  stint_n AS stint_laps_n, idx = 1 AS is_first, idx = stint_n AS is_last
FROM indexed""",
)

STINT_OUTLIER_FLAGS_SQL = _with(
    _STINT_SURVIVORS.format(drop_last="false"),
    """
SELECT series, year, round, driver, stint, lap_number, lap_time_s, median_s, mad_s,
  (mad_s = 0 OR abs(0.6745 * (lap_time_s - median_s) / mad_s) <= 4.5) AS non_outlier
FROM mad""",
)

RACE_POOLED_OUTLIER_FLAGS_SQL = _with(
    _POOLED_SURVIVORS,
    """
SELECT series, year, round, driver, lap_number, lap_time_s, median_s, mad_s,
  (mad_s = 0 OR abs(0.6745 * (lap_time_s - median_s) / mad_s) <= 4.5) AS non_outlier
FROM mad""",
)

FILTER_FUNNEL_SQL = _with(
    _KEPT_FLAGGED,
    """, n_all AS (
  SELECT series, year, round, count(*) AS laps_n, count(*) FILTER (WHERE is_valid) AS valid_n,
    count(*) FILTER (WHERE gap_ms = 2000) AS exact_2s_gaps_n
  FROM base GROUP BY series, year, round
), n_trim AS (SELECT series, year, round, count(*) AS trimmed_n FROM trimmed GROUP BY series, year, round
), n_kept AS (
  SELECT series, year, round, count(*) AS kept_n, count(*) FILTER (WHERE clean) AS clean_n
  FROM flagged GROUP BY series, year, round
)
SELECT a.series, a.year, a.round, a.laps_n, a.valid_n, coalesce(t.trimmed_n, 0) AS trimmed_n,
  coalesce(k.kept_n, 0) AS kept_n, coalesce(k.clean_n, 0) AS clean_n, a.exact_2s_gaps_n
FROM n_all a
LEFT JOIN n_trim t ON a.series = t.series AND a.year = t.year AND a.round = t.round
LEFT JOIN n_kept k ON a.series = k.series AND a.year = k.year AND a.round = k.round""",
)

GAP_BAND_HISTOGRAM_SQL = _with(
    _LAP_BASE,
    """
SELECT series, year, round,
  CASE WHEN gap_ms IS NULL THEN 'none' WHEN gap_ms < 0 THEN 'negative' WHEN gap_ms <= 1000 THEN '0-1'
       WHEN gap_ms <= 2000 THEN '1-2' WHEN gap_ms <= 3000 THEN '2-3' WHEN gap_ms <= 5000 THEN '3-5'
       ELSE 'over_5' END AS band,
  count(*) AS rows_n
FROM base GROUP BY ALL""",
)

POSITIONS_GAINED_SQL = """
WITH r AS (
  SELECT * FROM laps WHERE session_type = 'R'
    AND driver IS NOT NULL AND lap_number IS NOT NULL AND position IS NOT NULL
), ends AS (
  SELECT series, year, round, driver, min(lap_number) AS first_lap, max(lap_number) AS last_lap
  FROM r GROUP BY ALL
), pos AS (
  SELECT series, year, round, driver, lap_number, min(position) AS p FROM r GROUP BY ALL
)
SELECT e.series, e.year, e.round, e.driver, e.first_lap, e.last_lap, s.p AS start_pos, f.p AS finish_pos,
  s.p - f.p AS gained
FROM ends e
JOIN pos s ON s.series = e.series AND s.year = e.year AND s.round = e.round AND s.driver = e.driver
  AND s.lap_number = e.first_lap
JOIN pos f ON f.series = e.series AND f.year = e.year AND f.round = e.round AND f.driver = e.driver
  AND f.lap_number = e.last_lap"""

PIT_STOP_SUMMARY_SQL = """
SELECT series, year, round, driver, count(DISTINCT lap_number) AS laps_n, max(lap_number) AS last_lap,
  count(DISTINCT lap_number) FILTER (WHERE pit_in_time_ms IS NOT NULL) AS pit_in_n,
  count(DISTINCT lap_number) FILTER (WHERE pit_out_time_ms IS NOT NULL) AS pit_out_n,
  count(DISTINCT stint) AS stints_n
FROM laps WHERE session_type = 'R' GROUP BY series, year, round, driver"""

RACE_NEUTRALISATION_SUMMARY_SQL = """
WITH per_lap AS (
  SELECT series, year, round, lap_number, count(track_status) AS n, bool_and(track_status = '1') AS green,
    bool_or(contains(track_status, '2')) AS yellow, bool_or(contains(track_status, '4')) AS sc,
    bool_or(contains(track_status, '6') OR contains(track_status, '7')) AS vsc
  FROM laps WHERE session_type = 'R' AND lap_number IS NOT NULL GROUP BY ALL
)
SELECT series, year, round, count(*) AS laps_n,
  count(*) FILTER (WHERE n > 0 AND green) AS green_n, count(*) FILTER (WHERE yellow) AS yellow_n,
  count(*) FILTER (WHERE sc) AS sc_n, count(*) FILTER (WHERE vsc) AS vsc_n
FROM per_lap GROUP BY ALL"""

LAPS_QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT series, year, round, session_type, count(*) AS rows_n,
    count(*) FILTER (WHERE lap_time_ms IS NULL) AS null_lap_time_n,
    count(*) FILTER (WHERE time_ms IS NULL) AS null_time_n,
    count(*) FILTER (WHERE position IS NULL) AS null_position_n,
    count(*) FILTER (WHERE stint IS NULL) AS null_stint_n,
    count(*) FILTER (WHERE driver IS NULL) AS null_driver_n,
    count(*) FILTER (WHERE track_status IS NULL OR track_status <> '1') AS not_green_n,
    count(*) FILTER (WHERE is_accurate IS NOT TRUE) AS inaccurate_n
  FROM laps GROUP BY ALL
), d AS (
  SELECT series, year, round, session_type, count(*) AS distinct_n FROM (SELECT DISTINCT * FROM laps) GROUP BY ALL
), v AS (
  SELECT series, year, round, session_type, count(*) FILTER (WHERE k > 1) AS revised_keys_n FROM (
    SELECT series, year, round, session_type, driver, lap_number, count(DISTINCT lap_time_ms) AS k
    FROM laps WHERE driver IS NOT NULL AND lap_number IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT s.series, s.year, s.round, s.session_type, s.rows_n, s.rows_n - d.distinct_n AS repeated_n,
  s.null_lap_time_n, s.null_time_n, s.null_position_n, s.null_stint_n, s.null_driver_n, s.not_green_n,
  s.inaccurate_n, coalesce(v.revised_keys_n, 0) AS revised_keys_n
FROM s JOIN d USING (series, year, round, session_type)
LEFT JOIN v USING (series, year, round, session_type)"""

COMPOUND_PACE_SQL = _with(
    _KEPT_FLAGGED_TYRES,
    """
SELECT series, year, round, compound, count(*) AS laps_n, count(*) FILTER (WHERE clean) AS clean_laps_n,
  quantile_cont(lap_time_s, 0.5) AS median_s,
  quantile_cont(lap_time_s, 0.5) FILTER (WHERE clean) AS clean_median_s
FROM flagged GROUP BY series, year, round, compound""",
)

STINT_PACE_SUMMARY_SQL = _with(
    _KEPT_FLAGGED_TYRES,
    """, g AS (
  SELECT series, year, round, driver, stint, count(*) AS laps_n, count(*) FILTER (WHERE clean) AS clean_laps_n,
    quantile_cont(lap_time_s, 0.5) AS median_s, min(lap_time_s) AS best_s
  FROM flagged GROUP BY series, year, round, driver, stint
), c AS (
  SELECT series, year, round, driver, stint, compound, row_number() OVER (
      PARTITION BY series, year, round, driver, stint ORDER BY count(*) DESC, compound) AS pick
  FROM flagged WHERE compound IS NOT NULL GROUP BY series, year, round, driver, stint, compound
)
SELECT g.*, c.compound FROM g LEFT JOIN c
  ON g.series = c.series AND g.year = c.year AND g.round = c.round
  AND g.driver IS NOT DISTINCT FROM c.driver AND g.stint IS NOT DISTINCT FROM c.stint AND c.pick = 1""",
)

STINT_DEGRADATION_SLOPE_SQL = _with(
    _KEPT_FLAGGED_TYRES,
    """
SELECT series, year, round, driver, stint, count(*) AS laps_n,
  regr_slope(lap_time_s, tyre_life) AS slope_s_per_lap, regr_intercept(lap_time_s, tyre_life) AS intercept_s
FROM flagged WHERE tyre_life IS NOT NULL
GROUP BY series, year, round, driver, stint
HAVING count(*) >= 3 AND count(DISTINCT tyre_life) >= 2""",
)

DRIVER_CONSISTENCY_SQL = _with(
    _KEPT_FLAGGED,
    """, m AS (
  SELECT *, median(lap_time_s) OVER (PARTITION BY series, year, round, driver) AS med FROM flagged
)
SELECT series, year, round, driver, count(*) AS laps_n, quantile_cont(lap_time_s, 0.5) AS median_s,
  quantile_cont(abs(lap_time_s - med), 0.5) AS mad_s,
  quantile_cont(lap_time_s, 0.75) - quantile_cont(lap_time_s, 0.25) AS iqr_s
FROM m GROUP BY series, year, round, driver""",
)

FASTEST_REPRESENTATIVE_LAP_SQL = _with(
    _KEPT_FLAGGED,
    """, b AS (
  SELECT series, year, round, driver, min(lap_time_s) AS best_s FROM flagged GROUP BY ALL
), l AS (
  SELECT f.series, f.year, f.round, f.driver, b.best_s, min(f.lap_number) AS lap_number
  FROM flagged f JOIN b ON f.series = b.series AND f.year = b.year AND f.round = b.round
    AND f.driver IS NOT DISTINCT FROM b.driver AND f.lap_time_s = b.best_s
  GROUP BY ALL
)
SELECT l.series, l.year, l.round, l.driver, l.best_s, l.lap_number, (
    SELECT bool_or(f.clean) FROM flagged f WHERE f.series = l.series AND f.year = l.year
      AND f.round = l.round AND f.driver IS NOT DISTINCT FROM l.driver
      AND f.lap_number IS NOT DISTINCT FROM l.lap_number) AS is_clean_air
FROM l""",
)

CLEAN_AIR_STREAKS_SQL = _with(
    _KEPT_FLAGGED,
    """, per_lap AS (
  SELECT series, year, round, driver, lap_number, bool_or(clean) AS c FROM flagged GROUP BY ALL
), isl AS (
  SELECT *, lap_number - row_number() OVER (PARTITION BY series, year, round, driver ORDER BY lap_number) AS k
  FROM per_lap WHERE c AND lap_number IS NOT NULL
), runs AS (
  SELECT series, year, round, driver, k, count(*) AS len, min(lap_number) AS start FROM isl GROUP BY ALL
), best AS (
  SELECT series, year, round, driver, arg_min(start, -len * 100000 + start) AS start, max(len) AS len
  FROM runs GROUP BY ALL
), drivers AS (SELECT DISTINCT series, year, round, driver FROM flagged)
SELECT d.series, d.year, d.round, d.driver, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak,
  CAST(b.start AS INTEGER) AS streak_start
FROM drivers d LEFT JOIN best b ON d.series = b.series AND d.year = b.year AND d.round = b.round
  AND d.driver IS NOT DISTINCT FROM b.driver""",
)

CLEAN_AIR_LAP_FLAGS_SQL = _with(
    _KEPT_FLAGGED,
    """
SELECT series, year, round, driver, team, lap_number, lap_time_s, gap_ms / 1000.0 AS gap_ahead_s,
  clean AS is_clean_air
FROM flagged""",
)

# ------------------------------------------------------------- calendars

_MERGED_SCHEDULE = """
merged AS (
  SELECT DISTINCT ON (event_id) event_id, series, year, round_number, event_name, event_format, event_date,
    circuit_id, source
  FROM (SELECT *, bool_or(source = 'live') OVER (PARTITION BY series, year) AS has_live FROM calendar_events)
  WHERE source = CASE WHEN has_live THEN 'live' ELSE 'cache' END
)"""

MERGE_SCHEDULE_SQL = _with(_MERGED_SCHEDULE, "\nSELECT * FROM merged")

_SELECTED = (
    _MERGED_SCHEDULE
    + """, selected AS (
  SELECT DISTINCT series, year, round_number AS round, event_name AS race_name FROM merged
  WHERE (lower(event_format) LIKE '%conventional%' OR lower(event_format) LIKE '%sprint%')
    AND round_number IS NOT NULL AND year BETWEEN 2020 AND 2025
)"""
)

SELECT_RACES_SQL = _with(_SELECTED, "\nSELECT * FROM selected")

SCHEDULE_COPY_DIFF_SQL = """
WITH seasons AS (
  SELECT series, year FROM calendar_events GROUP BY ALL
  HAVING count(DISTINCT source) FILTER (WHERE source IN ('live', 'cache')) = 2
), r AS (
  SELECT DISTINCT c.series, c.year, c.round_number, c.source, c.event_name, c.event_date, c.event_format
  FROM calendar_events c JOIN seasons USING (series, year) WHERE c.round_number IS NOT NULL
), l AS (SELECT * FROM r WHERE source = 'live'), c AS (SELECT * FROM r WHERE source = 'cache')
SELECT coalesce(l.series, c.series) AS series, coalesce(l.year, c.year) AS year,
  coalesce(l.round_number, c.round_number) AS round_number,
  l.event_name AS live_name, c.event_name AS cache_name, l.event_date AS live_date, c.event_date AS cache_date,
  l.event_format AS live_format, c.event_format AS cache_format
FROM l FULL OUTER JOIN c ON l.series = c.series AND l.year = c.year AND l.round_number = c.round_number
WHERE l.series IS NULL OR c.series IS NULL OR l.event_name IS DISTINCT FROM c.event_name
  OR l.event_date IS DISTINCT FROM c.event_date OR l.event_format IS DISTINCT FROM c.event_format"""

# ------------------------------------------------------------ text feed

_LAP_TEXT_SECONDS = """CASE
  WHEN len(string_split({t}, ':')) = 2
   AND regexp_full_match(split_part({t}, ':', 1), '[+-]?[0-9]+')
   AND regexp_full_match(split_part({t}, ':', 2), '[0-9]+([.][0-9]+)?')
  THEN CAST(split_part({t}, ':', 1) AS BIGINT) * 60 + CAST(split_part({t}, ':', 2) AS DOUBLE)
  WHEN len(string_split({t}, ':')) = 3
   AND regexp_full_match(split_part({t}, ':', 1), '[+-]?[0-9]+')
   AND regexp_full_match(split_part({t}, ':', 2), '[+-]?[0-9]+')
   AND regexp_full_match(split_part({t}, ':', 3), '[0-9]+([.][0-9]+)?')
  THEN CAST(split_part({t}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({t}, ':', 2) AS BIGINT) * 60
       + CAST(split_part({t}, ':', 3) AS DOUBLE)
END"""

_LAPS_JSON_SHAPE = (
    '[{"number": "VARCHAR", "Timings": [{"driverId": "VARCHAR", "position": "VARCHAR", "time": "VARCHAR"}]}]'
)

_PAGES = f"""
parsed AS (
  SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN CAST(body AS JSON) END AS j FROM lap_pages
), facts AS (
  SELECT page_id, series, year, round, page_offset, fetched_at, http_status, j,
    j IS NOT NULL AS parseable,
    coalesce(json_array_length(j, '$.MRData.RaceTable.Races'), 0) > 0 AS has_race,
    from_json(json_extract(j, '$.MRData.RaceTable.Races[0].Laps'), '{_LAPS_JSON_SHAPE}') AS laps_list,
    TRY_CAST(json_extract_string(j, '$.MRData.total') AS INTEGER) AS total
  FROM parsed
), ranked AS (
  SELECT *, CASE WHEN http_status = 200 AND parseable THEN row_number() OVER (
      PARTITION BY series, year, round, page_offset, (http_status = 200 AND parseable)
      ORDER BY fetched_at DESC, page_id DESC) END AS rn
  FROM facts
)"""

VALIDATE_LAP_PAGES_SQL = _with(
    _PAGES,
    """
SELECT page_id, series, year, round, page_offset,
  CASE WHEN http_status <> 200 THEN 'refused' WHEN NOT parseable THEN 'unparseable'
       WHEN NOT has_race THEN 'no_race' WHEN rn > 1 THEN 'superseded' ELSE 'ok' END AS verdict,
  CASE WHEN parseable THEN CAST(coalesce(list_sum(list_transform(laps_list,
       lambda x: coalesce(len(x.Timings), 0))), 0) AS INTEGER) END AS timings_n,
  CASE WHEN parseable THEN total END AS declared_total
FROM ranked""",
)

_FLAT = (
    _PAGES
    + """, lap_rows AS (
  SELECT page_id, series, year, round, unnest(laps_list) AS lap FROM ranked WHERE rn = 1
), timing_rows AS (
  SELECT page_id, series, year, round, TRY_CAST(lap.number AS INTEGER) AS lap, unnest(lap.Timings) AS tm
  FROM lap_rows
), flat AS (
  SELECT page_id, series, year, round, lap, tm.driverId AS driver_id,
    CASE WHEN regexp_full_match(tm.position, '[0-9]+') THEN TRY_CAST(tm.position AS INTEGER) END AS position,
    coalesce(tm.position <> '' AND NOT regexp_full_match(tm.position, '[0-9]+'), false) AS position_malformed,
    """
    + _LAP_TEXT_SECONDS.format(t="tm.time")
    + """ AS lap_time_s
  FROM timing_rows
)"""
)

FLATTEN_LAP_PAGES_SQL = _with(_FLAT, "\nSELECT * FROM flat")

PACE_FEATURES_SQL = _with(
    _FLAT,
    """, bad AS (SELECT DISTINCT series, year, round FROM flat WHERE position_malformed)
SELECT series, year, round, 'ergast' AS dataset, driver_id AS "Driver", count(*) AS valid_laps_n,
  quantile_cont(lap_time_s, 0.5) AS lap_time_median_s, quantile_cont(lap_time_s, 0.25) AS lap_time_p25_s,
  CASE WHEN count(*) >= 5 THEN list_sort(list(lap_time_s))[3] END AS best5_median_s
FROM flat ANTI JOIN bad USING (series, year, round)
WHERE lap_time_s IS NOT NULL
GROUP BY series, year, round, driver_id""",
)

PARSE_LAP_TIME_TEXT_SQL = _with(
    _PAGES,
    """, lap_rows AS (SELECT unnest(laps_list) AS lap FROM facts WHERE parseable
), texts AS (SELECT unnest(lap.Timings).time AS time_text FROM lap_rows)
SELECT time_text, count(*) AS occurrences_n, """
    + _LAP_TEXT_SECONDS.format(t="time_text")
    + """ AS seconds
FROM texts WHERE time_text IS NOT NULL GROUP BY time_text""",
)

TEXT_FEED_QUALITY_REPORT_SQL = _with(
    _FLAT,
    """
SELECT series, year, round, count(*) AS timings_n,
  count(*) FILTER (WHERE lap_time_s IS NULL) AS null_time_n,
  count(*) FILTER (WHERE position IS NULL AND NOT position_malformed) AS null_position_n,
  count(*) FILTER (WHERE position_malformed) AS malformed_n,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT f2.lap, f2.driver_id FROM flat f2
     WHERE f2.series = flat.series AND f2.year = flat.year AND f2.round = flat.round)) AS repeated_n,
  count(DISTINCT driver_id) AS drivers_n
FROM flat GROUP BY series, year, round""",
)

# -------------------------------------------------------------- streaming

_RUNNING_ORDER = """position ASC NULLS LAST, driver ASC NULLS LAST, time_ms ASC NULLS LAST,
      lap_time_ms ASC NULLS LAST, team ASC NULLS LAST, stint ASC NULLS LAST, track_status ASC NULLS LAST,
      is_accurate ASC NULLS LAST, pit_in_time_ms ASC NULLS LAST, pit_out_time_ms ASC NULLS LAST"""

LAP_LEADERS_STREAM_SQL = f"""
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY series, year, round, lap_number ORDER BY {_RUNNING_ORDER}) AS rk,
    time_ms - lag(time_ms) OVER (PARTITION BY series, year, round, lap_number ORDER BY {_RUNNING_ORDER}) AS g
  FROM laps WHERE session_type = 'R' AND lap_number IS NOT NULL
)
SELECT series, year, round, lap_number, max(driver) FILTER (WHERE rk = 1) AS leader,
  max(position) FILTER (WHERE rk = 1) AS leader_position, max(g) FILTER (WHERE rk = 2) / 1000.0 AS interval_s,
  count(*) AS cars_n
FROM r GROUP BY series, year, round, lap_number"""

RACE_INGEST_MONITOR_STREAM_SQL = """
WITH f AS (
  SELECT *, min(ingested_at) OVER (PARTITION BY series, year, round, session_type) AS f0 FROM laps
)
SELECT series, year, round, session_type, count(*) AS rows_n, count(DISTINCT driver) AS drivers_n,
  max(lap_number) AS max_lap, min(ingested_at) AS first_at, max(ingested_at) AS last_at,
  count(*) FILTER (WHERE ingested_at > f0 + INTERVAL 24 HOUR) AS late_n
FROM f GROUP BY series, year, round, session_type"""

LATE_LAP_UPSERT_STREAM_SQL = (
    "SELECT series, year, round, session_type, driver, lap_number, lap_time_ms, time_ms, ingested_at FROM ("
    + _LATEST_LAPS
    + "\n)"
)

# ------------------------------------------------------ feature reports

_FEATURE_ROWS = "features AS (\n" + CLEAN_AIR_FEATURES_SQL + "\n)"

SEASON_DRIVER_PACE_SQL = _with(
    " " + _FEATURE_ROWS,
    """
SELECT series, year, "Driver", count(DISTINCT round) AS races_n, sum(valid_laps_n) AS valid_laps_n,
  sum(clean_air_laps_n) AS clean_air_laps_n, quantile_cont(lap_time_median_s, 0.5) AS median_race_median_s,
  quantile_cont(clean_air_lap_time_median_s, 0.5) AS median_race_clean_median_s
FROM features GROUP BY series, year, "Driver\"""",
)

TEAM_CLEAN_AIR_SHARE_SQL = _with(
    " " + _FEATURE_ROWS,
    """
SELECT series, year, "Team", count(DISTINCT "Driver") AS drivers_n, sum(valid_laps_n) AS valid_laps_n,
  sum(clean_air_laps_n) AS clean_air_laps_n, sum(clean_air_laps_n) / sum(valid_laps_n) AS clean_share
FROM features GROUP BY series, year, "Team\"""",
)

DIRTY_AIR_PENALTY_SQL = _with(
    " " + _FEATURE_ROWS,
    """
SELECT series, year, "Driver", count(*) AS races_n,
  quantile_cont(lap_time_median_s - clean_air_lap_time_median_s, 0.5) AS median_penalty_s
FROM features WHERE lap_time_median_s IS NOT NULL AND clean_air_lap_time_median_s IS NOT NULL
GROUP BY series, year, "Driver\"""",
)

SEASON_PACE_RANKING_SQL = _with(
    " " + _FEATURE_ROWS,
    """, ranked AS (
  SELECT *, rank() OVER (PARTITION BY series, year, round ORDER BY clean_air_lap_time_median_s) AS rk
  FROM features WHERE clean_air_lap_time_median_s IS NOT NULL
)
SELECT series, year, "Driver", count(*) AS races_n, count(*) FILTER (WHERE rk = 1) AS best_n,
  avg(rk) AS mean_rank
FROM ranked GROUP BY series, year, "Driver\"""",
)

DRIVER_FORM_TREND_SQL = _with(
    " " + _FEATURE_ROWS,
    """, pace AS (
  SELECT series, year, round, "Driver", avg(clean_air_lap_time_median_s) AS p FROM features
  WHERE "Driver" IS NOT NULL AND clean_air_lap_time_median_s IS NOT NULL GROUP BY ALL
), field AS (SELECT series, year, round, median(p) AS m FROM pace GROUP BY ALL),
ratio AS (SELECT series, year, round, "Driver", p / m AS pace_ratio FROM pace JOIN field USING (series, year, round))
SELECT *, avg(pace_ratio) OVER w AS form_ratio, count(*) OVER w AS form_races_n FROM ratio
WINDOW w AS (PARTITION BY series, year, "Driver" ORDER BY round ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""",
)

ON_TRACK_PASSES_SQL = (
    "WITH latest AS (" + _LATEST_LAPS + """), cars AS (
  SELECT * FROM latest WHERE session_type = 'R' AND driver IS NOT NULL AND lap_number IS NOT NULL AND position IS NOT NULL
), steps AS (
  SELECT n.*, p.position AS was, p.time_ms AS ms FROM cars n JOIN cars p
  ON n.series = p.series AND n.year = p.year AND n.round = p.round AND n.driver = p.driver AND p.lap_number = n.lap_number - 1
  WHERE coalesce(n.pit_in_time_ms, n.pit_out_time_ms, p.pit_in_time_ms, p.pit_out_time_ms) IS NULL
)
SELECT series, year, round, lap_number, a.driver AS passer, b.driver AS passed, (a.ms - b.ms) / 1000.0 AS gap_before_s,
  coalesce(a.track_status = '1' AND b.track_status = '1', false) AS is_green
FROM steps a JOIN steps b USING (series, year, round, lap_number) WHERE a.was > b.was AND a.position < b.position"""
)

TEAMMATE_COMPARISON_SQL = _with(
    " " + _FEATURE_ROWS,
    """, r AS (
  SELECT * FROM features
  WHERE "Team" IS NOT NULL AND "Driver" IS NOT NULL AND clean_air_lap_time_median_s IS NOT NULL
)
SELECT a.series, a.year, a.round, a."Team", a."Driver" AS driver_a, b."Driver" AS driver_b,
  a.clean_air_lap_time_median_s - b.clean_air_lap_time_median_s AS diff_s,
  CASE WHEN a.clean_air_lap_time_median_s < b.clean_air_lap_time_median_s THEN a."Driver"
       WHEN a.clean_air_lap_time_median_s > b.clean_air_lap_time_median_s THEN b."Driver" END AS faster
FROM r a JOIN r b ON a.series = b.series AND a.year = b.year AND a.round = b.round AND a."Team" = b."Team"
  AND a."Driver" < b."Driver\"""",
)

CIRCUIT_TRAFFIC_PROFILE_SQL = _with(
    " " + _FEATURE_ROWS,
    ",",
    _MERGED_SCHEDULE,
    """, venue AS (
  SELECT series, year, round_number AS round, min(circuit_id) AS circuit_id FROM merged
  WHERE round_number IS NOT NULL GROUP BY ALL HAVING count(DISTINCT circuit_id) = 1
)
SELECT c.circuit_id, c.circuit_name, count(DISTINCT (f.series, f.year, f.round)) AS races_n,
  sum(f.valid_laps_n) AS valid_laps_n, sum(f.clean_air_laps_n) AS clean_air_laps_n,
  sum(f.clean_air_laps_n) / sum(f.valid_laps_n) AS clean_share
FROM features f JOIN venue v USING (series, year, round) JOIN circuits c ON c.circuit_id = v.circuit_id
GROUP BY c.circuit_id, c.circuit_name""",
)

# ------------------------------------------------- race lists and coverage

_SEASON_RACES_SHAPE = (
    '[{"round": "VARCHAR", "raceName": "VARCHAR", "date": "VARCHAR", "Circuit": {"circuitId": "VARCHAR"}}]'
)

_RACE_LIST = f"""
race_list AS (
  SELECT series, year, TRY_CAST(r.round AS INTEGER) AS round, r.raceName AS race_name,
    r.Circuit.circuitId AS circuit_id, r.date AS race_date
  FROM (
    SELECT series, year, unnest(from_json(json_extract(CAST(body AS JSON), '$.MRData.RaceTable.Races'),
      '{_SEASON_RACES_SHAPE}')) AS r
    FROM season_pages
    QUALIFY row_number() OVER (PARTITION BY series, year ORDER BY fetched_at DESC, page_id DESC) = 1
  )
)"""

FLATTEN_SEASON_PAGES_SQL = _with(_RACE_LIST, "\nSELECT * FROM race_list")

CALENDAR_RECONCILIATION_SQL = _with(
    _SELECTED,
    ",",
    _RACE_LIST,
    """
SELECT coalesce(s.series, l.series) AS series, coalesce(s.year, l.year) AS year,
  coalesce(s.round, l.round) AS round, s.race_name AS calendar_name, l.race_name AS race_list_name,
  CASE WHEN l.series IS NULL THEN 'calendar_only' WHEN s.series IS NULL THEN 'race_list_only'
       WHEN s.race_name IS DISTINCT FROM l.race_name THEN 'name_differs' ELSE 'match' END AS status
FROM selected s FULL OUTER JOIN race_list l ON s.series = l.series AND s.year = l.year AND s.round = l.round""",
)

FEED_COVERAGE_SQL = _with(
    _SELECTED,
    ",",
    _FLAT,
    """, rich AS (SELECT series, year, round, count(*) AS n FROM laps WHERE session_type = 'R' GROUP BY ALL
), text AS (SELECT series, year, round, count(*) AS n FROM flat GROUP BY ALL)
SELECT s.series, s.year, s.round, s.race_name, coalesce(r.n, 0) AS rich_rows_n, coalesce(t.n, 0) AS text_timings_n,
  coalesce(r.n, 0) > 0 AS has_rich, coalesce(t.n, 0) > 0 AS has_text
FROM selected s LEFT JOIN rich r USING (series, year, round) LEFT JOIN text t USING (series, year, round)""",
)

_ERRORS = """, rich_status AS (
  SELECT series, year, round,
    bool_or(lap_time_ms IS NOT NULL AND coalesce(is_accurate, false) AND pit_in_time_ms IS NULL
            AND pit_out_time_ms IS NULL AND coalesce(track_status = '1', false)
            AND (stint IS NULL OR driver IS NULL OR lap_number IS NULL)) AS bad
  FROM laps WHERE session_type = 'R' GROUP BY ALL
), text_status AS (
  SELECT series, year, round, bool_or(position_malformed) AS bad FROM flat GROUP BY ALL
), errors AS (
  SELECT s.series, s.year, s.race_name AS event, s.round, 'fastf1' AS dataset,
    CASE WHEN r.bad IS NULL THEN 'no_input' WHEN r.bad THEN 'null_stint_key' END AS error
  FROM selected s LEFT JOIN rich_status r USING (series, year, round)
  UNION ALL
  SELECT s.series, s.year, s.race_name, s.round, 'ergast',
    CASE WHEN t.bad IS NULL THEN 'no_input' WHEN t.bad THEN 'malformed_input' END
  FROM selected s LEFT JOIN text_status t USING (series, year, round)
)"""

RACE_ERROR_ROWS_SQL = _with(_SELECTED, ",", _FLAT, _ERRORS, "\nSELECT * FROM errors WHERE error IS NOT NULL")

SEASON_FEATURES_SQL = _with(
    _SELECTED,
    ",",
    _FLAT,
    _ERRORS,
    ", " + _FEATURE_ROWS,
    """, pace AS (""" + PACE_FEATURES_SQL + """
)
SELECT f.series, f.year, s.race_name AS event, f.round, f.dataset, f."Driver", f."Team", f.valid_laps_n,
  f.clean_air_laps_n, f.lap_time_median_s, f.clean_air_lap_time_median_s, f.clean_air_lap_time_p25_s,
  f.clean_air_best5_median_s, f.clean_gap_s, CAST(NULL AS DOUBLE) AS lap_time_p25_s,
  CAST(NULL AS DOUBLE) AS best5_median_s, CAST(NULL AS VARCHAR) AS error
FROM features f JOIN selected s USING (series, year, round)
UNION ALL
SELECT p.series, p.year, s.race_name, p.round, p.dataset, p."Driver", NULL, p.valid_laps_n, NULL,
  p.lap_time_median_s, NULL, NULL, NULL, NULL, p.lap_time_p25_s, p.best5_median_s, NULL
FROM pace p JOIN selected s USING (series, year, round)
UNION ALL
SELECT series, year, event, round, dataset, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, error
FROM errors WHERE error IS NOT NULL""",
)

PAGE_COMPLETENESS_CHECK_SQL = _with(
    " v AS (" + VALIDATE_LAP_PAGES_SQL + ")",
    """
SELECT series, year, round, count(*) AS pages_n, max(declared_total) AS declared_total,
  sum(timings_n) AS received, sum(timings_n) = max(declared_total) AS complete
FROM v WHERE verdict = 'ok' GROUP BY series, year, round""",
)

# ----------------------------------------------------------- entry lists

DRIVER_IDENTITY_MAP_SQL = """
WITH p AS (SELECT DISTINCT series, year, round, driver, driver_ref FROM entries)
SELECT *, count(*) OVER (PARTITION BY series, year, round, driver_ref) AS codes_per_ref,
  count(*) OVER (PARTITION BY series, year, round, driver) AS refs_per_code,
  count(*) OVER (PARTITION BY series, year, round, driver_ref) > 1
    OR count(*) OVER (PARTITION BY series, year, round, driver) > 1 AS ambiguous
FROM p"""

DRIVER_CAREER_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM entries)
SELECT driver_ref, count(DISTINCT series) AS series_n, count(DISTINCT (series, year)) AS seasons_n,
  count(DISTINCT (series, year, round)) AS races_n, list_sort(list(DISTINCT driver)) AS codes,
  list_sort(list(DISTINCT team)) AS teams
FROM e GROUP BY driver_ref"""

_REF_CODE = """, ref_code AS (
  SELECT series, year, round, driver_ref, min(driver) AS code FROM (
    SELECT DISTINCT series, year, round, driver_ref, driver FROM entries)
  GROUP BY ALL HAVING count(*) = 1
)"""

FEED_AGREEMENT_SQL = _with(
    " " + _FEATURE_ROWS,
    """, pace AS (""" + PACE_FEATURES_SQL + ")",
    _REF_CODE,
    """
SELECT f.series, f.year, f.round, f."Driver", f."Team", m.driver_ref,
  f.lap_time_median_s - p.lap_time_median_s AS median_diff_s, f.valid_laps_n - p.valid_laps_n AS laps_diff,
  f.clean_air_best5_median_s - p.best5_median_s AS best5_diff_s
FROM features f
JOIN ref_code m ON m.series = f.series AND m.year = f.year AND m.round = f.round AND m.code = f."Driver"
JOIN pace p ON p.series = f.series AND p.year = f.year AND p.round = f.round AND p."Driver" = m.driver_ref""",
)

LAP_TIME_FEED_DIFF_SQL = _with(
    _FLAT,
    _REF_CODE,
    """
SELECT l.series, l.year, l.round, l.driver, l.lap_number AS lap, l.lap_time_ms / 1000.0 AS rich_s,
  t.lap_time_s AS text_s, l.lap_time_ms / 1000.0 - t.lap_time_s AS diff_s
FROM laps l
JOIN ref_code m ON m.series = l.series AND m.year = l.year AND m.round = l.round AND m.code = l.driver
JOIN flat t ON t.series = l.series AND t.year = l.year AND t.round = l.round AND t.driver_id = m.driver_ref
  AND t.lap = l.lap_number
WHERE l.session_type = 'R' AND l.lap_time_ms IS NOT NULL AND t.lap_time_s IS NOT NULL""",
)

INGEST_LAPS_SQL = """
SELECT series, year, round, session_type, driver, team, lap_number, position, lap_time_ms / 1000.0 AS lap_time_s,
  time_ms / 1000.0 AS time_s, pit_in_time_ms IS NOT NULL AS pit_in, pit_out_time_ms IS NOT NULL AS pit_out,
  stint, tyre_life, compound, track_status, is_accurate, ingested_at
FROM laps
WHERE (lap_number IS NULL OR lap_number >= 1) AND (position IS NULL OR position >= 1)
  AND (lap_time_ms IS NULL OR lap_time_ms > 0) AND (time_ms IS NULL OR time_ms >= 0)"""

# Clean-air features of sprint-race sessions: the race rules on session type 'S'.
SPRINT_CLEAN_AIR_FEATURES_SQL = CLEAN_AIR_FEATURES_SQL.replace(
    "SELECT * FROM laps WHERE session_type = 'R'", "SELECT * FROM laps WHERE session_type = 'S'"
)

# The per-race store holds the season rows.
FEATURE_STORE_UPSERT_SQL = SEASON_FEATURES_SQL

# Stored result files by their own headers; one with a line of too many fields is skipped whole.
_STORED = "nullif(v[list_position(h, '{0}')], '')"
_STORED_COLUMNS = ",\n  ".join(
    [
        "series",
        f"CASE WHEN list_contains(h, 'year') THEN {_STORED.format('year')}::INTEGER ELSE year END AS year",
        f"{_STORED.format('event')} AS event",
        f"{_STORED.format('round')}::DOUBLE::INTEGER AS round",
        f"CASE WHEN list_contains(h, 'dataset') THEN {_STORED.format('dataset')} ELSE dataset END AS dataset",
        *[f"{_STORED.format(c)} AS \"{c}\"" for c in ("Driver", "Team")],
        *[f"{_STORED.format(c)}::DOUBLE::BIGINT AS {c}" for c in ("valid_laps_n", "clean_air_laps_n")],
        *[
            f"{_STORED.format(c)}::DOUBLE AS {c}"
            for c in (
                "lap_time_median_s",
                "clean_air_lap_time_median_s",
                "clean_air_lap_time_p25_s",
                "clean_air_best5_median_s",
                "clean_gap_s",
                "lap_time_p25_s",
                "best5_median_s",
            )
        ],
        f"{_STORED.format('error')} AS error",
    ]
)
REBUILD_COMPARISON_SQL = f"""
WITH lines AS (
  SELECT series, dataset, year, [x for x in string_split_regex(body, '[\\r\\n]+') if trim(x) <> ''] AS l
  FROM result_files
), split AS (
  SELECT series, dataset, year,
    [[CASE WHEN y LIKE '"%"' THEN replace(y[2:-2], '""', '"') ELSE y END
      for y in regexp_extract_all(',' || x, ',("(?:[^"]|"")*"|[^,]*)', 1)] for x in l] AS f
  FROM lines
), rows_ AS (
  SELECT series, dataset, year, f[1] AS h, unnest(f[2:]) AS v
  FROM split WHERE list_max([len(x) for x in f]) = len(f[1])
)
SELECT {_STORED_COLUMNS}
FROM rows_
"""

PACE_VERSUS_RESULT_SQL = f"""
WITH latest AS ({DEDUPE_LAPS_LATEST_SQL}),
pace AS (
    SELECT series, year, round, "Driver" AS driver, avg(clean_air_lap_time_median_s) AS pace_s
    FROM ({CLEAN_AIR_FEATURES_SQL}) GROUP BY ALL
),
finish AS (
    SELECT series, year, round, driver, lap_number AS laps_n, time_ms
    FROM latest WHERE session_type = 'R' AND driver IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, year, round, driver ORDER BY lap_number DESC) = 1
),
ranked AS (
    SELECT a.*, p.pace_s, 1 + (
        SELECT count(*) FROM finish b
        WHERE (b.series, b.year, b.round) IS NOT DISTINCT FROM (a.series, a.year, a.round)
          AND (b.laps_n > a.laps_n OR b.laps_n = a.laps_n AND coalesce(b.time_ms, 1e18) < coalesce(a.time_ms, 1e18))
    ) AS finish_rank
    FROM finish a
    LEFT JOIN pace p ON (a.series, a.year, a.round, a.driver) IS NOT DISTINCT FROM (p.series, p.year, p.round, p.driver)
),
winner AS (SELECT series, year, round, any_value(laps_n) AS most, min(time_ms) AS won FROM ranked WHERE finish_rank = 1 GROUP BY ALL),
placed AS (
    SELECT a.*, most, won, CASE WHEN pace_s IS NOT NULL THEN 1 + (
        SELECT count(*) FROM ranked b WHERE (b.series, b.year, b.round) IS NOT DISTINCT FROM (a.series, a.year, a.round) AND b.pace_s < a.pace_s
    ) END AS pace_rank
    FROM ranked a JOIN winner w ON (a.series, a.year, a.round) IS NOT DISTINCT FROM (w.series, w.year, w.round)
)
SELECT series, year, round, driver, laps_n, finish_rank, most - laps_n AS laps_behind,
       CASE WHEN most = laps_n THEN (time_ms - won) / 1000.0 END AS behind_s,
       pace_s, pace_rank, finish_rank - pace_rank AS places_lost
FROM placed
"""

TRAFFIC_QUEUES_SQL = f"""
WITH cars AS (
    SELECT * FROM ({DEDUPE_LAPS_LATEST_SQL})
    WHERE session_type = 'R' AND driver IS NOT NULL AND lap_number IS NOT NULL AND position IS NOT NULL AND time_ms IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER w AS place, coalesce(time_ms - lag(time_ms) OVER w <= 2000, false) AS follows
    FROM cars WINDOW w AS (PARTITION BY series, year, round, lap_number ORDER BY position, time_ms, driver)
),
heads AS (
    SELECT series, year, round, lap_number, driver, track_status, place,
           coalesce(lead(place) OVER (PARTITION BY series, year, round, lap_number ORDER BY place), 1000000) AS next_head
    FROM placed WHERE NOT follows
),
queues AS (
    SELECT h.series, h.year, h.round, h.lap_number, h.driver AS head, count(*) AS held_up
    FROM heads h JOIN placed p
      ON (h.series, h.year, h.round, h.lap_number) IS NOT DISTINCT FROM (p.series, p.year, p.round, p.lap_number)
     AND p.place > h.place AND p.place < h.next_head
    WHERE h.track_status = '1' GROUP BY ALL
),
stretches AS (
    SELECT *, lap_number - dense_rank() OVER (PARTITION BY series, year, round, head ORDER BY lap_number) AS stretch FROM queues
)
SELECT series, year, round, head, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       max(held_up) AS most_held_up, sum(held_up)::BIGINT AS held_up_laps_n
FROM stretches GROUP BY series, year, round, head, stretch
"""

# Every single timing that no page holds, put together to ranges.
MISSING_TIMINGS_SQL = f"""
WITH ok AS (SELECT * FROM ({VALIDATE_LAP_PAGES_SQL}) WHERE verdict = 'ok'),
races AS (SELECT DISTINCT series, year, round FROM ({SELECT_RACES_SQL})),
totals AS (
    SELECT r.series, r.year, r.round, max(declared_total) AS total
    FROM races r LEFT JOIN ok ON (ok.series, ok.year, ok.round) = (r.series, r.year, r.round) GROUP BY ALL
),
numbers AS (SELECT series, year, round, unnest(range(total::BIGINT)) AS i FROM totals WHERE total IS NOT NULL),
missing AS (
    SELECT *, i - row_number() OVER (PARTITION BY series, year, round ORDER BY i) AS stretch FROM numbers n
    WHERE NOT EXISTS (
        SELECT 1 FROM ok WHERE (ok.series, ok.year, ok.round) = (n.series, n.year, n.round)
        AND n.i >= page_offset AND n.i < page_offset + timings_n
    )
)
SELECT series, year, round, min(i) AS first_missing, count(*) AS missing_n FROM missing GROUP BY series, year, round, stretch
UNION ALL SELECT series, year, round, 0, NULL FROM totals WHERE total IS NULL
"""
