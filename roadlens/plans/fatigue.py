"""Fleet-wide driving-session, night-driving and fatigue reports.

Jobs look back ``days_back`` days from the analysis time ``as_of`` (epoch seconds), over the
whole fleet or the one driver ``devid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import fatigue as FT
from roadlens.operators import sessions as S
from roadlens.operators import trips as T
from roadlens.operators.advice import first_usable_advice, parse_advice
from roadlens.operators.requests import answer_requests
from roadlens.plans import ANALYSIS_AS_OF
from roadlens.session import cut_lineage
from roadlens.sources.tables import read_table
from roadlens.sources.trajectories import load_trajectories

# Local midnights ending each day of the loaded span, 2025-03-03 to 2025-03-30.
SPAN_START = 1740931200
DAILY_AS_OFS = [SPAN_START + k * 86_400 for k in range(1, 29)]


def look_back(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
              devid: str | None = None) -> DataFrame:
    """Trips of known devices that began in the look-back."""
    return S.trips_in_window(T.trip_info(load_trajectories(spark, base_dir)), as_of, days_back, devid)


def window_trips(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                 devid: str | None = None) -> DataFrame:
    """Trips of the look-back, materialised once in the checkpoint folder.

    The window needs only five narrow columns, while deriving them reads the fix-time
    arrays; the sums, the sessions and their stitching all reuse the checkpoint instead
    of rescanning the trajectories.
    """
    return cut_lineage(look_back(spark, base_dir, as_of, days_back, devid))


def trips_in_window(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                    devid: str | None = None) -> DataFrame:
    """Trips of known devices that began in the days before the analysis time."""
    return look_back(spark, base_dir, as_of, days_back, devid)


def night_minutes(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                  devid: str | None = None) -> DataFrame:
    """Night minutes (23:00-05:00) per driver over the look-back, counted in hourly steps."""
    return FT.night_minutes(look_back(spark, base_dir, as_of, days_back, devid))


def night_minutes_exact(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                        devid: str | None = None) -> DataFrame:
    """Exact night minutes (23:00-05:00) per driver over the look-back."""
    return FT.night_minutes(look_back(spark, base_dir, as_of, days_back, devid), exact=True)


def driving_sessions(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                     devid: str | None = None) -> DataFrame:
    """Continuous driving sessions per driver: trips merged across rests under 20 minutes."""
    return S.driving_sessions(look_back(spark, base_dir, as_of, days_back, devid))


def continuous_driving(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                       devid: str | None = None) -> DataFrame:
    """Sessions over three hours and the longest session, per driver."""
    return S.continuous_driving(S.driving_sessions(look_back(spark, base_dir, as_of, days_back, devid)))


def recent_load(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                devid: str | None = None) -> DataFrame:
    """Trips, driving minutes and night minutes of the last 24 hours, per driver."""
    return FT.recent_load(look_back(spark, base_dir, as_of, days_back, devid), as_of)


def driving_patterns(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                     devid: str | None = None) -> DataFrame:
    """The six-metric driving report per driver, rounded to one decimal."""
    return FT.driving_patterns(window_trips(spark, base_dir, as_of, days_back, devid), as_of)


def rest_recommendation(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                        devid: str | None = None) -> DataFrame:
    """Rule-based fatigue grade, reason and rest advice per driver."""
    return FT.rest_recommendation(window_trips(spark, base_dir, as_of, days_back, devid), as_of)


def fatigue_grade_counts(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                         devid: str | None = None) -> DataFrame:
    """Drivers per fatigue grade and how many of them need rest."""
    return FT.fatigue_grade_counts(rest_recommendation(spark, base_dir, as_of, days_back, devid))


def rest_methods(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                 devid: str | None = None) -> DataFrame:
    """Rest methods suited to each driver's fatigue grade."""
    return FT.rest_methods(rest_recommendation(spark, base_dir, as_of, days_back, devid))


def daily_fatigue_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fatigue grade of every driver at the end of each day of the loaded span."""
    lo, hi = DAILY_AS_OFS[0] - 7 * 86_400, DAILY_AS_OFS[-1]
    trips = T.trip_info(load_trajectories(spark, base_dir))
    span = cut_lineage(trips.filter(trips["begin_time"].between(lo, hi) & trips["devid"].isNotNull()))
    return FT.daily_fatigue_grades(span, DAILY_AS_OFS)


def driver_analysis(spark: SparkSession, base_dir: str, as_of: int = ANALYSIS_AS_OF, days_back: int = 7,
                    devid: str | None = None, model_advice: bool = False) -> DataFrame:
    """Driving patterns and rest recommendation per driver, as two nested records.

    With ``model_advice`` the stored model replies replace the rules where a driver has a
    usable one.
    """
    advice = first_usable_advice(parse_advice(read_table(spark, base_dir, "replies"))) if model_advice else None
    return FT.driver_analysis(window_trips(spark, base_dir, as_of, days_back, devid), as_of, advice=advice)


def answer_report_requests(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Driving report and rest advice for each of many requests (devid, as_of, days_back, use_llm)."""
    return answer_requests(T.trip_info(load_trajectories(spark, base_dir)), requests,
                           parse_advice(read_table(spark, base_dir, "replies")))


# Expected-result SQL (DuckDB, over the input tables as views), used by the tests. Night
# minutes are counted here by walking the hourly steps one by one.

_WINDOW = """
WITH t AS (SELECT row_number() OVER () AS traj_id, devid, tms FROM trajectories),
x AS (
  SELECT traj_id, devid,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[1]) THEN trunc(tms[1])::BIGINT END AS b,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[-1]) THEN trunc(tms[-1])::BIGINT END AS e
  FROM t),
trips AS (SELECT traj_id, devid, coalesce(e - b, 0)::BIGINT AS travel_time, b AS begin_time, e AS end_time FROM x),
w AS (SELECT *, coalesce(end_time, begin_time) AS fin FROM trips
      WHERE devid IS NOT NULL AND begin_time BETWEEN 1743350400 - 7 * 86400 AND 1743350400),
steps AS (
  SELECT traj_id, devid, begin_time, fin, unnest(range(begin_time, fin + 1, 3600)) AS c FROM w WHERE fin >= begin_time),
night AS (
  SELECT traj_id, sum(CASE WHEN ((c + 28800) % 86400) // 3600 IN (23, 0, 1, 2, 3, 4)
                           THEN least(fin, c - (c + 28800) % 3600 + 3600) - c ELSE 0 END) AS ns
  FROM steps GROUP BY traj_id),
wn AS (SELECT w.*, coalesce(night.ns, 0) AS ns FROM w LEFT JOIN night USING (traj_id)),
flagged AS (
  SELECT *, CASE WHEN begin_time - lag(fin) OVER (PARTITION BY devid ORDER BY begin_time, traj_id) < 1200
                 THEN 0 ELSE 1 END AS starts
  FROM wn),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY devid ORDER BY begin_time, traj_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
  FROM flagged),
sessions AS (
  SELECT devid, session_id::INTEGER AS session_id, min(begin_time) AS begin_time,
         (list(fin ORDER BY begin_time, traj_id))[-1] AS end_time, count(*)::BIGINT AS trip_count
  FROM numbered GROUP BY devid, session_id),
cont AS (
  SELECT devid, count_if((end_time - begin_time) / 60.0 > 180)::BIGINT AS continuous_driving_incidents,
         greatest(max((end_time - begin_time) / 60.0), 0.0) AS longest_continuous_driving_minutes
  FROM sessions GROUP BY devid),
load AS (
  SELECT devid, count(*) AS total_trips, sum(travel_time) / 60.0 AS minutes, sum(ns) / 60.0 AS night_minutes,
         count_if(begin_time >= 1743350400 - 86400)::BIGINT AS recent_trips,
         coalesce(sum(travel_time) FILTER (WHERE begin_time >= 1743350400 - 86400), 0) / 60.0 AS recent_driving_minutes,
         coalesce(sum(ns) FILTER (WHERE begin_time >= 1743350400 - 86400), 0) / 60.0 AS recent_night_minutes
  FROM wn GROUP BY devid),
grade AS (
  SELECT l.devid,
         CASE WHEN c.longest_continuous_driving_minutes > 360 AND l.recent_night_minutes > 120 THEN '重度'
              WHEN c.longest_continuous_driving_minutes > 240 OR l.recent_driving_minutes > 480 THEN '中度'
              WHEN c.longest_continuous_driving_minutes BETWEEN 180 AND 240 THEN '轻度'
              ELSE '正常' END AS fatigue_level
  FROM load l JOIN cont c USING (devid))
"""

TRIPS_IN_WINDOW_SQL = _WINDOW + "SELECT traj_id, devid, travel_time, begin_time, end_time FROM w"

NIGHT_MINUTES_SQL = _WINDOW + "SELECT devid, night_minutes FROM load"

NIGHT_MINUTES_EXACT_SQL = _WINDOW + """
, sec AS (SELECT devid, unnest(range(begin_time, fin)) AS s FROM w WHERE fin > begin_time)
SELECT d.devid, coalesce(n.cnt, 0) / 60.0 AS night_minutes
FROM (SELECT DISTINCT devid FROM w) d
LEFT JOIN (SELECT devid, count_if(((s + 28800) % 86400) // 3600 IN (23, 0, 1, 2, 3, 4)) AS cnt
           FROM sec GROUP BY devid) n USING (devid)
"""

DRIVING_SESSIONS_SQL = _WINDOW + """
SELECT devid, session_id, begin_time, end_time, (end_time - begin_time) / 60.0 AS duration_minutes, trip_count
FROM sessions
"""

CONTINUOUS_DRIVING_SQL = _WINDOW + "SELECT * FROM cont"

RECENT_LOAD_SQL = _WINDOW + "SELECT devid, recent_trips, recent_driving_minutes, recent_night_minutes FROM load"

FATIGUE_GRADE_COUNTS_SQL = _WINDOW + """
SELECT fatigue_level, count(*)::BIGINT AS drivers, count_if(fatigue_level <> '正常')::BIGINT AS needing_rest
FROM grade GROUP BY fatigue_level
"""


DRIVING_PATTERNS_SQL = _WINDOW + """
, m AS (
  SELECT l.devid, l.total_trips, l.minutes, l.night_minutes, c.continuous_driving_incidents,
         c.longest_continuous_driving_minutes AS longest
  FROM load l JOIN cont c USING (devid)),
v AS (
  SELECT devid, total_trips, continuous_driving_incidents,
         [minutes, minutes / total_trips, CASE WHEN minutes > 0 THEN night_minutes / minutes * 100 END, longest] AS xs
  FROM m),
r AS (
  SELECT devid, total_trips, continuous_driving_incidents,
         list_transform(xs, lambda x: CASE WHEN x IS NULL THEN 0.0 ELSE (
           CASE WHEN (8 * x + 2 * x) - floor(8 * x + 2 * x) = 0.5 AND ((8 * x - (8 * x + 2 * x)) + 2 * x) > 0
                  THEN floor(8 * x + 2 * x) + 1
                WHEN (8 * x + 2 * x) - floor(8 * x + 2 * x) = 0.5 AND ((8 * x - (8 * x + 2 * x)) + 2 * x) < 0
                  THEN floor(8 * x + 2 * x)
                ELSE round_even(8 * x + 2 * x, 0) END) / 10.0 END) AS rs
  FROM v)
SELECT devid, total_trips::BIGINT AS total_trips, rs[1] AS total_driving_time_minutes,
       rs[2] AS average_trip_duration_minutes, rs[3] AS night_driving_percentage,
       continuous_driving_incidents, rs[4] AS longest_continuous_driving_minutes
FROM r
"""

STREAM_LONG_SESSIONS_SQL = """
WITH t AS (SELECT row_number() OVER () AS traj_id, devid, tms FROM trajectories),
x AS (
  SELECT traj_id, devid,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[1]) THEN trunc(tms[1])::BIGINT END AS b,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[-1]) THEN trunc(tms[-1])::BIGINT END AS e
  FROM t),
w AS (SELECT traj_id, devid, b AS begin_time, coalesce(e, b) AS fin FROM x WHERE devid IS NOT NULL AND b IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN begin_time - lag(fin) OVER (PARTITION BY devid ORDER BY begin_time, traj_id) < 1200
                 THEN 0 ELSE 1 END AS starts
  FROM w),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY devid ORDER BY begin_time, traj_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
  FROM flagged),
sessions AS (
  SELECT devid, min(begin_time) AS begin_time, (list(fin ORDER BY begin_time, traj_id))[-1] AS end_time,
         count(*)::BIGINT AS trip_count
  FROM numbered GROUP BY devid, session_id)
SELECT devid, begin_time, end_time, (end_time - begin_time) / 60.0 AS duration_minutes, trip_count
FROM sessions WHERE (end_time - begin_time) / 60.0 > 180
"""

STREAM_FATIGUE_GRADES_SQL = _WINDOW + "SELECT devid, fatigue_level, fatigue_level <> '正常' AS needs_rest FROM grade"

DAILY_FATIGUE_GRADES_SQL = """
WITH t AS (SELECT row_number() OVER () AS traj_id, devid, tms FROM trajectories),
x AS (
  SELECT traj_id, devid,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[1]) THEN trunc(tms[1])::BIGINT END AS b,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[-1]) THEN trunc(tms[-1])::BIGINT END AS e
  FROM t),
trips AS (SELECT traj_id, devid, coalesce(e - b, 0)::BIGINT AS travel_time, b AS begin_time,
                 coalesce(e, b) AS fin FROM x WHERE devid IS NOT NULL AND b IS NOT NULL),
days AS (SELECT (1740931200 + k * 86400)::BIGINT AS as_of FROM range(1, 29) r(k)),
w AS (SELECT d.as_of, t.* FROM days d JOIN trips t ON t.begin_time BETWEEN d.as_of - 7 * 86400 AND d.as_of),
steps AS (SELECT as_of, traj_id, fin, unnest(range(begin_time, fin + 1, 3600)) AS c FROM w WHERE fin >= begin_time),
night AS (
  SELECT as_of, traj_id, sum(CASE WHEN ((c + 28800) % 86400) // 3600 IN (23, 0, 1, 2, 3, 4)
                                  THEN least(fin, c - (c + 28800) % 3600 + 3600) - c ELSE 0 END) AS ns
  FROM steps GROUP BY as_of, traj_id),
wn AS (SELECT w.*, coalesce(night.ns, 0) AS ns FROM w LEFT JOIN night USING (as_of, traj_id)),
flagged AS (
  SELECT *, CASE WHEN begin_time - lag(fin) OVER (PARTITION BY as_of, devid ORDER BY begin_time, traj_id) < 1200
                 THEN 0 ELSE 1 END AS starts
  FROM wn),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY as_of, devid ORDER BY begin_time, traj_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
  FROM flagged),
sessions AS (
  SELECT as_of, devid, min(begin_time) AS begin_time, (list(fin ORDER BY begin_time, traj_id))[-1] AS end_time
  FROM numbered GROUP BY as_of, devid, session_id),
cont AS (
  SELECT as_of, devid, greatest(max((end_time - begin_time) / 60.0), 0.0) AS longest
  FROM sessions GROUP BY as_of, devid),
load AS (
  SELECT as_of, devid,
         coalesce(sum(travel_time) FILTER (WHERE begin_time >= as_of - 86400), 0) / 60.0 AS day_minutes,
         coalesce(sum(ns) FILTER (WHERE begin_time >= as_of - 86400), 0) / 60.0 AS night_minutes
  FROM wn GROUP BY as_of, devid),
g AS (
  SELECT l.as_of, l.devid,
         CASE WHEN c.longest > 360 AND l.night_minutes > 120 THEN '重度'
              WHEN c.longest > 240 OR l.day_minutes > 480 THEN '中度'
              WHEN c.longest BETWEEN 180 AND 240 THEN '轻度' ELSE '正常' END AS fatigue_level
  FROM load l JOIN cont c USING (as_of, devid))
SELECT as_of, devid, fatigue_level, fatigue_level <> '正常' AS needs_rest FROM g
"""
