"""Football tracking statistics over a folder of tables (``tracking``, ``sensors``,
``pitch_areas``, ``match_periods``, ``sensor_lines``).

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; ``write_*``
jobs also store results as headerless CSV. The ``*_SQL`` constants state the same
results in plain SQL over views named after the tables; tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.geometry import load_areas
from fieldflow.operators import tracking as trk
from fieldflow.operators import zones
from fieldflow.sources.sensors import sample_quarantine, scan_samples
from fieldflow.sources.sinks import write_csv_report, write_table
from fieldflow.sources.tables import read_raw_lines, read_table

DEFAULT_SENSOR = 16


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _balls(spark: SparkSession, data_dir: str, samples: DataFrame) -> DataFrame:
    return zones.ball_samples(samples, _t(spark, data_dir, "sensors"),
                              _t(spark, data_dir, "match_periods"))


def _areas(spark: SparkSession, data_dir: str):
    return load_areas(_t(spark, data_dir, "pitch_areas"))


# --- samples, steps and windows ----------------------------------------------------

def in_play_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking rows inside a half of play, tagged with the half."""
    return trk.in_play_samples(_t(spark, data_dir, "tracking"),
                               _t(spark, data_dir, "match_periods"))


IN_PLAY_SAMPLES_SQL = """
SELECT t.*, p.period FROM tracking t
JOIN match_periods p ON t.ts_ps >= p.start_ps AND t.ts_ps < p.end_ps
"""


def sensor_step_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each positioned sample from the sensor's previous one in the match."""
    return trk.sensor_step_distances(_t(spark, data_dir, "tracking"))


SENSOR_STEP_DISTANCES_SQL = """
SELECT match_id, sensor_id, seq, ts_ps,
       sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)) AS step_mm
FROM tracking WHERE x IS NOT NULL AND y IS NOT NULL
WINDOW w AS (PARTITION BY match_id, sensor_id ORDER BY ts_ps, seq)
"""


def distance_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance each sensor covers in each half of each match."""
    return trk.distance_covered(_t(spark, data_dir, "tracking"),
                                _t(spark, data_dir, "match_periods"))


DISTANCE_COVERED_SQL = """
WITH s AS (
  SELECT t.match_id, t.sensor_id, p.period,
         sqrt(power(t.x - lag(t.x) OVER w, 2) + power(t.y - lag(t.y) OVER w, 2)) AS step
  FROM tracking t JOIN match_periods p ON t.ts_ps >= p.start_ps AND t.ts_ps < p.end_ps
  WHERE t.x IS NOT NULL AND t.y IS NOT NULL
  WINDOW w AS (PARTITION BY t.match_id, t.sensor_id, p.period ORDER BY t.ts_ps, t.seq))
SELECT match_id, sensor_id, period, count(*)::BIGINT AS samples,
       coalesce(sum(step), 0)::DOUBLE AS distance_mm
FROM s GROUP BY ALL
"""

# In-play positioned samples with the step from the previous such sample and the
# start of every 5-minute window (starting each minute) that holds the sample. The
# queries below rank windows on means rounded to 6 places, so that windows holding the
# same samples tie whatever order the database sums them in.
_WINDOWED_SAMPLES_SQL = """
WITH {prelude}s AS (
  SELECT t.match_id, t.sensor_id, t.ts_ps, t.seq, t.x, t.y, t.ts_ps // 1000000000 AS ms
  FROM {source} t
  WHERE t.x IS NOT NULL AND t.y IS NOT NULL {sensor_filter}
    AND EXISTS (SELECT 1 FROM match_periods p WHERE t.ts_ps >= p.start_ps AND t.ts_ps < p.end_ps)),
st AS (
  SELECT *, lag(ms) OVER w AS prev_ms,
         sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)) AS step
  FROM s WINDOW w AS (PARTITION BY match_id, sensor_id ORDER BY ts_ps, seq)),
ex AS (
  SELECT st.*, unnest(generate_series((ms // 60000) * 60000 - 240000, (ms // 60000) * 60000,
                                      60000)) AS ws
  FROM st),
win AS (
  SELECT match_id, sensor_id, ws AS window_start_ms, count(*)::BIGINT AS samples,
         min(ts_ps) AS first_ts_ps, max(ts_ps) AS last_ts_ps,
         coalesce(sum(CASE WHEN prev_ms >= ws THEN step END), 0)::DOUBLE AS track_mm
  FROM ex GROUP BY ALL)
"""

MOVEMENT_WINDOWS_SQL = _WINDOWED_SAMPLES_SQL.format(prelude="", source="tracking", sensor_filter="") + """
SELECT match_id, sensor_id, window_start_ms, samples, first_ts_ps, last_ts_ps, track_mm,
       CASE WHEN samples > 1 THEN track_mm / (samples - 1) END AS mean_step
FROM win
"""


def movement_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5-minute window (every minute) of play: samples, time span,
    track length and mean step."""
    return trk.movement_windows(_t(spark, data_dir, "tracking"),
                                _t(spark, data_dir, "match_periods"))


def best_window_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every sensor in every match, the window with the highest mean step."""
    return trk.best_window_per_sensor(_t(spark, data_dir, "tracking"),
                                      _t(spark, data_dir, "match_periods"))


BEST_WINDOW_PER_SENSOR_SQL = _WINDOWED_SAMPLES_SQL.format(prelude="", source="tracking", sensor_filter="") + """
, m AS (SELECT *, CASE WHEN samples > 1 THEN track_mm / (samples - 1) END AS mean_step
        FROM win)
SELECT match_id, sensor_id, window_start_ms, first_ts_ps, last_ts_ps, mean_step
FROM m WHERE mean_step IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, sensor_id
                           ORDER BY round(mean_step, 6) DESC, window_start_ms) = 1
"""


def highest_avg_movement(spark: SparkSession, data_dir: str,
                         sensor: int = DEFAULT_SENSOR) -> DataFrame:
    """Running best 5-minute mean step of one player sensor, one row per window."""
    return trk.highest_avg_movement(_t(spark, data_dir, "tracking"),
                                    _t(spark, data_dir, "match_periods"), sensor)


HIGHEST_AVG_MOVEMENT_SQL = _WINDOWED_SAMPLES_SQL.format(
    prelude="", source="tracking", sensor_filter="AND t.sensor_id = 16") + """
, m AS (SELECT *, CASE WHEN samples > 1 THEN track_mm / (samples - 1) END AS mean_step FROM win),
r AS (SELECT *, max(round(mean_step, 6)) OVER (PARTITION BY match_id ORDER BY window_start_ms
                                               ROWS UNBOUNDED PRECEDING) AS best FROM m),
earliest AS (SELECT match_id, round(mean_step, 6) AS mean_step, min(window_start_ms) AS ws
             FROM m WHERE mean_step IS NOT NULL GROUP BY ALL)
SELECT r.match_id, r.window_start_ms, b.first_ts_ps, b.last_ts_ps, b.mean_step
FROM r LEFT JOIN earliest e ON e.match_id = r.match_id AND e.mean_step = r.best
LEFT JOIN m b ON b.match_id = e.match_id AND b.window_start_ms = e.ws
"""


def write_highest_avg_movement(spark: SparkSession, data_dir: str, out_dir: str,
                               sensor: int = DEFAULT_SENSOR) -> None:
    """Write the running best windows as headerless CSV; fails if ``out_dir`` exists."""
    write_csv_report(highest_avg_movement(spark, data_dir, sensor), out_dir)


def sensor_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, distance and time per sensor, half and speed band (walk to sprint)."""
    return trk.speed_profile(_t(spark, data_dir, "tracking"),
                             _t(spark, data_dir, "match_periods"))


SENSOR_SPEED_PROFILE_SQL = """
WITH s AS (
  SELECT t.match_id, t.sensor_id, p.period,
         sqrt(power(t.x - lag(t.x) OVER w, 2) + power(t.y - lag(t.y) OVER w, 2)) AS step,
         t.ts_ps - lag(t.ts_ps) OVER w AS dt
  FROM tracking t JOIN match_periods p ON t.ts_ps >= p.start_ps AND t.ts_ps < p.end_ps
  WHERE t.x IS NOT NULL AND t.y IS NOT NULL
  WINDOW w AS (PARTITION BY t.match_id, t.sensor_id, p.period ORDER BY t.ts_ps, t.seq)),
v AS (SELECT *, step * 1e9 / dt AS speed FROM s WHERE dt > 0)
SELECT match_id, sensor_id, period,
       CASE WHEN speed >= 7.0 THEN 'sprint' WHEN speed >= 5.5 THEN 'high_speed'
            WHEN speed >= 4.0 THEN 'run' WHEN speed >= 2.0 THEN 'jog' ELSE 'walk' END AS band,
       count(*)::BIGINT AS steps, sum(step) AS distance_mm, sum(dt) / 1e12 AS seconds
FROM v GROUP BY ALL
"""


# --- penalty areas -----------------------------------------------------------------

# Ball samples in play with a position, with membership of each area and goal.
BALL_SAMPLES_TEMPLATE = """
WITH {prelude}b AS (
  SELECT t.match_id, t.sensor_id, t.ts_ps, t.seq, t.x, t.y FROM {source} t
  WHERE t.x IS NOT NULL AND t.y IS NOT NULL
    AND t.sensor_id IN (SELECT sensor_id FROM sensors WHERE kind = 'ball')
    AND EXISTS (SELECT 1 FROM match_periods p WHERE t.ts_ps >= p.start_ps AND t.ts_ps < p.end_ps)),
z AS (
  SELECT b.*,
    (b.x > a.x_low AND b.x < a.x_high AND b.y > a.y_low AND b.y < a.y_high) AS in_a,
    (b.x > a.x_low AND b.x < a.x_high AND CASE a.goal_side WHEN 'high' THEN b.y >= a.y_high
                                          ELSE b.y <= a.y_low END) AS goal_a,
    (b.x > c.x_low AND b.x < c.x_high AND b.y > c.y_low AND b.y < c.y_high) AS in_b,
    (b.x > c.x_low AND b.x < c.x_high AND CASE c.goal_side WHEN 'high' THEN b.y >= c.y_high
                                          ELSE b.y <= c.y_low END) AS goal_b
  FROM b, (SELECT * FROM pitch_areas WHERE area = 'A') a,
          (SELECT * FROM pitch_areas WHERE area = 'B') c)
"""

_BALL_SAMPLES_SQL = BALL_SAMPLES_TEMPLATE.format(prelude="", source="tracking")

# Every clearing of a zone flag, by the two-pass rule of fieldflow.operators.zones.
BALL_EXITS_TEMPLATE = """,
p1 AS (
  SELECT *, coalesce(lag(in_a) OVER (PARTITION BY match_id, sensor_id ORDER BY ts_ps, seq),
                     false) AS was_a FROM z),
p2 AS (
  SELECT *, coalesce(lag(in_b) OVER (PARTITION BY match_id, sensor_id ORDER BY ts_ps, seq),
                     false) AS was_b FROM p1 WHERE in_a = was_a),
e AS (
  SELECT match_id, 'A' AS zone, sensor_id, ts_ps, seq, goal_a AS goal FROM p1
  WHERE was_a AND NOT in_a
  UNION ALL
  SELECT match_id, 'B', sensor_id, ts_ps, seq, goal_b FROM p2 WHERE was_b AND NOT in_b)
"""
_BALL_ZONES_SQL = _BALL_SAMPLES_SQL + BALL_EXITS_TEMPLATE


def averted_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per match and area of ball exits from the area that are not goals."""
    samples = _balls(spark, data_dir, _t(spark, data_dir, "tracking"))
    return zones.averted_goals(samples, _areas(spark, data_dir))


AVERTED_GOALS_SQL = _BALL_ZONES_SQL + """
SELECT match_id, zone,
       row_number() OVER (PARTITION BY match_id, zone ORDER BY ts_ps, sensor_id, seq)::BIGINT
         AS running_count, sensor_id, ts_ps
FROM e WHERE NOT goal
"""


def write_averted_goals(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write (zone, running_count) rows as headerless CSV; fails if ``out_dir`` exists."""
    write_csv_report(averted_goals(spark, data_dir).select("zone", "running_count"), out_dir)


def goal_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per match and area of ball exits that end in the goal."""
    samples = _balls(spark, data_dir, _t(spark, data_dir, "tracking"))
    return zones.goal_exits(samples, _areas(spark, data_dir))


GOAL_EXITS_SQL = _BALL_ZONES_SQL + """
SELECT match_id, zone,
       row_number() OVER (PARTITION BY match_id, zone ORDER BY ts_ps, sensor_id, seq)::BIGINT
         AS running_count, sensor_id, ts_ps
FROM e WHERE goal
"""


def averted_goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of non-goal exits per match and area, 0 when there is none."""
    tracking = _t(spark, data_dir, "tracking")
    areas = _areas(spark, data_dir)
    exits = zones.zone_exits(_balls(spark, data_dir, tracking), areas).where(~F.col("goal"))
    return zones.exit_totals(exits, tracking, areas)


AVERTED_GOAL_TOTALS_SQL = _BALL_ZONES_SQL + """
SELECT m.match_id, z.zone,
       (SELECT count(*) FROM e WHERE e.match_id = m.match_id AND e.zone = z.zone
        AND NOT e.goal)::BIGINT AS exits
FROM (SELECT DISTINCT match_id FROM tracking) m, (SELECT area AS zone FROM pitch_areas) z
"""


def ball_area_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-play ball samples per match, ball and region (area, goal or none)."""
    samples = _balls(spark, data_dir, _t(spark, data_dir, "tracking"))
    return zones.area_presence(samples, _areas(spark, data_dir))


BALL_AREA_PRESENCE_SQL = _BALL_SAMPLES_SQL + """
SELECT match_id, sensor_id,
       CASE WHEN in_a THEN 'A' WHEN goal_a THEN 'goal_A' WHEN in_b THEN 'B'
            WHEN goal_b THEN 'goal_B' ELSE 'none' END AS region,
       count(*)::BIGINT AS samples
FROM z GROUP BY ALL
"""


# --- validation --------------------------------------------------------------------

def tracking_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples sent more than once, with how many copies."""
    return trk.tracking_duplicates(_t(spark, data_dir, "tracking"))


TRACKING_DUPLICATES_SQL = """
SELECT seq, match_id, sensor_id, ts_ps, count(*)::BIGINT AS copies
FROM tracking GROUP BY ALL HAVING count(*) > 1
"""


def tracking_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking rows with re-sent copies removed."""
    return trk.tracking_dedup(_t(spark, data_dir, "tracking"))


TRACKING_DEDUP_SQL = "SELECT DISTINCT * FROM tracking"


def write_tracking_dedup(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the deduplicated samples as a Parquet table."""
    write_table(tracking_dedup(spark, data_dir), out_dir)


def unknown_sensor_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of sensors missing from the register, per match and sensor."""
    return trk.unknown_sensor_samples(_t(spark, data_dir, "tracking"),
                                      _t(spark, data_dir, "sensors"))


UNKNOWN_SENSOR_SAMPLES_SQL = """
SELECT match_id, sensor_id, count(*)::BIGINT AS samples, min(ts_ps) AS first_ts_ps,
       max(ts_ps) AS last_ts_ps
FROM tracking WHERE sensor_id NOT IN (SELECT sensor_id FROM sensors) GROUP BY ALL
"""


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and phase: samples, sensors, samples without position, time span."""
    return trk.match_coverage(_t(spark, data_dir, "tracking"),
                              _t(spark, data_dir, "match_periods"))


MATCH_COVERAGE_SQL = """
SELECT t.match_id, coalesce(p.period, 'outside') AS phase, count(*)::BIGINT AS samples,
       count(DISTINCT t.sensor_id)::BIGINT AS sensors,
       count(*) FILTER (WHERE t.x IS NULL OR t.y IS NULL)::BIGINT AS no_position,
       min(t.ts_ps) AS first_ts_ps, max(t.ts_ps) AS last_ts_ps
FROM tracking t LEFT JOIN match_periods p ON t.ts_ps >= p.start_ps AND t.ts_ps < p.end_ps
GROUP BY ALL
"""


def late_samples(spark: SparkSession, data_dir: str, min_late_ps: int = 10 ** 12) -> DataFrame:
    """Samples arriving at least ``min_late_ps`` behind the match's clock so far."""
    return trk.late_samples(_t(spark, data_dir, "tracking"), min_late_ps)


LATE_SAMPLES_SQL = """
SELECT match_id, seq, sensor_id, ts_ps, lateness_ps FROM (
  SELECT match_id, seq, sensor_id, ts_ps,
         max(ts_ps) OVER (PARTITION BY match_id ORDER BY seq
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ps
           AS lateness_ps
  FROM tracking)
WHERE lateness_ps >= 1000000000000
"""


# --- raw recordings ----------------------------------------------------------------

def sensor_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed samples of the good lines of the raw sensor recordings."""
    return scan_samples(read_raw_lines(spark, data_dir, "sensor_lines"))


def sensor_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sensor lines that cannot be read, with the reason."""
    return sample_quarantine(read_raw_lines(spark, data_dir, "sensor_lines"))


def write_sensor_file_scan(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed samples and the quarantine of bad lines as tables."""
    lines = read_raw_lines(spark, data_dir, "sensor_lines")
    write_table(scan_samples(lines), f"{out_dir}/samples")
    write_table(sample_quarantine(lines), f"{out_dir}/quarantine")


def highest_avg_movement_from_text(spark: SparkSession, data_dir: str,
                                   sensor: int = DEFAULT_SENSOR) -> DataFrame:
    """Running best window mean step of one player, from raw recordings (one match per
    file; the line number orders samples with equal times)."""
    samples = scan_samples(read_raw_lines(spark, data_dir, "sensor_lines"))
    return trk.highest_avg_movement(samples, _t(spark, data_dir, "match_periods"), sensor,
                                    match="path", seq="line_no")


def write_highest_avg_movement_from_text(spark: SparkSession, data_dir: str, out_dir: str,
                                         sensor: int = DEFAULT_SENSOR) -> None:
    """Write (first_ts_ps, last_ts_ps, mean_step) as headerless CSV, replacing the
    previous run's output, and the unreadable lines as a quarantine table."""
    rows = highest_avg_movement_from_text(spark, data_dir, sensor)
    write_csv_report(rows.select("first_ts_ps", "last_ts_ps", "mean_step"),
                     f"{out_dir}/report", replace=True)
    write_table(sample_quarantine(read_raw_lines(spark, data_dir, "sensor_lines")),
                f"{out_dir}/quarantine", replace=True)


def averted_goals_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of non-goal ball exits per file and area, from raw recordings."""
    samples = scan_samples(read_raw_lines(spark, data_dir, "sensor_lines"))
    balls = _balls(spark, data_dir, samples)
    return zones.averted_goals(balls, _areas(spark, data_dir), match="path", seq="line_no")


def write_averted_goals_from_text(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write (zone, running_count) as headerless CSV, replacing the previous run's output,
    and the unreadable lines as a quarantine table."""
    rows = averted_goals_from_text(spark, data_dir)
    write_csv_report(rows.select("zone", "running_count"), f"{out_dir}/report", replace=True)
    write_table(sample_quarantine(read_raw_lines(spark, data_dir, "sensor_lines")),
                f"{out_dir}/quarantine", replace=True)


# Typed samples of the good lines of sensor_lines (13 integer fields).
_SENSOR_SCAN_CTE = """
sl AS (SELECT path, line_no, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
       FROM sensor_lines WHERE NOT regexp_matches(regexp_replace(line, '\\r$', ''), '^\\s*$')),
sp AS (SELECT path, line_no, line, len(f) AS n,
              try_cast(trim(f[1]) AS BIGINT) AS sensor_id, try_cast(trim(f[2]) AS BIGINT) AS ts_ps,
              try_cast(trim(f[3]) AS INTEGER) AS x, try_cast(trim(f[4]) AS INTEGER) AS y,
              try_cast(trim(f[5]) AS INTEGER) AS z, try_cast(trim(f[6]) AS INTEGER) AS velocity,
              try_cast(trim(f[7]) AS INTEGER) AS acceleration,
              try_cast(trim(f[8]) AS INTEGER) AS vx, try_cast(trim(f[9]) AS INTEGER) AS vy,
              try_cast(trim(f[10]) AS INTEGER) AS vz, try_cast(trim(f[11]) AS INTEGER) AS ax,
              try_cast(trim(f[12]) AS INTEGER) AS ay, try_cast(trim(f[13]) AS INTEGER) AS az
       FROM sl),
sg AS (SELECT *, CASE WHEN n <> 13 THEN 'field_count'
                      WHEN sensor_id IS NULL OR ts_ps IS NULL OR x IS NULL OR y IS NULL
                        OR z IS NULL OR velocity IS NULL OR acceleration IS NULL OR vx IS NULL
                        OR vy IS NULL OR vz IS NULL OR ax IS NULL OR ay IS NULL OR az IS NULL
                      THEN 'bad_number' END AS reason
       FROM sp)"""

SENSOR_FILE_SCAN_SQL = "WITH" + _SENSOR_SCAN_CTE + """
SELECT path, line_no, sensor_id, ts_ps, x, y, z, velocity, acceleration, vx, vy, vz, ax, ay, az
FROM sg WHERE reason IS NULL
"""

SENSOR_BAD_LINES_SQL = "WITH" + _SENSOR_SCAN_CTE + """
SELECT path, line_no, line, reason FROM sg WHERE reason IS NOT NULL
"""

_TEXT_SAMPLES_CTE = _SENSOR_SCAN_CTE + """,
txt AS (SELECT path AS match_id, line_no AS seq, sensor_id, ts_ps, x, y FROM sg
        WHERE reason IS NULL),
"""

HIGHEST_AVG_MOVEMENT_FROM_TEXT_SQL = _WINDOWED_SAMPLES_SQL.format(
    prelude=_TEXT_SAMPLES_CTE, source="txt", sensor_filter="AND t.sensor_id = 16") + """
, m AS (SELECT *, CASE WHEN samples > 1 THEN track_mm / (samples - 1) END AS mean_step FROM win),
r AS (SELECT *, max(round(mean_step, 6)) OVER (PARTITION BY match_id ORDER BY window_start_ms
                                               ROWS UNBOUNDED PRECEDING) AS best FROM m),
earliest AS (SELECT match_id, round(mean_step, 6) AS mean_step, min(window_start_ms) AS ws
             FROM m WHERE mean_step IS NOT NULL GROUP BY ALL)
SELECT r.match_id AS path, r.window_start_ms, b.first_ts_ps, b.last_ts_ps, b.mean_step
FROM r LEFT JOIN earliest e ON e.match_id = r.match_id AND e.mean_step = r.best
LEFT JOIN m b ON b.match_id = e.match_id AND b.window_start_ms = e.ws
"""

AVERTED_GOALS_FROM_TEXT_SQL = BALL_SAMPLES_TEMPLATE.format(
    prelude=_TEXT_SAMPLES_CTE, source="txt") + BALL_EXITS_TEMPLATE + """
SELECT match_id AS path, zone,
       row_number() OVER (PARTITION BY match_id, zone ORDER BY ts_ps, sensor_id, seq)::BIGINT
         AS running_count, sensor_id, ts_ps
FROM e WHERE NOT goal
"""
