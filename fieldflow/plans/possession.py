"""Ball possession in football matches, over the feed of several matches (``league_tracking``).

Each job is a function of ``(spark, data_dir)`` returning a DataFrame. The ``*_SQL`` constants
state the same results in plain SQL; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.geometry import load_areas
from fieldflow.operators import possession, zones
from fieldflow.plans.football import BALL_EXITS_TEMPLATE, BALL_SAMPLES_TEMPLATE
from fieldflow.sources.tables import read_table


def _holders(spark: SparkSession, data_dir: str, max_distance: float) -> DataFrame:
    tracking, sensors, periods = (read_table(spark, data_dir, name) for name in
                                  ("league_tracking", "sensors", "match_periods"))
    return possession.ball_holders(tracking, sensors, periods, max_distance)


def ball_possession(spark: SparkSession, data_dir: str,
                    max_distance: float = possession.MAX_HOLD_MM) -> DataFrame:
    """How often and how long each player has the ball, per match."""
    return possession.possession_times(_holders(spark, data_dir, max_distance))


# In-play samples, each sensor's position by time, and the nearest player for events ``ev``.
PLAY_SQL = """
play AS (
  SELECT DISTINCT t.match_id, p.period, t.sensor_id, t.ts_ps, t.seq, t.x::BIGINT AS x, t.y::BIGINT AS y
  FROM league_tracking t JOIN match_periods p ON t.ts_ps >= p.start_ps AND t.ts_ps < p.end_ps
  WHERE t.x IS NOT NULL AND t.y IS NOT NULL),
stand AS (
  SELECT match_id, period, sensor_id, ts_ps, arg_max(x, seq) AS x, arg_max(y, seq) AS y
  FROM play WHERE sensor_id IN (SELECT sensor_id FROM sensors WHERE kind IN ('player', 'goalkeeper'))
  GROUP BY ALL)
"""

_NEAREST_SQL = """
near AS (
  SELECT e.*, s.sensor_id AS near_id, (s.x - e.x) ** 2 + (s.y - e.y) ** 2 AS d2
  FROM (SELECT ev.*, k.sensor_id AS player_sensor FROM ev, (SELECT DISTINCT sensor_id FROM stand) k) e
  ASOF LEFT JOIN stand s ON s.match_id = e.match_id AND s.period = e.period
    AND s.sensor_id = e.player_sensor AND s.ts_ps <= e.ts_ps
  QUALIFY row_number() OVER (PARTITION BY e.match_id, e.sensor_id, e.seq, e.ts_ps
                             ORDER BY d2 NULLS LAST, near_id) = 1)
"""

# Every ball sample in play with its holder, and the moves of the ball between players.
HELD_SQL = f"""
{PLAY_SQL},
ev AS (SELECT * FROM play WHERE sensor_id IN (SELECT sensor_id FROM sensors WHERE kind = 'ball')),
{_NEAREST_SQL},
held AS (
  SELECT n.match_id, n.period, n.sensor_id, n.ts_ps, n.seq, n.x, n.y, coalesce(n.d2 <= 1000 * 1000, false) AS held,
         CASE WHEN n.d2 <= 1000 * 1000 THEN s.team END AS team,
         CASE WHEN n.d2 <= 1000 * 1000 THEN s.player END AS player
  FROM near n LEFT JOIN sensors s ON s.sensor_id = n.near_id)
"""

MOVES_SQL = """
moved AS (
  SELECT match_id, b.team AS from_team, b.player AS from_player, team AS to_team, player AS to_player,
         sqrt((x - b.x) ** 2 + (y - b.y) ** 2) AS mm
  FROM (SELECT *, lag({'team': team, 'player': player, 'x': x, 'y': y}) OVER (
                    PARTITION BY match_id, period, sensor_id ORDER BY ts_ps, seq) AS b
        FROM held WHERE held)
  WHERE b IS NOT NULL AND (b.team IS DISTINCT FROM team OR b.player IS DISTINCT FROM player))
"""

BALL_POSSESSION_SQL = f"WITH {HELD_SQL}" + """
SELECT match_id, team, player, count(*) AS samples,
       count(*) FILTER (WHERE NOT coalesce(b_held AND b_team IS NOT DISTINCT FROM team
                                           AND b_player IS NOT DISTINCT FROM player, false)) AS touches,
       sum(coalesce(next_ps - ts_ps, 0))::BIGINT AS held_ps
FROM (SELECT *, lag(held) OVER w AS b_held, lag(team) OVER w AS b_team, lag(player) OVER w AS b_player,
             lead(ts_ps) OVER w AS next_ps
      FROM held WINDOW w AS (PARTITION BY match_id, period, sensor_id ORDER BY ts_ps, seq))
WHERE held GROUP BY match_id, team, player
"""


def pass_network(spark: SparkSession, data_dir: str,
                 max_distance: float = possession.MAX_HOLD_MM) -> DataFrame:
    """Who plays the ball to whom, how often and how far, per match.

    Moves within a team are passes, those to another team lost balls.
    """
    return possession.ball_moves(_holders(spark, data_dir, max_distance))


PASS_NETWORK_SQL = f"WITH {HELD_SQL}, {MOVES_SQL}" + """
SELECT match_id, from_team, from_player, to_team, to_player, count(*) AS moves, avg(mm) AS mean_length_mm
FROM moved GROUP BY ALL
"""


def team_possession(spark: SparkSession, data_dir: str,
                    max_distance: float = possession.MAX_HOLD_MM) -> DataFrame:
    """Each team's share of held ball samples in sliding windows, per match."""
    return possession.team_windows(_holders(spark, data_dir, max_distance))


TEAM_POSSESSION_SQL = f"WITH {HELD_SQL}" + """
SELECT match_id, window_start_ms, team, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY match_id, window_start_ms) AS share
FROM (SELECT match_id, team, (ts_ps // 60000000000000 - unnest(range(5))) * 60000 AS window_start_ms
      FROM held WHERE held)
GROUP BY match_id, window_start_ms, team
"""


def averted_goal_defenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ball exit from a penalty area that is no goal, with the player nearest to the ball."""
    tracking, sensors, periods = (read_table(spark, data_dir, name) for name in
                                  ("league_tracking", "sensors", "match_periods"))
    areas = load_areas(read_table(spark, data_dir, "pitch_areas"))
    exits = zones.zone_exits(zones.ball_samples(tracking, sensors, periods), areas,
                             keep=("period", "x", "y")).where(~F.col("goal"))
    return possession.exit_defenders(zones.number_exits(exits), tracking, sensors, periods).select(
        "match_id", "zone", "running_count", F.col("sensor_id").alias("ball_id"), "ts_ps", "team",
        "player", "distance_mm")


AVERTED_GOAL_DEFENDERS_SQL = BALL_SAMPLES_TEMPLATE.format(prelude="", source="league_tracking") \
    + BALL_EXITS_TEMPLATE + f""",
{PLAY_SQL},
ev AS (
  SELECT e.match_id, p.period, e.zone, e.sensor_id, e.ts_ps, e.seq, p.x, p.y,
         row_number() OVER (PARTITION BY e.match_id, e.zone ORDER BY e.ts_ps, e.sensor_id, e.seq) AS place
  FROM e JOIN play p USING (match_id, sensor_id, ts_ps, seq) WHERE NOT e.goal),
{_NEAREST_SQL}
SELECT n.match_id, n.zone, n.place AS running_count, n.sensor_id AS ball_id, n.ts_ps, s.team, s.player,
       sqrt(n.d2) AS distance_mm
FROM near n LEFT JOIN sensors s ON s.sensor_id = n.near_id
"""


def possession_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time that each ball spends in each third of the pitch during play, per match.

    The pitch runs along y from one goal line to the other; a ball behind them is in no third.
    """
    tracking, sensors, periods = (read_table(spark, data_dir, name) for name in
                                  ("league_tracking", "sensors", "match_periods"))
    areas = load_areas(read_table(spark, data_dir, "pitch_areas"))
    low = min(a.y_low for a in areas if a.goal_side == "low")
    high = max(a.y_high for a in areas if a.goal_side == "high")
    along = (F.col("y") - low) * 3
    third = F.when((F.col("y") > low) & (F.col("y") < high),
                   F.when(along < high - low, "low").when(along < 2 * (high - low), "middle").otherwise("high"))
    balls = zones.ball_samples(tracking, sensors, periods)
    return possession.zone_times(balls, third, ["low", "middle", "high"]) \
        .withColumnRenamed("zone", "third")


POSSESSION_ZONES_SQL = f"""
WITH {PLAY_SQL},
b AS (SELECT *, lead(ts_ps) OVER (PARTITION BY match_id, period, sensor_id ORDER BY ts_ps, seq) - ts_ps AS ps,
             CASE WHEN y <= -33968 OR y >= 33940 THEN NULL WHEN y < -11332 THEN 'low'
                  WHEN y < 11304 THEN 'middle' ELSE 'high' END AS zone
      FROM play WHERE sensor_id IN (SELECT sensor_id FROM sensors WHERE kind = 'ball'))
SELECT match_id, sensor_id, third, coalesce(sum(ps) FILTER (WHERE zone = third), 0)::BIGINT AS time_ps
FROM b, (SELECT unnest(['low', 'middle', 'high']) AS third) GROUP BY match_id, sensor_id, third
"""
