"""A season's ranking of players by distance run, kept up to date as match recordings arrive.

Every recording file is one match. The stored table has one row per match, so a file that is
added again, after a restart or by mistake, replaces its own row and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldflow.operators.possession import PLAYER_KINDS
from fieldflow.operators.small import broadcast_if_small
from fieldflow.operators.tracking import distance_covered
from fieldflow.operators.zones import MAX_BROADCAST_SENSORS
from fieldflow.session import scratch_folder
from fieldflow.sources.keyed import KeyedTable
from fieldflow.sources.sensors import sample_quarantine, scan_samples
from fieldflow.sources.sinks import write_csv_report
from fieldflow.sources.tables import read_raw_lines, read_table, read_text_lines


def player_distances(samples: DataFrame, sensors: DataFrame, match_periods: DataFrame,
                     match: str = "path", seq: str = "line_no") -> DataFrame:
    """Distance of every player in every match: the mean over the player's sensors in play."""
    players = broadcast_if_small(sensors.where(F.col("kind").isin(PLAYER_KINDS))
                                 .select("sensor_id", "team", "player"), MAX_BROADCAST_SENSORS)
    per_sensor = distance_covered(samples, match_periods, match, seq).groupBy(match, "sensor_id") \
        .agg(F.sum("distance_mm").alias("distance_mm"))
    return per_sensor.join(players, "sensor_id").groupBy(match, "team", "player") \
        .agg(F.avg("distance_mm").alias("distance_mm"))


def add_recordings(spark: SparkSession, lines: DataFrame, sensors: DataFrame, match_periods: DataFrame,
                   store_dir: str) -> None:
    """Add the matches of raw recording ``lines`` to the season stored below ``store_dir``.

    Files that the season already holds are skipped. Unreadable lines go to a quarantine beside
    it; they are written first, so a run that stops in between is simply repeated.
    """
    matches = KeyedTable(spark, f"{store_dir}/matches", ["path"])
    if matches.exists():
        lines = lines.join(F.broadcast(matches.read().select("path")), "path", "left_anti")
    KeyedTable(spark, f"{store_dir}/quarantine", ["path", "line_no"]).update(sample_quarantine(lines))
    found = player_distances(scan_samples(lines), sensors, match_periods)
    rows = found.groupBy("path").agg(F.collect_list(F.struct("team", "player", "distance_mm")).alias("players"))
    # A match without any player in play is remembered, too.
    matches.update(lines.select("path").distinct().join(rows, "path", "left"))


def add_recording_files(spark: SparkSession, paths: str | list[str], data_dir: str, store_dir: str) -> None:
    """Add plain recording files, given by path and of any size, to a stored season."""
    add_recordings(spark, read_text_lines(spark, paths), read_table(spark, data_dir, "sensors"),
                   read_table(spark, data_dir, "match_periods"), store_dir)


def season_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ranking of the stored season: team, player, matches, distance_mm, best_path,
    best_distance_mm and place (players with equal distances share one)."""
    rows = KeyedTable(spark, f"{store_dir}/matches", ["path"]).read() \
        .select("path", F.inline("players"))
    best = F.min(F.struct((-F.col("distance_mm")).alias("d"), F.col("path")))
    players = rows.groupBy("team", "player").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("distance_mm").alias("distance_mm"), best.alias("b"))
    # One row per registered player is left to rank.
    return players.select(
        "team", "player", "matches", "distance_mm", F.col("b.path").alias("best_path"),
        (-F.col("b.d")).alias("best_distance_mm"),
        F.rank().over(Window.orderBy(F.desc("distance_mm"))).cast("bigint").alias("place"))


def write_season_table(spark: SparkSession, store_dir: str, out_dir: str) -> None:
    """Write the ranking as headerless CSV, in place of the previous one."""
    write_csv_report(season_table(spark, store_dir), out_dir, replace=True)


def player_season_table(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The season of all recordings in ``league_lines``, added to ``store_dir`` if given."""
    store_dir = store_dir or scratch_folder(spark, "season")
    add_recordings(spark, read_raw_lines(spark, data_dir, "league_lines"), read_table(spark, data_dir, "sensors"),
                   read_table(spark, data_dir, "match_periods"), store_dir)
    return season_table(spark, store_dir)


# Good samples of the raw recordings, and the distance of every player in every match.
PLAYER_DISTANCES_SQL = """
f AS (SELECT path, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM league_lines),
t AS (SELECT path, line_no, list_transform(f, lambda v: try_cast(trim(v) AS BIGINT)) AS v FROM f
      WHERE len(f) = 13),
s AS (SELECT path, line_no, v[1] AS sensor_id, v[2] AS ts_ps, v[3] AS x, v[4] AS y FROM t
      WHERE NOT list_contains(list_transform(v, lambda n: n IS NULL), true)),
d AS (SELECT s.path, s.sensor_id, p.period,
             sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS step
      FROM s JOIN match_periods p ON ts_ps >= start_ps AND ts_ps < end_ps
      WINDOW w AS (PARTITION BY s.path, s.sensor_id, p.period ORDER BY ts_ps, line_no)),
m AS (SELECT path, sensor_id, coalesce(sum(step), 0) AS mm FROM d GROUP BY ALL),
r AS (SELECT path, team, player, avg(mm) AS mm FROM m JOIN sensors USING (sensor_id)
      WHERE kind IN ('player', 'goalkeeper') GROUP BY ALL)
"""

PLAYER_SEASON_TABLE_SQL = f"WITH {PLAYER_DISTANCES_SQL}" + """
SELECT team, player, count(*) AS matches, sum(mm) AS distance_mm,
       first(path ORDER BY mm DESC, path) AS best_path, max(mm) AS best_distance_mm,
       rank() OVER (ORDER BY sum(mm) DESC) AS place
FROM r GROUP BY team, player
"""
