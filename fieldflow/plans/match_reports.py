"""Reports of football matches, made from raw recordings as they arrive.

Every recording file is one match. The stored table has one row per match, so a match that is
delivered again replaces its own report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.operators import possession
from fieldflow.plans.possession import HELD_SQL, MOVES_SQL
from fieldflow.plans.season import PLAYER_DISTANCES_SQL, player_distances
from fieldflow.session import materialize, scratch_folder
from fieldflow.sources.keyed import KeyedTable
from fieldflow.sources.sensors import sample_quarantine, scan_samples
from fieldflow.sources.sinks import write_csv_report
from fieldflow.sources.tables import read_raw_lines, read_table, read_text_lines

FIGURES = ["distance_mm", "top_player", "held_ps", "passes", "losses"]


def team_figures(samples: DataFrame, sensors: DataFrame, match_periods: DataFrame) -> DataFrame:
    """Per ``path`` and ``team`` with a player in play: distance_mm, top_player, held_ps, held_share,
    passes and losses. ``samples`` are those of raw recordings, one match per path."""
    # The distances are read once for the sums; possession, passes and losses share one search
    # for the holders of the ball.
    far = F.struct((-F.col("distance_mm")).alias("d"), F.col("player").isNull().alias("unnamed"), "player")
    run = player_distances(samples, sensors, match_periods).groupBy("path", "team").agg(
        F.sum("distance_mm").alias("distance_mm"), F.min(far)["player"].alias("top_player"))
    holders = materialize(possession.ball_holders(samples, sensors, match_periods, match="path", seq="line_no"))
    held = possession.possession_times(holders, "path", "line_no").groupBy("path", "team") \
        .agg(F.sum("held_ps").alias("held_ps"))
    own = F.col("from_team").eqNullSafe(F.col("to_team"))
    moves = possession.ball_moves(holders, "path", "line_no").groupBy("path", F.col("from_team").alias("team")) \
        .agg(F.sum(F.when(own, F.col("moves"))).alias("passes"), F.sum(F.when(~own, F.col("moves"))).alias("losses"))
    parts = run.unionByName(held, allowMissingColumns=True).unionByName(moves, allowMissingColumns=True)
    # Each figure comes from one of the parts; the other parts leave it null.
    teams = parts.groupBy("path", "team").agg(*[F.max(c).alias(c) for c in FIGURES]).select(
        "path", "team", "distance_mm", "top_player",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("held_ps", "passes", "losses")])
    total = teams.groupBy("path").agg(F.sum("held_ps").alias("total"))
    return teams.join(total, "path").select(
        "path", "team", "distance_mm", "top_player", "held_ps",
        F.when(F.col("total") > 0, F.col("held_ps") / F.col("total")).alias("held_share"), "passes", "losses")


def add_match_lines(spark: SparkSession, lines: DataFrame, sensors: DataFrame, match_periods: DataFrame,
                    store_dir: str) -> None:
    """Store the reports of the matches in raw recording ``lines``, in place of earlier ones.

    Unreadable lines go to a quarantine beside them. A run that stops in between is simply repeated.
    """
    KeyedTable(spark, f"{store_dir}/quarantine", ["path", "line_no"]).update(sample_quarantine(lines))
    found = team_figures(scan_samples(lines), sensors, match_periods)
    teams = found.groupBy("path").agg(
        F.collect_list(F.struct(*[c for c in found.columns if c != "path"])).alias("teams"))
    # A match that has no player in play any more loses its earlier report.
    KeyedTable(spark, f"{store_dir}/reports", ["path"]).update(
        lines.select("path").distinct().join(teams, "path", "left"))


def add_match_files(spark: SparkSession, paths: str | list[str], data_dir: str, store_dir: str) -> None:
    """Store the reports of plain recording files, given by path and of any size."""
    add_match_lines(spark, read_text_lines(spark, paths), read_table(spark, data_dir, "sensors"),
                    read_table(spark, data_dir, "match_periods"), store_dir)


def match_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored reports, one row per match and team."""
    return KeyedTable(spark, f"{store_dir}/reports", ["path"]).read().select("path", F.inline("teams"))


def write_match_reports(spark: SparkSession, store_dir: str, out_dir: str) -> None:
    """Write the stored reports as headerless CSV, in place of the previous ones."""
    write_csv_report(match_reports(spark, store_dir), out_dir, replace=True)


def match_report_from_text(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Reports of all recordings in ``league_lines``, added to ``store_dir`` if given."""
    store_dir = store_dir or scratch_folder(spark, "match-reports")
    add_match_lines(spark, read_raw_lines(spark, data_dir, "league_lines"), read_table(spark, data_dir, "sensors"),
                    read_table(spark, data_dir, "match_periods"), store_dir)
    return match_reports(spark, store_dir)


MATCH_REPORT_SQL = f"""
WITH {PLAYER_DISTANCES_SQL},
league_tracking AS (SELECT path AS match_id, line_no AS seq, sensor_id, ts_ps, x, y FROM s),
{HELD_SQL}, {MOVES_SQL},""" + """
h AS (SELECT match_id, team, sum(ps)::BIGINT AS held_ps
      FROM (SELECT *, lead(ts_ps) OVER (PARTITION BY match_id, period, sensor_id ORDER BY ts_ps, seq) - ts_ps AS ps
            FROM held) WHERE held GROUP BY ALL),
p AS (SELECT match_id, from_team AS team, count(*) FILTER (WHERE from_team IS NOT DISTINCT FROM to_team) AS passes,
             count(*) FILTER (WHERE from_team IS DISTINCT FROM to_team) AS losses FROM moved GROUP BY ALL),
k AS (SELECT path, team, sum(mm) AS distance_mm, first(player ORDER BY mm DESC, player NULLS LAST) AS top_player
      FROM r GROUP BY ALL)
SELECT path, k.team, distance_mm, top_player, coalesce(held_ps, 0)::BIGINT AS held_ps,
       coalesce(held_ps, 0) / nullif(sum(held_ps) OVER (PARTITION BY path), 0) AS held_share,
       coalesce(passes, 0) AS passes, coalesce(losses, 0) AS losses
FROM k LEFT JOIN h ON h.match_id = path AND h.team IS NOT DISTINCT FROM k.team
LEFT JOIN p ON p.match_id = path AND p.team IS NOT DISTINCT FROM k.team
"""
