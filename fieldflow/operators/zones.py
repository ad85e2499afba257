"""Ball exits from the penalty areas, found without a per-ball sequential loop.

Each ball has one flag per area, both clear at the start, and its samples are
processed in time order; per sample only the first rule that applies fires:

1. flag A clear and the sample in A: set flag A;
2. flag A set and the sample not in A: clear it, an exit from A (a goal if in goal A);
3. flag B clear and the sample in B: set flag B;
4. flag B set and the sample not in B: clear it, an exit from B (a goal if in goal B).

Flag A therefore always equals "the previous sample was in A", so rules 1 and 2 fire
exactly where membership of A changes from one sample to the next. Rules 3 and 4 see
only the other samples, and on those flag B equals "the previous such sample was in
B". Two ordered passes give the same result as the loop: compare each sample with
its predecessor for A, drop the samples where A changed, then compare the rest with
their predecessors for B. Flags are never reset, so they persist over breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.functions.clock import int_div
from fieldflow.functions.geometry import Area, in_area, in_goal, region
from fieldflow.operators.sequence import number_rows, previous_row
from fieldflow.operators.small import broadcast_if_small
from fieldflow.operators.tracking import ORDER_BUCKET_PS, in_play_samples, with_position
from fieldflow.session import materialize

BALL_KIND = "ball"
MAX_BROADCAST_SENSORS = 100_000


def ball_samples(tracking: DataFrame, sensors: DataFrame, match_periods: DataFrame) -> DataFrame:
    """In-play samples with a position of the sensors registered as balls."""
    balls = broadcast_if_small(
        sensors.where(F.col("kind") == BALL_KIND).select("sensor_id").distinct(),
        MAX_BROADCAST_SENSORS)
    located = with_position(tracking).join(balls, "sensor_id", "left_semi")
    return in_play_samples(located, match_periods)


def zone_exits(samples: DataFrame, areas: list[Area], match: str = "match_id",
               seq: str = "seq", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every clearing of a zone flag: match, zone, sensor_id, ts_ps, seq and ``goal``, with
    the columns ``keep`` of the sample that cleared it.

    ``areas`` are the two penalty areas in rule order (A, then B). ``goal`` tells
    whether the sample that cleared the flag lies in that area's goal.
    """
    if len(areas) != 2:
        raise ValueError("zone exits need exactly two areas")
    first, second = areas
    keys = [match, "sensor_id"]
    order = ["ts_ps", seq]
    bucket = int_div(F.col("ts_ps"), ORDER_BUCKET_PS)
    base = samples.select(match, "sensor_id", "ts_ps", seq, *keep,
                          in_area(first).alias("_in1"), in_goal(first).alias("_goal1"),
                          in_area(second).alias("_in2"), in_goal(second).alias("_goal2"))

    one = previous_row(base, keys, order, ["_in1"], bucket, "_p1")
    was_in1 = F.coalesce(F.col("_p1._in1"), F.lit(False))
    # Both the exits of the first zone and the second pass read this result, so it is
    # written once instead of being recomputed from the samples for each of them.
    one = materialize(one.withColumn("_changed1", F.col("_in1") != was_in1).drop("_p1"))
    exits1 = one.where(F.col("_changed1") & ~F.col("_in1")).select(
        match, F.lit(first.name).alias("zone"), "sensor_id", "ts_ps", seq,
        F.col("_goal1").alias("goal"), *keep)

    rest = one.where(~F.col("_changed1"))
    two = previous_row(rest, keys, order, ["_in2"], bucket, "_p2")
    was_in2 = F.coalesce(F.col("_p2._in2"), F.lit(False))
    exits2 = two.where((F.col("_in2") != was_in2) & ~F.col("_in2")).select(
        match, F.lit(second.name).alias("zone"), "sensor_id", "ts_ps", seq,
        F.col("_goal2").alias("goal"), *keep)
    return exits1.unionByName(exits2)


def number_exits(exits: DataFrame, match: str = "match_id", seq: str = "seq") -> DataFrame:
    """Add ``running_count``: rank of each exit within its match and zone by
    (ts_ps, sensor_id, seq), from 1 without gaps."""
    # Numbering reads the exits twice, so they are written once.
    return number_rows(materialize(exits), [match, "zone"], ["ts_ps", "sensor_id", seq],
                       int_div(F.col("ts_ps"), ORDER_BUCKET_PS), "running_count")


def averted_goals(samples: DataFrame, areas: list[Area], match: str = "match_id",
                  seq: str = "seq") -> DataFrame:
    """Running count per match and zone of exits that are not goals."""
    exits = zone_exits(samples, areas, match, seq).where(~F.col("goal"))
    return number_exits(exits, match, seq).select(match, "zone", "running_count",
                                                  "sensor_id", "ts_ps")


def goal_exits(samples: DataFrame, areas: list[Area], match: str = "match_id",
               seq: str = "seq") -> DataFrame:
    """Running count per match and zone of exits that end in the goal."""
    exits = zone_exits(samples, areas, match, seq).where(F.col("goal"))
    return number_exits(exits, match, seq).select(match, "zone", "running_count",
                                                  "sensor_id", "ts_ps")


def exit_totals(exits: DataFrame, matches: DataFrame, areas: list[Area],
                match: str = "match_id") -> DataFrame:
    """Number of exits per match and zone, 0 for a zone without exits."""
    counts = exits.groupBy(match, "zone").agg(F.count(F.lit(1)).cast("bigint").alias("exits"))
    grid = matches.select(match).distinct().withColumn(
        "zone", F.explode(F.array(*[F.lit(a.name) for a in areas])))
    return grid.join(counts, [match, "zone"], "left").select(
        match, "zone", F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"))


def area_presence(samples: DataFrame, areas: list[Area], match: str = "match_id") -> DataFrame:
    """Sample counts per match, ball and region (area, goal or ``none``)."""
    return (samples.groupBy(match, "sensor_id", region(areas).alias("region"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("samples")))
