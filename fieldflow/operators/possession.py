"""Who is where when something happens: nearest players, holders of the ball and their shares.

A player stands at the latest sample of any of the player's sensors, so every event needs the
last position of many sensors. One match may hold most of all samples; it is therefore split by
time. Each span of a minute is judged by itself, given where every sensor stood before it began:
a summary of one row per sensor and minute, carried forward over minutes without samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.functions.clock import PS_PER_MS, int_div
from fieldflow.functions.geometry import planar_distance
from fieldflow.operators.sequence import previous_row
from fieldflow.operators.small import broadcast_if_small
from fieldflow.operators.tracking import (ORDER_BUCKET_PS, WINDOW_SIZE_MS, WINDOW_SLIDE_MS,
                                          in_play_samples, with_position)
from fieldflow.operators.zones import BALL_KIND, MAX_BROADCAST_SENSORS
from fieldflow.session import materialize

PLAYER_KINDS = ["player", "goalkeeper"]
# A ball further away than this from every player is held by nobody.
MAX_HOLD_MM = 1000


def nearest_of(event_ts: np.ndarray, event_x: np.ndarray, event_y: np.ndarray, sensor: np.ndarray,
               ts: np.ndarray, seq: np.ndarray, x: np.ndarray, y: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """For every event the sensor that stands nearest and the squared distance to it.

    A sensor stands at its latest sample (by time, then ``seq``) not after the event. The
    smallest sensor wins a tie. Without any sample the distance is -1.
    """
    best = np.full(len(event_ts), -1, dtype=np.int64)
    found = np.zeros(len(event_ts), dtype=np.int64)
    order = np.lexsort((seq, ts, sensor))
    sensor, ts, x, y = sensor[order], ts[order], x[order].astype(np.int64), y[order].astype(np.int64)
    cuts = np.flatnonzero(np.diff(sensor)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(sensor)], strict=True):
        if lo == hi:
            continue
        at = np.searchsorted(ts[lo:hi], event_ts, side="right") - 1
        distance = (x[lo + at] - event_x) ** 2 + (y[lo + at] - event_y) ** 2
        closer = (at >= 0) & ((best < 0) | (distance < best))
        best[closer], found[closer] = distance[closer], sensor[lo]
    return found, best


def with_nearest(events: DataFrame, samples: DataFrame, keys: list[str], seq: str = "seq") -> DataFrame:
    """Add ``near_id`` and ``near_mm``: the sensor nearest to each event and how far it is.

    ``events`` and ``samples`` carry ``keys``, ``sensor_id``, ``ts_ps``, ``seq``, ``x`` and ``y``;
    keys aren't null. Sensors of ``samples`` stand at their latest sample of the same keys with a
    time not after the event's; both columns are null when there is none. Events equal in sensor,
    time and ``seq`` are one.
    """
    base = [*keys, "sensor_id", "ts_ps", seq, "x", "y"]
    bucket = int_div(F.col("ts_ps"), ORDER_BUCKET_PS)
    rows = events.withColumn("_event", F.lit(True)).unionByName(
        samples.select(*base).withColumn("_event", F.lit(False)), allowMissingColumns=True) \
        .withColumn("_bucket", bucket)
    # Where each sensor stood at the end of a bucket holds until its next bucket with samples.
    last = rows.groupBy(*keys, "_event", "sensor_id", "_bucket").agg(
        F.max(F.struct("ts_ps", seq, "x", "y")).alias("p"))
    following = F.lead("_bucket").over(Window.partitionBy(*keys, "_event", "sensor_id").orderBy("_bucket"))
    until = F.coalesce(following, F.max("_bucket").over(Window.partitionBy(*keys)))
    carried = last.withColumn("_until", until).where(~F.col("_event") & (F.col("_until") > F.col("_bucket"))) \
        .select(*keys, "sensor_id", "p.*", "_event",
                F.explode(F.sequence(F.col("_bucket") + 1, F.col("_until"))).alias("_bucket"))
    everything = rows.unionByName(carried, allowMissingColumns=True)
    names = events.columns

    def judge(table: pa.Table) -> pa.Table:
        events = table.filter(table["_event"]).select(names).sort_by(
            [("sensor_id", "ascending"), ("ts_ps", "ascending"), (seq, "ascending")])
        here = [events[c].to_numpy() for c in ("sensor_id", "ts_ps", seq)]
        new = np.ones(events.num_rows, dtype=bool)
        new[1:] = np.any([np.diff(c) != 0 for c in here], axis=0)
        events = events.filter(pa.array(new))
        others = table.filter(pc.invert(table["_event"]))
        sensor, squared = nearest_of(
            *(events[c].to_numpy() for c in ("ts_ps", "x", "y")),
            *(others[c].to_numpy() for c in ("sensor_id", "ts_ps", seq, "x", "y")))
        return events.append_column("near_id", pa.array(sensor, mask=squared < 0)) \
            .append_column("near_mm", pa.array(np.sqrt(squared.clip(min=0)), mask=squared < 0))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in events.schema)
    return everything.groupBy(*keys, "_bucket").applyInArrow(
        judge, schema + ", near_id bigint, near_mm double")


def _samples_of(play: DataFrame, sensors: DataFrame, kinds: list[str], keys: list[str], seq: str) -> DataFrame:
    wanted = broadcast_if_small(sensors.where(F.col("kind").isin(kinds)).select("sensor_id").distinct(),
                                MAX_BROADCAST_SENSORS)
    return play.join(wanted, "sensor_id", "left_semi").select(*keys, "sensor_id", "ts_ps", seq, "x", "y")


def _with_player(rows: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add the ``team`` and ``player`` of the sensor ``near_id``."""
    players = sensors.select(F.col("sensor_id").alias("near_id"), "team", "player")
    return rows.join(broadcast_if_small(players, MAX_BROADCAST_SENSORS), "near_id", "left")


def ball_holders(tracking: DataFrame, sensors: DataFrame, match_periods: DataFrame,
                 max_distance: float = MAX_HOLD_MM, match: str = "match_id", seq: str = "seq") -> DataFrame:
    """Every in-play ball sample with the player who holds the ball.

    The nearest player holds it if at most ``max_distance`` away: ``held`` tells whether anybody
    does, ``team`` and ``player`` who. Returns them with ``match``, ``period``, ``sensor_id`` (of
    the ball), ``ts_ps``, ``seq``, ``x`` and ``y``. Re-sent samples count once.
    """
    keys = [match, "period"]
    play = in_play_samples(with_position(tracking), match_periods)
    near = with_nearest(_samples_of(play, sensors, [BALL_KIND], keys, seq),
                        _samples_of(play, sensors, PLAYER_KINDS, keys, seq), keys, seq)
    held = F.coalesce(F.col("near_mm") <= max_distance, F.lit(False))
    return _with_player(near, sensors).select(
        *keys, "sensor_id", "ts_ps", seq, "x", "y", held.alias("held"),
        F.when(held, F.col("team")).alias("team"), F.when(held, F.col("player")).alias("player"))


def possession_times(holders: DataFrame, match: str = "match_id", seq: str = "seq") -> DataFrame:
    """Per match and player: samples with the ball, touches and time.

    A touch is an unbroken run of samples of one ball that the same player holds. The time from
    a held sample to the ball's next one in the period counts as held.
    """
    # The order of samples is read twice, the search for holders runs once.
    rows = previous_row(materialize(holders), [match, "period", "sensor_id"], ["ts_ps", seq],
                        ["held", "team", "player"], int_div(F.col("ts_ps"), ORDER_BUCKET_PS))
    before = F.coalesce(F.col("prev.held"), F.lit(False))
    goes_on = before & F.col("prev.team").eqNullSafe(F.col("team")) \
        & F.col("prev.player").eqNullSafe(F.col("player"))
    here = F.struct(F.col("held"), F.col("team"), F.col("player"), F.lit(1).alias("sample"),
                    F.when(goes_on, 0).otherwise(1).alias("touch"), F.lit(0).cast("bigint").alias("ps"))
    past = F.struct(before.alias("held"), F.col("prev.team").alias("team"),
                    F.col("prev.player").alias("player"), F.lit(0).alias("sample"),
                    F.lit(0).alias("touch"), (F.col("ts_ps") - F.col("prev.ts_ps")).alias("ps"))
    return rows.select(match, F.explode(F.array(here, past)).alias("p")).where("p.held") \
        .groupBy(match, F.col("p.team").alias("team"), F.col("p.player").alias("player")) \
        .agg(F.sum("p.sample").alias("samples"), F.sum("p.touch").alias("touches"),
             F.sum("p.ps").alias("held_ps"))


def ball_moves(holders: DataFrame, match: str = "match_id", seq: str = "seq") -> DataFrame:
    """How often the ball goes from one player to another, and how far on average.

    A ball moves when the next player to hold it, in the same period, is a different one, however
    long nobody holds it in between. Returns ``match``, ``from_team``, ``from_player``, ``to_team``,
    ``to_player``, ``moves`` and ``mean_length_mm``, the distance between the last place of the ball
    with the one player and its first with the other.
    """
    held = materialize(holders.where("held"))
    rows = previous_row(held, [match, "period", "sensor_id"], ["ts_ps", seq],
                        ["team", "player", "x", "y"], int_div(F.col("ts_ps"), ORDER_BUCKET_PS))
    stays = F.col("prev.team").eqNullSafe(F.col("team")) & F.col("prev.player").eqNullSafe(F.col("player"))
    length = planar_distance(F.col("prev.x"), F.col("prev.y"), F.col("x"), F.col("y"))
    return rows.where(F.col("prev").isNotNull() & ~stays).groupBy(
        match, F.col("prev.team").alias("from_team"), F.col("prev.player").alias("from_player"),
        F.col("team").alias("to_team"), F.col("player").alias("to_player")) \
        .agg(F.count(F.lit(1)).alias("moves"), F.avg(length).alias("mean_length_mm"))


def team_windows(holders: DataFrame, match: str = "match_id") -> DataFrame:
    """Share of held ball samples per team in windows of 5 minutes that start every minute."""
    minute = int_div(F.col("ts_ps"), PS_PER_MS * WINDOW_SLIDE_MS)
    counts = holders.where("held").groupBy(match, minute.alias("minute"), "team") \
        .agg(F.count(F.lit(1)).alias("n"))
    start = F.col("minute") * WINDOW_SLIDE_MS
    windows = counts.withColumn("window_start_ms", F.explode(F.sequence(
        start - (WINDOW_SIZE_MS - WINDOW_SLIDE_MS), start, F.lit(WINDOW_SLIDE_MS).cast("bigint")))) \
        .groupBy(match, "window_start_ms", "team").agg(F.sum("n").alias("samples"))
    total = F.sum("samples").over(Window.partitionBy(match, "window_start_ms"))
    return windows.withColumn("share", F.col("samples") / total)


def exit_defenders(exits: DataFrame, tracking: DataFrame, sensors: DataFrame,
                   match_periods: DataFrame, match: str = "match_id", seq: str = "seq") -> DataFrame:
    """Add to every ball exit the player nearest to the ball: ``team``, ``player`` and
    ``distance_mm``, null if no player has a sample yet.

    ``exits`` carry ``match``, ``period``, ``sensor_id``, ``ts_ps``, ``seq``, ``x`` and ``y``.
    """
    keys = [match, "period"]
    play = in_play_samples(with_position(tracking), match_periods)
    near = with_nearest(exits, _samples_of(play, sensors, PLAYER_KINDS, keys, seq), keys, seq)
    return _with_player(near, sensors).withColumnRenamed("near_mm", "distance_mm").drop("near_id")


def zone_times(samples: DataFrame, zone: Column, zones: list[str], match: str = "match_id",
               seq: str = "seq") -> DataFrame:
    """Time that each ball spends in each of ``zones``, 0 where it never is.

    The time from a sample to the ball's next one in the period counts for the zone of the
    earlier; ``zone`` is null for samples outside all zones.
    """
    rows = previous_row(samples.withColumn("_zone", zone), [match, "period", "sensor_id"],
                        ["ts_ps", seq], ["_zone"], int_div(F.col("ts_ps"), ORDER_BUCKET_PS))
    spent = rows.groupBy(match, "sensor_id", F.col("prev._zone").alias("zone")) \
        .agg(F.sum(F.col("ts_ps") - F.col("prev.ts_ps")).alias("ps"))
    times = spent.groupBy(match, "sensor_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("zone") == name, F.col("ps"))), F.lit(0)).alias(name)
        for name in zones])
    return times.select(match, "sensor_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("zone"), F.col(name).alias("time_ps")) for name in zones])).alias("t")) \
        .select(match, "sensor_id", "t.zone", "t.time_ps")
