"""Streaming penalty-area exits and their running counts.

The ball samples of a match are worked on minute by minute, as the match's own clock closes
them (:mod:`fieldflow.streaming.clock`). The processor keeps, per ball, the two zone flags and,
per zone, the count of exits so far, so flags persist across minutes, breaks and restarts. It
applies the flag rules of :mod:`fieldflow.operators.zones` (two ordered passes, vectorised with
numpy) and numbers the exits in (time, ball, arrival) order, as the batch job does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fieldflow.functions.geometry import in_area, in_goal, load_areas
from fieldflow.operators.tracking import with_period
from fieldflow.operators.zones import BALL_KIND
from fieldflow.streaming.clock import MinuteProcessor, by_match
from fieldflow.streaming.common import is_end_of_input

EXIT_OUTPUT = ("match_id BIGINT, zone STRING, running_count BIGINT, sensor_id BIGINT, "
               "ts_ps BIGINT")
COUNT_OUTPUT = "match_id BIGINT, zone STRING, running_count BIGINT"


def zone_flag_exits(in1: np.ndarray, in2: np.ndarray, flag1: bool, flag2: bool):
    """Apply the four flag rules to one ball's ordered samples.

    Returns (exit1, exit2, flag1, flag2): boolean masks of the samples that clear the
    first or second zone's flag, and the flags after the last sample.
    """
    prev1 = np.concatenate(([flag1], in1[:-1]))
    changed1 = in1 != prev1
    exit1 = changed1 & ~in1
    rest = np.flatnonzero(~changed1)
    exit2 = np.zeros(len(in1), dtype=bool)
    if len(rest):
        sub = in2[rest]
        prev2 = np.concatenate(([flag2], sub[:-1]))
        exit2[rest] = (sub != prev2) & ~sub
        flag2 = bool(sub[-1])
    if len(in1):
        flag1 = bool(in1[-1])
    return exit1, exit2, flag1, flag2


class AvertedGoalCounter(MinuteProcessor):
    """Per match: zone flags per ball and exit counts per zone; emits non-goal exits.

    Samples carry ``place``: 1 in the first area, 2 in its goal, 4 and 8 for the second.
    """

    columns = ["sensor_id", "ts_ps", "seq", "place"]

    def __init__(self, delay: str, zone_names: tuple[str, str]):
        super().__init__(delay)
        self.zone_names = zone_names

    def close_minute(self, match: int, memory: dict, minute: int, samples: np.ndarray
                     ) -> Iterator[pd.DataFrame]:
        exits = ([], [])
        for rows in np.split(samples, np.flatnonzero(np.diff(samples[:, 0])) + 1):
            ball = f"ball {rows[0, 0]}"
            *masks, f1, f2 = zone_flag_exits(rows[:, 3] & 1 > 0, rows[:, 3] & 4 > 0,
                                             *memory.get(ball, (False, False)))
            memory[ball] = [bool(f1), bool(f2)]
            for found, mask, goal in zip(exits, masks, (2, 8), strict=True):
                found.append(rows[mask & (rows[:, 3] & goal == 0)])
        for zone, found in zip(self.zone_names, exits, strict=True):
            found = np.concatenate(found)
            if not len(found):
                continue
            found = found[np.lexsort((found[:, 2], found[:, 0], found[:, 1]))]
            start = memory.get(f"zone {zone}", 0)
            memory[f"zone {zone}"] = start + len(found)
            yield pd.DataFrame({"match_id": match, "zone": zone,
                                "running_count": np.arange(start + 1, start + 1 + len(found)),
                                "sensor_id": found[:, 0], "ts_ps": found[:, 1]})


def averted_goals_stream(samples: DataFrame, sensors: DataFrame, pitch_areas: DataFrame,
                         match_periods: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Non-goal ball exits with their running count per match and zone, as a stream."""
    areas = load_areas(pitch_areas)
    if len(areas) != 2:
        raise ValueError("zone exits need exactly two areas")
    balls = sensors.where(F.col("kind") == BALL_KIND).select("sensor_id").distinct() \
        .withColumn("_ball", F.lit(True))
    wanted = F.col("_ball") & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("period").isNotNull()
    kept = with_period(samples, match_periods).join(balls, "sensor_id", "left") \
        .where(F.coalesce(wanted, F.lit(False)) | is_end_of_input())
    place = F.lit(0)
    for k, condition in enumerate(f(area) for area in areas for f in (in_area, in_goal)):
        place = place + F.when(condition, 1 << k).otherwise(0)
    return by_match(kept.withColumn("place", place),
                    AvertedGoalCounter(delay, (areas[0].name, areas[1].name)), EXIT_OUTPUT)


class ExitCounter(StatefulProcessor):
    """Per (match, zone): the number of exit events so far; one output row per event."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n BIGINT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(
            ["ts_ps", "sensor_id"], kind="mergesort")
        start = self.count.get()[0] if self.count.exists() else 0
        n = len(batch)
        self.count.update((int(start + n),))
        yield pd.DataFrame({"match_id": np.full(n, int(key[0]), dtype="int64"),
                            "zone": [key[1]] * n,
                            "running_count": np.arange(start + 1, start + 1 + n, dtype="int64")})

    def close(self) -> None:
        pass


def zone_exit_counter_stream(exits: DataFrame) -> DataFrame:
    """Running count per (match, zone) of a stream of exit events
    ``(match_id, zone, sensor_id, ts_ps)``: one row per event, no value skipped."""
    return exits.select("match_id", "zone", "sensor_id", "ts_ps") \
        .groupBy("match_id", "zone").transformWithStateInPandas(
            ExitCounter(), COUNT_OUTPUT, "Append", "None")
