"""Live share of possession per team in sliding windows, for any number of matches at once.

The samples of each closed minute (:mod:`fieldflow.streaming.clock`) are judged as in the batch
job (:mod:`fieldflow.operators.possession`): the state of a match holds where every player stood
last and the held samples of the minutes that open windows cover.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.operators.possession import MAX_HOLD_MM, PLAYER_KINDS, nearest_of
from fieldflow.operators.small import collect_small
from fieldflow.operators.tracking import WINDOW_SIZE_MS, WINDOW_SLIDE_MS, with_period
from fieldflow.operators.zones import BALL_KIND, MAX_BROADCAST_SENSORS
from fieldflow.streaming.clock import MinuteProcessor, by_match, closed_windows
from fieldflow.streaming.common import is_end_of_input

TEAM_OUTPUT = "match_id BIGINT, window_start_ms BIGINT, team STRING, samples BIGINT, share DOUBLE"
COVERED = WINDOW_SIZE_MS // WINDOW_SLIDE_MS


class TeamPossession(MinuteProcessor):
    """Per match: held ball samples of each team, written as windows close."""

    # ``span`` is a number that tells one period of play from another.
    columns = ["sensor_id", "ts_ps", "seq", "x", "y", "span", "ball"]

    def __init__(self, delay: str, teams: dict[int, str | None], max_distance: float):
        super().__init__(delay)
        self.teams = teams
        self.max_distance = max_distance

    def close_minute(self, match: int, memory: dict, minute: int, samples: np.ndarray
                     ) -> Iterator[pd.DataFrame]:
        # Samples that were sent again are equal neighbours.
        samples = samples[np.append(True, np.any(np.diff(samples[:, :3], axis=0) != 0, axis=1))]
        stood = memory.setdefault("stood", {})
        held = {}
        for span in np.unique(samples[:, 5]):
            rows = samples[samples[:, 5] == span]
            events, players = rows[rows[:, 6] == 1], rows[rows[:, 6] == 0]
            before = [[int(s), *at] for s, at in stood.items() if at[4] == int(span)]
            standing = np.concatenate([np.array(before, dtype=np.int64).reshape(-1, 6), players[:, :6]])
            sensor, squared = nearest_of(events[:, 1], events[:, 3], events[:, 4], *standing.T[:5])
            holds = (squared >= 0) & (np.sqrt(squared.clip(min=0)) <= self.max_distance)
            for name, n in zip(*np.unique(sensor[holds], return_counts=True), strict=True):
                team = json.dumps(self.teams[int(name)])
                held[team] = held.get(team, 0) + int(n)
        # Rows are in order, so each sensor's last one stays; the later period counts.
        players = samples[samples[:, 6] == 0]
        for row in players[np.append(np.diff(players[:, 0]) != 0, True)[:len(players)]].tolist():
            stood[str(row[0])] = row[1:6]
        if held:
            memory.setdefault("held", {})[str(minute)] = held
        return iter(())

    def pass_time(self, match: int, memory: dict, before: int, open_from: int | None
                  ) -> Iterator[pd.DataFrame]:
        minutes = memory.get("held", {})
        out = []
        for start in closed_windows(set(map(int, minutes)), COVERED, before, open_from):
            counts = pd.DataFrame([minutes[str(m)] for m in range(start, start + COVERED)
                                   if str(m) in minutes]).sum()
            out += [(match, start * WINDOW_SLIDE_MS, json.loads(team), int(n), float(n / counts.sum()))
                    for team, n in counts.items()]
        for m in [m for m in minutes if open_from is not None and int(m) + COVERED <= open_from]:
            del minutes[m]
        if out:
            yield pd.DataFrame(out, columns=["match_id", "window_start_ms", "team", "samples", "share"])


def team_possession_stream(samples: DataFrame, sensors: DataFrame, match_periods: DataFrame,
                           max_distance: float = MAX_HOLD_MM, delay: str = "0 seconds") -> DataFrame:
    """Held ball samples and their share per team in 5-minute windows that start every minute.

    ``samples`` is a stream in the tracking layout. Each window of a match is written once, after
    the match's own clock has passed its end by ``delay``.
    """
    players = collect_small(sensors.where(F.col("kind").isin(PLAYER_KINDS)).select("sensor_id", "team"),
                            MAX_BROADCAST_SENSORS, "sensors of players")
    roles = sensors.where(F.col("kind").isin([BALL_KIND, *PLAYER_KINDS])) \
        .select("sensor_id", (F.col("kind") == BALL_KIND).cast("int").alias("ball")).distinct()
    wanted = F.col("ball").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull() \
        & F.col("period").isNotNull()
    kept = with_period(samples, match_periods).join(roles, "sensor_id", "left") \
        .where(wanted | is_end_of_input()) \
        .withColumn("span", F.xxhash64("period")).withColumn("ball", F.coalesce("ball", F.lit(0)))
    return by_match(kept, TeamPossession(delay, {r.sensor_id: r.team for r in players}, max_distance),
                    TEAM_OUTPUT)
