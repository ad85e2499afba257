"""Batch statistics of position tracking: steps, distance covered and sliding windows.

Samples carry ``sensor_id``, ``ts_ps`` (picoseconds), ``x``, ``y`` and a match and an
arrival-order column (``match_id`` and ``seq`` for the tracking table; the text jobs
use the file path and line number). Samples of a sensor in a match are ordered by
time, then arrival; a step is the planar distance between consecutive samples.

Sliding windows are built from per-bucket summaries instead of copying each sample
into every window that holds it: each (match, sensor, bucket) is reduced to its
count, first and last time, the steps inside it and the step into it from the
previous sample. A window then combines the few buckets it covers. The bucket width
is the greatest common divisor of window size and slide (one minute by default).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.functions.clock import PS_PER_MINUTE, PS_PER_MS, int_div
from fieldflow.functions.geometry import planar_distance
from fieldflow.operators.sequence import max_before, previous_row

WINDOW_SIZE_MS = 5 * 60 * 1000
WINDOW_SLIDE_MS = 60 * 1000
# Time span of the buckets that split one sensor's samples for ordered operators.
ORDER_BUCKET_PS = PS_PER_MINUTE
# Arrival-number span of the buckets used for running maxima in arrival order.
ARRIVAL_BUCKET = 1 << 16


def with_position(samples: DataFrame) -> DataFrame:
    """Samples that carry both ``x`` and ``y``."""
    return samples.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def with_period(samples: DataFrame, match_periods: DataFrame, outside: str | None = None,
                column: str = "period") -> DataFrame:
    """Add the name of the period of play holding each sample's time.

    Where periods overlap, the one that starts first counts (then the smaller name), so every
    sample gives one row. The register is listed by minute of the clock and joined on the
    minute; this works alike for registers of any size, in batch and in streams.
    """
    spans = match_periods.where(F.col("start_ps") < F.col("end_ps")).select(
        F.explode(F.sequence(int_div(F.col("start_ps"), PS_PER_MINUTE),
                             int_div(F.col("end_ps") - 1, PS_PER_MINUTE))).alias("_minute"),
        F.struct("start_ps", "period", "end_ps").alias("span")) \
        .groupBy("_minute").agg(F.array_sort(F.collect_set("span")).alias("_spans"))
    holding = F.filter("_spans", lambda s: (F.col("ts_ps") >= s["start_ps"]) & (F.col("ts_ps") < s["end_ps"]))
    name = F.get(holding, F.lit(0))["period"]
    return samples.withColumn("_minute", int_div(F.col("ts_ps"), PS_PER_MINUTE)) \
        .join(spans, "_minute", "left") \
        .withColumn(column, F.coalesce(name, F.lit(outside).cast("string"))) \
        .drop("_minute", "_spans")


def in_play_samples(samples: DataFrame, match_periods: DataFrame) -> DataFrame:
    """Samples inside a period of play, tagged with the period's name."""
    # The overall bounds reach the scan as a pushed-down filter.
    first, last = match_periods.agg(F.min("start_ps"), F.max("end_ps")).first()
    bounded = samples.where((F.col("ts_ps") >= F.lit(first)) & (F.col("ts_ps") < F.lit(last)))
    return with_period(bounded, match_periods).where(F.col("period").isNotNull())


def step_distances(samples: DataFrame, keys: list[str], seq: str = "seq") -> DataFrame:
    """Add ``step_mm``: distance from the previous sample of the same keys (NULL first).

    Samples without a position must be removed first.
    """
    prev = previous_row(samples, keys, ["ts_ps", seq], ["x", "y"],
                        int_div(F.col("ts_ps"), ORDER_BUCKET_PS))
    return prev.withColumn("step_mm", planar_distance(F.col("prev.x"), F.col("prev.y"),
                                                      F.col("x"), F.col("y")))


def sensor_step_distances(tracking: DataFrame, match: str = "match_id",
                          seq: str = "seq") -> DataFrame:
    """Each positioned sample with its step from the sensor's previous sample in the match."""
    steps = step_distances(with_position(tracking), [match, "sensor_id"], seq)
    return steps.select(match, "sensor_id", seq, "ts_ps", "step_mm")


def distance_covered(tracking: DataFrame, match_periods: DataFrame,
                     match: str = "match_id", seq: str = "seq") -> DataFrame:
    """Distance each sensor covers in each period (no step across a break)."""
    play = in_play_samples(with_position(tracking), match_periods)
    steps = step_distances(play, [match, "sensor_id", "period"], seq)
    return (steps.groupBy(match, "sensor_id", "period")
            .agg(F.count(F.lit(1)).cast("bigint").alias("samples"),
                 F.coalesce(F.sum("step_mm"), F.lit(0.0)).alias("distance_mm")))


def _window_starts(bucket: Column, width_ms: int, size_ms: int, slide_ms: int) -> Column:
    """Starts (ms) of every window that covers the whole bucket ``bucket``."""
    lo = bucket * F.lit(width_ms) + F.lit(width_ms - size_ms)
    first = F.call_function("div", lo + F.lit(slide_ms - 1), F.lit(slide_ms)) * F.lit(slide_ms)
    last = F.call_function("div", bucket * F.lit(width_ms), F.lit(slide_ms)) * F.lit(slide_ms)
    return F.sequence(first, last, F.lit(slide_ms).cast("bigint"))


def bucket_summaries(play: DataFrame, match: str = "match_id", seq: str = "seq",
                     width_ms: int = WINDOW_SLIDE_MS) -> DataFrame:
    """Per (match, sensor, bucket of ``width_ms``): count, first and last time, the steps
    inside the bucket and the step into it with the bucket of its previous sample."""
    width_ps = width_ms * PS_PER_MS
    prev = previous_row(play, [match, "sensor_id"], ["ts_ps", seq], ["x", "y"],
                        int_div(F.col("ts_ps"), width_ps))
    bucket = int_div(F.col("ts_ps"), width_ps)
    prev_bucket = int_div(F.col("prev.ts_ps"), width_ps)
    step = planar_distance(F.col("prev.x"), F.col("prev.y"), F.col("x"), F.col("y"))
    staged = prev.select(match, "sensor_id", "ts_ps", bucket.alias("bucket"),
                         prev_bucket.alias("prev_bucket"), step.alias("step"))
    entering = F.col("prev_bucket") != F.col("bucket")
    return staged.groupBy(match, "sensor_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts_ps").alias("first_ts_ps"), F.max("ts_ps").alias("last_ts_ps"),
        F.coalesce(F.sum(F.when(~entering, F.col("step"))), F.lit(0.0)).alias("inner"),
        F.max(F.when(entering, F.col("step"))).alias("entry_step"),
        F.max(F.when(entering, F.col("prev_bucket"))).alias("entry_from"),
    )


def movement_windows(tracking: DataFrame, match_periods: DataFrame,
                     match: str = "match_id", seq: str = "seq",
                     size_ms: int = WINDOW_SIZE_MS, slide_ms: int = WINDOW_SLIDE_MS,
                     sensors: list[int] | None = None) -> DataFrame:
    """Per sensor and sliding window of in-play samples: count, first and last time,
    track length (steps with both ends in the window) and mean step.

    ``mean_step`` is the track length over ``samples - 1``, NULL for one sample.
    Windows start at every multiple of ``slide_ms`` and last ``size_ms``.
    """
    width_ms = math.gcd(size_ms, slide_ms)
    samples = with_position(tracking)
    if sensors is not None:
        samples = samples.where(F.col("sensor_id").isin(list(sensors)))
    play = in_play_samples(samples, match_periods).drop("period")
    parts = bucket_summaries(play, match, seq, width_ms)
    spread = parts.withColumn("window_start_ms",
                              F.explode(_window_starts(F.col("bucket"), width_ms, size_ms,
                                                       slide_ms)))
    grouped = spread.groupBy(match, "sensor_id", "window_start_ms").agg(
        F.sum("n").cast("bigint").alias("samples"),
        F.min("first_ts_ps").alias("first_ts_ps"), F.max("last_ts_ps").alias("last_ts_ps"),
        F.array_sort(F.collect_list(F.struct("bucket", "inner", "entry_step", "entry_from")))
        .alias("parts"))
    # Sum the few buckets of a window in bucket order, so equal sample sets always give
    # bit-identical track lengths (ties between windows then resolve by start time).
    start_bucket = F.call_function("div", F.col("window_start_ms"), F.lit(width_ms))
    track = F.aggregate(
        "parts", F.lit(0.0),
        lambda acc, p: acc + p["inner"] + F.when(
            p["entry_from"].isNotNull() & (p["entry_from"] >= start_bucket),
            p["entry_step"]).otherwise(F.lit(0.0)))
    return grouped.select(
        match, "sensor_id", "window_start_ms", "samples", "first_ts_ps", "last_ts_ps",
        track.alias("track_mm"),
        F.when(F.col("samples") > 1, track / (F.col("samples") - 1)).alias("mean_step"))


def running_best_window(windows: DataFrame, keys: list[str]) -> DataFrame:
    """For each window in start order, the best window so far within ``keys``.

    The best is the greatest non-NULL mean step, the earliest start on ties; its
    first and last sample times and mean are NULL until some mean exists.
    """
    candidate = F.when(F.col("mean_step").isNotNull(), F.struct(
        F.col("mean_step").alias("mean"), (-F.col("window_start_ms")).alias("neg_start"),
        F.col("first_ts_ps").alias("first"), F.col("last_ts_ps").alias("last")))
    so_far = (Window.partitionBy(*keys).orderBy("window_start_ms")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = windows.withColumn("_best", F.max(candidate).over(so_far))
    return best.select(*keys, "window_start_ms",
                       F.col("_best.first").alias("first_ts_ps"),
                       F.col("_best.last").alias("last_ts_ps"),
                       F.col("_best.mean").alias("mean_step"))


def highest_avg_movement(tracking: DataFrame, match_periods: DataFrame, sensor: int = 16,
                         match: str = "match_id", seq: str = "seq") -> DataFrame:
    """Running best sliding-window mean step of one sensor, one row per window."""
    windows = movement_windows(tracking, match_periods, match, seq, sensors=[sensor])
    return running_best_window(windows, [match])


def best_window_per_sensor(tracking: DataFrame, match_periods: DataFrame,
                           match: str = "match_id", seq: str = "seq") -> DataFrame:
    """For every sensor in every match, its window with the greatest mean step."""
    windows = movement_windows(tracking, match_periods, match, seq)
    best = F.max(F.when(F.col("mean_step").isNotNull(), F.struct(
        F.col("mean_step").alias("mean"), (-F.col("window_start_ms")).alias("neg_start"),
        F.col("window_start_ms").alias("start"), F.col("first_ts_ps").alias("first"),
        F.col("last_ts_ps").alias("last"))))
    return (windows.groupBy(match, "sensor_id").agg(best.alias("b"))
            .where(F.col("b").isNotNull())
            .select(match, "sensor_id", F.col("b.start").alias("window_start_ms"),
                    F.col("b.first").alias("first_ts_ps"), F.col("b.last").alias("last_ts_ps"),
                    F.col("b.mean").alias("mean_step")))


# Speed bands as (name, lower bound in metres per second): the common football
# intensity thresholds of 7.2, 14.4, 19.8 and 25.2 km/h.
SPEED_BANDS = [("walk", 0.0), ("jog", 2.0), ("run", 4.0), ("high_speed", 5.5), ("sprint", 7.0)]


def speed_profile(tracking: DataFrame, match_periods: DataFrame, match: str = "match_id",
                  seq: str = "seq") -> DataFrame:
    """Per sensor and period of play: steps, distance and time in each speed band.

    A step runs between consecutive positioned samples of the same half; its speed is
    its length over the time between the samples. Steps between samples with equal
    times have no speed and are left out.
    """
    play = in_play_samples(with_position(tracking), match_periods)
    steps = step_distances(play, [match, "sensor_id", "period"], seq)
    dt_ps = F.col("ts_ps") - F.col("prev.ts_ps")
    timed = steps.where(dt_ps > 0).select(
        match, "sensor_id", "period", "step_mm", dt_ps.alias("dt_ps"),
        (F.col("step_mm") * F.lit(1e9) / dt_ps).alias("speed"))
    band = None
    for name, low in reversed(SPEED_BANDS):
        cond = F.col("speed") >= F.lit(low)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (timed.groupBy(match, "sensor_id", "period", band.alias("band"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("steps"),
                 F.sum("step_mm").alias("distance_mm"),
                 (F.sum("dt_ps") / F.lit(1e12)).alias("seconds")))


# --- validation --------------------------------------------------------------------

def tracking_duplicates(tracking: DataFrame) -> DataFrame:
    """Samples sent more than once (same arrival number), with their number of copies."""
    return (tracking.groupBy("seq", "match_id", "sensor_id", "ts_ps")
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
            .where(F.col("copies") > 1))


def tracking_dedup(tracking: DataFrame) -> DataFrame:
    """One row per arrival number; re-sent copies removed."""
    return tracking.dropDuplicates(["seq"])


def unknown_sensor_samples(tracking: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per match and unregistered sensor: samples and first and last time.

    Samples are aggregated per (match, sensor) before the register is consulted, so
    the anti-join sees one row per pair.
    """
    per_sensor = tracking.groupBy("match_id", "sensor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.min("ts_ps").alias("first_ts_ps"), F.max("ts_ps").alias("last_ts_ps"))
    return per_sensor.join(sensors.select("sensor_id"), "sensor_id", "left_anti") \
        .select("match_id", "sensor_id", "samples", "first_ts_ps", "last_ts_ps")


def match_coverage(tracking: DataFrame, match_periods: DataFrame) -> DataFrame:
    """Per match and phase (period name or ``outside``): samples, distinct sensors,
    samples without position and time span."""
    tagged = with_period(tracking, match_periods, outside="outside", column="phase")
    return tagged.groupBy("match_id", "phase").agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.countDistinct("sensor_id").cast("bigint").alias("sensors"),
        F.count_if(F.col("x").isNull() | F.col("y").isNull()).cast("bigint").alias("no_position"),
        F.min("ts_ps").alias("first_ts_ps"), F.max("ts_ps").alias("last_ts_ps"))


def late_samples(tracking: DataFrame, min_late_ps: int = 10 ** 12) -> DataFrame:
    """Samples whose time lies at least ``min_late_ps`` before the latest time already
    seen in their match (rows of smaller arrival number)."""
    seen = max_before(tracking.select("match_id", "seq", "sensor_id", "ts_ps"), ["match_id"],
                      "seq", "ts_ps", int_div(F.col("seq"), ARRIVAL_BUCKET), "seen_ps")
    late = seen.withColumn("lateness_ps", F.col("seen_ps") - F.col("ts_ps"))
    return late.where(F.col("lateness_ps") >= F.lit(min_late_ps)) \
        .select("match_id", "seq", "sensor_id", "ts_ps", "lateness_ps")

