"""Starting the sensor stream jobs: sources, sinks and checkpoints.

Every job writes through a file sink with its own checkpoint folder, which makes
output exactly-once: a job stopped at any point and started again with the same
checkpoint neither loses nor repeats rows. Replays of a bounded input use the
``availableNow`` trigger; live feeds pass a processing-time interval instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldflow.schemas import RAW_LINE
from fieldflow.sources.sensors import sample_quarantine, scan_samples
from fieldflow.streaming import movement, possession, zones


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store, which the stateful processors require.

    Queries record their state store in their checkpoint, so this applies to queries
    started from here on; a restart of an existing query keeps what it started with.
    """
    if spark.conf.get(_PROVIDER_KEY, None) != ROCKSDB_PROVIDER:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    if spark.conf.get(_CHANGELOG_KEY, None) is None:
        spark.conf.set(_CHANGELOG_KEY, "true")


def start(df: DataFrame, output_dir: str, checkpoint_dir: str, fmt: str = "parquet",
          every: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to files in ``output_dir`` (``parquet`` or headerless ``csv``).

    ``every`` is a processing-time trigger interval such as ``"10 seconds"``; without
    it the job processes what is available and stops.
    """
    use_rocksdb_state(df.sparkSession)
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    if fmt == "csv":
        writer = (writer.option("header", "false").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_movement_windows(samples: DataFrame, match_periods: DataFrame, output_dir: str,
                           checkpoint_dir: str, delay: str = "0 seconds",
                           every: str | None = None) -> StreamingQuery:
    """Closed sliding-window movement summaries of every sensor, appended to a table."""
    return start(movement.movement_windows_stream(samples, match_periods, delay),
                 output_dir, checkpoint_dir, "parquet", every)


def start_highest_avg_movement(samples: DataFrame, match_periods: DataFrame, output_dir: str,
                               checkpoint_dir: str, sensor: int = 16,
                               delay: str = "0 seconds", every: str | None = None) -> StreamingQuery:
    """Running best window of one sensor, appended as CSV rows as windows close."""
    return start(movement.highest_avg_movement_stream(samples, match_periods, sensor, delay),
                 output_dir, checkpoint_dir, "csv", every)


def start_averted_goals(samples: DataFrame, sensors: DataFrame, pitch_areas: DataFrame,
                        match_periods: DataFrame, output_dir: str, checkpoint_dir: str,
                        delay: str = "0 seconds", every: str | None = None) -> StreamingQuery:
    """Numbered non-goal ball exits, appended as CSV rows."""
    return start(zones.averted_goals_stream(samples, sensors, pitch_areas, match_periods, delay),
                 output_dir, checkpoint_dir, "csv", every)


def start_team_possession(samples: DataFrame, sensors: DataFrame, match_periods: DataFrame,
                          output_dir: str, checkpoint_dir: str, delay: str = "0 seconds",
                          every: str | None = None) -> StreamingQuery:
    """Each team's share of possession in sliding windows, appended to a table."""
    return start(possession.team_possession_stream(samples, sensors, match_periods, delay=delay),
                 output_dir, checkpoint_dir, "parquet", every)


def start_zone_exit_counter(exits: DataFrame, output_dir: str, checkpoint_dir: str,
                            every: str | None = None) -> StreamingQuery:
    """Running exit counts per match and zone, one row per arriving exit event."""
    return start(zones.zone_exit_counter_stream(exits), output_dir, checkpoint_dir,
                 "parquet", every)


def start_match_statistics(samples: DataFrame, sensors: DataFrame, pitch_areas: DataFrame,
                           match_periods: DataFrame, output_root: str, checkpoint_root: str,
                           sensor: int = 16, delay: str = "0 seconds",
                           every: str | None = None) -> list[StreamingQuery]:
    """Run the player movement and the averted-goal statistics over one sample stream.

    Results go to ``<output_root>/highest_avg_movement`` and
    ``<output_root>/averted_goals``, each with its own checkpoint.
    """
    return [
        start_highest_avg_movement(samples, match_periods, f"{output_root}/highest_avg_movement",
                                   f"{checkpoint_root}/highest_avg_movement", sensor, delay,
                                   every),
        start_averted_goals(samples, sensors, pitch_areas, match_periods,
                            f"{output_root}/averted_goals", f"{checkpoint_root}/averted_goals",
                            delay, every),
    ]


def line_file_stream(spark: SparkSession, landing_dir: str,
                     files_per_batch: int | None = 1) -> DataFrame:
    """Landed recording files of ``(path, line_no, line)`` rows, whole files per batch,
    in order of arrival."""
    reader = spark.readStream.schema(RAW_LINE).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def start_sensor_file_ingest(spark: SparkSession, landing_dir: str, target_dir: str,
                             quarantine_dir: str, checkpoint_root: str,
                             files_per_batch: int | None = 1,
                             every: str | None = None) -> list[StreamingQuery]:
    """Parse newly landed recording files into a typed sample table and a quarantine.

    Each sink's checkpoint records the files already taken, so a restarted job skips
    them and every good line lands in the target exactly once.
    """
    lines = line_file_stream(spark, landing_dir, files_per_batch)
    return [
        start(scan_samples(lines), target_dir, f"{checkpoint_root}/samples", "parquet", every),
        start(sample_quarantine(lines), quarantine_dir, f"{checkpoint_root}/quarantine",
              "parquet", every),
    ]
