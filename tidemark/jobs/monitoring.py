"""Jobs over ``reading_lines`` that watch keys and devices, and mend results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import publish
from tidemark.jobs.readings import ingest_readings, late_data_windows, readings_frame, seq_bucketing, watermarked_frame
from tidemark.operators import clocks, devices, holding, revisions, silence, spikes
from tidemark.operators.funnel import funnel
from tidemark.operators.windows import WINDOW_COLUMNS
from tidemark.sources.sink import new_output_path
from tidemark.sources.tables import read_table
from tidemark.streaming.quarantine import Quarantine
from tidemark.streaming.repair import RepairedWindows


def silence_alerts(spark: SparkSession, tables: str, timeout: int = 3600) -> DataFrame:
    """Alerts for keys that fall silent for more than ``timeout`` seconds of
    event time while others report, with the readings that raise and clear them."""
    alerts = silence.silence_alerts(readings_frame(spark, tables), timeout, seq_bucketing(spark, tables))
    return publish(alerts, "silence_alerts")


def value_spikes(spark: SparkSession, tables: str, least_earlier: int = 30, limit: float = 3) -> DataFrame:
    """Readings more than ``limit`` standard deviations from what their key has
    reported so far."""
    found = spikes.value_spikes(readings_frame(spark, tables), least_earlier, limit, seq_bucketing(spark, tables))
    return publish(found, "value_spikes")


def device_readings_joined(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading with the value that each other measure of its device had then."""
    return publish(devices.join_measures(readings_frame(spark, tables)), "device_readings_joined")


def late_data_repair(spark: SparkSession, tables: str, size: int = 10, delay: int = 0) -> DataFrame:
    """Tumbling windows as first emitted, completed by the readings that came late."""
    results = late_data_windows(spark, tables, size, delay)
    repaired = RepairedWindows(spark, new_output_path(spark, "late_data_repair"), size)
    repaired.store(results.where("kind = 'window'").select(*WINDOW_COLUMNS))
    repaired.repair(results.where("kind = 'late'"))
    return repaired.table()


def fast_clock_keys(spark: SparkSession, tables: str, size: int = 10, delay: int = 3) -> DataFrame:
    """Keys whose times run ahead so far that readings of other keys become late."""
    found = clocks.fast_clock_keys(readings_frame(spark, tables), size, delay, seq_bucketing(spark, tables))
    return publish(found, "fast_clock_keys")


def time_weighted_hourly_average(spark: SparkSession, tables: str, longest_hold: int = 3600) -> DataFrame:
    """Hourly averages of each key, every value weighted by the seconds it held."""
    return publish(holding.hourly_average(readings_frame(spark, tables), longest_hold), "time_weighted_hourly_average")


def window_revisions(spark: SparkSession, tables: str, size: int = 10, delay: int = 3, allowed_lateness: int = 60) -> DataFrame:
    """Tumbling windows as first emitted, and corrected by each late reading that
    is still accepted. Refused readings go to a table of their own."""
    results, refused = revisions.window_revisions(watermarked_frame(spark, tables), size, delay, allowed_lateness)
    publish(refused, "window_revisions_refused")
    return publish(results.select(*revisions.REVISION_COLUMNS), "window_revisions")


def quarantine_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Readings recovered from rejected lines by mending known, harmless faults."""
    typed, rejects = ingest_readings(spark, tables)
    quarantine = Quarantine(spark, new_output_path(spark, "quarantine_replay"), typed.table)
    quarantine.store(rejects.table)
    quarantine.replay()
    return quarantine.recovered()


def user_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """How far each user gets from view over click to purchase within a day, and how fast."""
    return publish(funnel(read_table(spark, tables, "events")), "user_funnel")
