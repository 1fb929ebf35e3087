"""Spark session setup and performance tuning. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which can only be set at Spark startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A report generates more classes than the default codegen cache holds, which would make
    # backfills and streams recompile the same code repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or `spark-submit`.
_FALLBACK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash joins to sort-merge joins when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. `settings` override the library defaults."""
    builder = SparkSession.builder.appName("storekpi")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_if_unset(spark, _FALLBACK_SETTINGS)
    return spark


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which determines how finely to split a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
