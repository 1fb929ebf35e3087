"""Size checks applied before broadcasting a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Well above the on-disk size of a manually maintained lookup table, but still safe to broadcast.
_SMALL_TABLE_MAX_BYTES = 4 << 20


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether a frame that grows with the data is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a fixed-size lookup table if it is within the size limit."""
    return broadcast(df) if _estimate_size_bytes(df) <= _SMALL_TABLE_MAX_BYTES else df


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, based on file sizes. PySpark has no public API for this."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
