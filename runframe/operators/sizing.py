"""Broadcast and repartitioning decisions based on Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame

# Minimum split size that Spark uses for a scan.
_MIN_SPLIT_BYTES = 4 * 2**20


def estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_in_broadcast(rows: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use all cores. Call before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(rows) < parallelism * _MIN_SPLIT_BYTES
    return rows.repartition(parallelism) if is_small else rows
