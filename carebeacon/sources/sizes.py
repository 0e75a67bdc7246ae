"""Estimate a DataFrame's input size from plan statistics, without running a job."""

from pyspark.sql import DataFrame, SparkSession


def get_input_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each table scan in the plan. Unknown sizes count as very large.

    Spark's estimate for the whole plan is unusable because it multiplies both sides of every join.
    """
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return [scans.apply(index).stats().sizeInBytes() for index in range(scans.size())]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The bytes that `spark.sql.autoBroadcastJoinThreshold` stands for."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within the broadcast threshold."""
    return sum(get_input_sizes(df)) <= get_broadcast_threshold(df.sparkSession)
