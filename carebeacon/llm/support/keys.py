"""Helpers for joining results back to a corpus while minimizing shuffles of document text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from carebeacon.llm.support.batches import text_or_empty

# With one or two 64-bit values per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def row_key() -> Column:
    """Return a document join key that also works when `doc_id` is null or shared by different texts."""
    return struct(col("doc_id"), xxhash64(text_or_empty("text")).alias("text_hash"))


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `MAX_BROADCAST_KEYS` rows.

    Larger inputs are returned unchanged for a shuffle join. This triggers a count, so pass a
    DataFrame that is cheap to evaluate twice, such as a scratch table.
    """
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def filter_by_key(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose `key` is (`left_semi`) or is not (`left_anti`) in the one-column `keys_df`."""
    key_col = unique_column_name(df, "key")
    return df.join(broadcast_if_small(keys_df.toDF(key_col)), key == col(key_col), how)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
