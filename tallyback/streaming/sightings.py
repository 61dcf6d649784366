"""Skew-tolerant streaming deduplication for rows with any number of duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tallyback.functions.text import quoted


def emit_first_occurrences(stream_df: DataFrame, *key_sets: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines them
    before the shuffle. The state holds the timestamps of the first and last batch containing the key,
    which are equal only while the key is new. Spark reuses the original timestamp for a replayed batch.

    Multiple key sets are deduplicated independently, with columns from the other sets left null.
    """
    grouping_sets = [[quoted(name) for name in keys] for keys in key_sets]
    columns = dict.fromkeys(name for keys in grouping_sets for name in keys)
    timestamped = stream_df.withColumn("_batch_time", current_timestamp())
    grouped = (
        timestamped.groupingSets(grouping_sets, *columns)
        if len(grouping_sets) > 1
        else timestamped.groupBy(*columns)
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")
