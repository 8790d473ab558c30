"""Test that a salted join matches a regular join and distributes hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.operators.busy_keys import BusyKeys


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_keys_without_adaptive_execution(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    row_id = F.col("id")
    join_key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    left_df = session.range(0, 3000, 1, 2).withColumn("key", join_key)
    right_df = session.range(0, 200, 1, 1).select(
        (row_id % 100).alias("key"), row_id.alias("value")
    )
    joined_df = BusyKeys.of(left_df, "key").join(
        left_df, right_df, ["key"], row_id, how
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = left_df.join(right_df, "key", how).collect()
    assert Counter(row[:-1] for row in actual) == Counter(map(tuple, expected))
    for hot_key in {0, None} & {row.key for row in actual}:
        rows_per_partition = Counter(row.task for row in actual if row.key == hot_key)
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2
