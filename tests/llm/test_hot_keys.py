"""Tests that a salted lookup join spreads a hot key across partitions without changing the result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from mastwatch.llm.frames import join_lookup
from tests.conftest import settings
from tests.support import assert_same_rows, make_df

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salted_join_spreads_hot_key_and_matches_unsalted_join(spark, hot):
    skewed_df = spark.range(0, 4000, 1, 4).selectExpr(
        "id", f"IF(id % 2 = 0, {hot}, id) AS key", "map(1, id) AS `odd.name`"
    )
    lookup_df = make_df(
        spark, [(key, f"label {key}") for key in range(100)], "key int, label string"
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        salted_df = join_lookup(skewed_df, col("key"), lookup_df, spread_by=col("id"))
        assert_same_rows(salted_df, join_lookup(skewed_df, col("key"), lookup_df))
        assert (
            salted_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1500
        )
        assert join_lookup(
            skewed_df.limit(0), col("key"), lookup_df, spread_by=col("id")
        ).isEmpty()
