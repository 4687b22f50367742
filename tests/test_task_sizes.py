"""Tests that indicator computation scales to more bars by adding tasks rather than increasing task size."""

import pytest
from candlemill.operators.indicators import with_chart_indicators
from candlemill.session import TASK_SIZE_SETTINGS

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(autouse=True)
def no_sizes_chosen(spark):
    for key in TASK_SIZE_SETTINGS:
        spark.conf.unset(key)


def large_bars_df(spark):
    """Return about 40 MB of bars (shuffle size), which Spark's default advisory size would coalesce into one task."""
    time_expr = "cast(timestamp_seconds(id) AS timestamp_ntz) AS bar_time"
    value_exprs = "1 + rand(0) AS close_price", "xxhash64(id) AS volume"
    return spark.range(1_500_000).selectExpr(
        "string(id % 1000) AS ticker", time_expr, *value_exprs
    )


@pytest.mark.parametrize(
    ("chosen", "tasks"), [({}, 4), ({ADVISORY_PARTITION_SIZE_KEY: "1g"}, 1)]
)
def test_large_partitions_are_coalesced_only_when_configured(
    spark, configure, chosen, tasks
):
    configure(
        {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false", **chosen}
    )
    assert with_chart_indicators(large_bars_df(spark)).rdd.getNumPartitions() == tasks
