"""Skew-resistant joins and running aggregates for data with hot keys."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.calendar import time_literal
from candlemill.session import checkpoint_to_shared_dir, get_task_count

NUM_JOIN_SALTS = 256
RANGES_PER_TASK = 4
BROADCAST_SETTING = "spark.candlemill.broadcastRows"
BROADCAST_ROWS = 500_000
HOT_KEY_SETTING = "spark.candlemill.hotKeyRows"
HOT_KEY_ROWS = 50_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it is within the row limit; otherwise joins shuffle it."""
    df = checkpoint_to_shared_dir(df)
    return F.broadcast(df) if df.count() <= broadcast_rows(df.sparkSession) else df


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left join to a lookup table with few rows per key, salting ``df`` to spread each key across tasks.

    A lookup row is replicated only for the salts in use, so never more often than it appears in the output.
    """
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(row_id), F.lit(NUM_JOIN_SALTS)))
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], "left").drop(
        "salt"
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left join to a materialized, narrow table with one row per key: broadcast if it is small, salted otherwise."""
    if lookup_df.count() <= broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_left_join(df, lookup_df, keys, row_id)


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_ROWS)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count a key must exceed to be worth splitting."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def detect_hot_keys(df: DataFrame, key: str, *subkeys: Column | str) -> Column | None:
    """Return a predicate matching hot keys, or ``None`` if there are none.

    A key is hot if one of its groups exceeds both the hot key threshold and the average rows per task,
    so there are fewer hot keys than tasks. ``df`` may be any cheap superset of the rows to be processed.
    """
    num_tasks = get_task_count(df.sparkSession)
    min_rows = get_hot_key_threshold(df.sparkSession)
    group_sizes_df = (
        df.filter(F.isnotnull(key))
        .groupBy(key, *subkeys)
        .agg(F.count("*").alias("size"))
    )
    largest_groups = (
        group_sizes_df.filter(F.col("size") > min_rows)
        .orderBy(F.desc("size"))
        .take(num_tasks)
    )
    rows_per_task = df.count() / num_tasks if largest_groups else 0
    hot_keys = {group[key] for group in largest_groups if group["size"] > rows_per_task}
    if not hot_keys:
        return None
    return F.col(key).isin(
        [
            time_literal(value) if isinstance(value, datetime) else value
            for value in hot_keys
        ]
    )


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of ``value`` from the start of a group through the current row, including ties.

    ``backward`` accumulates from the end of the group instead. ``exclusive`` excludes the current row and
    requires an ordering without ties.
    """

    function: Literal["sum", "min", "max"]
    value: Column
    backward: bool = False
    exclusive: bool = False

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a plain window expression."""
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.backward else F.asc, order_by)
        )
        if self.exclusive:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.call_function(self.function, self.value).over(window)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge the partial aggregates of two adjacent ranges, either of which may be empty (null)."""
        if self.function == "sum":
            return F.coalesce(left + right, left, right)
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    is_hot: Column | None,
) -> DataFrame:
    """Add running aggregates per key. Keys from :func:`detect_hot_keys` are range-partitioned; others use a window."""
    columns = {name: agg.over(keys, order_by) for name, agg in aggregates.items()}
    if is_hot is None:
        return df.withColumns(columns)
    non_hot_df = df.filter(~is_hot).withColumns(columns)
    return non_hot_df.unionByName(
        with_range_partitioned_aggregates(df.filter(is_hot), keys, order_by, aggregates)
    )


def with_range_partitioned_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to a bounded number of arbitrarily large groups.

    Rows are range-partitioned by key and sort order. Each partition computes a local window and merges in the
    totals of the preceding partitions. Boundaries are sampled, so the split is checkpointed before two plans read it.
    """
    repartitioned_df = df.repartitionByRange(
        RANGES_PER_TASK * get_task_count(df.sparkSession), *keys, *order_by
    )
    checkpointed_df = checkpoint_to_shared_dir(
        repartitioned_df.withColumn("piece", F.spark_partition_id())
    )
    partition_keys = [*keys, "piece"]

    partition_totals_df = checkpointed_df.groupBy(*partition_keys).agg(
        *(
            F.call_function(agg.function, agg.value).alias(name)
            for name, agg in aggregates.items()
        )
    )
    prefix_columns = {
        f"{name}_ahead": agg._replace(value=F.col(name), exclusive=True).over(
            keys, ["piece"]
        )
        for name, agg in aggregates.items()
    }
    # Only groups that span partitions need prefix totals: at most two rows per boundary, regardless of data size.
    prefix_totals_df = (
        partition_totals_df.coalesce(1)
        .withColumns(
            {**prefix_columns, "pieces": F.count("*").over(Window.partitionBy(*keys))}
        )
        .filter(F.col("pieces") > 1)
        .select(*partition_keys, *prefix_columns)
    )
    return (
        checkpointed_df.withColumns(
            {
                name: agg.over(partition_keys, order_by)
                for name, agg in aggregates.items()
            }
        )
        .join(F.broadcast(prefix_totals_df), partition_keys, "left")
        .withColumns(
            {
                name: agg.combine(F.col(f"{name}_ahead"), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop("piece", *prefix_columns)
    )


def running_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a group. Requires an ordering without ties."""
    return RunningAggregate("sum", F.lit(1))
