"""Compute positions in a global ordering without moving all rows into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.skew import (
    RunningAggregate,
    with_range_partitioned_aggregates,
)
from candlemill.sources.stores import materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each value over the preceding rows with the same partition key. Tie order is arbitrary.

    A materialized row id breaks ties, so even a long run of equal rows is distributed across many tasks.
    """
    indexed_df = materialize(
        df.withColumn("serial", F.monotonically_increasing_id()), "unordered"
    )
    aggregates = {
        name: RunningAggregate("sum", value, exclusive=True)
        for name, value in values.items()
    }
    summed_df = with_range_partitioned_aggregates(
        indexed_df, partition_by, [*order_by, "serial"], aggregates
    )
    return summed_df.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in values}
    ).drop("serial")


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Column,
    max_boundaries: int,
) -> DataFrame:
    """Add the number of ascending ``boundaries`` at or below ``value`` (0 for null), via unrolled binary search."""
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = index + (1 << bit)
        df = df.withColumn(
            output_col,
            F.when(F.get(boundaries, candidate - 1) <= value, candidate).otherwise(
                index
            ),
        )
    return df
