"""Pairwise comparison of two DataFrames per join key, computed as matrix tiles of bounded size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.operators.arrays import arrow_schema
from candlemill.operators.skew import broadcast_if_small
from candlemill.session import get_task_count


class JoinSide(NamedTuple):
    """One join input: materialized rows (they are read twice), their unique key, and the approximate rows per tile."""

    rows: DataFrame
    identity: Sequence[str]
    tile_rows: int


def compare_in_tiles(
    left: JoinSide,
    right: JoinSide,
    join_key: str,
    compare_fn: Callable[[pa.Table, pa.Table], dict],
    schema_ddl: str,
    unordered: bool = False,
) -> DataFrame:
    """Apply ``compare_fn`` so that each left/right row pair sharing a join key is covered by exactly one call.

    A key with too many rows for one tile is split into a grid of tiles that run in separate tasks.
    ``compare_fn`` returns the columns declared in ``schema_ddl``. Only its output is materialized as rows.
    With ``unordered``, both sides must be the same, and each pair of slices is compared in one direction only.
    """
    slice_counts_df = broadcast_if_small(
        _count_slices(left, join_key, "left_slices")
        .join(_count_slices(right, join_key, "right_slices"), join_key, "full")
        .filter(F.greatest("left_slices", "right_slices") > 1)
    )
    schema = arrow_schema(schema_ddl)

    def compare_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not (left_table.num_rows and right_table.num_rows):
            return schema.empty_table()
        return pa.table(compare_fn(left_table, right_table), schema)

    tile_filter = (
        F.col("left_slice") <= F.col("right_slice") if unordered else F.lit(True)
    )
    left_tiles = _replicate_to_tiles(
        left, join_key, slice_counts_df, "left", "right", tile_filter
    )
    return left_tiles.cogroup(
        _replicate_to_tiles(
            right, join_key, slice_counts_df, "right", "left", tile_filter
        )
    ).applyInArrow(compare_tile, schema_ddl)


def _count_slices(side: JoinSide, join_key: str, output_col: str) -> DataFrame:
    return side.rows.groupBy(join_key).agg(
        F.ceil(F.count("*") / side.tile_rows).alias(output_col)
    )


def _replicate_to_tiles(
    side: JoinSide,
    join_key: str,
    slice_counts_df: DataFrame,
    prefix: str,
    other_prefix: str,
    tile_filter: Column,
) -> GroupedData:
    """Hash each row to one slice of its own side, and replicate it across all slices of the other side."""
    num_slices, num_other_slices = (
        F.coalesce(f"{name}_slices", F.lit(1)) for name in (prefix, other_prefix)
    )
    tiled_df = (
        side.rows.join(slice_counts_df, join_key, "left")
        .withColumn(f"{prefix}_slice", F.pmod(F.xxhash64(*side.identity), num_slices))
        .withColumn(
            f"{other_prefix}_slice",
            F.explode(F.sequence(F.lit(0), num_other_slices - 1)),
        )
        .filter(tile_filter)
        .select(*side.rows.columns, "left_slice", "right_slice")
    )
    tile_key = (join_key, "left_slice", "right_slice")
    # Re-alias the columns to avoid ambiguous references when both sides are the same DataFrame.
    return (
        tiled_df.toDF(*tiled_df.columns)
        .repartition(get_task_count(tiled_df.sparkSession), *tile_key)
        .groupBy(*tile_key)
    )
