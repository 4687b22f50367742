"""Shard rows along a Hilbert curve, so that a filter on any of the clustering columns can skip most files.

Each dimension is quantised by rank, the grid cells are mapped to Hilbert indices (Skilling, 2004), and the rows are
split into contiguous ranges in that order. The curve preserves locality in every dimension, so each range has a
small bounding box. Only DataFrame functions are used. The rows are materialized once and ranked on their key
columns alone, which keeps the text out of every sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.ordering import with_bucket_index, with_exclusive_prefix_sums
from candlemill.llm.work import written_wide
from candlemill.operators.skew import broadcast_if_small

INDEX_BITS = 63
MAX_BITS = 12
SHARD_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breaks: Sequence[str] = (),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard``, and ``slot`` (its zero-based row number in the shard).

    Shard row counts differ by at most one. If ``weight`` names an integer column, each shard's total weight is instead
    within one row's weight of the mean; weights that are null or below 1 count as 1. A hot key may span several
    shards. Rows in the same cell are ordered by ``tie_breaks``, and duplicate rows get separate slots. Nulls sort
    first in each dimension. Existing columns with the three output names are replaced, and all others are preserved.
    Empty input returns an empty result.
    """
    if (
        num_shards < 1
        or not 0 < bits <= MAX_BITS
        or not 0 < bits * len(dimensions) <= INDEX_BITS
    ):
        raise ValueError(
            f"needs a shard, and dimensions of 1 to {MAX_BITS} bits each and {INDEX_BITS} in all"
        )
    axis_cols = {f"axis_{i}": df[name] for i, name in enumerate(dimensions)}
    tie_break_cols = {f"tie_{i}": df[name] for i, name in enumerate(tie_breaks)}
    row_weight = F.greatest(df[weight], F.lit(1)) if weight else F.lit(1)
    key_cols = {
        **axis_cols,
        **tie_break_cols,
        "weight": row_weight.cast("long"),
        "row_id": F.monotonically_increasing_id(),
    }
    staging_cols = {**key_cols, "row": F.struct("*")}
    staged_df = written_wide(
        df.select(*(column.alias(name) for name, column in staging_cols.items())),
        "unsharded",
    )
    row_count, total_weight = staged_df.agg(F.count("*"), F.sum("weight")).first()

    quantised_df = _quantise_by_rank(
        staged_df.select(*key_cols), list(axis_cols), row_count or 1, bits
    )
    indexed_df = quantised_df.withColumn(
        "curve_index", hilbert_index(list(axis_cols), bits)
    ).drop(*axis_cols)
    ranked_df = with_exclusive_prefix_sums(
        indexed_df,
        [],
        ["curve_index", *tie_break_cols],
        {"place": F.lit(1), "ahead": F.col("weight")},
    )
    ranked_df = ranked_df.withColumn(
        "shard",
        F.expr(
            f"int(cast(ahead AS decimal(19)) * {num_shards} DIV {total_weight or 1})"
        ),
    )
    shard_starts_df = ranked_df.groupBy("shard").agg(
        F.min("place").alias("first_place")
    )
    ranked_df = ranked_df.join(F.broadcast(shard_starts_df), "shard").withColumn(
        "slot", F.col("place") - F.col("first_place")
    )
    assignments_df = broadcast_if_small(ranked_df.select("row_id", *SHARD_COLUMNS))
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in SHARD_COLUMNS
    )
    return staged_df.join(assignments_df, "row_id").select(
        *passthrough_cols, *SHARD_COLUMNS
    )


def hilbert_index(axis_cols: Sequence[str], bits: int) -> Column:
    """Return the Hilbert index of the cell whose coordinates are in ``axis_cols``, each below ``2 ** bits``."""

    def invert_or_exchange(coords: Column, step: Column) -> Column:
        """Invert the first axis's lower bits or exchange them with the current axis's, from the highest bit down."""
        bit = (bits - 1 - F.floor(step / len(axis_cols))).cast("int")
        axis = step % len(axis_cols)
        low_mask = F.call_function("shiftleft", F.lit(1), bit) - 1
        should_invert = F.getbit(coords[axis], bit) == 1
        xor_mask = F.when(should_invert, low_mask).otherwise(
            coords[0].bitwiseXOR(coords[axis]).bitwiseAND(low_mask)
        )
        swap_axis = F.when(should_invert, 0).otherwise(axis)
        return F.transform(
            coords,
            lambda value, i: value.bitwiseXOR(
                F.when(i.isin(0, swap_axis), xor_mask).otherwise(0)
            ),
        )

    def decode_gray_code(coords: Column) -> Column:
        """Interleave the coordinate bits and decode the resulting Gray code into the Hilbert index."""
        gray_bits = [
            F.getbit(coords[axis], F.lit(bit))
            for bit in reversed(range(bits))
            for axis in range(len(axis_cols))
        ]
        return F.aggregate(
            F.array(*gray_bits),
            F.lit(0).cast("long"),
            lambda acc, gray_bit: 2 * acc + (acc + gray_bit) % 2,
        )

    return F.aggregate(
        F.lit(list(range(bits * len(axis_cols)))),
        F.array(*axis_cols).cast("array<int>"),
        invert_or_exchange,
        decode_gray_code,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Contiguous slots keep each file's min/max bounds tight."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's bounding box: the ``least`` and ``greatest`` non-null value in every dimension."""
    return sharded_df.groupBy("shard").agg(
        F.struct(*(F.min(name).alias(name) for name in dimensions)).alias("least"),
        F.struct(*(F.max(name).alias(name) for name in dimensions)).alias("greatest"),
    )


def prune_shards(bounds_df: DataFrame, ranges: Mapping[str, tuple]) -> list[int]:
    """Return the shards whose bounds overlap the inclusive range given for each dimension in ``ranges``."""
    for name, (low, high) in ranges.items():
        bounds_df = bounds_df.filter(
            (F.col("greatest")[name] >= low) & (F.col("least")[name] <= high)
        )
    return sorted(shard for (shard,) in bounds_df.select("shard").collect())


def _quantise_by_rank(
    df: DataFrame, axis_cols: Sequence[str], row_count: int, bits: int
) -> DataFrame:
    """Replace each value with its midrank across all rows, scaled to ``bits`` bits."""
    value_counts_df = df.groupingSets([[axis] for axis in axis_cols], *axis_cols).agg(
        F.grouping_id().alias("others"), F.count("*").alias("rows")
    )
    ranked_df = with_exclusive_prefix_sums(
        value_counts_df, ["others"], axis_cols, {"ahead": F.col("rows")}
    )
    level = F.floor(
        (F.col("ahead") + F.col("rows") / 2) / row_count * (1 << bits)
    ).alias("level")
    # Collect the bucket boundaries: one row per level, with that level's minimum value in each dimension.
    boundaries = sorted(
        ranked_df.groupBy(level)
        .agg(*(F.min(axis).alias(axis) for axis in axis_cols))
        .collect()
    )
    for axis in axis_cols:
        axis_boundaries = [row for row in boundaries if row[axis] is not None]
        df = with_bucket_index(
            df,
            "step",
            F.col(axis),
            F.lit([row[axis] for row in axis_boundaries]),
            len(axis_boundaries),
        )
        df = df.withColumn(
            axis, F.get(F.lit([0, *(row["level"] for row in axis_boundaries)]), "step")
        )
    return df.drop("step")
