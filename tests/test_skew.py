"""Tests that skew-handling operators match their unsalted equivalents and keep partition sizes bounded."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.operators.arrays import SLICE_VALUES, sum_partition_arrays
from candlemill.operators.components import connected_components
from candlemill.operators.skew import (
    RunningAggregate,
    broadcast_if_small,
    detect_hot_keys,
    salted_left_join,
    with_running_aggregates,
)
from candlemill.operators.tiles import JoinSide, compare_in_tiles
from candlemill.sources.stores import create_local_df
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    key_expr = "if(id % 2 = 0, 'hot', string(id % 11)) AS key"
    return spark.range(400).selectExpr(
        "id", key_expr, "id DIV 6 AS time", "nullif(id * 37 % 23, 5) AS value"
    )


def test_detects_only_keys_above_hot_key_threshold(skewed, configure):
    assert detect_hot_keys(skewed, "key") is None
    configure({"spark.candlemill.hotKeyRows": "10"})
    assert skewed.filter(detect_hot_keys(skewed, "key")).select(
        "key"
    ).distinct().collect() == [("hot",)]


@pytest.mark.parametrize(("order", "exclusive"), [("time", False), ("id", True)])
def test_split_running_aggregates_match_plain_windows(skewed, order, exclusive):
    aggregates = {
        f"{function}_{backward}": RunningAggregate(
            function, F.col("value"), backward, exclusive
        )
        for function, backward in product(("sum", "min", "max"), (False, True))
    }
    split_df = with_running_aggregates(
        skewed, ["key"], [order], aggregates, F.col("key").isin("hot", "3")
    )
    assert_same_rows(
        split_df, with_running_aggregates(skewed, ["key"], [order], aggregates, None)
    )
    rows_per_partition = Counter(
        split_df.filter("key = 'hot'").select(F.spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < 50


def test_salted_left_join_matches_plain_left_join(spark, skewed):
    lookup_df = create_local_df(
        spark, "key string, label string", [("hot", "a"), ("3", "b"), ("unused", "c")]
    )
    assert_same_rows(
        salted_left_join(skewed, lookup_df, ["key"], "id"),
        skewed.join(lookup_df, "key", "left"),
    )


def test_broadcasts_only_within_row_limit(spark, configure):
    configure(
        {
            "spark.candlemill.broadcastRows": "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert "Broadcast" in get_physical_plan(
        spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(100).join(broadcast_if_small(spark.range(11)), "id")
    )


def test_tiles_are_bounded_and_cover_each_pair_once(skewed):
    def collect_tile_ids(left, right):
        return {"left": [left["id"].to_pylist()], "right": [right["id"].to_pylist()]}

    sides = JoinSide(skewed, ["id"], 40), JoinSide(
        skewed.filter("key != '3'"), ["id"], 25
    )
    tiles = compare_in_tiles(
        *sides, "key", collect_tile_ids, "left array<bigint>, right array<bigint>"
    ).collect()
    expected = [
        (a.id, b.id)
        for a, b in product(skewed.collect(), repeat=2)
        if a.key == b.key != "3"
    ]
    assert sorted(pair for tile in tiles for pair in product(*tile)) == expected
    assert max(len(side) for tile in tiles for side in tile) < 60


def test_connected_components_handles_long_chains_and_large_stars(spark, as_if_large):
    rng = np.random.default_rng(0)
    ordered, shuffled, star = (
        [f"{prefix}{index:03}" for index in range(150)] for prefix in ("a", "b", "c")
    )
    edges = [
        *pairwise(ordered),
        *pairwise(rng.permutation(shuffled)),
        *((star[-1], node) for node in star[:-1]),
    ]
    edges_df = create_local_df(
        spark, "one string, other string", rng.permutation(edges + edges[:9]).tolist()
    )
    expected = [(node, f"{node[0]}000") for node in ordered + shuffled + star]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_sums_large_arrays_across_partitions(spark):
    base_array = np.arange(2.5 * SLICE_VALUES)

    def summarise_partition(batches):
        return {
            7: base_array * sum(batch.num_rows for batch in batches),
            -1: np.ones(1),
        }

    totals = sum_partition_arrays(spark.range(0, 100, 1, 3), summarise_partition)
    np.testing.assert_equal(totals, {7: base_array * 100, -1: [3]})
