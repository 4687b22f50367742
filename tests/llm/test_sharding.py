"""Tests for Hilbert sharding: curve indexing, shard boundaries and shard pruning."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise, product
from pathlib import Path

import pytest

from candlemill.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    prune_shards,
    write_shards,
)
from candlemill.session import get_checkpoint_dir
from candlemill.sources.stores import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, collect_sorted_rows, make_documents_df


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    df = create_local_df(
        spark, ", ".join(f"{axis} bigint" for axis in axes), cells
    ).selectExpr("*", "array(*) AS cell")
    curve_rows = (
        df.withColumn("curve_index", hilbert_index(axes, bits))
        .orderBy("curve_index")
        .collect()
    )
    assert [row.curve_index for row in curve_rows] == list(range(len(cells)))
    assert {
        sum(abs(a - b) for a, b in zip(previous.cell, current.cell))
        for previous, current in pairwise(curve_rows)
    } == {1}


def test_shards_are_balanced_and_contiguous_under_skew(spark):
    df = spark.range(1003).selectExpr(
        "id", "if(id % 3 > 0, 'hot', string(id % 50)) AS source", "id % 2 AS kind"
    )
    sharded_rows = (
        assign_hilbert_shards(df, ["source", "kind"], 8, tie_breaks=["id"])
        .orderBy("shard", "slot")
        .collect()
    )
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert (sorted(shard_sizes), set(shard_sizes.values())) == (
        list(range(8)),
        {125, 126},
    )
    assert [row.slot for row in sharded_rows] == [
        slot for size in shard_sizes.values() for slot in range(size)
    ]
    assert sharded_rows == sorted(
        sharded_rows, key=lambda row: (row.curve_index, row.id)
    )
    assert collect_sorted_rows(
        assign_hilbert_shards(
            df.repartition(7), ["source", "kind"], 8, tie_breaks=["id"]
        )
    ) == collect_sorted_rows(sharded_rows)


def test_shard_weights_are_within_max_row_weight_of_mean(spark):
    df = spark.range(500).selectExpr("id", "if(id = 7, NULL, id * id % 97 + 1) AS size")
    sharded_df = assign_hilbert_shards(df, ["id", "size"], 5, weight="size")
    totals = [
        total
        for _, total in sharded_df.fillna(1).groupBy("shard").sum("size").collect()
    ]
    assert max(abs(total - sum(totals) / 5) for total in totals) <= 97


def test_range_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = [
        (2**exponent, datetime(2020, 1, 1) + timedelta(days=day))
        for exponent in range(32)
        for day in range(32)
    ]
    sharded_df = assign_hilbert_shards(
        create_local_df(spark, "size bigint, seen timestamp_ntz", grid),
        ["size", "seen"],
        16,
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    bounds = compute_shard_bounds(stored_df, ["size", "seen"])
    for column, (low, high) in {
        "size": (2, 64),
        "seen": ("2020-01-10", "2020-01-15"),
    }.items():
        matching_shards = {
            row.shard
            for row in stored_df.filter(stored_df[column].between(low, high)).collect()
        }
        assert prune_shards(bounds, {column: (low, high)}) == sorted(matching_shards)
        assert len(matching_shards) == 4


def test_payload_is_checkpointed_once_and_excluded_from_ranking(spark, as_if_large):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    rows = [
        (row_id, row_id % 7, random.Random(row_id).randbytes(20_000))
        for row_id in range(100)
    ]
    sharded_df = assign_hilbert_shards(
        create_local_df(spark, "id bigint, kind int, body binary", rows),
        ["id", "kind"],
        4,
    )
    assert collect_sorted_rows(
        sharded_df.select("id", "kind", "body")
    ) == collect_sorted_rows(rows)
    assert (
        1
        <= sum(
            file.stat().st_size
            for file in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        / (100 * 20_000)
        < 1.2
    )


def test_edge_case_rows_keep_columns_and_get_unique_slots(spark):
    df = make_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'old' AS shard", "string(NULL) AS lang", "1 AS `a.b`"
    )
    sharded_df = assign_hilbert_shards(df, ["lang", "doc_id", "key"], 20)
    assert collect_sorted_rows(
        sharded_df.drop("curve_index", "shard", "slot")
    ) == collect_sorted_rows(df.drop("shard"))
    assert len({row.shard for row in sharded_df.filter("slot = 0").collect()}) == len(
        EDGE_CASE_ROWS
    )
    assert assign_hilbert_shards(df.limit(0), ["lang", "doc_id"], 3).isEmpty()
    with pytest.raises(ValueError):
        assign_hilbert_shards(df, ["lang"] * 8, 3)
