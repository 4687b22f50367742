"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each step preserves connectivity and shortens paths, converging to one star per component in a
logarithmic number of iterations. Before each iteration, every task runs union-find on its local
edges, which resolves most components immediately.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.session import checkpoint_to_shared_dir


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``."""
    src, dst = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    while True:
        # A retried task may contract edges differently, so checkpoint the result before any shuffle reads it.
        edges_df = checkpoint_to_shared_dir(
            edges_df.mapInArrow(_contract_batch_edges, edges_df.schema)
        ).distinct()
        if _has_converged(edges_df):
            roots_df = edges_df.select(
                F.col("parent").alias("node"), "parent"
            ).distinct()
            return edges_df.union(roots_df).withColumnRenamed("parent", "component")
        edges_df = _small_star(checkpoint_to_shared_dir(_large_star(edges_df)))


def _contract_batch_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch and link every node to the smallest node in its local component."""
    for batch in batches:
        parents = {}
        for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], schema=batch.schema
        )


def _find_root(parents: dict[str, str], node: str) -> str:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every component is a star, i.e. no node with a parent has another edge."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("parent").alias("least"))
    )
    return degrees_df.filter(
        (F.col("edges") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour_df = (
        _symmetrize_edges(edges_df)
        .groupBy("parent")
        .agg(F.least(F.min("node"), "parent").alias("least"))
    )
    return (
        edges_df.join(min_neighbour_df, "parent")
        .select("node", F.col("least").alias("parent"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its parents to the smallest of those parents."""
    return (
        edges_df.join(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")), "node"
        )
        .select(
            F.explode(F.array("node", "parent")).alias("node"),
            F.col("least").alias("parent"),
        )
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("parent", "node"))
