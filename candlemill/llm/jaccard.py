"""Exact n-gram Jaccard similarity self-join of a corpus, using signature trees.

1. Identical texts are deduplicated and represented by one shingle set. Sets are assigned to blocks so that
   similar sets always share a block (``blocking``).
2. Each block is split into chunks of bounded size. A pair of chunks forms a *tile*, in which their signature trees
   are traversed together (``signature_tree``). The tiles of a large near-duplicate group are distributed across
   the cluster.
3. A tile emits one row per set rather than per pair: its link count and the smallest node it reaches in the tile.
4. Connected components merges those rows into groups.

Texts are identified by 128-bit digests, and shingles by 64-bit hashes. To avoid skew from large groups, texts are
never shuffled by content alone, and joins on digest, block or component are salted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    pack_binary_array,
    slice_text_batches,
    select_texts,
    unpack_binary_array,
    sanitized_text,
)
from candlemill.llm.blocking import (
    JaccardThreshold,
    block_by_prefix,
    block_by_full_sets,
)
from candlemill.llm.shingles import compute_shingle_sets
from candlemill.llm.signature_tree import build_leaves, find_similar_pairs
from candlemill.llm.work import written_wide
from candlemill.operators.components import connected_components
from candlemill.operators.skew import broadcast_or_salted_join, broadcast_if_small
from candlemill.session import checkpoint_to_shared_dir, get_task_count
from candlemill.sources.stores import materialize

CHUNK_SETS, CHUNK_SHINGLES = 256, 400_000
# When only adjacent chunks are paired, smaller chunks need fewer comparisons and add no shuffle volume.
GROUPING_CHUNK_SIZE = 96
PROFILE_SCHEMA = "doc_id bigint, digest binary, key bigint, n_shingles bigint, head bigint, rarest bigint"
SHINGLE_SET_SCHEMA = (
    "digest binary, key bigint, copies bigint, size bigint, shingles binary"
)


def cluster_by_jaccard(
    documents: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    count_links: bool = True,
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``n_links`` per row.

    A text that is null or has no words has no shingles and no links. Identical texts are linked, including those
    in duplicate rows. Rows that share an id are still separate documents. ``component_id`` is null only if all ids
    in the component are null. Counting links compares every pair in a near-duplicate group; with
    ``count_links=False``, ``n_links`` is omitted and the cost is roughly linear in the group size.
    """
    components = _assign_components(documents, similarity, count_links, chunk_sets)
    return components.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, ties are broken by the smallest text digest, and duplicate rows are kept once.
    Rows without words have no links, so they are all kept.
    """
    clustered = _assign_components(
        documents, similarity, False, GROUPING_CHUNK_SIZE
    ).filter(F.isnotnull("first_digest"))
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
        F.col("digest") == F.col("first_digest")
    )
    duplicate_keys = (
        clustered.groupBy(
            F.struct("doc_id", "digest").alias("identity"), is_canonical.alias("stays")
        )
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _digest(sanitized_text())
    ).alias("identity")
    keyed_rows = documents.select(join_key, F.struct("*").alias("row"))
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated = keyed_rows.join(
        duplicate_keys.filter("stays"), "identity", "left_semi"
    ).dropDuplicates(["identity"])
    return (
        keyed_rows.join(duplicate_keys, "identity", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text)).alias("digest")


def _assign_components(
    documents: DataFrame,
    similarity: JaccardThreshold,
    count_links: bool,
    chunk_sets: int,
) -> DataFrame:
    """Return each row's profile with its component.

    ``first_digest`` is the digest of the component's canonical row, or null if the row has no links.
    """
    if similarity.width < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "needs shingles of at least one word, and a similarity above 0 and up to 100 percent"
        )
    texts = (
        select_texts(documents)
        .withColumn("digest", _digest(F.col("text")))
        .withColumn("key", F.xxhash64("digest"))
    )
    profiles = materialize(_profile_texts(texts, similarity), "profiles")
    distinct = profiles.filter(F.col("n_shingles") > 0).groupBy("digest", "key")
    distinct = materialize(
        distinct.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        "distinct",
    )
    prefix_blocks = materialize(block_by_prefix(texts, profiles, similarity), "blocks")
    sets = _build_shingle_sets(
        texts, distinct.join(prefix_blocks, "key", "left_semi"), similarity
    )
    members = _build_block_members(sets, prefix_blocks, similarity, chunk_sets)
    stars = (
        _stars(sets, _build_all_tiles(members), similarity)
        if count_links
        else _build_spanning_stars(sets, members, similarity)
    )

    link_counts = stars.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        sets.select("node", "digest")
        .join(_find_components(stars), "node")
        .join(link_counts, "node")
    )
    sort_key = F.struct(
        F.isnull("first_id"), "first_id", F.col("digest").alias("first_digest")
    ).alias("first")
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    duplicates = distinct.join(linked_nodes, "digest", "left").select(
        "digest", "component", sort_key, n_links
    )
    duplicates = materialize(duplicates.filter(F.col("n_links") > 0), "copied")
    canonical = materialize(
        duplicates.groupBy("component").agg(F.min("first").alias("group_first")),
        "firsts",
    )
    labeled = broadcast_or_salted_join(duplicates, canonical, ["component"], "digest")
    labeled = labeled.withColumn("first", F.coalesce("group_first", "first"))
    labeled = materialize(
        labeled.select("digest", "n_links", "first.first_id", "first.first_digest"),
        "named",
    )
    return broadcast_or_salted_join(
        profiles, labeled, ["digest"], "serial"
    ).withColumns(
        {
            "component_id": F.coalesce("first_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _profile_texts(texts: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sizes = np.diff(compute_shingle_sets(batch["text"], similarity.width)[1])
            counts = {
                "n_shingles": sizes,
                "head": similarity.head(sizes),
                "rarest": similarity.rarest_in_head(sizes),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "digest", "key")} | counts
            )

    return texts.mapInArrow(profile_batches, PROFILE_SCHEMA).withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Materialize the shingle set of each text in ``candidates`` and assign it a ``node`` id.

    A text whose first row is duplicated gets multiple nodes.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], similarity.width)
            set_columns = {
                "size": np.diff(offsets),
                "shingles": pack_binary_array(shingles, offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("digest", "key", "copies")}
                | set_columns
            )

    first_row_keys = candidates.select(
        F.struct(F.col("first_id").alias("doc_id"), "digest").alias("identity"),
        "copies",
    )
    first_rows = texts.withColumn("identity", F.struct("doc_id", "digest")).join(
        broadcast_if_small(first_row_keys), "identity"
    )
    sets = first_rows.select("digest", "key", "copies", "text").mapInArrow(
        shingle_batches, SHINGLE_SET_SCHEMA
    )
    return written_wide(
        sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )


def _build_block_members(
    sets: DataFrame,
    prefix_blocks: DataFrame,
    similarity: JaccardThreshold,
    chunk_sets: int,
) -> DataFrame:
    """Return the nodes of each block, one per distinct text, with the fraction of a chunk that each occupies."""
    chunk_fraction = F.least(
        F.greatest(F.max("size") / CHUNK_SHINGLES, F.lit(1 / chunk_sets)), F.lit(1)
    ).alias("share")
    nodes = sets.groupBy("digest", "key").agg(
        F.min("node").alias("node"), chunk_fraction
    )
    unassigned = nodes.join(
        prefix_blocks.filter(F.isnull("block")), "key", "left_semi"
    ).select("node")
    unassigned = sets.join(broadcast_if_small(unassigned), "node", "left_semi")
    blocks = (
        prefix_blocks.filter(F.isnotnull("block"))
        .union(block_by_full_sets(unassigned, similarity))
        .distinct()
    )
    return materialize(
        blocks.join(nodes, "key").select("block", "node", "share"), "members"
    )


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Hash-partition each block's members into chunks, numbering the ``open_chunks`` before the ``in_core`` ones."""
    open_chunks, core_chunks = (
        F.ceil(F.sum(F.when(F.col("in_core") == is_core, F.col("share")).otherwise(0)))
        for is_core in (False, True)
    )
    sizes = members.groupBy("block").agg(
        open_chunks.alias("open_chunks"),
        core_chunks.alias("core_chunks"),
        F.count("*").alias("members"),
    )
    bucket = F.pmod(
        F.xxhash64("node"),
        F.when(F.col("in_core"), F.col("core_chunks")).otherwise(F.col("open_chunks")),
    )
    chunk = bucket + F.when(F.col("in_core"), F.col("open_chunks")).otherwise(0)
    sizes = checkpoint_to_shared_dir(sizes.filter("members > 1 AND open_chunks > 0"))
    return (
        broadcast_or_salted_join(members, sizes, ["block"], "node")
        .filter(F.isnotnull("members"))
        .withColumn("chunk", chunk)
    )


def _build_all_tiles(members: DataFrame, in_core: Column | None = None) -> DataFrame:
    """Pair each chunk with itself and every other chunk in its block, skipping core-to-core pairs."""
    chunked = _assign_chunks(
        members.withColumn("in_core", F.lit(False) if in_core is None else in_core)
    )
    last_chunk = (
        F.col("open_chunks")
        + F.when(F.col("in_core"), 0).otherwise(F.col("core_chunks"))
        - 1
    )
    return chunked.withColumns({"first_met": F.lit(0), "last_met": last_chunk})


def _build_spanning_stars(
    sets: DataFrame, members: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    The first pass compares each chunk only with itself and its two neighbors. In a large block, this merges most
    of a near-duplicate group into one component, the core. Further links within the core are redundant, so the
    second pass compares only non-core members against the whole block.
    """
    chunked = _assign_chunks(members.withColumn("in_core", F.lit(False)))
    chunk = F.col("chunk")
    neighbor_range = {
        "first_met": F.greatest(chunk - 1, F.lit(0)),
        "last_met": F.least(chunk + 1, F.col("open_chunks") - 1),
    }
    stars = _stars(
        sets, chunked.withColumns(neighbor_range), similarity, each_link_once=False
    )
    large_blocks = chunked.filter(F.col("open_chunks") > 2).select(*members.columns)
    if large_blocks.isEmpty():
        return stars
    large_blocks = large_blocks.join(
        _find_components(stars), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    large_blocks = materialize(large_blocks, "large-blocks")
    component_sizes = large_blocks.groupBy("block", "component").count()
    cores = checkpoint_to_shared_dir(
        component_sizes.groupBy("block").agg(
            F.max_by("component", "count").alias("core")
        )
    )
    tiles = _build_all_tiles(
        broadcast_or_salted_join(large_blocks, cores, ["block"], "node"),
        F.col("component") == F.col("core"),
    )
    return stars.union(_stars(sets, tiles, similarity, each_link_once=False))


def _stars(
    sets: DataFrame,
    chunked: DataFrame,
    similarity: JaccardThreshold,
    each_link_once: bool = True,
) -> DataFrame:
    """Similarity-join the sets of each chunk with those of chunks ``first_met`` through ``last_met``.

    With ``each_link_once``, two sets that share several blocks are compared only in the block with the smallest id.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, similarity.percent)

    assignment = F.struct("block", "chunk", "first_met", "last_met")
    assignments = broadcast_if_small(
        chunked.groupBy("node").agg(F.collect_list(assignment).alias("seats"))
    )
    earlier_blocks = F.filter(
        "seats.block", lambda block: F.lit(each_link_once) & (block < F.col("block"))
    ).alias("earlier")
    paired_chunk = F.explode(F.sequence("first_met", "last_met")).alias("met")
    tiles = (
        sets.join(assignments, "node")
        .select("*", F.inline("seats"))
        .select(
            "node", "copies", "shingles", "block", "chunk", earlier_blocks, paired_chunk
        )
        .withColumns(
            {"low": F.least("chunk", "met"), "high": F.greatest("chunk", "met")}
        )
        .repartitionByRange(get_task_count(sets.sparkSession), "block", "low", "high")
        .groupBy("block", "low", "high")
    )
    return materialize(
        tiles.applyInArrow(process_tile, "node bigint, root bigint, links bigint"),
        "stars",
    )


def _join_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Return each linked set with its count of linked documents and smallest reachable node within the tile."""
    tile = tile.sort_by("node")
    nodes, copies, chunks = (
        tile[name].to_numpy() for name in ("node", "copies", "chunk")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    shingles, offsets = unpack_binary_array(tile["shingles"], np.uint64)
    earlier_blocks = (
        pc.list_flatten(tile["earlier"]).to_numpy(),
        pc.list_value_length(tile["earlier"]).to_numpy(),
    )
    leaves = build_leaves(shingles, np.diff(offsets), *earlier_blocks)
    join_sides = np.flatnonzero(chunks == low), (
        None if low == high else np.flatnonzero(chunks == high)
    )
    pairs = find_similar_pairs(leaves, *join_sides, threshold_percent)

    src, dst = pairs.ravel(), pairs[::-1].ravel()
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _find_components(stars: DataFrame) -> DataFrame:
    return connected_components(stars.select("node", "root"))
