"""Blocking for near-duplicate detection: any two similar texts share a block, and most texts are in no block.

A signature tree's bitmaps saturate when it indexes unrelated texts, so trees are built per block. Blocks come from
prefix filtering: two sets with a large overlap must share one of the few rarest shingles of each. A shingle's block
ID is the minimum key of the texts that contain it, so near-duplicates are compared in one or a few blocks instead of
once per shingle. The method is exact and misses no similar pair.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    BATCH_BYTES,
    pack_binary_array,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    slice_text_batches,
    unpack_binary_array,
)
from candlemill.llm.shingles import compute_shingle_sets
from candlemill.sources.stores import materialize

CLASS_SCHEMA = "key bigint, holders bigint, block bigint, shingles bigint"
MAX_RARE_DOC_FREQ = 64
COMMON_SENTINEL = 0
SLACK_SHINGLES, SLACK_PERCENT = 24, 6
MIN_BUCKETS, BUCKET_SHINGLES = 256, 500_000


class JaccardThreshold(NamedTuple):
    """Texts are similar if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    The methods accept set sizes as scalars or arrays.
    """

    width: int = 5
    percent: int = 80

    def least_overlap(self, size):
        """Return the minimum number of shingles a set shares with any similar set."""
        return -(-self.percent * size // 100)

    def head(self, size):
        """Return the prefix length in lowest hashes: the most shingles a similar set can lack, plus some slack."""
        return np.minimum(size, size - self.least_overlap(size) + _slack(size))

    def rarest_in_head(self, size):
        """Return how many of the rarest prefix shingles are needed to guarantee a match with any similar set.

        Both prefixes contain the shared shingles with the lowest hashes, as many as the slack of the smaller set.
        """
        overlap = self.least_overlap(size)
        return self.head(size) - np.minimum(overlap, _slack(overlap)) + (size > 0)


def block_by_prefix(
    texts: DataFrame, profiles: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign each text ``key`` to blocks by its prefix. Only the prefixes, a third of all shingles, are shuffled.

    ``profiles`` provides each key's ``head`` and ``rarest`` counts. A null ``block`` marks a *crowded* text, one with
    too few rare shingles. Two similar texts either share a block here or are both crowded.
    """
    num_buckets = max(
        MIN_BUCKETS, (profiles.agg(F.sum("head")).first()[0] or 0) // BUCKET_SHINGLES
    )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            shingles, offsets = compute_shingle_sets(batch["text"], threshold.width)
            prefix_lengths = threshold.head(np.diff(offsets))
            keys = np.repeat(batch["key"].to_numpy(), prefix_lengths)
            postings = _compact_postings(
                np.column_stack(
                    [
                        shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(
                            np.int64
                        ),
                        keys,
                    ]
                )
            )
            postings = postings[
                np.lexsort((postings[:, 1], postings[:, 0] % num_buckets))
            ]
            starts = np.flatnonzero(is_run_start(postings[:, 0] % num_buckets))
            packed = pack_binary_array(postings, 2 * np.append(starts, len(postings)))
            yield pa.record_batch(
                {"bucket": postings[starts, 0] % num_buckets, "entries": packed}
            )

    by_bucket = (
        texts.select("key", "text")
        .mapInArrow(build_postings, "bucket bigint, entries binary")
        .groupBy("bucket")
    )
    rare_classes = by_bucket.applyInArrow(_count_rare_classes, CLASS_SCHEMA)
    # One extra class per text sorts last, represents its common shingles, and carries the number of shingles to keep.
    common_classes = profiles.select(
        "key", F.lit(MAX_RARE_DOC_FREQ + 1).alias("holders"), "rarest"
    )
    return _block_by_rarest_shingles(
        rare_classes.unionByName(common_classes, allowMissingColumns=True)
    )


def block_by_full_sets(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign crowded texts (too few rare shingles) to blocks using exact document frequencies of all ``shingles``.

    This prunes any text whose fraction of shared passages is below the similarity threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = unpack_binary_array(batch["shingles"], np.int64)
            sizes = np.diff(offsets)
            row_idx = lengths_to_row_indices(sizes)
            num_rarest = sizes - threshold.least_overlap(sizes) + 1
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "key": batch["key"].take(row_idx),
                    "rarest": num_rarest[row_idx],
                }
            )

    postings = shingle_sets.select("key", "shingles").mapInArrow(
        explode_shingles, "shingle bigint, key bigint, rarest bigint"
    )
    doc_freqs = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("key").alias("block")
    )
    # Materialize the counts so Spark can split the skewed join partitions caused by very frequent shingles.
    joined = postings.join(
        materialize(doc_freqs.filter(F.col("holders") > 1), "shingles"),
        "shingle",
        "left",
    )
    return _block_by_rarest_shingles(
        joined.fillna({"holders": 1}).withColumn("shingles", F.lit(1))
    )


def _slack(size):
    return SLACK_SHINGLES + SLACK_PERCENT * size // 100


def _compact_postings(postings: np.ndarray) -> np.ndarray:
    """Sort and deduplicate (shingle, key) postings, collapsing each common shingle into a single sentinel row."""
    postings = postings[np.lexsort((postings[:, 1], postings[:, 0]))]
    postings = postings[is_run_start(*postings.T)]
    is_group_start = is_run_start(postings[:, 0])
    group_ids = np.cumsum(is_group_start) - 1
    weights = np.where(postings[:, 1] == COMMON_SENTINEL, MAX_RARE_DOC_FREQ + 1, 1)
    is_common = np.bincount(group_ids, weights)[group_ids] > MAX_RARE_DOC_FREQ
    postings[is_common, 1] = COMMON_SENTINEL
    return postings[is_group_start | ~is_common]


def _count_rare_classes(bucket: pa.Table) -> pa.Table:
    """Count each text's rare shingles, grouped by document frequency (``holders``) and block ID."""
    postings = _compact_postings(
        unpack_binary_array(bucket["entries"], np.int64)[0].reshape(-1, 2)
    )
    shingles, keys = postings[postings[:, 1] != COMMON_SENTINEL].T
    starts = np.flatnonzero(is_run_start(shingles))
    doc_freqs = np.diff(starts, append=len(keys))
    table = pa.table(
        {
            "key": keys,
            "holders": np.repeat(doc_freqs, doc_freqs),
            "block": np.repeat(keys[starts], doc_freqs),
        }
    )
    classes = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return classes.rename_columns({"count_all": "shingles"})


def _block_by_rarest_shingles(classes: DataFrame) -> DataFrame:
    """Return the blocks of each text's ``rarest`` shingles, skipping shingles that occur in only one text."""
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("holders", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_kept = F.coalesce(F.sum("shingles").over(preceding_window), F.lit(0)) < F.max(
        "rarest"
    ).over(key_window)
    return (
        classes.groupBy("key", "holders", "block")
        .agg(F.sum("shingles").alias("shingles"), F.max("rarest").alias("rarest"))
        .withColumn("is_kept", is_kept)
        .filter(F.col("is_kept") & (F.col("holders") > 1))
        .select("key", "block")
        .distinct()
    )
