"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in DataFrame functions.

A k-mer is ``k`` consecutive UTF-8 bytes. It is a closed syncmer, used here as an anchor, if the ``s``-mer with the
smallest hash is its first or last. This depends only on the k-mer, so a passage has the same anchors regardless of
its position. Any ``k - s`` consecutive k-mers contain an anchor, so texts that share ``2k - s - 1`` bytes share one.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import select_texts

SEGMENT_BYTES = 1 << 16


class SyncmerParams(NamedTuple):
    """The k-mer and s-mer lengths. About ``2 / (k - s + 1)`` of all k-mers are anchors."""

    k: int = 20
    s: int = 6

    def anchors(self, text: Column) -> Column:
        """Return the ``position`` (zero-based byte offset) and ``hash`` of each anchor, in order.

        A text too short to contain a syncmer uses the whole text as its only anchor. Null is treated as empty. If
        the minimum s-mer occurs several times in a k-mer, one occurrence at either end is sufficient.
        """
        return self._each_anchor(
            text,
            lambda start, kmer_hash: F.struct(
                start.alias("position"), kmer_hash.alias("hash")
            ),
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the distinct hashes of the :meth:`anchors` in ascending order. The result is never null or empty."""
        return F.sort_array(
            F.array_distinct(self._each_anchor(text, lambda _, kmer_hash: kmer_hash))
        )

    def _each_anchor(
        self, text: Column, build_anchor: Callable[[Column, Column], Column]
    ) -> Column:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

        def find_segment_anchors(data: Column, offset: Column) -> Column:
            starts = _evaluate_once(
                F.substring(data, offset + 1, SEGMENT_BYTES + self.k - 1),
                self._syncmer_starts,
            )
            return F.transform(
                starts,
                lambda pos: build_anchor(
                    offset + pos, _hash_substring(data, offset + pos, self.k)
                ),
            )

        def find_text_anchors(data: Column) -> Column:
            # Process one segment at a time to bound memory usage on very long texts.
            offsets = F.when(
                F.length(data) >= self.k,
                F.sequence(F.lit(0), F.length(data) - self.k, F.lit(SEGMENT_BYTES)),
            )
            all_anchors = F.flatten(
                F.transform(offsets, lambda offset: find_segment_anchors(data, offset))
            )
            fallback = F.array(build_anchor(F.lit(0), F.xxhash64(data)))
            return _evaluate_once(
                all_anchors,
                lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(
                    fallback
                ),
            )

        return _evaluate_once(
            F.coalesce(text, F.lit("")).cast("binary"), find_text_anchors
        )

    def _syncmer_starts(self, data: Column) -> Column:
        """Return the start positions of all syncmers.

        An s-mer starts a syncmer if none of the next ``k - s`` s-mers has a smaller hash, and ends one if none of
        the previous ``k - s`` does.
        """
        window_size = self.k - self.s

        def find_starts(hashes: Column) -> Column:
            def scan_direction(direction: int) -> Column:
                def start_if_minimum(smer_hash: Column, pos: Column) -> Column:
                    # Out-of-bounds comparisons are null. This nesting evaluates the nearest neighbor first.
                    conditions = [
                        smer_hash <= F.get(hashes, pos + direction * step)
                        for step in range(window_size, 0, -1)
                    ]
                    is_minimum = reduce(
                        lambda acc, condition: condition & acc, conditions
                    )
                    return F.when(is_minimum, pos + min(direction, 0) * window_size)

                return F.filter(
                    F.transform(hashes, start_if_minimum),
                    lambda start: start.isNotNull(),
                )

            return F.sort_array(F.array_union(scan_direction(1), scan_direction(-1)))

        positions = F.sequence(F.lit(1), F.length(data) - self.s + 1)
        return _evaluate_once(
            F.transform(
                positions, lambda pos: F.xxhash64(F.substring(data, pos, self.s))
            ),
            find_starts,
        )


def fingerprint_documents(
    documents: DataFrame, syncmers: SyncmerParams = SyncmerParams()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``anchors`` per row.

    Identical texts give identical results, and null is treated as ``""``.
    """
    text = F.col("text")
    return select_texts(documents).select(
        "doc_id",
        syncmers.fingerprint(text).alias("fingerprint"),
        syncmers.anchors(text).alias("anchors"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    return _evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )


def fingerprint_digest(fingerprint: Column) -> Column:
    """Return the MD5 digest of a fingerprint, for use as a compact identifier."""
    return F.md5(F.to_json(fingerprint))


def align_passages(
    pairs: DataFrame, syncmers: SyncmerParams = SyncmerParams()
) -> DataFrame:
    """Find the matching passages in each text pair, given its ``pair_id``, ``anchors`` and ``other_anchors``.

    Returns one row per pair and ``shift`` between the texts, with the byte range ``start`` to ``stop`` in the first
    text and the number of supporting ``anchors``. An anchor repeated in the other text is matched to its first
    occurrence there.
    """
    left_anchors = pairs.select("pair_id", F.inline("anchors"))
    right_by_hash = pairs.select("pair_id", F.inline("other_anchors")).groupBy(
        "pair_id", "hash"
    )
    matches = left_anchors.join(
        right_by_hash.agg(F.min("position").alias("other")), ["pair_id", "hash"]
    )
    return matches.groupBy(
        "pair_id", (F.col("other") - F.col("position")).alias("shift")
    ).agg(
        F.min("position").alias("start"),
        (F.max("position") + syncmers.k).alias("stop"),
        F.count("*").alias("anchors"),
    )


def _hash_substring(data: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.substring(data, start + 1, length))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for every element of a higher-order function that references it.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
