"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from a histogram of piece lengths, so its size depends on the sequence capacity rather
than the corpus size. Each piece is then assigned a position by its rank among pieces of the same length.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    BATCH_BYTES,
    pack_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    slice_text_batches,
    select_texts,
)
from candlemill.llm.encoding import make_shared_encoder
from candlemill.llm.ordering import with_bucket_index, with_exclusive_prefix_sums
from candlemill.llm.work import written_wide
from candlemill.operators.arrays import arrow_schema
from candlemill.operators.skew import broadcast_if_small
from candlemill.sources.stores import create_local_df

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
PLAN_SCHEMA = (
    "length bigint, first_rank array<bigint>, first_sequence array<bigint>, "
    "first_offset array<bigint>, per_sequence array<bigint>"
)


class PackingPattern(NamedTuple):
    """A run of ``count`` consecutive sequences with identical piece lengths, each totalling ``filled`` tokens."""

    filled: int
    first_sequence: int
    count: int


class Placement(NamedTuple):
    """Maps same-length pieces, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` in each."""

    first_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def pack_documents(
    documents_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per document piece, with the ``sequence_id`` and ``offset`` assigned to its ``ids``.

    Each document is tokenized and terminated with ``end_id``; null or empty text yields only that id. Only documents
    longer than ``capacity`` are split, into full sequences plus a remainder. ``start`` and ``length`` locate a piece
    within its document's ``doc_tokens`` tokens, and ``ids`` are little-endian uint32. Pieces of equal length are
    assigned in ``doc_id`` order, nulls first. Duplicate rows are packed separately.
    """
    pieces_df = _tokenize_into_pieces(documents_df, tokenizer_file, capacity, end_id)
    pieces_df = written_wide(
        pieces_df.withColumn("piece_id", F.monotonically_increasing_id()), "pieces"
    )
    plan = plan_shortest_pack_first(
        dict(pieces_df.groupBy("length").count().collect()), capacity
    )
    placements_df = _assign_placements(
        pieces_df.select("piece_id", "length", "doc_id", "start"), plan
    )
    return pieces_df.join(broadcast_if_small(placements_df), "piece_id").drop(
        "piece_id"
    )


def build_packed_sequences(
    pieces_df: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return each sequence's ``ids``, padded to ``capacity``, with the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("content")
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()),
            (capacity - F.col("filled")).cast("int"),
        )
    )
    token_ids = F.aggregate(
        "content.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("filled"))
        .select(
            "sequence_id",
            F.concat(token_ids, padding).alias("ids"),
            F.col("content.doc_id").alias("doc_ids"),
            F.col("content.length").alias("lengths"),
        )
    )


def plan_shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[int, list[Placement]]:
    """Assign pieces, longest first, to the least-filled sequences, one packing pattern at a time.

    Pieces that fit no existing sequence start new ones, with as many per sequence as fit, so very frequent lengths
    also pack tightly. Each length adds at most two patterns.
    """
    pattern_heap = []
    plan = defaultdict(list)
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            if pattern_heap and pattern_heap[0].filled + length <= capacity:
                (filled, first_sequence, num_available), per_sequence = (
                    heapq.heappop(pattern_heap),
                    1,
                )
                num_used = min(num_available, remaining)
                if num_used < num_available:
                    heapq.heappush(
                        pattern_heap,
                        PackingPattern(
                            filled, first_sequence + num_used, num_available - num_used
                        ),
                    )
            else:
                filled = 0
                first_sequence = num_sequences
                per_sequence = min(capacity // length, remaining)
                num_used = remaining // per_sequence
                num_sequences += num_used
            heapq.heappush(
                pattern_heap,
                PackingPattern(
                    filled + per_sequence * length, first_sequence, num_used
                ),
            )
            plan[length].append(Placement(rank, first_sequence, filled, per_sequence))
            rank += num_used * per_sequence
    return dict(plan)


def _tokenize_into_pieces(
    documents_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    get_encoder = make_shared_encoder(documents_df.sparkSession, tokenizer_file)
    schema = arrow_schema(PIECE_SCHEMA)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = (doc_lengths + capacity - 1) // capacity
            doc_indices = lengths_to_row_indices(piece_counts)
            starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_lengths[doc_indices],
                pack_binary_array(ids, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(columns, schema)

    return select_texts(documents_df).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def _assign_placements(
    pieces_df: DataFrame, plan: Mapping[int, list[Placement]]
) -> DataFrame:
    """Rank pieces within each length and look up the placement that covers each rank."""
    plan_rows = [(length, *zip(*placements)) for length, placements in plan.items()]
    ranked_df = with_exclusive_prefix_sums(
        pieces_df, ["length"], ["doc_id", "start"], {"rank": F.lit(1)}
    )
    joined_df = ranked_df.join(
        F.broadcast(create_local_df(pieces_df.sparkSession, PLAN_SCHEMA, plan_rows)),
        "length",
    )
    max_placements = max(map(len, plan.values()), default=0)
    matched_df = with_bucket_index(
        joined_df, "placement", F.col("rank"), F.col("first_rank"), max_placements
    )
    return matched_df.withColumns(
        {name: F.get(name, F.col("placement") - 1) for name in Placement._fields}
    ).selectExpr(
        "piece_id",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
