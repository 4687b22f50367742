"""Approximate nearest-neighbor search for a ticker's latest closes in other tickers' price history.

Queries and candidates both grow with the market, so they are joined through an inverted multi-index
(Babenko and Lempitsky, CVPR 2012). Each vector's DCT coefficients are split into subspaces. Each subspace has a
small codebook, and one codeword from each identifies a cell. As the data grows, the codebooks increase in size and
then in number, so cell size stays roughly constant. A query probes only its nearest cells.
"""

import math
from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.calendar import time_literal
from candlemill.operators.arrays import iter_trailing_windows
from candlemill.operators.cleaning import BAR_KEY
from candlemill.operators.series import BAR_LAYOUT, forward_return_pct
from candlemill.operators.skew import broadcast_if_small
from candlemill.operators.tiles import JoinSide, compare_in_tiles
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.stores import materialize

PATTERN_BARS = 30
NUM_MATCHES = 5

PATTERNS_PER_CELL = 2048
VISITED_CELLS, WIDENING = 16, 4
CODEWORDS_PER_SUBSPACE = 1024
PATTERNS_PER_CODEWORD = 32
KMEANS_ITERATIONS = 8
TILE_QUERIES, TILE_CANDIDATES = 1024, 16_384

_PATTERN_SCHEMA = "ticker string, bar_time timestamp_ntz, forward_5_pct double, shape binary, cell bigint"
_MATCH_SCHEMA = "ticker string, match_ticker string, match_end_time timestamp_ntz, distance double, forward_5_pct double"
_SINGLE_CELL_CODEBOOKS = np.zeros((2, 1, PATTERN_BARS // 2))


def find_similar_patterns(
    bars: DataFrame,
    as_of: datetime | None,
    patterns_per_cell: int = PATTERNS_PER_CELL,
    visited_cells: int = VISITED_CELLS,
) -> DataFrame:
    """Return the five nearest candidates, with their forward returns, for each pattern ending at ``as_of``.

    A pattern is a non-constant window of 30 closes, min-max scaled. Candidates are other tickers' patterns
    whose next five bars are known. Queries with too few matches are retried with more cells probed.
    """
    history = checkpoint_to_shared_dir(
        bars.filter(F.col("bar_time") <= time_literal(as_of))
        .select(
            *BAR_KEY,
            "close_price",
            forward_return_pct(5).alias("forward_5_pct"),
            BAR_LAYOUT.position().alias("place"),
        )
        .sortWithinPartitions(*BAR_KEY)
    )
    is_query = F.col("bar_time") == time_literal(as_of)
    is_candidate = F.isnotnull("forward_5_pct")
    codebooks = _fit_codebooks(history, patterns_per_cell)
    candidates = materialize(
        _build_patterns(history, is_candidate, codebooks, 1), "patterns"
    )
    # Each additional subspace splits a query's neighborhood into more cells, so probe more of them.
    visited_cells *= WIDENING ** (len(codebooks) - 2)
    queries = materialize(
        _build_patterns(history, is_query, codebooks, visited_cells), "queries"
    )
    results = []
    while visited_cells < codebooks.shape[1] ** len(codebooks):
        matches = checkpoint_to_shared_dir(_find_nearest_neighbors(queries, candidates))
        completed_tickers = matches.filter(F.col("place") == NUM_MATCHES).select(
            "ticker"
        )
        results.append(matches.join(completed_tickers, "ticker", "left_semi"))
        pending_tickers = broadcast_if_small(
            queries.join(completed_tickers, "ticker", "left_anti")
            .select("ticker")
            .distinct()
        )
        if pending_tickers.isEmpty():
            break
        visited_cells *= WIDENING
        pending_history = (
            history.join(pending_tickers, "ticker", "left_semi")
            .repartition("ticker")
            .sortWithinPartitions(*BAR_KEY)
        )
        queries = materialize(
            _build_patterns(pending_history, is_query, codebooks, visited_cells),
            "queries",
        )
    else:
        results.append(_find_nearest_neighbors(queries, candidates))
    return reduce(lambda acc, df: acc.unionByName(df), results)


def _build_patterns(
    history: DataFrame, predicate: Column, codebooks: np.ndarray, visited_cells: int
) -> DataFrame:
    flagged_bars = history.withColumn(
        "is_wanted", predicate & (F.col("place") >= PATTERN_BARS - 1)
    )
    return flagged_bars.mapInArrow(
        partial(_extract_pattern_batches, codebooks, visited_cells), _PATTERN_SCHEMA
    )


def _extract_pattern_batches(
    codebooks: np.ndarray, visited_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per candidate (in its nearest cell) and one row per query and probed cell."""
    for batch, windows in iter_trailing_windows(batches, ["close_price"], PATTERN_BARS):
        is_selected = np.asarray(batch["is_wanted"])
        is_candidate = np.asarray(batch["forward_5_pct"].is_valid())
        for mask, num_cells in ((is_candidate, 1), (~is_candidate, visited_cells)):
            row_indices = np.flatnonzero(is_selected & mask)
            closes = windows[row_indices, :, 0]
            shifted_closes = closes - closes.min(axis=1, keepdims=True)
            is_nonconstant = shifted_closes.any(axis=1)
            if is_nonconstant.any():
                row_indices, vectors = row_indices[is_nonconstant], shifted_closes[
                    is_nonconstant
                ] / shifted_closes[is_nonconstant].max(axis=1, keepdims=True)
                cells = _find_nearest_cells(vectors, codebooks, num_cells)
                replicated_rows = batch.select([*BAR_KEY, "forward_5_pct"]).take(
                    row_indices.repeat(cells.shape[1])
                )
                encoded_vectors = pa.array(
                    [
                        vector.tobytes()
                        for vector in vectors.repeat(cells.shape[1], axis=0)
                    ]
                )
                yield replicated_rows.append_column(
                    "shape", encoded_vectors
                ).append_column("cell", pa.array(cells.ravel()))


def _fit_codebooks(history: DataFrame, patterns_per_cell: int) -> np.ndarray:
    """Fit one codebook per subspace with k-means on a bounded sample. They only determine which cells are searched."""
    num_bars = max(history.count(), 1)
    num_subspaces = max(
        math.ceil(math.log(num_bars / patterns_per_cell, CODEWORDS_PER_SUBSPACE)), 2
    )
    num_codewords = math.ceil((num_bars / patterns_per_cell) ** (1 / num_subspaces))
    is_sampled = F.rand(seed=0) < num_codewords * PATTERNS_PER_CODEWORD / num_bars
    sample = np.random.default_rng(0).permutation(
        _decode_shapes(
            _build_patterns(history, is_sampled, _SINGLE_CELL_CODEBOOKS, 1).toArrow()
        )
    )
    if len(sample) < num_codewords:
        return _SINGLE_CELL_CODEBOOKS
    codebooks = _split_into_subspaces(sample[:num_codewords], num_subspaces)
    for subvectors, codebook in zip(
        _split_into_subspaces(sample, num_subspaces), codebooks
    ):
        for _ in range(KMEANS_ITERATIONS):
            assignments = _shifted_squared_distances(subvectors, codebook).argmin(
                axis=1
            )
            for code in np.unique(assignments):
                codebook[code] = subvectors[assignments == code].mean(axis=0)
    return codebooks


def _find_nearest_cells(
    vectors: np.ndarray, codebooks: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``k`` nearest cells for each vector, by squared codeword distance summed across subspaces."""
    cells = np.zeros((len(vectors), 1), np.int64)
    distances = np.zeros((len(vectors), 1))
    for subvectors, codebook in zip(
        _split_into_subspaces(vectors, len(codebooks)), codebooks
    ):
        codes, code_distances = _smallest_k(
            _shifted_squared_distances(subvectors, codebook), k
        )
        cells = (cells[:, :, None] * len(codebook) + codes[:, None]).reshape(
            len(vectors), -1
        )
        distances = (distances[:, :, None] + code_distances[:, None]).reshape(
            len(vectors), -1
        )
    return np.take_along_axis(cells, _smallest_k(distances, k)[0], axis=1)


def _find_nearest_neighbors(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    probed_cells = broadcast_if_small(queries.select("cell").distinct())
    candidates = candidates.join(probed_cells, "cell", "left_semi").select(
        queries.columns
    )
    join_sides = JoinSide(queries, BAR_KEY, TILE_QUERIES), JoinSide(
        candidates, BAR_KEY, TILE_CANDIDATES
    )
    rank_window = Window.partitionBy("ticker").orderBy(
        "distance", "match_ticker", "match_end_time"
    )
    return (
        compare_in_tiles(*join_sides, "cell", _find_nearest_in_tile, _MATCH_SCHEMA)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= NUM_MATCHES)
        .select(
            "ticker",
            "place",
            "match_ticker",
            "match_end_time",
            "distance",
            "forward_5_pct",
        )
    )


def _find_nearest_in_tile(queries: pa.Table, candidates: pa.Table) -> dict:
    query_vectors = _decode_shapes(queries)
    candidate_vectors = _decode_shapes(candidates)
    ticker_ids = (
        pa.concat_tables([queries, candidates])["ticker"]
        .combine_chunks()
        .dictionary_encode()
        .indices
    )
    distances = _shifted_squared_distances(query_vectors, candidate_vectors)
    distances[np.equal.outer(*np.split(ticker_ids.to_numpy(), [queries.num_rows]))] = (
        np.inf
    )
    nearest_indices, nearest_distances = _smallest_k(distances, NUM_MATCHES)
    query_idx, neighbor_idx = np.nonzero(np.isfinite(nearest_distances))
    match_idx = nearest_indices[query_idx, neighbor_idx]
    return {
        "ticker": queries["ticker"].take(query_idx),
        "match_ticker": candidates["ticker"].take(match_idx),
        "match_end_time": candidates["bar_time"].take(match_idx),
        "distance": np.linalg.norm(
            query_vectors[query_idx] - candidate_vectors[match_idx], axis=1
        ),
        "forward_5_pct": candidates["forward_5_pct"].take(match_idx),
    }


def _decode_shapes(patterns: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(patterns["shape"].to_numpy())).reshape(
        -1, PATTERN_BARS
    )


def _split_into_subspaces(vectors: np.ndarray, num_subspaces: int) -> np.ndarray:
    """Apply an orthonormal DCT, which preserves distances, and split the coefficients round-robin into subspaces."""
    cosines = np.cos(
        np.pi
        * np.outer(np.arange(PATTERN_BARS) + 0.5, np.arange(PATTERN_BARS))
        / PATTERN_BARS
    )
    basis = np.pad(
        cosines / np.linalg.norm(cosines, axis=0),
        [(0, 0), (0, -PATTERN_BARS % num_subspaces)],
    ).astype(np.float32)
    return np.stack(
        [
            vectors.astype(np.float32) @ basis[:, subspace::num_subspaces]
            for subspace in range(num_subspaces)
        ]
    )


def _shifted_squared_distances(
    points: np.ndarray, references: np.ndarray
) -> np.ndarray:
    """Return pairwise squared distances minus each point's squared norm, which does not affect neighbor ranking."""
    return (-2 * points) @ references.T + np.square(references).sum(axis=1)


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` smallest entries in each row, unsorted."""
    k = min(k, values.shape[1])
    indices = (
        values.argmin(axis=1, keepdims=True)
        if k == 1
        else values.argpartition(k - 1)[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
