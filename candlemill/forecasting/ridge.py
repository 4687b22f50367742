"""Closed-form ridge regression on flattened 750-value windows, with a grid search over window length and penalty.

A single pass accumulates one Gram matrix per time-series fold. All fits and validation errors are then
derived from these matrices, whose size is independent of the row count.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.forecasting.folds import FOLDS, split_folds
from candlemill.forecasting.moments import ridge_solution
from candlemill.forecasting.windows import FLAT_WINDOW_SIZE, build_training_samples
from candlemill.functions.numbers import change_pct
from candlemill.operators.arrays import sum_partition_arrays, iter_trailing_windows
from candlemill.operators.cleaning import BAR_KEY
from candlemill.operators.features import MODEL_FEATURES, TARGETS, WINDOW_ROWS
from candlemill.operators.scaling import MinMaxScaler
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.stores import TableStore, create_local_df

L2_PENALTY = 0.001
WINDOW_LENGTH_GRID = (1, 5, 10, 30)
PENALTY_GRID = (0.0001, 0.001, 0.01)

WEIGHT_SCHEMA = "step int, feature string, weight double, x_min double, x_max double"
SEARCH_SCHEMA = "input_rows int, penalty double, mean_rmse double, is_best boolean"


def fit_pooled_ridge(
    features_df: DataFrame, path: str, penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit a ridge model of the return following each window, and save each weight with its input's scaling range."""
    store = TableStore(features_df.sparkSession, path, WEIGHT_SCHEMA)
    labeled_df = _checkpoint_labeled_rows(features_df)
    scaler = MinMaxScaler.of(labeled_df, MODEL_FEATURES)
    grams = (
        _compute_window_grams(labeled_df, scaler, F.when(F.isnotnull("bar_time"), 0))
        if scaler
        else {}
    )
    if not grams:
        return create_local_df(store.spark, WEIGHT_SCHEMA)
    bias, *weights = ridge_solution(grams[0], penalty)
    inputs = product(range(WINDOW_ROWS), zip(scaler.columns, scaler.lows, scaler.highs))
    weight_rows = [
        (step, name, weight, x_min, x_max)
        for (step, (name, x_min, x_max)), weight in zip(inputs, weights)
    ]
    store.replace(
        create_local_df(
            store.spark, WEIGHT_SCHEMA, [(-1, "bias", bias, None, None), *weight_rows]
        )
    )
    return store.read()


def search_window_length(features_df: DataFrame) -> DataFrame:
    """Cross-validate each window length and penalty. Ties favor the shorter window, then the larger penalty."""
    spark = features_df.sparkSession
    labeled_df = _checkpoint_labeled_rows(features_df)
    folds = split_folds(labeled_df)
    if not folds.starts:
        return create_local_df(spark, SEARCH_SCHEMA)
    grams = _compute_window_grams(
        labeled_df, MinMaxScaler.of(labeled_df, MODEL_FEATURES), folds.fold()
    )
    fold_rmses = defaultdict(list)
    for fold in range(FOLDS):
        full_train_gram = sum(gram for fold_id, gram in grams.items() if fold_id < fold)
        for window_length in WINDOW_LENGTH_GRID:
            train_gram = _slice_gram_matrix(full_train_gram, window_length)
            val_gram = _slice_gram_matrix(grams[fold], window_length)
            for penalty in PENALTY_GRID:
                fold_rmses[window_length, penalty].append(
                    _rmse(val_gram, ridge_solution(train_gram, penalty))
                )
    mean_rmses = {params: np.mean(values) for params, values in fold_rmses.items()}
    best_params = min(
        mean_rmses, key=lambda params: (mean_rmses[params], params[0], -params[1])
    )
    return create_local_df(
        spark,
        SEARCH_SCHEMA,
        [(*params, mean, params == best_params) for params, mean in mean_rmses.items()],
    )


def _checkpoint_labeled_rows(features_df: DataFrame) -> DataFrame:
    """Add labels and checkpoint the rows. The checkpoint keeps each ticker's rows in one partition and in order."""
    labeled_df = build_training_samples(features_df).withColumn(
        "label", change_pct(TARGETS[0], "close_price")
    )
    sorted_df = labeled_df.selectExpr(
        *BAR_KEY, "row_no", "label", *MODEL_FEATURES
    ).sortWithinPartitions("ticker", "row_no")
    return checkpoint_to_shared_dir(sorted_df)


def _compute_window_grams(
    df: DataFrame, scaler: MinMaxScaler, group_key: Column
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of the intercept, 750 scaled inputs and label for each non-null ``group_key``."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        grams = defaultdict(float)
        for batch, windows in iter_trailing_windows(
            batches, MODEL_FEATURES, WINDOW_ROWS
        ):
            group_keys = np.asarray(batch["part"])
            labels = np.asarray(batch["label"])
            for key in batch["part"].drop_null().unique().to_pylist():
                grams[key] += _compute_gram_matrix(
                    windows, labels, np.flatnonzero(group_keys == key)
                )
        return grams

    scaled_df = df.withColumns({**scaler.scaled(), "part": group_key}).selectExpr(
        "part", "label", *MODEL_FEATURES
    )
    return {
        key: flat_gram.reshape(FLAT_WINDOW_SIZE + 2, -1)
        for key, flat_gram in sum_partition_arrays(
            scaled_df, aggregate_partition
        ).items()
    }


def _compute_gram_matrix(
    windows: np.ndarray, labels: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrix of the samples at ``indices`` using about 1/30 of the naive multiplications.

    Consecutive windows overlap, shifted by one step. The block for steps (i, j) therefore equals the block for
    (i - 1, j - 1), minus the contribution of the first window in each contiguous run, plus that of the last.
    """
    num_features = len(MODEL_FEATURES)
    is_gap = np.diff(indices) > 1
    inputs = windows[indices].reshape(len(indices), -1)
    run_starts = inputs[np.r_[True, is_gap], :-num_features]
    run_ends = inputs[np.r_[is_gap, True], num_features:]

    gram = np.empty((FLAT_WINDOW_SIZE + 2, FLAT_WINDOW_SIZE + 2))
    border_indices = np.r_[: 1 + num_features, -1]
    border_values = np.column_stack(
        [np.ones(len(indices)), inputs[:, :num_features], labels[indices]]
    ).T
    gram[border_indices] = np.column_stack(
        [
            border_values.sum(axis=1),
            border_values @ inputs,
            border_values @ labels[indices],
        ]
    )
    gram[:, border_indices] = gram[border_indices].T
    input_gram = gram[1:-1, 1:-1]
    input_gram[num_features:, num_features:] = np.vstack(
        [run_ends, -run_starts]
    ).T @ np.vstack([run_ends, run_starts])
    for start in range(num_features, FLAT_WINDOW_SIZE, num_features):
        input_gram[start : start + num_features, num_features:] += input_gram[
            start - num_features : start, :-num_features
        ]
    return gram


def _slice_gram_matrix(gram: np.ndarray, window_length: int) -> np.ndarray:
    """Extract the Gram matrix for a shorter window, which is a submatrix of the full window's."""
    indices = np.r_[
        0, 1 + (WINDOW_ROWS - window_length) * len(MODEL_FEATURES) : len(gram)
    ]
    return gram[np.ix_(indices, indices)]


def _rmse(gram: np.ndarray, coefficients: np.ndarray) -> float:
    residual_weights = np.append(coefficients, -1)
    return np.sqrt(max(residual_weights @ gram @ residual_weights, 0) / gram[0, 0])
