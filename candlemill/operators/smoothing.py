"""Exponential moving averages (EMAs) computed as window sums.

The recursion ``y = (1 - a) * y + a * x`` unrolls into a running sum of values weighted by powers of
``1 - a``. Over a long series those powers exceed the range of a double, so the sum restarts in every
block of rows and each block adds the decayed last values of the preceding blocks.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.series import SeriesLayout, with_sql
from candlemill.session import limit_task_sizes

BLOCK_ROWS = 2048
BLOCK_INDEX_SQL = f"time_idx DIV {BLOCK_ROWS}"
MIN_WEIGHT = 1e-250


class Ema(NamedTuple):
    """An EMA definition: SQL input expression, smoothing factor, and SQL predicate for the row that seeds it."""

    value: str
    alpha: float
    starts: str


def rows_until_underflow(alpha: float) -> int:
    """Return the number of rows after which a value's weight underflows a double."""
    return math.ceil(math.log(sys.float_info.min) / math.log1p(-alpha))


def to_block_layout(layout: SeriesLayout) -> SeriesLayout:
    """Return a layout with the same row order whose windows reuse the sort by block."""
    return replace(layout, order=(BLOCK_INDEX_SQL, "time_idx"))


def with_emas(
    series_df: DataFrame,
    layout: SeriesLayout,
    *stages: Mapping[str, Ema],
    alongside: Sequence[Mapping[str, str]] = (),
) -> DataFrame:
    """Add one column per EMA to series indexed by ``time_idx``.

    A stage's EMAs may reference those of earlier stages. Inputs may be null only before their seed row.
    Each stage uses :func:`to_block_layout`, and can compute one set of ``alongside`` window columns in the same pass.
    The row order is preserved, so later windows that use :func:`to_block_layout` need no extra sort.
    """
    limit_task_sizes(series_df.sparkSession)
    # A sort buffers the whole partition, so sort before the intermediate columns widen the rows.
    series_df = series_df.sortWithinPartitions(
        *map(F.expr, (*layout.keys, *to_block_layout(layout).order))
    )
    position_exprs = {"rows_left": f"{BLOCK_ROWS - 1} - time_idx % {BLOCK_ROWS}"}
    steps = [position_exprs]
    for emas, extra_exprs in zip_longest(stages, alongside, fillvalue={}):
        weight_exprs, partial_exprs, ema_exprs = _build_stage_steps(layout, emas)
        steps += [weight_exprs, partial_exprs, ema_exprs | extra_exprs]
    return reduce(with_sql, steps, series_df).drop(
        *position_exprs, *(f"{name}_weight" for stage in stages for name in stage)
    )


def _build_stage_steps(
    layout: SeriesLayout, emas: Mapping[str, Ema]
) -> list[dict[str, str]]:
    block_window = replace(
        layout, keys=(*layout.keys, BLOCK_INDEX_SQL), order=("time_idx",)
    ).over("ROWS UNBOUNDED PRECEDING")
    weight_exprs = {}
    partial_exprs = {}
    ema_exprs = {}
    for name, (value, alpha, is_seed) in emas.items():
        weight_col, block_decay = f"{name}_weight", (1 - alpha) ** BLOCK_ROWS
        if block_decay < MIN_WEIGHT:
            raise ValueError(
                f"the smoothing factor {alpha} is too large for blocks of {BLOCK_ROWS} rows"
            )
        weight_exprs[weight_col] = f"pow({1 - alpha!r}D, rows_left)"
        partial_exprs[name] = (
            f"sum(({value}) * if({is_seed}, 1D, {alpha!r}D) * {weight_col}) {block_window} / {weight_col}"
        )
        block_lags = range(math.ceil(rows_until_underflow(alpha) / BLOCK_ROWS))
        carryover = " + ".join(
            f"{_block_last_value_sql(name, layout, lag)} * {block_decay**lag!r}D"
            for lag in block_lags
        )
        ema_exprs[name] = f"{name} + ({carryover}) * ({block_decay!r}D / {weight_col})"
    return [weight_exprs, partial_exprs, ema_exprs]


def _block_last_value_sql(column: str, layout: SeriesLayout, block_lag: int) -> str:
    """Return SQL for the last value of an earlier block, where ``block_lag`` 0 is the previous block."""
    window = to_block_layout(layout).over(
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {1 + block_lag * BLOCK_ROWS} PRECEDING"
    )
    return (
        f"coalesce(last(if(rows_left = 0, {column}, NULL)) IGNORE NULLS {window}, 0D)"
    )
