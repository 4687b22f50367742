"""Min-max scaling, global or per ticker. A constant column scales to 0."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import RANGE_EPSILON
from candlemill.sources.stores import TableStore, create_local_df

RANGE_SCHEMA = "name string, min_value double, max_value double"


def range_widths(lows: ArrayLike, highs: ArrayLike) -> np.ndarray:
    """Return the scaling denominators, with 1 for near-zero ranges. For use inside tasks."""
    widths = np.subtract(highs, lows)
    return np.where(widths < RANGE_EPSILON, 1.0, widths)


def min_max_arrays(
    columns: Sequence[str], prefix: str, window: str = ""
) -> list[Column]:
    """Build ``<prefix>_min`` and ``<prefix>_max`` arrays with one double per column, over a group or SQL ``window``."""
    return [
        F.expr(
            f"array({', '.join(f'double({function}({name}) {window})' for name in columns)}) AS {prefix}_{function}"
        )
        for function in ("min", "max")
    ]


def array_widths(prefix: str) -> Column:
    """Build ``<prefix>_width``, the scaling denominators for :func:`min_max_arrays`. Add it before joining to rows."""
    width_sql = f"if(high - low < {RANGE_EPSILON}D, 1D, high - low)"
    return F.expr(
        f"zip_with({prefix}_min, {prefix}_max, (low, high) -> {width_sql}) AS {prefix}_width"
    )


def scale_array(values: Column, offsets: Column | str, scales: Column | str) -> Column:
    """Scale an array element-wise as ``(value - offset) / scale``."""
    shifted = F.zip_with(values, offsets, lambda value, offset: value - offset)
    return F.zip_with(shifted, scales, lambda value, scale: value / scale)


@dataclass(frozen=True)
class MinMaxScaler:
    """A global scaler that holds each column's minimum and maximum over all rows."""

    columns: Sequence[str]
    lows: Sequence[float]
    highs: Sequence[float]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self | None:
        """Fit a scaler on the given columns, or return ``None`` if ``df`` is empty."""
        lows, highs = df.agg(*min_max_arrays(columns, "x")).first()
        return None if None in lows else cls(columns, lows, highs)

    def scaled(self) -> dict[str, Column]:
        """Return the scaled expression for each column, keyed by name."""
        ranges = zip(
            self.columns, self.lows, range_widths(self.lows, self.highs).tolist()
        )
        return {name: (F.col(name) - low) / width for name, low, width in ranges}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per column, overwriting any existing scaler."""
        ranges_df = create_local_df(
            spark, RANGE_SCHEMA, list(zip(self.columns, self.lows, self.highs))
        )
        TableStore(spark, path, RANGE_SCHEMA).replace(ranges_df)
