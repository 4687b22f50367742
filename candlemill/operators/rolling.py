"""Rolling means and covariances over a series.

Spark recomputes a sliding frame for every row, so a 50-row frame costs 50 steps per row. This module
only slides a five-row subwindow and builds longer windows by combining subwindow aggregates. Unlike
differencing cumulative sums, this is numerically stable: a constant price has zero variance, and an
outlier has no effect once it leaves the window.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlemill.operators.series import BAR_LAYOUT, SeriesLayout, with_sql

SUBWINDOW_ROWS = 5


class RollingMean(NamedTuple):
    """The mean of a column over the last ``rows`` rows."""

    column: str
    rows: int


class RollingCovariance(NamedTuple):
    """The population covariance of two columns over the last ``rows`` rows. Pass one column twice for its variance."""

    column: str
    other: str
    rows: int


RollingStatistics = Mapping[str, RollingMean | RollingCovariance]


def with_rolling_statistics(
    series_df: DataFrame, statistics: RollingStatistics
) -> DataFrame:
    """Add one column per statistic to time-indexed bars, null until its window is full. Null inputs count as 0."""
    return reduce(
        with_sql, build_rolling_steps(statistics, BAR_LAYOUT), series_df
    ).selectExpr(*series_df.columns, *statistics)


def build_rolling_steps(
    statistics: RollingStatistics, layout: SeriesLayout
) -> list[dict[str, str]]:
    """Return SQL expressions for two window passes and for the final statistics derived from them.

    All intermediate values are non-nullable, which keeps the generated code small enough for the JVM to compile.
    """
    subwindow_exprs, lag_exprs, formulas = {}, {}, {}

    def register_subwindows(
        function: str, columns: Sequence[str], window_size: int
    ) -> list[str]:
        """Register the subwindow aggregates that cover a window and return their column names, newest first."""
        if window_size % SUBWINDOW_ROWS:
            raise ValueError(
                f"a span of {window_size} rows is no multiple of {SUBWINDOW_ROWS}"
            )
        name = "_".join([function, *columns])
        inputs = ", ".join(f"coalesce(double({column}), 0D)" for column in columns)
        subwindow_exprs[name] = (
            f"coalesce({function}({inputs}) {layout.over(f'ROWS {SUBWINDOW_ROWS - 1} PRECEDING')}, 0D)"
        )
        offsets = range(SUBWINDOW_ROWS, window_size, SUBWINDOW_ROWS)
        lags = {
            f"{name}_{offset}": f"lag({name}, {offset}, 0D) {layout.over()}"
            for offset in offsets
        }
        lag_exprs.update(lags)
        return [name, *lags]

    for name, (*columns, window_size) in statistics.items():
        means = [
            register_subwindows("avg", [column], window_size) for column in columns
        ]
        expr = (
            _mean_sql(*means)
            if len(columns) == 1
            else _covariance_sql(
                register_subwindows("covar_pop", columns, window_size), *means
            )
        )
        formulas[name] = f"if(time_idx >= {window_size - 1}, {expr}, NULL)"
    return [subwindow_exprs, lag_exprs, formulas]


def _mean_sql(exprs: Sequence[str]) -> str:
    return f"(({' + '.join(exprs)}) * {1 / len(exprs)}D)"


def _covariance_sql(
    covariances: Sequence[str], x_means: Sequence[str], y_means: Sequence[str]
) -> str:
    """Return SQL for the mean subwindow covariance plus the covariance of the means, shifted by the newest mean."""
    x_deltas, y_deltas = (
        [f"({mean} - {means[0]})" for mean in means] for means in (x_means, y_means)
    )
    products = [f"{dx} * {dy}" for dx, dy in zip(x_deltas, y_deltas)]
    return f"{_mean_sql(covariances)} + ({_mean_sql(products)} - {_mean_sql(x_deltas)} * {_mean_sql(y_deltas)})"
