"""Row-based window functions over each ticker's clean series.

A clean series has one bar per session or minute, so the calendar bounds its length and one task can
sort it. Tick series are unbounded; ``operators.long_series`` splits them into chunks first.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import change_pct


@dataclass(frozen=True)
class SeriesLayout:
    """The partition keys, sort columns and price column of a series. Methods take SQL expression strings."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    price: str

    def earlier(self, expr: str, rows: int = 1) -> Column:
        """Return ``expr`` lagged by ``rows`` rows."""
        return F.expr(f"lag({expr}, {rows}) {self.over()}")

    def later(self, expr: str, rows: int = 1) -> Column:
        """Return the value of ``expr`` ``rows`` rows ahead."""
        return F.expr(f"lead({expr}, {rows}) {self.over()}")

    def so_far(self, aggregate: str) -> Column:
        """Return a cumulative aggregate up to and including the current row."""
        return F.expr(f"{aggregate} {self.over('ROWS UNBOUNDED PRECEDING')}")

    def overall(self, aggregate: str) -> Column:
        """Return an aggregate over the whole series."""
        return F.expr(f"{aggregate} {self.whole()}")

    def last_known(self, expr: str) -> Column:
        """Return the last non-null value before the current row."""
        return F.expr(
            f"last({expr}) IGNORE NULLS {self.over('ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
        )

    def position(self) -> Column:
        """Return the zero-based row index within the series."""
        return F.expr(f"row_number() {self.over()} - 1L")

    def whole(self) -> str:
        """Return the unbounded SQL window clause. It keeps ORDER BY so it shares a pass with the other windows."""
        return self.over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def over(self, frame: str = "") -> str:
        """Return the SQL window clause with an optional frame."""
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)} {frame})"


BAR_LAYOUT = SeriesLayout(keys=("ticker",), order=("bar_time",), price="close_price")


def with_sql(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_time_index(
    series_df: DataFrame,
    layout: SeriesLayout = BAR_LAYOUT,
    row_offset: Column | None = None,
) -> DataFrame:
    """Add ``time_idx``, the row index starting at 0 or ``row_offset``, and ``ref_price``, the previous price."""
    row_index = (
        layout.position() if row_offset is None else layout.position() + row_offset
    )
    return series_df.withColumns(
        {"time_idx": row_index, "ref_price": layout.earlier(layout.price)}
    )


def compute_bar_returns(series_df: DataFrame) -> DataFrame:
    """Add ``return_pct``, the percent change from the previous close, and drop each ticker's first bar."""
    returns_df = series_df.withColumn(
        "return_pct", change_pct("close_price", BAR_LAYOUT.earlier("close_price"))
    )
    return returns_df.filter(F.isnotnull("return_pct"))


def forward_return_pct(horizon: int) -> Column:
    """Return the percent change from the current close to the close ``horizon`` bars later."""
    return change_pct(BAR_LAYOUT.later("close_price", horizon), "close_price")


def assign_label_runs(series_df: DataFrame, label_column: str) -> DataFrame:
    """Drop unlabelled bars and add a ``run`` id shared by consecutive ``time_idx`` values per ticker and label."""
    label_window = Window.partitionBy("ticker", label_column).orderBy("time_idx")
    return series_df.filter(F.isnotnull(label_column)).withColumn(
        "run", F.col("time_idx") - F.row_number().over(label_window)
    )
