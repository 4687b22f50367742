"""Exchange rules and standard market formulas for single rows and groups of bars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numbers import as_column

# The exchange's daily price limits relative to the previous close, and the tolerance for being "at the limit".
CEILING_FACTOR = 1.07
FLOOR_FACTOR = 0.93
LIMIT_TOLERANCE = 0.01


def price_limit_side(price: Column | str, previous_close: Column | str) -> Column:
    """Return -1 at the floor, 1 at the ceiling, otherwise 0. The floor takes precedence if a penny price hits both."""
    price = as_column(price)
    previous_close = as_column(previous_close)
    return (
        F.when(price <= previous_close * FLOOR_FACTOR + LIMIT_TOLERANCE, -1)
        .when(price >= previous_close * CEILING_FACTOR - LIMIT_TOLERANCE, 1)
        .otherwise(0)
    )


def ohlcv_aggs() -> list[Column]:
    """Return the aggregate expressions that roll up a group of cleaned bars into one OHLCV bar."""
    return [
        F.min_by(
            "open_price", F.when(F.isnotnull("open_price"), F.col("bar_time"))
        ).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bar_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    ]
