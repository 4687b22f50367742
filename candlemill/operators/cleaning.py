"""Clean raw landing data: validation, version resolution, deduplication and index membership filters.

Old versions and duplicates are removed by aggregation rather than a window function. Each task
pre-aggregates its rows before the shuffle, so even a heavily duplicated bar does not cause skew.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.calendar import date_of, time_literal
from candlemill.functions.numbers import finite_or_null, is_positive

HISTORY_START = datetime(2005, 1, 1)
INDEX_GROUP = "BROAD"

OPTIONAL_PRICES = ("open_price", "high_price", "low_price")
PRICES = (*OPTIONAL_PRICES, "close_price")
BAR_KEY = ("ticker", "bar_time")
BAR_COLUMNS = (*BAR_KEY, *PRICES, "volume")


def is_traded_bar() -> Column:
    """Return a predicate for bars with a timestamp, a valid close and positive volume."""
    return F.isnotnull("bar_time") & is_positive("close_price") & (F.col("volume") > 0)


def is_in_history(start: datetime = HISTORY_START) -> Column:
    """Return a predicate for bars dated between ``start`` and their fetch time, inclusive."""
    return F.col("bar_time").between(time_literal(start), F.col("fetched_at"))


def has_all_prices() -> Column:
    """Return a predicate for clean bars with non-null open, high and low prices."""
    return (
        F.isnotnull("open_price") & F.isnotnull("high_price") & F.isnotnull("low_price")
    )


def is_valid_tick() -> Column:
    """Return a predicate for trades with a ticker, a timestamp, a valid price and positive volume."""
    return (
        F.isnotnull("ticker")
        & F.isnotnull("tick_time")
        & is_positive("price")
        & is_positive("volume")
    )


def deduplicate_bars(landing_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the row with the highest ``bar_id`` per ticker, time and ``extra_keys``; set non-finite prices to null."""
    keys = (*BAR_KEY, *extra_keys)
    values = {
        name: finite_or_null(name) if name in PRICES else F.col(name)
        for name in landing_df.columns
        if name not in keys
    }
    return landing_df.groupBy(*keys).agg(
        *(F.max_by(value, "bar_id").alias(name) for name, value in values.items())
    )


def clean_bars(landing_df: DataFrame) -> DataFrame:
    """Filter and deduplicate daily or minute bars. An invalid newer version never replaces a valid older one."""
    return deduplicate_bars(landing_df.filter(is_traded_bar()))


def clean_ticks(landing_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct valid trades with ``tick_id``, ``ticker`` and the given columns."""
    return (
        landing_df.filter(is_valid_tick())
        .select("tick_id", "ticker", *columns)
        .distinct()
    )


def get_group_tickers(members_df: DataFrame, group: str = INDEX_GROUP) -> DataFrame:
    """Return the distinct tickers in an index group."""
    return members_df.filter(F.col("group_name") == group).select("ticker").distinct()


def filter_index_members(
    df: DataFrame, members_df: DataFrame, group: str = INDEX_GROUP
) -> DataFrame:
    """Keep the rows whose ticker belongs to an index group."""
    return df.join(get_group_tickers(members_df, group), "ticker", "left_semi")


def get_latest_time(df: DataFrame, column: str = "bar_time") -> datetime | None:
    """Return the maximum of a timestamp column. Filtering on it as a literal enables Parquet row group pruning."""
    return df.agg(F.max(column)).first()[0]


def get_latest_bar_time(landing_df: DataFrame) -> datetime | None:
    """Return the timestamp of the latest valid bar across all tickers."""
    return get_latest_time(landing_df.filter(is_traded_bar()))


def is_in_last_fetch(landing_df: DataFrame) -> Column:
    """Return a predicate for rows fetched on the latest fetch date in ``landing_df``."""
    return date_of("fetched_at") == date_of(
        time_literal(get_latest_time(landing_df, "fetched_at"))
    )
