"""Entry points that run each batch job end to end on a directory of landed tables.

Every call writes its outputs to a new work directory under ``spark.checkpoint.dir``. To choose the
output location, call the job directly or use the CLI.
"""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.calendar import day_number
from candlemill.operators.cleaning import (
    BAR_COLUMNS,
    BAR_KEY,
    clean_bars,
    is_in_last_fetch,
    filter_index_members,
)
from candlemill.plans.quarantine import quarantine_bars
from candlemill.plans.refresh import serve_refresh_requests
from candlemill.session import new_work_dir
from candlemill.sources.stores import materialize
from candlemill.sources.tables import read_table
from candlemill.sources.topics import FolderTopic


def daily_bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the dropped daily bars, and return the validation finding for every dropped or flagged bar."""
    return quarantine_bars(
        read_table(spark, data_dir, "daily_bars"), new_work_dir(spark, "quarantine")
    )


def intraday_refresh_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the day's minute bars for every valid refresh request, and return the response to each request."""
    requests_df = read_table(spark, data_dir, "refresh_requests")
    bars_df = read_table(spark, data_dir, "minute_bars")
    return serve_refresh_requests(
        requests_df, bars_df, FolderTopic(new_work_dir(spark, "topic"))
    )
