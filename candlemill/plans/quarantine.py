"""Data quality checks for landed daily bars, reporting both dropped rows and rows kept with warnings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.calendar import is_weekday
from candlemill.functions.numbers import is_finite, is_positive
from candlemill.operators.cleaning import BAR_KEY, is_in_history
from candlemill.operators.skew import (
    RunningAggregate,
    detect_hot_keys,
    with_running_aggregates,
)
from candlemill.session import checkpoint_to_shared_dir
from candlemill.sources.stores import write_report

DROP_REASONS = ("no_time", "out_of_range", "bad_close", "bad_volume", "superseded")


def validate_bars(landed_df: DataFrame) -> DataFrame:
    """Return each distinct row that fails a check, with its number of ``copies`` and first failure ``reason``."""
    low = F.col("low_price")
    high = F.col("high_price")
    validity_checks = {
        "no_time": F.isnotnull("bar_time"),
        "out_of_range": is_in_history(),
        "bad_close": is_positive("close_price"),
        "bad_volume": F.col("volume") > 0,
    }
    quality_checks = {
        "superseded": F.col("bar_id") == F.col("newest_valid_id"),
        "incomplete": is_finite("open_price") & is_finite(high) & is_finite(low),
        "inconsistent": F.col("open_price").between(low, high)
        & F.col("close_price").between(low, high),
        "weekend": is_weekday("bar_time"),
    }
    validity_failure, quality_failure = (
        F.coalesce(
            *(
                F.when(~condition.eqNullSafe(True), reason)
                for reason, condition in checks.items()
            )
        )
        for checks in (validity_checks, quality_checks)
    )
    deduped_df = landed_df.groupBy("bar_id", "ticker").agg(
        *(
            F.first(name).alias(name)
            for name in landed_df.columns
            if name not in ("bar_id", "ticker")
        ),
        F.count("*").alias("copies"),
    )
    latest_valid_id = RunningAggregate(
        "max", F.when(F.isnull(validity_failure), F.col("bar_id")), backward=True
    )
    return (
        with_running_aggregates(
            deduped_df,
            BAR_KEY,
            ["bar_id"],
            {"newest_valid_id": latest_valid_id},
            detect_hot_keys(landed_df, "ticker"),
        )
        .select(
            *landed_df.columns,
            "copies",
            F.coalesce(validity_failure, quality_failure).alias("reason"),
        )
        .filter(F.isnotnull("reason"))
        .withColumn("dropped", F.col("reason").isin(*DROP_REASONS))
    )


def quarantine_bars(landed_df: DataFrame, path: str) -> DataFrame:
    """Write the dropped rows, unchanged and with their reason, to ``path``, and return all validation findings."""
    findings_df = checkpoint_to_shared_dir(validate_bars(landed_df))
    write_report(
        findings_df.filter("dropped").drop("dropped"), path, "daily bars in quarantine"
    )
    return findings_df.select(
        "bar_id", "ticker", "bar_time", "reason", "dropped", "copies"
    )
