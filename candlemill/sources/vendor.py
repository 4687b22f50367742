"""Read and parse the price vendor's per-ticker CSV files, whose columns vary between files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite_or_null

LINE_BREAK_PATTERN = r"\r?\n"
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"
PRICE_HEADERS = ("open", "high", "low", "close")


def read_vendor_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read all ``<ticker>.csv`` files in a directory into the ``vendor_files`` schema.

    A file's modification time is used as both its fetch time and its version.
    """
    options = {
        "pathGlobFilter": "*.csv",
        "recursiveFileLookup": "true",
        "ignoreCorruptFiles": "true",
    }
    return (
        spark.read.format("binaryFile")
        .load(landing_dir, ignoreMissingFiles="true", **options)
        .select(
            F.unix_micros("modificationTime").alias("file_id"),
            F.col("path").alias("file_path"),
            F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        )
    )


def with_file_ticker(files: DataFrame) -> DataFrame:
    """Add a ``ticker`` column from the file name, the only place the ticker appears."""
    return files.withColumn(
        "ticker",
        F.regexp_replace(F.substring_index("file_path", "/", -1), r"\.csv\z", ""),
    )


def parse_vendor_bars(files: DataFrame) -> DataFrame:
    """Parse each line whose field count matches the header into a typed bar. Missing or malformed values are null."""
    headers = F.split(F.col("lines")[0], ",")
    positions = {name: _header_position(name) for name in (*PRICE_HEADERS, "volume")}
    positions["time"] = F.coalesce(_header_position("time"), _header_position("date"))
    cells = F.transform("lines", lambda line: F.split(line, ","))
    lines = (
        files.withColumn("lines", F.split("body", LINE_BREAK_PATTERN))
        .withColumn("headings", headers)
        .withColumns(
            {
                "width": F.size("headings"),
                **{f"{name}_place": pos for name, pos in positions.items()},
            }
        )
        .select("*", F.posexplode_outer(cells).alias("line_no", "cells"))
        .filter((F.col("line_no") > 0) & (F.size("cells") == F.col("width")))
    )
    return lines.select(
        "file_id",
        "line_no",
        "fetched_at",
        "ticker",
        _parse_cell("time", TIMESTAMP_PATTERN, "timestamp_ntz").alias("bar_time"),
        *(
            finite_or_null(_parse_cell(name, DECIMAL_PATTERN, "double")).alias(
                f"{name}_price"
            )
            for name in PRICE_HEADERS
        ),
        _parse_cell("volume", INTEGER_PATTERN, "bigint").alias("volume"),
    )


def file_failure_reason() -> Column:
    """Classify why a file produced no bars: 'empty', 'unreadable' (missing a required header) or 'no_valid_line'."""
    headers = F.split(F.split("body", LINE_BREAK_PATTERN, 2)[0], ",")
    has_value_columns = F.array_contains(headers, "close") & F.array_contains(
        headers, "volume"
    )
    return (
        F.when(F.isnull("body") | ~F.col("body").rlike(r"\S"), "empty")
        .when(
            has_value_columns & F.arrays_overlap(headers, F.lit(["time", "date"])),
            "no_valid_line",
        )
        .otherwise("unreadable")
    )


def _header_position(header: str) -> Column:
    return F.nullif(F.array_position("headings", header), F.lit(0)).cast("int")


def _parse_cell(header: str, pattern: str, data_type: str) -> Column:
    raw_value = F.try_element_at("cells", F.col(f"{header}_place"))
    return F.when(raw_value.rlike(pattern), raw_value.try_cast(data_type))
