"""Schemas and readers for the landing tables. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

BAR_SCHEMA = (
    "ticker string, bar_time timestamp_ntz, "
    "open_price double, high_price double, low_price double, close_price double, volume bigint"
)
LANDED_BAR_SCHEMA = f"bar_id bigint, {BAR_SCHEMA}, fetched_at timestamp_ntz"
TENSOR_SCHEMA = ", ".join(
    f"{layer}_{part} array<float>"
    for layer in ("lstm1", "lstm2", "lstm3", "dense1", "dense2")
    for part in ("input", "state", "bias")
    if part != "state" or layer.startswith("lstm")
)

SCHEMAS = {
    "daily_bars": LANDED_BAR_SCHEMA,
    "minute_bars": LANDED_BAR_SCHEMA,
    "price_ticks": (
        "tick_id bigint, ticker string, price double, volume double, "
        "tick_time timestamp_ntz, received_at timestamp_ntz"
    ),
    "feed_messages": "msg_offset bigint, published_at timestamp_ntz, payload binary",
    "refresh_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "vendor_files": "file_id bigint, file_path string, fetched_at timestamp_ntz, body string",
    "index_members": "group_name string, ticker string",
    "ticker_models": (
        "model_id bigint, ticker string, horizon int, saved_at timestamp_ntz, weights array<float>, bias double, "
        "x_min array<double>, x_max array<double>, y_min double, y_max double"
    ),
    # Externally trained networks have a null convention, which is treated as 'level'.
    "base_network": "tensor_name string, n_rows int, n_cols int, cells array<float>, convention string",
    "ticker_networks": (
        "network_id bigint, ticker string, horizon int, saved_at timestamp_ntz, "
        f"x_min array<double>, x_max array<double>, y_min double, y_max double, {TENSOR_SCHEMA}, convention string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Stream a landing table's files, oldest first. Without a limit, each micro-batch reads all new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
