"""Input preparation for sequence models: scaled feature rows and 30-row sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import require_columns
from candlemill.operators.cleaning import BAR_KEY
from candlemill.operators.features import (
    FEATURE_LAYOUT,
    HORIZONS,
    MODEL_FEATURES,
    TARGETS,
    WINDOW_ROWS,
    feature_vector,
)
from candlemill.operators.scaling import (
    MinMaxScaler,
    array_widths,
    min_max_arrays,
    scale_array,
)
from candlemill.operators.series import BAR_LAYOUT
from candlemill.session import checkpoint_to_shared_dir, get_task_count
from candlemill.sources.stores import TableStore, create_local_df

SCORING_COLUMNS = (*BAR_KEY, "close_price", *MODEL_FEATURES)
TRAINING_COLUMNS = (*SCORING_COLUMNS, *TARGETS)
FLAT_WINDOW_SIZE = WINDOW_ROWS * len(MODEL_FEATURES)

# Each window is labeled with the next row's targets. With 0 it uses its own last row's, which matches inference.
LABEL_LEAD = 1

SCALER_SCHEMA = "ticker string, x_min array<double>, x_max array<double>, y_min array<double>, y_max array<double>"
SEQUENCE_SCHEMA = (
    "ticker string, bar_time timestamp_ntz, first_input_time timestamp_ntz, last_input_time timestamp_ntz, "
    "inputs array<double>, label double"
)


def build_training_samples(
    features_df: DataFrame, label_lead: int = LABEL_LEAD
) -> DataFrame:
    """Turn each row that ends a full window into a training sample.

    A sample keeps the row's own close and features, and takes its ``bar_time`` and targets from the row
    ``label_lead`` rows ahead. These columns are null on all other rows. ``row_no`` records the row order.
    """
    is_window_end = FEATURE_LAYOUT.position() >= WINDOW_ROWS - 1
    labels = {
        name: F.when(is_window_end, FEATURE_LAYOUT.later(name, label_lead))
        for name in ("bar_time", *TARGETS)
    }
    return features_df.withColumns({"row_no": FEATURE_LAYOUT.position(), **labels})


def get_latest_rows(features_df: DataFrame) -> DataFrame:
    """Return the latest 30 rows per ticker, with ``step`` 0 to 29 and the features as an array.

    Tickers with fewer than 30 rows are dropped.
    """
    return (
        with_step(features_df)
        .filter((F.col("step") >= 0) & (F.col("feature_rows") >= WINDOW_ROWS))
        .select(
            "ticker",
            "step",
            "bar_time",
            "close_price",
            feature_vector().alias("features"),
        )
    )


def get_latest_windows(features_df: DataFrame) -> DataFrame:
    """Return one row per ticker with its latest bar, latest window as ``inputs``, and full-history min/max values.

    The window is incomplete if the ticker's ``feature_rows`` count is below 30.
    """
    require_columns(features_df, SCORING_COLUMNS)
    window = FEATURE_LAYOUT.whole()
    history = F.struct(
        *min_max_arrays(MODEL_FEATURES, "x", window),
        *min_max_arrays(["close_price"], "y", window),
    )
    steps = F.sort_array(
        F.collect_list(F.struct("step", feature_vector().alias("features")))
    )
    return (
        with_step(features_df.withColumn("history", history))
        .filter(F.col("step") >= 0)
        .groupBy("ticker")
        .agg(
            *(
                F.max_by(name, "step").alias(name)
                for name in ("feature_rows", "bar_time", "close_price", "history")
            ),
            F.flatten(steps["features"]).alias("inputs"),
        )
    )


def with_step(features_df: DataFrame) -> DataFrame:
    """Add ``feature_rows``, the ticker's row count, and ``step``, a row index that ends at 29 on its latest row."""
    row_count = FEATURE_LAYOUT.overall("count(1)")
    step = FEATURE_LAYOUT.position() - row_count + WINDOW_ROWS
    return features_df.withColumns(
        {"feature_rows": row_count, "step": step.cast("int")}
    )


def get_scaler_store(spark: SparkSession, path: str) -> TableStore:
    """Return the store of per-ticker min/max values for the 25 features (``x``) and the three targets (``y``)."""
    return TableStore(spark, path, SCALER_SCHEMA, key=["ticker"])


def scale_per_ticker(features_df: DataFrame, scaler_store: TableStore) -> DataFrame:
    """Min-max scale each ticker's rows and save its scaler. ``restored_t1`` is the inverse-scaled first target."""
    require_columns(features_df, TRAINING_COLUMNS)
    df = checkpoint_to_shared_dir(features_df.selectExpr(*TRAINING_COLUMNS))
    scaler_store.replace(
        df.groupBy("ticker").agg(
            *min_max_arrays(MODEL_FEATURES, "x"), *min_max_arrays(TARGETS, "y")
        )
    )
    targets = F.col("targets")
    return (
        df.join(
            scaler_store.read_or_empty().select(
                "*", array_widths("x"), array_widths("y")
            ),
            "ticker",
        )
        .withColumn("targets", scale_array(F.array(*TARGETS), "y_min", "y_width"))
        .select(
            *BAR_KEY,
            scale_array(feature_vector(), "x_min", "x_width").alias("features"),
            *(
                targets[i].alias(f"scaled_t{horizon}")
                for i, horizon in enumerate(HORIZONS)
            ),
            (F.col("y_min")[0] + targets[0] * F.col("y_width")[0]).alias("restored_t1"),
        )
    )


def build_sequences(features_df: DataFrame, scaler_path: str) -> DataFrame:
    """For each row, flatten the previous 30 rows into an input array and use the row's next close as the label.

    Values are min-max scaled across all tickers. Windows are built after the last shuffle, so that shuffle moves
    each row only once.
    """
    label = TARGETS[0]
    require_columns(features_df, [*BAR_KEY, *MODEL_FEATURES, label])
    spark = features_df.sparkSession
    df = checkpoint_to_shared_dir(
        features_df.selectExpr(*BAR_KEY, *MODEL_FEATURES, label)
    )
    scaler = MinMaxScaler.of(df, [*MODEL_FEATURES, label])
    if scaler is None:
        return create_local_df(spark, SEQUENCE_SCHEMA)
    scaler.save(spark, scaler_path)
    return (
        df.withColumns(scaler.scaled())
        .select(
            *BAR_KEY, feature_vector().alias("features"), F.col(label).alias("label")
        )
        .repartition(get_task_count(spark), "ticker")
        .select(
            *BAR_KEY,
            BAR_LAYOUT.earlier("bar_time", WINDOW_ROWS).alias("first_input_time"),
            BAR_LAYOUT.earlier("bar_time").alias("last_input_time"),
            F.concat(
                *(
                    BAR_LAYOUT.earlier("features", lag)
                    for lag in range(WINDOW_ROWS, 0, -1)
                )
            ).alias("inputs"),
            "label",
        )
        .filter(F.isnotnull("first_input_time"))
    )
