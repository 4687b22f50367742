"""Run configuration for streaming queries, and exactly-once micro-batch processing."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlemill.functions.calendar import date_hour
from candlemill.operators.cleaning import is_valid_tick
from candlemill.session import default_settings, get_task_count
from candlemill.sources.stores import TableStore, create_local_df, work_tables

log = logging.getLogger(__name__)

# Keep state on disk in RocksDB, with changelog checkpointing so that each batch uploads only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Receives the rows changed by a batch. The last batch may be redelivered after a restart.
Sink = Callable[[DataFrame], object]
# Maps the stored state and a batch to the rows to upsert.
StateUpdater = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamRun:
    """Output location, checkpoint location and trigger interval for streaming queries.

    If ``interval`` is None, a query processes the available data and stops. Late records are never dropped:
    ``lateness`` only sets how long results that should be published once are delayed to wait for late data.
    """

    folder: str
    interval: timedelta | None = timedelta(seconds=10)
    lateness: timedelta = timedelta(hours=1)
    files_per_batch: int = 1000

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the run's directory."""
        return f"{self.folder}/{name}"

    def set_aside(self, name: str, df: DataFrame, key_columns: list[str]) -> None:
        """Quarantine out-of-order records, deduplicated by key, and log their count."""
        if count := df.count():
            log.warning(
                "%d records came out of order; they are listed in %s",
                count,
                self.path(name),
            )
            TableStore(
                df.sparkSession, self.path(name), df.schema.toDDL(), key_columns
            ).insert_new(df)

    def start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a streaming query, resuming from the checkpoint for ``name`` if there is one."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": format_duration(self.interval)}
        )
        with default_settings(
            spark,
            {
                **STATE_SETTINGS,
                "spark.sql.shuffle.partitions": str(get_task_count(spark)),
            },
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.path(f"checkpoints/{name}")
            )

    def emit_changes(
        self, name: str, stream_df: DataFrame, sink: Sink | str
    ) -> StreamingQuery:
        """Send each batch's new or changed rows to a function, or to a built-in sink such as 'console'."""
        if isinstance(sink, str):
            return self.start(
                stream_df.sparkSession,
                name,
                stream_df.writeStream.outputMode("update").format(sink),
            )
        return self.each_batch(name, stream_df, lambda changes_df, _: sink(changes_df))

    def fold_into(
        self,
        name: str,
        stream_df: DataFrame,
        store: TableStore,
        update_state: StateUpdater,
    ) -> StreamingQuery:
        """Upsert ``update_state(state_df, batch_df)`` exactly once per batch, reading only the affected partitions.

        A stateful operator would route all rows of a hot key through one task. ``update_state`` runs as a batch
        job, so it can spread them across tasks.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with work_tables(store.spark) as materialize:
                _apply_batch_to_state(
                    materialize(batch_df),
                    batch_id,
                    store,
                    update_state,
                    store.read_folders_of,
                )

        return self.each_batch(name, stream_df, process_batch)

    def fold_trades_into(
        self,
        name: str,
        ticks_df: DataFrame,
        store: TableStore,
        update_state: StateUpdater,
        read_state: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Like :meth:`fold_into`, for valid, deduplicated trades. ``read_state`` loads the rows they can affect.

        The query itself is stateless. Processed trade ids are stored partitioned by hour, and each batch is checked
        only against its own hours and id range. Batch cost therefore does not grow with history, and each trade is
        counted exactly once, however late or often it arrives.
        """
        schema = "tick_id bigint, batch_id bigint, hour bigint"
        processed_ids = TableStore(
            store.spark,
            self.path(f"state/{name}_ids"),
            schema,
            key=["tick_id"],
            folder_by="hour",
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with work_tables(store.spark) as materialize:
                trades_df = materialize(
                    batch_df.distinct().withColumn("hour", date_hour("tick_time"))
                )
                if processed_ids.has_files():
                    in_id_range = F.col("tick_id").between(
                        *trades_df.agg(F.min("tick_id"), F.max("tick_id")).first()
                    )
                    seen_ids_df = processed_ids.read_folders_of(trades_df).filter(
                        in_id_range & (F.col("batch_id") < batch_id)
                    )
                    if not seen_ids_df.isEmpty():
                        trades_df = materialize(
                            trades_df.join(seen_ids_df, "tick_id", "left_anti")
                        )
                processed_ids.append(
                    trades_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                )
                _apply_batch_to_state(
                    trades_df.drop("hour"), batch_id, store, update_state, read_state
                )

        return self.each_batch(
            name, ticks_df.filter(is_valid_tick()).drop("received_at"), process_batch
        )

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its id. The last batch may be replayed after a restart."""
        spark = stream_df.sparkSession
        # Adaptive query execution is disabled in a stream's own session. A union runs in the session of its first
        # input, so starting from an empty DataFrame moves the batch to the outer session.
        empty_df = create_local_df(spark, stream_df.schema.toDDL())
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(empty_df.union(batch_df), batch_id)
        )
        return self.start(spark, name, writer.outputMode("update"))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _apply_batch_to_state(
    batch_df: DataFrame,
    batch_id: int,
    store: TableStore,
    update_state: StateUpdater,
    read_state: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply a batch idempotently, using the stored ``batch_id`` to skip a replayed batch that was already applied."""
    store.recover()
    if (
        not batch_df.isEmpty()
        and (state_df := read_state(batch_df))
        .filter(F.col("batch_id") == batch_id)
        .isEmpty()
    ):
        store.upsert(
            update_state(state_df.drop("batch_id"), batch_df).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
        )
