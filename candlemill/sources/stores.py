"""Parquet tables that are overwritten in full or by partition. Each table supports one writer at a time."""

import logging
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.errors import InvalidInputError, require_columns
from candlemill.operators.skew import broadcast_if_small
from candlemill.session import (
    checkpoint_to_shared_dir,
    default_settings,
    new_work_dir,
    get_checkpoint_dir,
    get_task_count,
)
from candlemill.sources.files import SUCCESS_MARKER, Folder, staging_folder

log = logging.getLogger(__name__)

READY_MARK, APPLIED_MARK = "_READY", "_APPLIED"
MAX_EXPLICIT_PARTITIONS = 1000


def create_local_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted weights. Empty by default."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so that later reads benefit from column pruning."""
    return _write_and_reload(df, new_work_dir(df.sparkSession, label))


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` whose tables are deleted on exit, so streams do not leak files."""
    with staging_folder(spark, f"{get_checkpoint_dir(spark)}/batch-") as temp_dir:
        yield lambda df: _write_and_reload(df, f"{temp_dir.path}/{uuid.uuid4().hex}")


def write_report(df: DataFrame, path: str, description: str) -> int:
    """Write a report of any size, overwriting the previous one, then log and return its row count."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.mode("overwrite").parquet(
        path
    )
    log.info("%s: %d, listed in %s", description, observation.get["rows"], path)
    return observation.get["rows"]


class TableStore:
    """A Parquet table with an explicit schema, partitioned by ``folder_by``, with files sorted by ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        folder_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.fields = schema
        self.columns = StructType.fromDDL(schema).names
        self.folder_by = folder_by
        self.key = list(key)

    def has_files(self) -> bool:
        """Return whether the table has any files, including those of an incomplete write."""
        return self.is_complete() or self.folder.has("*")

    def is_complete(self) -> bool:
        """Return whether the table has a success marker."""
        return self.folder.has(SUCCESS_MARKER)

    def completed_at(self) -> int:
        """Return the time of the last complete write in epoch milliseconds, or 0 if the table is incomplete."""
        return Folder(self.spark, f"{self.path}/{SUCCESS_MARKER}").changed_at()

    def read(self, required: Sequence[str] = ()) -> DataFrame:
        """Read the table. Raise if it is missing or incomplete, or if its files lack a ``required`` column."""
        if not self.is_complete():
            raise InvalidInputError(f"there is no complete table at {self.path}")
        return self._read([self.path], required)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has no files. A partially written table still raises."""
        return (
            self.read()
            if self.has_files()
            else create_local_df(self.spark, self.fields)
        )

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that occur in ``df``. If there are only a few, the others are not even listed."""
        if self.folder_by is None or not self.is_complete():
            return self.read_or_empty()
        partitions_df = df.select(self.folder_by).distinct()
        names = [
            name
            for (name,) in partitions_df.select(self._folder_name()).take(
                MAX_EXPLICIT_PARTITIONS + 1
            )
        ]
        if len(names) > MAX_EXPLICIT_PARTITIONS:
            return self.read().join(
                broadcast_if_small(partitions_df), self.folder_by, "left_semi"
            )
        paths = self.folder.find(f"{self.folder_by}={{{','.join(names)}}}")
        return self._read(paths) if paths else create_local_df(self.spark, self.fields)

    def read_last_folder(self) -> DataFrame:
        """Read the last partition in lexicographic order."""
        paths = self.folder.find(f"{self.folder_by}=*")
        return (
            self._read([max(paths)])
            if paths
            else create_local_df(self.spark, self.fields)
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table and return the row count. An empty ``df`` leaves the table unchanged.

        The data is written once to a staging directory, which is then renamed into place. The previous version
        is kept under ``<path>.previous`` for rollback.
        """
        self.recover()
        with staging_folder(self.spark, f"{self.path}.incoming-") as staging_dir:
            if row_count := self._write(self._to_files(df), staging_dir.path, "append"):
                staging_dir.mark(READY_MARK)
                self._swap_in(staging_dir)
        if row_count:
            log.info("wrote %d rows to %s", row_count, self.path)
        else:
            log.warning("there are no rows to write; %s is left as it was", self.path)
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as new files and return the number of rows written."""
        return (
            self._write(self._to_files(df), self.path, "append")
            if self.has_files()
            else self.replace(df)
        )

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged. ``df`` must be materialized or checkpointed."""
        if not df.isEmpty():
            self.append(df.join(self.read_folders_of(df), self.key, "left_anti"))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key. If the table has no key, overwrite the existing rows instead.

        Only partitions that receive rows are rewritten, so a key must always map to the same partition.
        """
        self.recover()
        if not self.has_files():
            self.replace(df)
        elif not self.key:
            self.rewrite_folders(df)
        elif not (
            updates_df := checkpoint_to_shared_dir(df.select(*self.columns))
        ).isEmpty():
            self._merge(updates_df)

    def rewrite_folders(self, df: DataFrame) -> None:
        """Overwrite the partitions that occur in ``df`` and leave the others unchanged.

        Dynamic partition overwrite is not atomic, so the rows are written to a journal first. Once the journal
        entry is committed, :meth:`recover` can finish the overwrite after a failure at any point.
        """
        with staging_folder(self.spark, f"{self.path}.journal/") as journal_entry:
            _create_writer(df.select(*self.columns)).mode("append").parquet(
                journal_entry.path
            )
            journal_entry.mark(SUCCESS_MARKER)
            self._apply(journal_entry)

    def recover(self) -> None:
        """Finish any interrupted table swap or partition overwrite. Call this before a read-modify-write."""
        parent, name = posixpath.split(self.path)
        for marker_path in Folder(self.spark, parent or ".").find(
            f"{name}.incoming-*/{READY_MARK}"
        ):
            self._swap_in(Folder(self.spark, posixpath.dirname(marker_path)))
        for path in Folder(self.spark, f"{self.path}.journal").find("*"):
            journal_entry = Folder(self.spark, path)
            if journal_entry.has(SUCCESS_MARKER) and not journal_entry.has(
                APPLIED_MARK
            ):
                log.warning("finishing the interrupted rewrite %s", journal_entry.path)
                self._apply(journal_entry)

    def _swap_in(self, staging_dir: Folder) -> None:
        if self.folder.exists():
            self.folder.publish_as(
                Folder(self.spark, f"{self.path}.previous/{time.time_ns()}")
            )
        staging_dir.publish_as(self.folder)

    def _merge(self, updates: DataFrame) -> None:
        self.rewrite_folders(
            self.read_folders_of(updates)
            .join(updates, self.key, "left_anti")
            .unionByName(updates)
        )

    def _apply(self, journal_entry: Folder) -> None:
        df = self.spark.read.schema(self.fields).parquet(journal_entry.path)
        self._write(self._to_files(df), self.path, "overwrite", folders="dynamic")
        journal_entry.mark(APPLIED_MARK)

    def _read(self, paths: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
        # By default, Spark launches one task per directory just to list files.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_task_count(self.spark)
            )
        }
        with default_settings(self.spark, listing_conf):
            if required:
                require_columns(self.spark.read.parquet(self.path), required)
            raw_df = (
                self.spark.read.schema(self._file_fields())
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return self._from_files(raw_df)

    def _write(
        self, df: DataFrame, path: str, mode: str, folders: str = "static"
    ) -> int:
        partition_columns = [self.folder_by] if self.folder_by else []
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if self.key:
            df = df.sortWithinPartitions(
                *dict.fromkeys([*partition_columns, *self.key])
            )
        options = {
            "partitionOverwriteMode": folders,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        _create_writer(df).mode(mode).partitionBy(*partition_columns).options(
            **options
        ).parquet(path)
        return observation.get["rows"]

    def _file_fields(self) -> str:
        return self.fields

    def _folder_name(self) -> Column:
        return F.col(self.folder_by).cast("string")

    def _to_files(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Partitions too large for one task are split."""
        df = df.selectExpr(*self.columns)
        return df.hint("rebalance", self.folder_by) if self.folder_by else df

    def _from_files(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns)


class TickerStore(TableStore):
    """A table partitioned by ticker, with one row per ticker and ``subkey``.

    Empty, very long or non-ASCII tickers may not round-trip as directory names. These use a hash as the
    partition value and store the original ticker in ``ticker_text``.
    """

    PLAIN_TICKER = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,63}\z"
    HASH_PREFIX = "~"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, subkey: str = "bar_time"
    ):
        super().__init__(
            spark, path, schema, key=["ticker", subkey], folder_by="ticker"
        )
        self.subkey = subkey

    def patch(
        self,
        inserts: DataFrame,
        deletes: DataFrame,
        survivors: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Filter the existing rows of the tickers in ``deletes`` with ``survivors``, and add ``inserts``.

        Only those tickers' partitions are rewritten; the others just have a file appended. ``inserts`` and
        ``deletes`` must no longer depend on the table's files, so checkpoint them first.
        """
        inserts = inserts.select(*self.columns)
        deletes = broadcast_if_small(deletes.select("ticker").distinct())
        if not deletes.isEmpty():
            merged = survivors(self.read_folders_of(deletes)).unionByName(
                inserts.join(deletes, "ticker", "left_semi")
            )
            # Dynamic overwrite skips partitions with no rows, so add a placeholder for tickers that may end up empty.
            placeholders = deletes.join(
                inserts.select("ticker").distinct(), "ticker", "left_anti"
            )
            self.rewrite_folders(
                merged.unionByName(placeholders, allowMissingColumns=True)
            )
        self.append(inserts.join(deletes, "ticker", "left_anti"))

    def _file_fields(self) -> str:
        return f"{self.fields}, ticker_text string"

    def _folder_name(self) -> Column:
        hashed_ticker = F.concat(F.lit(self.HASH_PREFIX), F.sha2("ticker", 256))
        return F.when(
            F.col("ticker").rlike(self.PLAIN_TICKER), F.col("ticker")
        ).otherwise(hashed_ticker)

    def _to_files(self, df: DataFrame) -> DataFrame:
        # Spark eliminates this shuffle when the input comes directly from windows partitioned by ticker.
        partitioned_df = df.selectExpr(*self.columns).repartition(
            get_task_count(self.spark), "ticker"
        )
        encoded_df = partitioned_df.withColumns(
            {"ticker_text": F.col("ticker"), "ticker": self._folder_name()}
        )
        return encoded_df.withColumn("ticker_text", F.nullif("ticker_text", "ticker"))

    def _from_files(self, df: DataFrame) -> DataFrame:
        # Union two branches so that ticker filters can still prune the unhashed partitions.
        df = df.where(F.isnotnull(self.subkey))
        is_hashed = F.col("ticker").startswith(self.HASH_PREFIX)
        decoded_df = df.where(is_hashed).withColumn("ticker", F.col("ticker_text"))
        return super()._from_files(df.where(~is_hashed).union(decoded_df))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    _create_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with dictionary encoding disabled for double and binary columns.

    Their values rarely repeat, so building dictionaries dominates write time and saves no space.
    """
    high_cardinality_columns = (
        name for name, dtype in df.dtypes if dtype in ("double", "binary")
    )
    return df.write.options(
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in high_cardinality_columns
        }
    )
