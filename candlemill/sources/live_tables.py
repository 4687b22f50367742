"""Keyed tables that receive small incremental upserts from a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.skew import broadcast_if_small
from candlemill.sources.stores import TableStore

NUM_SLOTS = 32


class LiveTable(TableStore):
    """A merge-on-read table: each upsert writes only its own rows, to the next partition in a ring buffer.

    Reads return the latest version of each key. When the ring wraps around, all current rows are compacted into
    its first partition. Only one in every ``slots`` upserts rewrites the table, and no cleanup is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        key: Sequence[str],
        slots: int = NUM_SLOTS,
    ):
        super().__init__(spark, path, schema_ddl, key)
        self.slots = slots
        self.versions = TableStore(
            spark,
            path,
            f"{schema_ddl}, version bigint, slot int",
            key,
            folder_by="slot",
        )

    def read(self, required: Sequence[str] = ()) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.versions.read(required))

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``df``, without shuffling rows for other keys."""
        keys_df = broadcast_if_small(df.select(*self.key).distinct())
        return self._newest(
            self.versions.read_or_empty().join(keys_df, self.key, "left_semi")
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the entire table."""
        return self.versions.replace(self._as_version(df, 0))

    def recover(self) -> None:
        """Complete an interrupted write."""
        self.versions.recover()

    def _merge(self, updates_df: DataFrame) -> None:
        next_version = self.versions.read().agg(F.max("version")).first()[0] + 1
        if next_version % self.slots == 0:
            updates_df = (
                self.read()
                .join(updates_df, self.key, "left_anti")
                .unionByName(updates_df)
            )
        self.versions.rewrite_folders(self._as_version(updates_df, next_version))

    def _as_version(self, df: DataFrame, version: int) -> DataFrame:
        return df.withColumns(
            {
                "version": F.lit(version).cast("bigint"),
                "slot": F.lit(version % self.slots),
            }
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.columns), "version").alias("newest")
        return versions_df.groupBy(*self.key).agg(latest_row).select("newest.*")
