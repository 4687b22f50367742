"""Helpers shared by the corpus operators: intermediate tables and per-worker cached objects."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from candlemill.session import new_work_dir

# Small row groups bound writer and reader memory, even when individual values are large.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def written_wide(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows with large values as Parquet in the shared directory, so they survive executor loss."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.options(**WIDE_ROW_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_per_worker[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for each worker's cached copy.

    The object is serialized with its class definition, so executors do not need this package installed.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = pickle.loads(broadcast.value.pop("pickled"))
        return broadcast.value["copy"]

    return get_worker_copy
