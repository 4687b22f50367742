"""Tests for stores and connectors: partition layout, overwrites, crash recovery and the checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candlemill.errors import InvalidInputError
from candlemill.session import get_checkpoint_dir, get_task_count
from candlemill.sources.files import Folder
from candlemill.sources.live_tables import LiveTable
from candlemill.sources.stores import (
    MAX_EXPLICIT_PARTITIONS,
    TableStore,
    TickerStore,
    create_local_df,
)
from tests.support import SimulatedCrash, get_parquet_mtimes, stopping

FIELDS = "ticker string, day int, close double"


@pytest.fixture
def store(spark, tmp_path):
    store = TickerStore(spark, str(tmp_path / "bars"), FIELDS, subkey="day")
    store.replace(
        create_local_df(spark, FIELDS, [("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 3.0)])
    )
    return store


def read_sorted_rows(store):
    return sorted(map(tuple, store.read().collect()))


def test_ticker_filter_prunes_other_partitions(store, tmp_path):
    # This corrupt file would fail the read if its partition were scanned.
    (tmp_path / "bars" / "ticker=A" / "part-broken.parquet").write_text(
        "not a Parquet file"
    )
    assert store.read().filter("ticker = 'B'").collect() == [("B", 1, 3.0)]


def test_empty_or_failed_replace_preserves_existing_table(spark, store):
    mtimes_before = get_parquet_mtimes(store.path)
    assert store.replace(create_local_df(spark, FIELDS)) == 0
    with pytest.raises(Exception, match="bad row"):
        store.replace(
            store.read().withColumn("close", F.raise_error("bad row").cast("double"))
        )
    assert get_parquet_mtimes(store.path) == mtimes_before


def test_replace_recovers_complete_table_after_crash_during_write_or_swap(spark, store):
    old_rows = read_sorted_rows(store)
    new_rows = [("C", 1, 4.0)]
    with stopping(TableStore, "_write", after_calls=1), pytest.raises(SimulatedCrash):
        store.replace(create_local_df(spark, FIELDS, new_rows))
    store.recover()
    assert read_sorted_rows(store) == old_rows
    with stopping(Folder, "publish_as", after_calls=1), pytest.raises(SimulatedCrash):
        store.replace(create_local_df(spark, FIELDS, new_rows))
    store.recover()
    assert read_sorted_rows(store) == new_rows


def test_upsert_into_many_partitions_preserves_unmatched_rows(spark, tmp_path):
    store = TableStore(
        spark, f"{tmp_path}/days", FIELDS, key=["ticker", "day"], folder_by="day"
    )
    store.replace(
        create_local_df(spark, FIELDS, [("A", 0, 1.0), ("B", 0, 2.0), ("B", -1, 3.0)])
    )
    mtimes_before = get_parquet_mtimes(f"{store.path}/day=-1")
    new_rows = [("A", day, 9.0) for day in range(MAX_EXPLICIT_PARTITIONS + 1)]
    store.upsert(create_local_df(spark, FIELDS, new_rows))
    assert read_sorted_rows(store) == [*new_rows, ("B", -1, 3.0), ("B", 0, 2.0)]
    assert get_parquet_mtimes(f"{store.path}/day=-1") == mtimes_before


def test_live_table_writes_only_changed_rows_until_ring_buffer_is_full(spark, tmp_path):
    table = LiveTable(spark, f"{tmp_path}/live", FIELDS, ["ticker"], slots=3)
    expected = {}
    for day, (tickers, stored_row_count) in enumerate(
        [("ABCD", 4), ("A", 5), ("AE", 7), ("B", 8), ("C", 8)]
    ):
        table.upsert(
            create_local_df(
                spark,
                FIELDS,
                changed_rows := [(ticker, day, 1.0) for ticker in tickers],
            )
        )
        expected |= dict(zip(tickers, changed_rows))
        assert (read_sorted_rows(table), table.versions.read().count()) == (
            sorted(expected.values()),
            stored_row_count,
        )


def test_task_count_depends_on_master_cores_and_shuffle_partitions():
    def task_count_for(master, cores, conf):
        spark_context = SimpleNamespace(master=master, defaultParallelism=cores)
        return get_task_count(SimpleNamespace(sparkContext=spark_context, conf=conf))

    assert task_count_for("yarn", 2, {}) == 200
    assert task_count_for("yarn", 640, {}) == 640
    assert task_count_for("yarn", 640, {"spark.sql.shuffle.partitions": "7"}) == 7
    assert task_count_for("local-cluster[3,2,1024]", 6, {}) == 200
    assert task_count_for("local[6]", 6, {}) == 6


def test_read_raises_on_missing_table_or_column(spark, store, tmp_path):
    with pytest.raises(InvalidInputError, match="no complete table"):
        TableStore(spark, str(tmp_path / "absent"), FIELDS).read()
    with pytest.raises(InvalidInputError, match="volume"):
        TickerStore(spark, store.path, f"{FIELDS}, volume bigint", subkey="day").read(
            required=["close", "volume"]
        )


def test_partially_written_table_is_not_treated_as_empty(spark, store, tmp_path):
    (tmp_path / "bars" / "_SUCCESS").unlink()
    with pytest.raises(InvalidInputError):
        store.upsert(create_local_df(spark, FIELDS, [("C", 1, 4.0)]))
    assert store.replace(create_local_df(spark, FIELDS, [("C", 1, 4.0)])) == len(
        read_sorted_rows(store)
    )


def test_upsert_rewrites_only_affected_partitions(spark, store):
    mtimes_before = get_parquet_mtimes(f"{store.path}/ticker=B")
    store.upsert(create_local_df(spark, FIELDS, [("A", 2, 9.0), ("C", 1, 4.0)]))
    assert read_sorted_rows(store) == [
        ("A", 1, 1.0),
        ("A", 2, 9.0),
        ("B", 1, 3.0),
        ("C", 1, 4.0),
    ]
    assert get_parquet_mtimes(f"{store.path}/ticker=B") == mtimes_before


def test_patch_can_delete_all_rows_for_ticker(spark, store):
    tickers_with_deletes_df = create_local_df(spark, "ticker string", [("B",)])
    store.patch(
        create_local_df(spark, FIELDS, [("A", 3, 5.0)]),
        tickers_with_deletes_df,
        survivors=lambda df: df.filter("day > 1"),
    )
    assert read_sorted_rows(store) == [("A", 1, 1.0), ("A", 2, 2.0), ("A", 3, 5.0)]


def test_interrupted_upsert_is_applied_exactly_once(spark, store):
    with stopping(TableStore, "_apply"), pytest.raises(SimulatedCrash):
        store.upsert(create_local_df(spark, FIELDS, [("A", 2, 9.0)]))
    # Simulate the worst-case crash: the old partition is cleared but its replacement is not yet written.
    create_local_df(spark, "day int, close double").write.mode("overwrite").parquet(
        f"{store.path}/ticker=A"
    )
    store.upsert(create_local_df(spark, FIELDS, [("A", 3, 7.0)]))
    store.recover()
    assert read_sorted_rows(store) == [
        ("A", 1, 1.0),
        ("A", 2, 9.0),
        ("A", 3, 7.0),
        ("B", 1, 3.0),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
