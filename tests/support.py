"""Test helpers for writing small landing tables, running reference SQL and comparing results."""

import json
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from candlemill.cli import main
from candlemill.operators.arrays import arrow_schema
from candlemill.operators.sql import FEATURES_CTE
from candlemill.sources.tables import SCHEMAS, table_path


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples or dicts using the named landing table's schema."""
    schema = arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_landing_file(data_dir, name, rows):
    """Atomically add a Parquet file to a landing table, so a running stream never reads a partial file."""
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    temp_path = table_dir / ".unfinished"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(target_path)


def make_landing_df(spark, name, rows):
    """Build a DataFrame from rows using the named landing table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def run_command(data_dir, output_dir, *args):
    """Run the CLI in the current session and return its exit code."""
    return main(["--data", str(data_dir), "--output", str(output_dir), *args])


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB, with a view registered for each table in the data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def frame(rows):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return rows.toArrow().to_pandas()


def feature_frame(data_dir, table="features"):
    """Return sorted feature rows from the reference SQL. The 'scorable' table also includes rows without targets."""
    return run_sql(
        f"WITH RECURSIVE {FEATURES_CTE} FROM {table} ORDER BY ticker, bar_time",
        data_dir,
    ).to_pandas()


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def stopping(owner, name, after_calls=0):
    """Patch a function to raise SimulatedCrash once `after_calls` calls have completed, or before it runs if 0."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_with_crash(*args, **kwargs):
        result = original(*args, **kwargs) if after_calls else None
        if next(call_counter) >= after_calls:
            raise SimulatedCrash(name)
        return result

    with patch.object(owner, name, call_with_crash):
        yield


def get_parquet_mtimes(directory):
    """Map the relative path of each Parquet part file under a directory to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


def get_physical_plan(rows):
    """Return a DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert equal column names, types and rows, ignoring row order, floating-point rounding and JSON payload formatting."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact(field.type) and field.name != "payload"
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)


def _is_exact(data_type):
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))


def _assert_same_column(name, actual, expected, tolerance):
    assert actual.is_null().equals(expected.is_null()), f"{name} is null on other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual, expected = pc.list_flatten(actual), pc.list_flatten(expected)
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-10,
            atol=tolerance,
            err_msg=name,
        )
    elif name == "payload" and pa.types.is_string(actual.type):
        parsed = [
            [text and json.loads(text) for text in column.to_pylist()]
            for column in (actual, expected)
        ]
        assert parsed[0] == parsed[1]
    else:
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert (
            not mismatches
        ), f"{name} differs on {len(mismatches)} rows, such as {mismatches[:3]}"
