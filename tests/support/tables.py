"""Helpers for writing small input tables and comparing results row by row."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftlens.sources.tables import SCHEMAS
from driftlens.storage import table_path


def append_rows(tables_dir, name: str, rows) -> str:
    """Append the rows to table ``name`` as a new Parquet file and return the tables directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    path = Path(table_path(str(tables_dir), name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / f"part-{uuid.uuid4().hex}.parquet")
    return str(tables_dir)


def read_stored_rows(tables_dir, name: str) -> list[dict]:
    return pq.read_table(table_path(str(tables_dir), name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_part_files(folder) -> list[str]:
    """Return the contents of every part file under a folder, searching recursively."""
    return [path.read_bytes().decode() for path in sorted(Path(folder).rglob("part-*"))]


def assert_same_rows(
    actual: list[dict], expected: list[dict], rtol=1e-9, atol=0.0
) -> None:
    """Assert rows match in any order. Floats use the tolerances; zeros must be exact without atol."""
    assert len(actual) == len(expected)
    actual, expected = (
        sorted(rows, key=lambda r: _sort_key(r.values())) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            message = f"{name} of the row that starts {list(actual_row.values())[0]!r}"
            if (
                actual_row[name] is not None
                and np.asarray(actual_row[name]).dtype.kind == "f"
            ):
                assert value is not None, message
                np.testing.assert_allclose(
                    np.ravel(actual_row[name]),
                    np.ravel(value),
                    rtol,
                    atol,
                    err_msg=message,
                )
            else:
                expected_value = (
                    value.ravel().tolist() if isinstance(value, np.ndarray) else value
                )
                assert actual_row[name] == expected_value, message


def _sort_key(values) -> list:
    key_values = [
        value for value in values if not isinstance(value, (float, list, np.ndarray))
    ]
    return [(value is not None, value) for value in key_values]
