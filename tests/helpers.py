"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.instants import to_utc
from millrace.sources.tables import SCHEMAS

START = to_utc("2025-03-01T00:00:00Z")


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(schema: str, rows: Iterable[Sequence | Mapping]) -> DataFrame:
    return SparkSession.active().createDataFrame(create_arrow_table(schema, rows))


def records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to UTC and maps to dicts."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return _normalize_value(table.to_pylist(maps_as_pydicts="strict"))


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    collected = records(rows.select(*columns) if columns else rows)
    return sorted((tuple(row.values()) for row in collected), key=_sort_key)


def values(rows: DataFrame, column: str) -> list:
    """Collect a single column as a sorted list."""
    return [value for (value,) in collect_tuples(rows, column)]


def evaluate(column_fn, inputs: Iterable, data_type: str = "string") -> list:
    """Apply a column function to each input and return the results."""
    df = create_df(f"given {data_type}", [(value,) for value in inputs])
    return [
        row["value"]
        for row in records(df.select(column_fn(F.col("given")).alias("value")))
    ]


def assert_maps(column_fn, cases: Mapping, data_type: str = "string") -> None:
    """Assert that a column function maps each key of ``cases`` to its expected value."""
    assert dict(zip(cases, evaluate(column_fn, cases, data_type))) == cases


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def land(source_dir: Path, table: str, rows: pa.Table | Iterable[Mapping]) -> None:
    """Append rows to a landing table as a new Parquet file."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(SCHEMAS[table], rows)
    )
    file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def landed(source_dir: Path, table: str) -> list[dict]:
    return records(pq.read_table(source_dir / f"{table}.parquet"))


def run_sql(source_dir: Path, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in source_dir.glob("*.parquet"):
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path_glob}')"
            )
        return records(connection.sql(query).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    datasets = [
        (
            records(dataset)
            if isinstance(dataset, DataFrame)
            else _normalize_value(list(dataset))
        )
        for dataset in (actual, expected)
    ]
    actual, expected = (sorted(rows, key=_row_key) for rows in datasets)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"\n found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _normalize_value(value):
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    return to_utc(value) if isinstance(value, datetime) else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k]) for k in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return repr(actual) == repr(expected) or math.isclose(
            actual, expected, abs_tol=1e-9
        )
    return actual == expected


def _row_key(row: dict) -> tuple:
    """Build a sort key with floats last, so rounding cannot reorder otherwise distinct rows."""
    values = [row[name] for name in sorted(row)]
    non_floats = [None if isinstance(value, float) else value for value in values]
    return _sort_key(non_floats), [
        f"{v:.6e}" if isinstance(v, float) else "" for v in values
    ]


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    return (
        (0, 0)
        if value is None
        else (1, float(value) if isinstance(value, Decimal) else value)
    )
