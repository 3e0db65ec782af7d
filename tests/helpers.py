"""Helpers for building small test inputs and comparing results with expected rows."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.plans.catalog import load_sql_statements
from tallyloom.sources.schemas import TABLE_SCHEMAS


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema of `table_name`. Columns missing from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    rows = [
        {
            **row,
            **{
                key: Decimal(str(row[key]))
                for key in decimal_cols
                if row.get(key) is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_table_df(spark, table_name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_files(root: Path, files: Mapping[str, bytes | str]) -> str:
    """Write the given files under `root` and return the directory path."""
    for name, content in files.items():
        path = root / name.lstrip("/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def make_zip(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_upload_rows(
    area: str, files: Mapping[str, bytes | str], first_id: int = 1, day: int = 0
) -> list[dict]:
    """Build upload log rows for the given files, all with the same modification time."""
    payloads = {
        path: content.encode() if isinstance(content, str) else content
        for path, content in files.items()
    }
    modified = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day)
    return [
        {
            "file_id": i,
            "area": area,
            "file_path": path,
            "modified": modified,
            "n_bytes": len(data),
            "payload": data,
        }
        for i, (path, data) in enumerate(payloads.items(), first_id)
    ]


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB against the tables in `data_dir`. `sql` is SQL text or the name of a `.sql` file."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(load_sql_statements().get(sql, sql)).to_arrow_table()


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return query_duckdb(data_dir, sql).to_pandas()


def get_latest_payloads(data_dir: str, area: str) -> dict[str, bytes]:
    rows = query_duckdb(data_dir, "current_uploads").to_pylist()
    return dict(
        sorted(
            (row["file_path"], row["payload"]) for row in rows if row["area"] == area
        )
    )


def to_row_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [tuple(row) for row in table]


def _is_close(actual, expected, rel: float, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual, expected, rel: float = 1e-9, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Rows are paired by exact values, then floats are compared with tolerance."""
    actual, expected = to_row_tuples(actual), to_row_tuples(expected)
    assert len(actual) == len(expected)
    approx_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float | list | Decimal)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for i, value in enumerate(row) if i not in approx_indices
        ]
        return exact_values, [
            round(float(row[i] or 0), 4)
            for i in sorted(approx_indices)
            if not isinstance(row[i], list)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, rel, tolerance
        ), f"{actual_row} differs from {expected_row}"


def run_named_concurrently(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run `func` on each name concurrently and return completed futures. Errors are raised only by `result()`."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def get_selected_names(request) -> set[str]:
    """Return the values of the `name` parameter for the selected tests in the requesting module."""
    return {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Temporarily override Spark configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
