"""Test helpers for reading and writing Parquet tables and comparing rows regardless of order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql.types import StructType

from stakefile.runtime import create_local_df
from stakefile.sources.warehouse import SCHEMAS

_ARROW_TYPES = {
    "date": pa.date32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def write_rows(path, table, rows):
    """Write rows (dicts, or tuples in column order) to a single Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    """Write every warehouse table to `folder`. Tables that are not passed are written empty."""
    for table in SCHEMAS:
        write_rows(f"{folder}/{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb(data_dir, sql):
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(result.columns, dtypes)
        ]
        return columns, result.fetchall()


def fetch_sql_rows(data_dir, sql):
    columns, rows = run_duckdb(data_dir, sql)
    row_factory = Row(*(name for name, _ in columns))
    return [row_factory(*row) for row in rows]


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def assert_same_rows(actual, expected):
    actual = _count_normalized_rows(actual)
    expected = _count_normalized_rows(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {unexpected[:3]}\n"
        f"{len(missing)} missing rows such as {missing[:3]}"
    )


def assert_matches_sql(actual_df, data_dir, sql):
    columns, rows = run_duckdb(data_dir, sql)
    assert actual_df.dtypes == columns, f"{actual_df.dtypes} != {columns}"
    assert_same_rows(actual_df.collect(), rows)


def read_files_under(folder, pattern="*"):
    """Return the content of every matching file under `folder`, keyed by relative path."""
    paths = sorted(path for path in Path(folder).rglob(pattern) if path.is_file())
    return {path.relative_to(folder).as_posix(): path.read_bytes() for path in paths}


def get_modification_times(folder):
    """Return the mtime of each file under `folder`, for asserting that a run modified nothing."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _count_normalized_rows(rows):
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )
