"""Helpers for building small test tables and comparing results."""

import contextlib
import importlib.util
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sources.tables import SCHEMAS, table_path


def _coerce_decimal(value, data_type):
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(data_type)
        else value
    )


def write_rows(path, table, rows):
    """Write dicts, or tuples in column order, to Parquet with the schema of ``table``. Missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_records = [
        {
            field.name: _coerce_decimal(row.get(field.name), field.type)
            for field in schema
        }
        for row in records
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_records, schema), path)


def make_data_dir(folder, **tables):
    """Create a data directory with the given rows per table. All other tables are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(folder, name), name, tables.get(name, []))
    return str(folder)


def read_table_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_duckdb_query(data_dir, sql, **dataframes):
    """Run DuckDB SQL over a data directory, registering any given Spark DataFrames as additional views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def get_reference_sql(job):
    """Return the reference SQL for a job, or None if it has none."""
    if importlib.util.find_spec(f"{job.__module__}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def collect_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        exact_key = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact_key, [
            (row[i] is None, round(row[i] or 0, 6)) for i in sorted(float_indices)
        ]

    def values_match(actual_value, expected_value):
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-7
            )
        return actual_value == expected_value

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same column names, types and rows as the result of a SQL query."""
    expected = run_duckdb_query(data_dir, sql)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(df, expected)


def compute_connected_components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def fail_once(monkeypatch, target, name, when=lambda *args: True):
    """Simulate a job interruption by patching a function to raise on the first call that satisfies ``when``."""
    original = getattr(target, name)
    failure_pending = [True]

    def wrapper(*args):
        if failure_pending and when(*args):
            failure_pending.clear()
            raise InterruptedError("stopped by the test")
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)


@contextlib.contextmanager
def session_setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextlib.contextmanager
def run_ahead(request, test, check):
    """Submit ``check`` with the parameters of each selected case of ``test``, and yield the futures keyed by case.

    Query planning dominates on small tables, so several jobs run concurrently and each case waits on its own future.
    """
    selected_items = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            item: pool.submit(check, **item.callspec.params) for item in selected_items
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextlib.contextmanager
def rows_scanned(monkeypatch, *methods):
    """Record (rows in input files, rows returned) for each call to the given ``KeyedTable`` lookup ``methods``."""
    calls = []

    def instrument(method):
        def wrapper(*args):
            result_df = method(*args)
            file_row_counts = (
                pq.read_metadata(unquote(urlparse(uri).path)).num_rows
                for uri in result_df.inputFiles()
            )
            calls.append((sum(file_row_counts), result_df.count()))
            return result_df

        return wrapper

    with monkeypatch.context() as patch:
        for name in methods:
            patch.setattr(KeyedTable, name, instrument(getattr(KeyedTable, name)))
        yield calls
