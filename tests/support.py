"""Test helpers for building small tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from hashlib import md5
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from smeltery.operators.skew import HOT_KEY_ROWS_SETTING
from smeltery.queries import get_sql_definition, with_shared_ctes
from smeltery.sources.extract import TABLES
from smeltery.sources.schemas import to_ddl
from smeltery.storage.tables import StagedWrite

OPEN_END = datetime(2099, 1, 1, 12)
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"

# Force the plans used for large tables: disable automatic broadcast joins and split hot keys.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    HOT_KEY_ROWS_SETTING: 5,
}

ALL_TABLES = TABLES | {
    "customer": {"c_custkey": "bigint", "c_name": "string", "c_nationkey": "int"},
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "nation": {"n_nationkey": "int", "n_name": "string"},
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(columns, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(records, schema)


def create_df(spark, columns, rows):
    return spark.createDataFrame(arrow_table(columns, rows), to_ddl(columns))


def write_extract(extract_dir: Path, tables: dict, part: int = 0) -> str:
    """Write one Parquet file per extract table. Tables missing from ``tables`` get an empty file."""
    for name, columns in ALL_TABLES.items():
        table_dir = extract_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(columns, tables.get(name, [])),
            table_dir / f"part-{part}.parquet",
        )
    return str(extract_dir)


def write_suite(suite_dir: Path, name: str, *expectations: tuple[str, dict]) -> str:
    """Write an expectation suite as a JSON file in ``suite_dir``."""
    configs = [
        {"expectation_type": expectation_type, "kwargs": kwargs}
        for expectation_type, kwargs in expectations
    ]
    suite = {
        "expectation_suite_name": name,
        "expectations": configs,
        "meta": {"owner": "sales"},
    }
    suite_dir.mkdir(exist_ok=True)
    (suite_dir / f"{name}.json").write_text(json.dumps(suite, indent=2))
    return str(suite_dir)


def to_multiset(rows, *columns) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, rounding floats to nine significant digits."""
    if not isinstance(rows, list):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract table."""
    connection = duckdb.connect()
    for name in ALL_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_duckdb(data_dir, statement: str) -> list[tuple]:
    """Run a DuckDB statement against an extract and the shared CTEs, and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(statement)).fetchall()


def assert_matches_definition(result_df, query, data_dir) -> None:
    reference = connect_duckdb(data_dir).sql(get_sql_definition(query))
    assert result_df.columns == reference.columns
    actual = to_multiset(result_df)
    expected = to_multiset(reference.fetchall())
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark):
    """Capture the physical plan of each DataFrame written to Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}),
        patch.object(DataFrameWriter, "parquet", record_and_write),
    ):
        yield plans


def expected_surrogate_key(customer_id: int, valid_from: datetime) -> str:
    """Compute a customer version's surrogate key without Spark."""
    fraction = f".{valid_from.microsecond:06d}".rstrip("0").rstrip(".")
    return md5(
        f"{customer_id}{valid_from:%Y-%m-%d %H:%M:%S}{fraction}".encode()
    ).hexdigest()


def day(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day_of_month, hour, minute)


def customer(customer_id, updated, state="NY", run_tag="r1", **overrides) -> dict:
    row = {
        "id": customer_id,
        "datetime_updated": updated,
        "state_id": state,
        "run_tag": run_tag,
    }
    return row | overrides


def version(
    customer_id, started, ended=None, state="NY", run_tag="r0", **overrides
) -> dict:
    """Build an SCD2 customer row, marked as current unless ``ended`` is set."""
    return customer(customer_id, ended or started, state, run_tag, **overrides) | {
        "customer_surrogate_id": expected_surrogate_key(customer_id, started),
        "is_current": ended is None,
        "valid_from": started,
        "valid_to": ended or OPEN_END,
    }


def order(order_id, customer_id, delivered_on=None, run_tag="r1", **overrides) -> dict:
    row = {
        "order_id": order_id,
        "customer_id": customer_id,
        "delivered_on": delivered_on,
    }
    return row | {"run_tag": run_tag} | overrides


class Stopped(Exception):
    """Raised to simulate a crash."""


def stop_after_publishing(table_name: str | None = None):
    """Simulate a crash right after ``table_name`` (or any table, if None) is published."""
    original_publish = StagedWrite.publish

    def publish_and_stop(staged_write, *args):
        result = original_publish(staged_write, *args)
        if table_name in (None, staged_write._table.spec.name):
            raise Stopped
        return result

    return patch.object(StagedWrite, "publish", publish_and_stop)


@contextmanager
def settings(spark, values: dict):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
