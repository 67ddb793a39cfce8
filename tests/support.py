"""Helpers for building test tables and comparing results."""

import json
import math
import os
import shutil
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.tables import TABLES, TILL_RECORDS, Table
from tillflow.sources.topics import SALES_TOPIC

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse a timestamp such as ``2024-10-21 08:50`` or ``08:50``. The date defaults to 2024-10-21."""
    return datetime.fromisoformat(text if "-" in text else f"2024-10-21 {text}")


def make_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            table.path(str(folder)),
        )
    return str(folder)


def till_records(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build till records from (received_at, transaction_ts, shop, product, amount, cost). IDs start at 1."""
    return make_dataframe(
        spark,
        TILL_RECORDS,
        ((record_id, *row) for record_id, row in enumerate(rows, 1)),
    )


def make_sale_json(
    event_time: datetime, shop: int | None, cost: float | None, product=1, amount=1
) -> bytes:
    payload = {
        "transactionTimestamp": event_time.isoformat(" ", "milliseconds"),
        "shopId": shop,
        "productId": product,
        "amount": amount,
        "totalCost": cost,
    }
    return json.dumps(payload).encode()


def make_envelope(
    offset: int, value: bytes | None, arrived: datetime, partition=0, topic=SALES_TOPIC
):
    return (offset, topic, partition, None, value, arrived, 0)


class FileStreamSource:
    """A Parquet streaming source for tests. Each added file is read as one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, table: Table):
        folder.mkdir()
        self.path = str(folder)
        self._spark, self._table = spark, table
        self._files, self._ids = count(1), count()

    def add(self, rows: Iterable[Sequence]) -> None:
        file_number = next(self._files)
        file_path = f"{self.path}/{file_number}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), file_path)
        os.utime(file_path, (file_number, file_number))

    def add_messages(self, *values: bytes | None, arrived: str = "12:00") -> None:
        self.add(make_envelope(next(self._ids), value, at(arrived)) for value in values)

    def add_sales(self, *sales: tuple, arrived: str = "12:00") -> None:
        """Add sale messages from (time, shop, cost) tuples, optionally followed by product and amount."""
        self.add_messages(
            *(make_sale_json(at(time), *rest) for time, *rest in sales), arrived=arrived
        )

    def add_records(self, *sales: tuple) -> None:
        """Add till records from (time, shop, product, cost) tuples, with arrival time equal to event time."""
        self.add(
            (next(self._ids), at(time), at(time), shop, product, 1, cost)
            for time, shop, product, cost in sales
        )

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._table.schema)
        return reader.option("maxFilesPerTrigger", 1).parquet(self.path)


def copy_uncommitted_checkpoint(checkpoint: Path) -> str:
    """Copy a checkpoint, simulating a crash after the last batch ran but before it was committed."""

    def ignore_last_commit(folder: str, names: list[str]) -> list[str]:
        if Path(folder).name != "commits":
            return []
        last_batch_id = str(max(int(name) for name in names if name.isdigit()))
        return [
            name for name in names if name.lstrip(".").split(".")[0] == last_batch_id
        ]

    return shutil.copytree(
        checkpoint, f"{checkpoint}-crashed", ignore=ignore_last_commit
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, casting decimals to floats."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    arrays = [
        (
            column.cast(pa.string()).cast(pa.float64())
            if pa.types.is_decimal(column.type)
            else column
        )
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(zip(*(column.to_pylist() for column in arrays)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    return [
        [(type(value).__name__, value) for value in exact_values],
        [repr(value) for value in row],
    ]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 0.0
) -> None:
    """Assert that rows match, ignoring order. NaN equals NaN, and floats may differ by ``tolerance``."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            is_close = math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            return is_close or (math.isnan(left) and math.isnan(right))
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``explain``."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
