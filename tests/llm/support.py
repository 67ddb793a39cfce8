"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for temporary columns.
CONFLICTING_COLUMNS = "row _row place position words label digest count salt _salt token host number Bucket".split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


def words(n_words: int, seed: object, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def generate_text(n_words: int, seed: object, vocabulary: int = 5000) -> str:
    return " ".join(words(n_words, seed, vocabulary))


def sample(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int | None, dict]:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}
