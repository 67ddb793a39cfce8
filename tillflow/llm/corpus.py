"""Corpus table schemas and helpers for joining per-row results back to their source rows."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})

# Evaluation items, which must not leak into training data.
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

CORPUS_TABLES = (DOCUMENTS, PAGES, BENCHMARK, LABELS)

ROW_KEY_TYPE = "struct<no_id: boolean, id: bigint, content: bigint>"


def null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_column: str = "doc_id", content: tuple[str, ...] = ("text",)) -> Column:
    """Build a compact join key, aliased ``row``, from a row's id and content hash.

    The key is never null, distinguishes rows that share an id, and sorts by id with nulls last.
    Duplicate rows have the same key, and therefore join to the same results.
    """
    row_id = F.col(id_column).cast("long")
    key = F.struct(row_id.isNull(), row_id, F.xxhash64(*content))
    # Match the stored key's type exactly, so joins need no cast and their partitioning can be reused.
    return key.cast(ROW_KEY_TYPE).alias("row")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_on_row_key(
    df: DataFrame, results: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join ``df`` to ``results`` (one entry per ``row`` key), whose columns replace same-named ones."""
    key_column = unique_column_name(df, "row")
    keyed = df.withColumn(key_column, row_key() if key is None else key)
    keyed = keyed.drop(*(column for column in results.columns if column != "row"))
    return keyed.join(
        results.withColumnRenamed("row", key_column), key_column, how
    ).drop(key_column)
