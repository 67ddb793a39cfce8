"""Write pages to WARC archives with payload deduplication, and read them back."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.files import StoragePath
from tillflow.functions.columns import expand_struct_once
from tillflow.llm.corpus import null_to_empty, row_key
from tillflow.llm.warc_source import COLUMNS, WarcDataSource
from tillflow.operators.skew import with_group_aggregates
from tillflow.scratch import materialize

# Placeholder target URI for pages without a URL, since every response record requires one.
_NO_URL = "urn:x-tillflow:no-url"

_PARTITION_BYTES = 32 * 1024**2

# Maximum number of tasks that resolve the revisits of a single payload.
_SALT_BUCKETS = 1024


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 128 * 1024**2,
) -> None:
    """Append one record per row of ``pages`` (page_id, url, html) to a directory of archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id
    is a response record, and the others are revisit records referring to it. Smaller pages are responses.

    Null HTML becomes an empty payload, null ids sort lowest, and line breaks in a URL are
    percent-encoded. Rows tied for the highest id, such as duplicate rows, are all responses.
    Payloads are not truncated, empty input creates an empty directory, and other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        row_key("page_id", ("url", "html")),
        F.col("page_id").cast("long"),
        F.coalesce(_escape_newlines("url"), F.lit(_NO_URL)).alias("target_uri"),
        F.sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    is_revisit = F.col("original").isNotNull()
    records = captures.join(
        _find_revisits(captures, min_revisit_bytes), "row", "left"
    ).withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "record_id": _record_id(F.col("row")),
            "date": F.lit(f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
            "refers_to": F.when(is_revisit, _record_id(F.col("original"))),
            "refers_to_page_id": F.col("original.id"),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )
    uri = _register_source_and_get_uri(pages.sparkSession, path)
    records.select(*COLUMNS).write.format("warc").mode("append").option(
        "fileBytes", file_bytes
    ).save(uri)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    columns: Sequence[str] = tuple(COLUMNS),
    partition_bytes: int = _PARTITION_BYTES,
) -> DataFrame:
    """Read records from an archive or a directory of archives, filtered by a predicate on ``columns``.

    Header predicates in ``where`` are pushed down, so payloads of non-matching records are never decoded.
    If ``columns`` omits ``payload``, no payloads are decoded.

    In Spark 4.1, all scans of a loaded DataFrame share the most recently pushed filters, which drops
    rows if their filters differ. The result is therefore wrapped in a generator to block further pushdown.
    """
    uri = _register_source_and_get_uri(spark, path)
    reader = spark.read.format("warc").schema(
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    )
    records = (
        reader.options(partitionBytes=partition_bytes, pushDown=True)
        .load(uri)
        .filter(where)
    )
    return records.select(expand_struct_once(F.struct(*columns)))


def read_pages(
    spark: SparkSession, path: str, partition_bytes: int = _PARTITION_BYTES
) -> DataFrame:
    """Read the pages (page_id, url, html) written by ``write_warc``, resolving revisits to their payloads.

    The join is salted to avoid skew: each payload is replicated once per distinct salt of its revisits.
    A revisit whose response is missing from the archives has null HTML.
    """
    page_columns = ["page_id", "target_uri", "payload_digest"]

    def read_by_type(record_type: str, *extra_columns: str) -> DataFrame:
        columns = ["record_type", *page_columns, *extra_columns]
        return read_warc(
            spark, path, F.col("record_type") == record_type, columns, partition_bytes
        )

    salted = read_by_type("revisit").withColumn(
        "salt", F.spark_partition_id() % _SALT_BUCKETS
    )
    revisits = materialize(salted, "revisits")
    revisit_digests = materialize(
        revisits.select("payload_digest").distinct(), "digests"
    )
    referenced_responses = read_by_type("response", "payload").join(
        revisit_digests, "payload_digest"
    )
    payloads = materialize(
        referenced_responses.select("payload_digest", "payload").distinct(), "payloads"
    )
    salted_payloads = (
        revisits.select("payload_digest", "salt")
        .distinct()
        .join(payloads, "payload_digest")
    )
    resolved_revisits = revisits.join(
        salted_payloads, ["payload_digest", "salt"], "left"
    ).drop("salt")
    records = read_by_type("response", "payload").unionByName(resolved_revisits)
    url = F.nullif("target_uri", F.lit(_NO_URL))
    return records.select(
        "page_id", url.alias("url"), F.col("payload").cast("string").alias("html")
    )


def _register_source_and_get_uri(spark: SparkSession, path: str) -> str:
    """Register the data source and return the path's URI. Spark rejects the source if filter pushdown is off."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return StoragePath(spark, path).uri


def _escape_newlines(url: str) -> Column:
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _record_id(key: Column) -> Column:
    """Derive a deterministic UUID from a row key, so a revisit can reference its response without a join."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.md5(key.cast("string")), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit's row key to that of its ``original``, shuffling digests rather than payloads."""
    candidates = captures.filter(F.col("payload_bytes") >= min_bytes).select(
        "row", "payload_digest"
    )
    max_row_key = F.max(F.when(~F.col("row.no_id"), F.col("row")))
    aggregates = {"n": F.count("*"), "original": max_row_key}
    grouped = with_group_aggregates(
        materialize(candidates, "digests"),
        "payload_digest",
        "row",
        F.col("n") > 1,
        **aggregates,
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("row.id").eqNullSafe(
        F.col("original.id")
    )
    return materialize(
        grouped.filter(is_revisit).select("row", "original").distinct(), "revisits"
    )
