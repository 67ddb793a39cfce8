"""Queries that run each operator on a data directory with production settings and return compact digests."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import limit_arrow_batch_size, limit_scan_batch_size
from tillflow.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, null_to_empty
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.html_text import extract_main_text
from tillflow.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tillflow.llm.near_dedup import find_near_duplicates
from tillflow.llm.packing import pack_pieces
from tillflow.llm.pii import PII_KINDS, find_pii
from tillflow.llm.quality import evaluate_documents
from tillflow.llm.sharding import assign_shards
from tillflow.llm.tokens import tokenize_into_pieces
from tillflow.llm.url_rules import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    url_path,
)
from tillflow.llm.warc import read_warc, write_warc
from tillflow.scratch import materialize, create_scratch_folder

N_SHARDS = 40
SEQUENCE_TOKENS = 2048
TOKENIZER = "byte_bpe_50k.json"

LISTED_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    contamination_df = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = extract_main_text(PAGES.read(spark, data_dir))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's dropped line count and a hash of its remaining text."""
    docs = DOCUMENTS.read(spark, data_dir)
    deduped_df = apply_bitmaps(docs, compute_keep_bitmaps(docs))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, applying the listed rules and then rules mined from the labels."""
    pages = PAGES.read(spark, data_dir)
    return classify_urls(
        pages,
        LISTED_RULES,
        mine_rules(label_pages(pages, LABELS.read(spark, data_dir))),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether the document and its source pass."""
    verdicts_df = evaluate_documents(DOCUMENTS.read(spark, data_dir))
    return verdicts_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by row count."""
    text_bytes = null_to_empty("text").cast("binary")
    digests_df = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    # A range sort evaluates its input twice, first to sample it. Materialize to avoid rescanning the text.
    with limit_scan_batch_size(spark):
        materialized_df = materialize(digests_df, "sized")
    return assign_shards(materialized_df, N_SHARDS, key="text_hash").select(
        *("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's plain PII by kind and list all its spans, including obfuscated ones."""

    def format_spans(spans_column: str) -> Column:
        entries = F.transform(
            spans_column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = find_pii(DOCUMENTS.read(spark, data_dir))
    return pii_df.withColumn(
        "plain", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC and list the records, recomputing each response's payload size and digest."""
    path = f"{create_scratch_folder(spark, 'archive')}/pages"
    write_warc(PAGES.read(spark, data_dir), path)
    output_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page_id",
    ]
    recomputed_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    passthrough_columns = [
        name for name in output_columns if name not in recomputed_columns
    ]
    responses_df = read_warc(
        spark, path, "record_type = 'response'", [*passthrough_columns, "payload"]
    )
    revisits_df = read_warc(spark, path, "record_type = 'revisit'", output_columns)
    records_df = (
        responses_df.withColumns(recomputed_columns)
        .select(*output_columns)
        .union(revisits_df)
    )
    return records_df.withColumnRenamed("refers_to_page_id", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an edit similarity of at least 0.8."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 2,048-token sequences."""
    return packing_manifest(DOCUMENTS.read(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing token IDs with checksums.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces_df = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS)
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    with limit_arrow_batch_size(docs.sparkSession):
        packed_df = pack_pieces(materialize(checksums_df, "pieces"), SEQUENCE_TOKENS)
    return packed_df.select(*checksums_df.columns, "sequence_id", "offset")


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join pages to labels on the document ID at the end of the URL path.

    ``unwanted`` is true if the document is labelled low quality or toxic. Unmatched pages are dropped.
    """
    url_doc_id = F.regexp_extract(url_path(), r"/([0-9]+)(?:\.\w+|/)?$", 1).try_cast(
        "long"
    )
    is_unwanted = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias(
        "unwanted"
    )
    doc_labels_df = materialize(labels.groupBy("doc_id").agg(is_unwanted), "labels")
    return pages.select("page_id", "url", url_doc_id.alias("doc_id")).join(
        doc_labels_df, "doc_id"
    )


def sql_statement(name: str) -> str | None:
    """Return the reference DuckDB SQL for the named query, or None if there is none."""
    sql_file = resources.files(__package__) / f"{name}.sql"
    return sql_file.read_text() if sql_file.is_file() else None


QUERIES = (
    benchmark_overlap,
    page_texts,
    repeated_lines,
    url_verdicts,
    quality_verdicts,
    document_shards,
    personal_data,
    archived_pages,
    near_duplicates,
    packed_pieces,
)
