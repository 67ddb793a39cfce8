"""Test that operators that shuffle or write return the same rows after task retries and repartitioning."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.support import generate_text, table
from tests.support import collect_sorted_rows
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.html_text import extract_main_text
from tillflow.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tillflow.llm.near_dedup import find_near_duplicates
from tillflow.llm.packing import pack_pieces
from tillflow.llm.pii import find_pii
from tillflow.llm.quality import evaluate_documents
from tillflow.llm.queries import TOKENIZER
from tillflow.llm.sharding import assign_shards
from tillflow.llm.tokens import tokenize_into_pieces
from tillflow.llm.warc import read_warc, write_warc
from tillflow.scratch import create_scratch_folder


def contamination(docs):
    return find_contamination(
        docs,
        table(
            docs.sparkSession, "item_id long, text string", [(1, generate_text(9, 1))]
        ),
    )


def lines(docs):
    return apply_bitmaps(docs, compute_keep_bitmaps(docs)).withColumn(
        "text", F.md5("text")
    )


def quality(docs):
    return evaluate_documents(docs.withColumn("source", F.lit("web")))


def shards(docs):
    return assign_shards(docs, 7).drop("text")


def sequences(docs):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_pieces(tokenize_into_pieces(docs, tokenizer_path, 256), 256)


def records(docs):
    path = create_scratch_folder(docs.sparkSession, "archive")
    write_warc(
        docs.selectExpr("doc_id AS page_id", "'x://y' AS url", "text AS html"),
        path,
        100,
    )
    return read_warc(
        docs.sparkSession, path, columns=["page_id", "record_type", "payload"]
    )


def spans(docs):
    return find_pii(docs).drop("text")


def articles(docs):
    return extract_main_text(docs.withColumnRenamed("text", "html"))


SHUFFLE_QUERIES = [
    contamination,
    lines,
    find_near_duplicates,
    quality,
    shards,
    sequences,
    records,
]


@pytest.mark.parametrize("operator", SHUFFLE_QUERIES)
def test_result_is_unchanged_when_every_read_task_is_retried(docs, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost")

    rows = [
        (n, f"{generate_text(80, n % 20)}\n{generate_text(3, n % 40)}")
        for n in range(60)
    ]
    flaky_df = docs(rows[::-1]).mapInArrow(
        fail_first_attempt, "doc_id bigint, text string"
    )
    assert collect_sorted_rows(operator(flaky_df)) == collect_sorted_rows(
        operator(docs(rows))
    )


@pytest.mark.parametrize("operator", [*SHUFFLE_QUERIES, spans, articles])
def test_operators_tolerate_invalid_utf8(spark, operator):
    # The text deliberately contains invalid UTF-8 bytes.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'6F6E6520FFC3206C6F6E67206C696E65') AS text"
    )
    assert len(collect_sorted_rows(operator(malformed_df))) == 1
