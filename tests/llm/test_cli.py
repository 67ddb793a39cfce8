"""End-to-end CLI test from crawled pages to token sequences. The pages and email address are synthetic."""

import os

import numpy as np
from tokenizers import Tokenizer

from tests.llm.support import generate_text, table
from tests.support import collect_sorted_rows
from tillflow.llm.cli import main
from tillflow.llm.queries import TOKENIZER


def test_converts_pages_to_training_sequences(spark, pages, tmp_path):
    article = generate_text(80, "story")
    benchmark_text = generate_text(12, "leak")
    crawled_pages = [
        ("https://a.test/1", f"<p>{article}<p>Write to jo [at] example [dot] com"),
        ("https://a.test/2", f"<p>{article} Updated."),
        ("https://a.test/3", f"<p>{benchmark_text}"),
        ("https://a.test/4", "<p>Too short"),
        ("https://www.a.test/ads/5", f"<p>{generate_text(50, 'blocked')}"),
    ]
    pages((page_id, *page) for page_id, page in enumerate(crawled_pages)).write.parquet(
        f"{tmp_path}/pages"
    )
    table(spark, "page_id bigint, url string, unwanted boolean", []).write.parquet(
        f"{tmp_path}/labelled"
    )
    table(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/items"
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def run_commands(source, *commands):
        for name, *options in map(str.split, commands):
            main(
                [
                    name,
                    *options,
                    "--input",
                    f"{tmp_path}/{source}",
                    "--output",
                    f"{tmp_path}/{name}",
                ]
            )
            source = name
        return spark.read.parquet(f"{tmp_path}/{source}")

    filter_urls_command = (
        f"filter-urls --labelled {tmp_path}/labelled --block a.test/ads/ --allow test"
    )
    texts_df = run_commands(
        "pages", "archive", "unarchive", filter_urls_command, "extract-text"
    )
    texts_df.withColumnRenamed("page_id", "doc_id").write.parquet(
        f"{tmp_path}/documents"
    )
    sequences_df = run_commands(
        *("documents", "filter-quality --host url", "dedup-documents", "dedup-lines"),
        *(f"decontaminate --benchmark {tmp_path}/items", "redact", "shard --shards 2"),
        f"pack --tokenizer {tokenizer_path}",
    )
    [(ids,)] = collect_sorted_rows(sequences_df, "ids")
    decoded = Tokenizer.from_file(tokenizer_path).decode(
        np.frombuffer(ids, "<u4")[:-1].tolist()
    )
    assert decoded == f"{article}\nWrite to [EMAIL]"
