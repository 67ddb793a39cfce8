"""Commands that apply one operator to a Parquet table and write the result to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillflow.cli.options import add_command, output
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.html_text import extract_main_text
from tillflow.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tillflow.llm.near_dedup import drop_near_duplicates
from tillflow.llm.packing import assemble_sequences, pack_pieces
from tillflow.llm.pii import redact_pii
from tillflow.llm.quality import drop_low_quality
from tillflow.llm.sharding import assign_shards, write_shards
from tillflow.llm.tokens import tokenize_into_pieces
from tillflow.llm.url_rules import ALLOW, BLOCK, ListedRule, drop_blocked, mine_rules
from tillflow.llm.warc import read_pages, write_warc
from tillflow.scratch import materialize
from tillflow.session import get_session


def _read_parquet(path: str) -> DataFrame:
    return get_session().read.parquet(path)


def archive(options: Namespace) -> None:
    """Write pages (page_id, url, html) as WARC files."""
    write_warc(_read_parquet(options.input), options.output)


def unarchive(options: Namespace) -> None:
    """Extract pages from WARC files."""
    read_pages(get_session(), options.input).write.parquet(options.output)


def filter_urls(options: Namespace) -> None:
    """Filter pages by URL allowlist and blocklist, falling back to rules mined from labels."""
    listed_rules = [
        ListedRule.named(action, name)
        for action in (ALLOW, BLOCK)
        for name in getattr(options, action)
    ]
    mined_rules = mine_rules(_read_parquet(options.labelled))
    drop_blocked(_read_parquet(options.input), listed_rules, mined_rules).write.parquet(
        options.output
    )


def extract_text(options: Namespace) -> None:
    """Replace each page's HTML with its main text."""
    extract_main_text(_read_parquet(options.input)).write.parquet(options.output)


def filter_quality(options: Namespace) -> None:
    """Drop documents that fail a quality rule or come from a host where most documents fail."""
    drop_low_quality(_read_parquet(options.input), options.host).write.parquet(
        options.output
    )


def dedup_lines(options: Namespace) -> None:
    """Remove lines that also appear in a document with a lower id."""
    docs = _read_parquet(options.input)
    apply_bitmaps(docs, compute_keep_bitmaps(docs)).write.parquet(options.output)


def dedup_documents(options: Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(_read_parquet(options.input), options.threshold).write.parquet(
        options.output
    )


def decontaminate(options: Namespace) -> None:
    """Drop documents that contain a passage from a benchmark item."""
    drop_contaminated(
        _read_parquet(options.input), _read_parquet(options.benchmark)
    ).write.parquet(options.output)


def redact(options: Namespace) -> None:
    """Mask e-mail addresses, IP addresses, card numbers and phone numbers."""
    redact_pii(_read_parquet(options.input)).write.parquet(options.output)


def shard(options: Namespace) -> None:
    """Write documents into shards with equal numbers of rows."""
    write_shards(
        assign_shards(_read_parquet(options.input), options.shards), options.output
    )


def pack(options: Namespace) -> None:
    """Tokenize documents and pack them into training sequences."""
    pieces = materialize(
        tokenize_into_pieces(
            _read_parquet(options.input), options.tokenizer, options.tokens
        ),
        "ids",
    )
    assemble_sequences(pack_pieces(pieces, options.tokens)).write.parquet(
        options.output
    )


def _input(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="file or folder to read")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tillflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def register(job) -> ArgumentParser:
        return add_command(subparsers, job, _input, output)

    for job in (archive, unarchive, extract_text, dedup_lines, redact):
        register(job)
    url_parser = register(filter_urls)
    url_parser.add_argument(
        "--labelled", required=True, help="Parquet table of page_id, url and unwanted"
    )
    for action in (ALLOW, BLOCK):
        url_parser.add_argument(
            f"--{action}", nargs="*", default=[], metavar="HOST/PATH"
        )
    register(filter_quality).add_argument(
        "--host", default="source", help="column with the domain"
    )
    register(dedup_documents).add_argument(
        "--threshold", type=float, default=0.8, help="default: 0.8"
    )
    register(decontaminate).add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )
    register(shard).add_argument("--shards", type=int, required=True)
    pack_parser = register(pack)
    pack_parser.add_argument(
        "--tokenizer", required=True, help="tokenizers file that every executor has"
    )
    pack_parser.add_argument(
        "--tokens", type=int, default=2048, help="per sequence (default: 2048)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.job(options)
