"""Tests for WARC reading and writing. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import io
from collections import Counter

import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows
from tillflow.llm.corpus import PAGES
from tillflow.llm.warc import read_pages, read_warc, write_warc
from tillflow.llm.warc_format import encode_gzip_record, read_records
from tillflow.llm.warc_source import WarcReader
from tillflow.session import configured

SHARED, SMALL = "é" * 500, "x" * 999
ROWS = [
    *((n, f"https://a.test/{n}", SHARED) for n in (1, 2, 3, 3, None)),
    *((n, f"https://b.test/é {n}", SMALL) for n in (4, 5)),
    (6, None, None),
    (7, "https://b.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (8, "https://b.test/\r\nWARC-Type: forged", generate_text(1_000_000, 1)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "crawl one"
    write_warc(
        with_conflicting_columns(table(spark, PAGES.schema, ROWS)),
        str(path),
        file_bytes=600,
    )
    return path


def make_warc_record(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_all(reader: WarcReader) -> list[dict]:
    return [
        row
        for part in reader.partitions()
        for batch in reader.read(part)
        for row in batch.to_pylist()
    ]


def test_edge_case_pages_round_trip(spark, archive):
    expected = [
        (n, url and url.replace("\r\n", "%0D%0A"), html or "") for n, url, html in ROWS
    ]
    assert collect_sorted_rows(read_pages(spark, str(archive))) == collect_sorted_rows(
        table(spark, PAGES.schema, expected)
    )


def test_revisits_of_one_payload_are_resolved_without_partition_skew(
    spark, pages, tmp_path
):
    rows = [(n, f"https://a.test/{n}", SHARED) for n in range(60)]
    write_warc(pages(rows), str(tmp_path), file_bytes=2000)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, shuffle_join_conf):
        pages_df = read_pages(spark, str(tmp_path), partition_bytes=1)
        actual = pages_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:3] for row in actual) == rows
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 2


def test_large_duplicates_become_revisits_of_highest_page_id(spark, archive):
    records = read_warc(spark, str(archive)).collect()
    [original_id] = {row.record_id for row in records if row.page_id == 3}
    revisits = [row for row in records if row.record_type == "revisit"]
    assert {row.page_id for row in revisits} == {1, 2, None}
    assert {
        (row.refers_to, row.refers_to_page_id, row.payload_bytes, row.payload)
        for row in revisits
    } == {(original_id, 3, 1000, b"")}


def test_output_files_are_finalized_and_valid_gzip(archive):
    files = list(archive.iterdir())
    assert len(files) > 3 and all(file.name.endswith(".warc.gz") for file in files)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: re")
        for file in files
    )


def test_header_predicates_are_pushed_down_and_later_filters_do_not_leak(
    spark, archive, capsys
):
    predicate = (F.col("record_type") != "revisit") & F.col("page_id").between(2, 5)
    records_df = read_warc(spark, str(archive), predicate, ["record_type", "page_id"])
    assert " Filter " not in get_physical_plan(records_df, capsys)
    assert (records_df.filter("page_id = 4").count(), records_df.count()) == (1, 4)


@pytest.mark.parametrize(
    "predicate, page_ids",
    [
        (api.IsNull(("page_id",)), {None}),
        (api.In(("page_id",), (1, 8, None)), {1, 8}),
        (api.Not(api.In(("page_id",), (1, None))), set()),
        (api.Not(api.LessThan(("page_id",), 7)), {7, 8}),
        (api.StringStartsWith(("target_uri",), "https://b.test/é"), {4, 5}),
    ],
)
def test_pushed_predicates_follow_sql_semantics(archive, predicate, page_ids):
    reader = WarcReader(archive.as_uri(), ["page_id"], 2000, push_down=True)
    payload_filter = api.IsNotNull(("payload",))
    assert list(reader.pushFilters([predicate, payload_filter])) == [payload_filter]
    assert 1 < len(reader.partitions()) < len(list(archive.iterdir()))
    assert {row["page_id"] for row in read_all(reader)} == page_ids


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    corrupt_record = bytearray(
        encode_gzip_record(
            {"WARC-Type": "resource"}, generate_text(50_000, 1).encode(), 1
        )
    )
    corrupt_record[5000:] = b"\xff" * (len(corrupt_record) - 5000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_gzip_record({"WARC-Type": "metadata"}, b"fine", 1)
    )
    reader = WarcReader(tmp_path.as_uri(), ["payload"], 10**6, push_down=True)
    assert list(reader.pushFilters([api.EqualTo(("record_type",), "metadata")])) == []
    assert read_all(reader) == [{"payload": b"fine"}]


@pytest.mark.parametrize("packing", ["plain", "gzip by record", "gzip as a whole"])
def test_reads_archives_from_other_writers(tmp_path, packing):
    content_type_header = "Content-Type: application/http;\r\n msgtype=response\r\n"
    records = [
        make_warc_record("warcinfo", b"a: b"),
        make_warc_record("response", b"HTTP/1.0 200\r\n\r\nhi", content_type_header),
    ]
    content = b"".join(
        map(gzip.compress, records) if packing == "gzip by record" else records
    )
    (tmp_path / "a.warc").write_bytes(
        gzip.compress(content) if packing == "gzip as a whole" else content
    )
    reader = WarcReader(
        (tmp_path / "a.warc").as_uri(), ["record_type", "page_id", "payload"], 1, False
    )
    assert [tuple(row.values()) for row in read_all(reader)] == [
        ("warcinfo", None, b"a: b"),
        ("response", None, b"hi"),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        make_warc_record("resource", b"x" * 50)[:-20],
        encode_gzip_record({}, b"x" * 50, 1)[:-9],
    ],
)
def test_corrupt_archive_raises_value_error(content):
    with pytest.raises(ValueError, match="WARC record"):
        [record.payload() for record in read_records(io.BytesIO(content))]


def test_empty_input_writes_empty_archive(spark, pages, tmp_path):
    write_warc(pages([]), f"{tmp_path}/empty")
    assert read_warc(spark, f"{tmp_path}/empty").count() == 0
