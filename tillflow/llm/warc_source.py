"""Python data source that provides the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Paths are URIs on any filesystem that Arrow supports. The option ``partitionBytes`` sets the input size
per read task, ``fileBytes`` the size at which a write task rolls over to a new file, and ``level``
the compression level. ``pushDown`` enables predicate pushdown on header columns; ``read_warc`` sets
it, and explains why every scan of a DataFrame loaded with it must use the same filters.
"""

import base64
import io
import operator
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from tillflow.llm.batches import slice_batches
from tillflow.llm.warc_format import encode_gzip_record, read_records

_DEFAULT_BYTES = 128 * 1024**2
_BATCH_BYTES = 4 * 1024**2
_BYTES_PER_ROW = 512

# Object stores implement rename as a slow copy, so run many renames concurrently.
_PARALLEL_RENAMES = 64

_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _digest_to_hex(label: str) -> str:
    algorithm, _, digest = label.rpartition(":")
    is_base32 = algorithm.lower() == "sha1" and len(digest) == 32
    return (
        base64.b32decode(digest, casefold=True).hex() if is_base32 else digest.lower()
    )


def _format_digest(sha1: str) -> str:
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"


class Header(NamedTuple):
    """Maps a WARC header to a column: header name, column type, parser and formatter."""

    name: str
    kind: str = "string"
    parse: Callable[[str], object] = str
    render: Callable[..., str] = str

    def value(self, headers: dict[str, str]) -> object:
        raw_value = headers.get(self.name.lower())
        return None if raw_value is None else self.parse(raw_value)


HEADERS = {
    "record_type": Header("WARC-Type"),
    "record_id": Header("WARC-Record-ID"),
    "date": Header("WARC-Date"),
    "target_uri": Header("WARC-Target-URI"),
    "payload_digest": Header(
        "WARC-Payload-Digest", "string", _digest_to_hex, _format_digest
    ),
    "refers_to": Header("WARC-Refers-To"),
    # Extension headers, which are null in archives written by other tools.
    "payload_bytes": Header("Payload-Length", "bigint", int),
    "page_id": Header("Page-ID", "bigint", int),
    "refers_to_page_id": Header("Refers-To-Page-ID", "bigint", int),
}
COLUMNS = {
    **{column: header.kind for column, header in HEADERS.items()},
    "payload": "binary",
}

# Comparison filters supported for pushdown, evaluated as op(header value, filter value).
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in COLUMNS.items()
        )

    def reader(self, schema: StructType) -> api.DataSourceReader:
        partition_bytes = int(self.options.get("partitionBytes", _DEFAULT_BYTES))
        push_down = self.options.get("pushDown", "").lower() == "true"
        return WarcReader(
            self.options["path"], schema.names, partition_bytes, push_down
        )

    def writer(self, schema: StructType, overwrite: bool) -> api.DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only ever added to: write in mode 'append'")
        file_bytes = int(self.options.get("fileBytes", _DEFAULT_BYTES))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("level", 1))
        )


class WarcReader(api.DataSourceReader):
    """Filters records by their headers, and decodes a payload only if it will be returned."""

    def __init__(
        self, uri: str, columns: list[str], partition_bytes: int, push_down: bool
    ):
        self._uri = uri
        self._columns = columns
        self._partition_bytes = partition_bytes
        self._supported = (
            (*_COMPARISONS, api.IsNull, api.IsNotNull) if push_down else ()
        )
        self._predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        for predicate in filters:
            base_predicate = (
                predicate.child if isinstance(predicate, api.Not) else predicate
            )
            if (
                type(base_predicate) in self._supported
                and base_predicate.attribute[0] in HEADERS
            ):
                self._predicates.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack whole files into partitions, since gzipped archives are not splittable."""
        file_groups = [[]]
        remaining_bytes = self._partition_bytes
        for file in sorted(self._archives(), key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self._partition_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return list(map(api.InputPartition, file_groups))

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            (name, COLUMNS[name].replace("bigint", "int64")) for name in self._columns
        )
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._wanted_rows(path):
                rows.append(row)
                batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        return [
            entry
            for entry in entries
            if entry.is_file and entry.path.endswith((".warc", ".warc.gz"))
        ]

    def _wanted_rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        headers = {
            column: HEADERS[column] for column in self._columns if column != "payload"
        }
        with io.BufferedReader(filesystem.open_input_file(path), 1024**2) as file:
            for record in read_records(file):
                if all(
                    _evaluate_predicate(predicate, record.headers)
                    for predicate in self._predicates
                ):
                    row = {
                        column: header.value(record.headers)
                        for column, header in headers.items()
                    }
                    yield (
                        {**row, "payload": record.payload()}
                        if "payload" in self._columns
                        else row
                    )


def _evaluate_predicate(predicate: api.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    value = HEADERS[predicate.attribute[0]].value(headers)
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if value is None:
        return None
    is_match = _COMPARISONS[type(predicate)](value, predicate.value)
    return (
        None
        if not is_match and isinstance(predicate, api.In) and None in predicate.value
        else is_match
    )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows as HTTP responses with an HTML payload, or as revisits without one.

    Files have an ``.open`` suffix and are ignored by readers until the job commits. Only files from
    successful task attempts are then renamed, so losing an executor does not produce duplicates.
    """

    def __init__(self, uri: str, file_bytes: int, level: int):
        self._uri = uri
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        records = (
            self._record(row)
            for batch in slice_batches(iterator, "payload")
            for row in batch.to_pylist()
        )
        paths = []
        for first_record in records:
            filesystem.create_dir(root)
            paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz.open")
            with filesystem.open_output_stream(
                paths[-1], compression=None, buffer_size=1024**2
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(root)
        paths = [path for message in messages for path in message.paths]
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(
                pool.map(
                    filesystem.move,
                    paths,
                    (path.removesuffix(".open") for path in paths),
                )
            )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        for message in filter(None, messages):
            for path in message.paths:
                filesystem.delete_file(path)

    def _record(self, row: dict) -> bytes:
        header_values = (
            (header, row[column])
            for column, header in HEADERS.items()
            if row.get(column) is not None
        )
        headers = {header.name: header.render(value) for header, value in header_values}
        if row["record_type"] == "revisit":
            headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        block = _HTTP_HEADER_TEMPLATE % row["payload_bytes"] + (row["payload"] or b"")
        return encode_gzip_record(
            {**headers, "Content-Type": _HTTP_RESPONSE}, block, self._level
        )
