"""Read and write response and revisit records in WARC 1.1 web archives.

Tasks stream files through PyArrow filesystems, so archive size is not limited by memory.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Maps column names to WARC header fields. The two page IDs are extension fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "page_id": "Page-ID",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "refers_to_page_id": "Refers-To-Page-ID",
}
_INTEGER_FIELDS = ("page_id", "refers_to_page_id")
RECORD_SCHEMA = pa.schema(
    {
        name: pa.int64() if name in _INTEGER_FIELDS else pa.string()
        for name in HEADER_FIELDS
    }
    | {"http_head": pa.binary(), "payload": pa.binary()}
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 2**22
_RECORD_OVERHEAD = 512
_GZIP_LEVEL = 3


def write_archives(records_df: DataFrame, folder: str) -> None:
    """Write ``RECORD_SCHEMA`` rows as one ``.warc.gz`` per partition, with one gzip member per record.

    Files are renamed into place once complete and task retries overwrite them, so executor failures
    leave no partial or duplicate archives. The ``_manifest`` table lists the files and is committed last.
    Fails if the folder already has a manifest. Null fields are omitted; a null payload is written as empty.
    """
    folder = str(folder).rstrip("/")
    write_partition = partial(
        _write_partition, folder=folder, prefix=uuid.uuid4().hex[:12]
    )
    manifest_df = records_df.select(*RECORD_SCHEMA.names).mapInArrow(
        write_partition, "file string, records bigint"
    )
    manifest_df.write.parquet(f"{folder}/_manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files as ``RECORD_SCHEMA`` rows.

    Revisit records have a null payload. Other record types are skipped; a corrupt file raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(str(folder))
    )
    return files_df.select("path").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def format_record(record: dict) -> bytes:
    """Serialise a record, recomputing its content length and percent-encoding header values to escape line breaks."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {
        header: record[name]
        for name, header in HEADER_FIELDS.items()
        if record[name] is not None
    }
    if record["record_type"] == "revisit":
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Truncated": "length"}
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"{header}: {quote(str(value), safe=punctuation)}"
        for header, value in fields.items()
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records from an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}"
            )
        fields = {}
        while line := stream.readline().strip():
            header, _, value = line.decode(errors="replace").partition(":")
            fields[header.lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError("The archive ends inside a record")

        record = {
            name: fields.get(header.lower()) for name, header in HEADER_FIELDS.items()
        }
        if record["record_type"] in ("response", "revisit"):
            has_http_head = fields.get("content-type", "").startswith(
                "application/http"
            )
            http_head, separator, payload = (
                block.partition(_BLANK_LINE) if has_http_head else (b"", b"", block)
            )
            record |= {
                name: int(record[name])
                for name in _INTEGER_FIELDS
                if record[name] is not None
            }
            is_response = record["record_type"] == "response"
            yield record | {
                "http_head": http_head + separator,
                "payload": payload if is_response else None,
            }


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, prefix: str
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    if (first_record := next(records, None)) is None:
        return
    task_context, (filesystem, directory) = TaskContext.get(), _resolve_filesystem(
        folder
    )
    filename = f"{prefix}-{task_context.partitionId():06d}.warc.gz"
    temp_path = f"{directory}/.{filename}.{task_context.taskAttemptId()}.open"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record_count, record in enumerate(chain([first_record], records), start=1):
            stream.write(gzip.compress(format_record(record), _GZIP_LEVEL, mtime=0))
    filesystem.move(temp_path, f"{directory}/{filename}")
    yield pa.record_batch({"file": [filename], "records": [record_count]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for location in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, path = _resolve_filesystem(location)
        with filesystem.open_input_stream(path) as stream:
            for record in parse_records(io.BufferedReader(stream, 2**20)):
                records.append(record)
                buffered_bytes += _RECORD_OVERHEAD + len(record["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a Spark-style location, which is not percent-encoded."""
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe=":/@")
    )
