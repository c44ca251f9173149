"""Web archives: writing pages, making monolithic gzip files seekable, and reading by index.

An archive compressed as a single gzip stream can only be read sequentially. The normaliser
decompresses it once, rewrites each record as a separate gzip member and stores the member offsets in
a sidecar index. Any number of tasks can then read individual records from the same file.

Every file is written atomically under a deterministic name derived from its partition or source,
so task retries after executor loss are idempotent.
"""

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    octet_length,
    regexp_extract,
    substring_index,
    when,
)

from wardflow.llm.exact_copies import mark_copies
from wardflow.llm.frames import SLICE_BYTES, valid_utf8_text
from wardflow.llm.warc_records import (
    RECORD_END,
    creating_file,
    file_exists,
    format_record,
    open_file,
    scan_records,
)
from wardflow.operators.sizing import shuffle_partitions
from wardflow.sources.files import Location
from wardflow.sources.workspace import materialize

INDEX_SCHEMA = "path string, offset long, length long, record_type string, url string"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_FETCHED_RECORD_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write a record for each page (`page_id`, `url`, `html`) and return the `path` of each file.

    `output_dir` must not exist. Each file is a single gzip stream, written with fast compression,
    holding about `file_bytes` of uncompressed records. Among pages with identical payloads, the
    one with the largest id gets a response record and the others get revisit records.

    Null html becomes an empty payload, a null url becomes `about:blank`, and a null id ranks below
    any other. Duplicate rows each get a record of the same type. Other columns are ignored. Empty
    input produces no files.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} already exists")
    output_dir = target.full_path()
    timestamp = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        records = (_format_page_record(row.as_py(), timestamp) for row in rows)
        for file_index, first_record in enumerate(records):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            with creating_file(path) as file, _open_gzip_member(
                file, level=1
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    pages_df = pages.select(
        "page_id", col("url").cast("string"), valid_utf8_text("html").alias("html")
    )
    return materialize(
        mark_copies(pages_df, "page_id", "html").mapInArrow(
            write_partition, "path string"
        )
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` of each file in a directory or matching a glob, without reading its content."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(
    archives: DataFrame, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite each `path` with one gzip member per record, plus a JSON Lines sidecar index.

    Returns the `source`, `path`, `index` and number of `records` of each file. A source may be
    single-member gzip, multi-member gzip or uncompressed, and its records are preserved byte for
    byte. Files are distributed across tasks and streamed in constant memory. Null paths are
    skipped, duplicate paths are rewritten once, an empty file produces an empty archive, and a
    corrupt file fails the job. Rerun an interrupted job to resume it: files that already have an
    index are not rewritten.
    """
    output_dir = Location(archives.sparkSession, output_dir).full_path()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_file(source_path, output_dir, level)]
                )

    paths = (
        archives.select("path")
        .dropna()
        .repartition(shuffle_partitions(archives), "path")
    )
    schema = "source string, path string, index string, records long"
    return materialize(paths.distinct().mapInArrow(normalise_partition, schema))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all sidecar indexes in a normalised directory. Filter the result to fetch fewer records."""
    if not Location(spark, archive_dir).exists():
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.json(
        archive_dir, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter="*.index.jsonl"
    )


def read_records(index: DataFrame, split_bytes: int = 2**21) -> DataFrame:
    """Fetch the indexed records: `fields`, `http_head`, `payload` and its `payload_sha1`.

    Each file split of `split_bytes` is assigned to one task, which reads it in offset order.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in _fetch_records(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            buffer.append(record)
            buffer_bytes += len(record["payload"]) + 1024
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _FETCHED_RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _FETCHED_RECORD_SCHEMA)

    schema = "fields map<string, string>, http_head string, payload binary, payload_sha1 string"
    return (
        index.select("path", "offset", "length")
        .repartition(
            shuffle_partitions(index), "path", floor(col("offset") / split_bytes)
        )
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read_partition, schema)
    )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Extract per-page metadata from records written by `write_archives`.

    Size and digest come from the payload for response records and from the headers for revisits.
    """
    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_bytes = regexp_extract("http_head", r"Content-Length: (\d+)", 1).try_cast(
        "long"
    )
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return records.select(
        fields["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("payload_sha1"))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def _format_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['text_sha256'] + str(page_id)).urn}>"

    payload = page["html"].encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["kept"]:
        return format_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["keep_id"]),
        "Refers-To-Page-ID": page["keep_id"],
    }
    return format_record(fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _normalise_file(source_path: str, output_dir: str, level: int) -> dict:
    stem = (
        source_path.rpartition("/")[2]
        .removesuffix(".gz")
        .removesuffix(".warc")
        .lstrip("_.")
    )
    output_path = (
        f"{output_dir}/{stem}-{_sha1(source_path.encode())[:16].lower()}.warc.gz"
    )
    index_path = f"{output_path}.index.jsonl"
    if file_exists(index_path):
        with open_file(index_path) as sidecar:
            record_count = sum(1 for _ in io.BufferedReader(sidecar))
    else:
        record_count = _recompress_and_index(
            source_path, output_path, index_path, level
        )
    return {
        "source": source_path,
        "path": output_path,
        "index": index_path,
        "records": record_count,
    }


def _recompress_and_index(
    source_path: str, output_path: str, index_path: str, level: int
) -> int:
    record_count = 0
    # The archive is committed before its index, so an index never references a missing file.
    with open_file(source_path) as raw, creating_file(
        index_path
    ) as sidecar, creating_file(output_path) as file:
        stream = io.BufferedReader(raw)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        for record_count, record in enumerate(scan_records(stream), 1):
            offset = file.tell()
            with _open_gzip_member(file, level) as member:
                member.writelines(chain([record.head], record.block, [RECORD_END]))
            entry = {
                "path": output_path,
                "offset": offset,
                "length": file.tell() - offset,
                "record_type": record.fields.get("warc-type"),
                "url": record.fields.get("warc-target-uri"),
            }
            sidecar.write(json.dumps(entry).encode() + b"\n")
    return record_count


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    for path, file_entries in groupby(entries, lambda entry: entry["path"]):
        with open_file(path) as file:
            for entry in file_entries:
                member = gzip.decompress(file.read_at(entry["length"], entry["offset"]))
                record = next(scan_records(io.BytesIO(member)))
                http_header, payload = b"", b"".join(record.block)
                if record.fields.get("content-type", "").startswith("application/http"):
                    http_header, _, payload = payload.partition(b"\r\n\r\n")
                yield {
                    "fields": record.fields,
                    "http_head": http_header.decode("latin-1"),
                    "payload": payload,
                    "payload_sha1": _sha1(payload),
                }


def _open_gzip_member(file: io.IOBase, level: int) -> gzip.GzipFile:
    return gzip.GzipFile(
        filename="", mode="wb", compresslevel=level, fileobj=file, mtime=0
    )


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()
