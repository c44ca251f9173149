"""Test that WARC archives round-trip exactly. The pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zlib
from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.frames import create_df
from tests.llm.corpus import documents, edge_case_rows
from wardflow.llm import warc
from wardflow.llm.warc_records import format_record, scan_records

PAGE_SCHEMA = "page_id long, html string, url string"
RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "urn:a"}, b"\r\n\r\nWARC/1.1\r\n"
    ),
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "urn:b"}, bytes(range(256)) * 9_000
    ),
]


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def round_trip(spark, rows, output_dir: Path, **options):
    archives_df = warc.write_archives(
        documents(spark, rows, PAGE_SCHEMA), str(output_dir / "whole"), **options
    )
    warc.normalise_archives(archives_df, str(output_dir / "seekable"))
    index_df = warc.read_index(spark, str(output_dir / "seekable"))
    return warc.extract_page_metadata(warc.read_records(index_df))


def test_each_record_is_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    source = tmp_path / "in put"
    target = str(tmp_path / "out put")
    source.mkdir()
    (source / "one stream.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source / "two.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    )
    (source / "plain.warc").write_bytes(warc_bytes)
    archives_df = warc.list_archives(spark, str(source))
    duplicated_df = archives_df.union(archives_df).union(
        create_df(spark, "path string", [(None,)])
    )
    first_run_rows = to_sorted_rows(warc.normalise_archives(archives_df, target))
    assert_rows_equal(warc.normalise_archives(duplicated_df, target), first_run_rows)

    assert [record_count for *_, record_count in first_run_rows] == [3, 3, 3]
    for _, path, index_path, _ in first_run_rows:
        entries = map(json.loads, to_local_path(index_path).read_text().splitlines())
        for entry, record in zip(entries, RECORDS, strict=True):
            decompressor = zlib.decompressobj(wbits=31)
            compressed = to_local_path(path).read_bytes()[entry["offset"] :][
                : entry["length"]
            ]
            assert decompressor.decompress(compressed) == record
            assert decompressor.eof and not decompressor.unused_data
    selected_df = warc.read_records(
        warc.read_index(spark, target).filter("url = 'urn:a'")
    )
    assert_rows_equal(selected_df.select("payload"), [(b"\r\n\r\nWARC/1.1\r\n",)] * 3)


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    rows = [
        (n, "<p>same</p>", f"http://example.org/é {n}\r\nWARC-Type: x")
        for n in range(100)
    ]
    rows += [
        (None, "<p>same</p>"),
        (100, "\r\n\r\nContent-Length: 1"),
        *edge_case_rows(),
    ]

    def build_expected_row(page_id, html, *_):
        payload = (html or "").encode()
        matching_ids = [
            row[0]
            for row in rows
            if (row[1] or "") == (html or "") and row[0] is not None
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response_id = max(matching_ids, default=None)
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        return page_id, len(payload), digest, *type_and_ref

    assert_rows_equal(
        round_trip(spark, rows, tmp_path, file_bytes=9_000),
        [build_expected_row(*row) for row in rows],
    )
    assert len(list((tmp_path / "whole").iterdir())) > 5


def test_handles_empty_table_and_empty_archive(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).collect() == []
    (tmp_path / "empty.warc.gz").touch()
    archives_df = create_df(spark, "path string", [(str(tmp_path / "empty.warc.gz"),)])
    assert (
        warc.normalise_archives(archives_df, str(tmp_path / "out")).first().records == 0
    )


def test_folded_headers_are_joined():
    assert next(scan_records(io.BytesIO(RECORDS[0]))).fields["x-note"] == "one two"


@pytest.mark.parametrize("damaged", [RECORDS[2][:-10], RECORDS[1][:30], b"<html>"])
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError, match="WARC"):
        list(scan_records(io.BytesIO(damaged)))
