"""Tests for the corpus jobs CLI."""

import gzip
import struct

from tests.comparison import assert_rows_equal
from tests.llm.corpus import write_corpus
from wardflow.llm import warc
from wardflow.llm.__main__ import main
from wardflow.llm.warc_records import format_record


def test_job_writes_parquet_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "!"), (2, None)])
    output_dir = str(tmp_path / "out")
    main(["training_sequences", data_dir, output_dir])
    output_df = spark.read.parquet(output_dir).drop("sequence_id")
    assert_rows_equal(output_df, [(struct.pack("<3I", 0, 2, 2), [1, 2], [0, 2])])


def test_archives_are_normalised(spark, tmp_path):
    record = format_record({"WARC-Type": "resource"}, b"made up")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record * 3))
    main(["normalise_archives", str(tmp_path / "*.gz"), str(tmp_path / "out")])
    assert warc.read_index(spark, str(tmp_path / "out")).count() == 3
