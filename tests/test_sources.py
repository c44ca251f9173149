"""Tests for reading tables, conforming them to schemas and writing them."""

import gzip
from datetime import date
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col, spark_partition_id

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.deliveries import TICK, at, to_row_dicts, write_table
from tests.frames import create_df, settings
from wardflow import schemas
from wardflow.sources import delimited, views, workspace
from wardflow.sources.binding import SchemaError, conform_to_schema, parse_times
from wardflow.sources.raw import RawTables
from wardflow.sources.tables import publish_table, read_table, save_table
from wardflow.vocabulary import DRUG_LISTS

JOB_FAILURE = (PySparkException, Py4JJavaError)
STAYS = [
    (1, 2, 3, ' a,"b"\n\\é ', at(50.5) + TICK, None),
    (4, 5, 6, None, at(0), at(1)),
]


def test_conform_matches_columns_case_insensitively_and_drops_extras(spark):
    columns = "ICD9_Codes array<string>, x int, ICUSTAY_ID string, hadm_id int, Subject_ID string"
    source_df = create_df(spark, columns, [(["a", None], 0, "3", 2, "x")])
    conformed_df = conform_to_schema(source_df, schemas.DIAGNOSIS_LISTS)
    assert conformed_df.schema == schemas.DIAGNOSIS_LISTS
    assert_rows_equal(conformed_df, [(None, 2, 3, ["a", None])])


def test_conform_reports_missing_and_duplicate_columns(spark):
    with pytest.raises(SchemaError, match="lacks the column.* gender, dob"):
        conform_to_schema(spark.range(1).toDF("subject_id"), schemas.PATIENTS)
    with pytest.raises(SchemaError, match="repeats the column.* id"):
        conform_to_schema(
            spark.range(1).selectExpr("id", "id AS ID"),
            schemas.build_schema(id=schemas.LONG),
        )


def test_parse_times_interprets_all_input_types_as_utc(spark):
    row = ("2024-03-10 02:30:00", "soon", at(50.5) + TICK, date(2024, 3, 8))
    source_df = create_df(spark, "a string, b string, c timestamp_ntz, d date", [row])
    assert_rows_equal(
        parse_times(source_df, source_df.columns),
        [(at(50.5), None, at(50.5) + TICK, at(0))],
    )


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "csv"])
def test_raw_tables_load_from_supported_formats(spark, tmp_path, kind):
    stays = create_df(spark, schemas.STAYS, STAYS)
    path = str(tmp_path / f"icustays.{kind}")
    if kind == "csv":
        delimited.write_csv(stays, path)
    else:
        stays.write.save(path, kind, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    assert_rows_equal(RawTables(spark, str(tmp_path))["icustays"], STAYS)


def test_raw_tables_load_from_gzipped_csv_with_uppercase_names(spark, tmp_path):
    text = "ROW_ID,SUBJECT_ID,GENDER,DOB\n1,7,F,1950-03-09 00:00:00\n"
    (tmp_path / "PATIENTS.csv.gz").write_bytes(gzip.compress(text.encode()))
    raw = RawTables(spark, str(tmp_path))
    assert_rows_equal(raw["patients"], [(7, "F", date(1950, 3, 9))])
    with pytest.raises(FileNotFoundError, match="icustays"):
        raw.check(["icustays"])


def test_raw_tables_load_from_catalog(spark):
    spark.sql("CREATE DATABASE delivery")
    publish_table(create_df(spark, schemas.STAYS, STAYS), "delivery.icustays")
    assert_rows_equal(RawTables(spark, "catalog:delivery")["icustays"], STAYS)


def test_drug_durations_load_from_per_drug_tables(spark, tmp_path):
    for index, drug in enumerate(DRUG_LISTS):
        text = f"icustay_id,vasonum,starttime,endtime\n1,{index},2024-03-08,\n"
        name = "vasopressordurations" if drug == "vasopressor" else f"{drug}_durations"
        (tmp_path / f"{name}.csv").write_text(text)
    expected = [(1, drug, index, at(0), None) for index, drug in enumerate(DRUG_LISTS)]
    assert_rows_equal(RawTables(spark, str(tmp_path))["drug_durations"], expected)


def test_schema_is_revalidated_after_file_is_overwritten(spark, tmp_path):
    path = tmp_path / "table.parquet"
    write_table(path, "icustays", to_row_dicts("icustays", *STAYS))
    assert_rows_equal(read_table(spark, str(path), schemas.STAYS), STAYS)
    write_table(path, "patients", [])
    with pytest.raises(SchemaError):
        read_table(spark, str(path), schemas.STAYS)


def test_ranges_are_read_by_header_name(spark, tmp_path):
    lines = [
        "valid_high,Level2,OUTLIER_LOW,VALID_LOW,IMPUTE,OUTLIER_HIGH,NOTE",
        '9," CO₂, end ",0,1,2,10,x',
        "1e2,Draft,,n/a,2.5,?",
    ]
    path = tmp_path / "ranges.csv"
    path.write_text("\n".join(lines), encoding="utf-8")
    expected = [
        (" CO₂, end ", 0.0, 1.0, 2.0, 9.0, 10.0),
        ("Draft", None, None, 2.5, 100.0, None),
    ]
    assert_rows_equal(delimited.read_ranges(spark, str(path)), expected)


def test_malformed_csv_fields_become_null(spark, tmp_path):
    # These malformed records are synthetic test data.
    lines = [
        "VALUEUOM,VALUE,ITEMID,CHARTTIME,ICUSTAY_ID,SUBJECT_ID,ROW_ID",
        '"in ", 72 ,5,2024-03-08 01:00:00.000001,4,3,1',
        '"","two\nlines, ""quoted""",5,unknown,,3,2',
        "°F,-inf,5,2024-13-01 00:00:00,x,3,3",
        ",nan,5,,4,3,4,surplus",
    ]
    path = tmp_path / "events.csv"
    path.write_text("\n".join(lines), encoding="utf-8")
    expected = [
        (1, 3, 4, at(1) + TICK, 5, 72.0, "in "),
        (2, 3, None, None, 5, None, None),
        (3, 3, None, None, 5, -inf, "°F"),
        (4, 3, 4, None, 5, nan, None),
    ]
    assert_rows_equal(delimited.read_text_events(spark, str(path)), expected)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [None, "", " ", "a\r\nb", "\r", "#", "\\", '\\"', '""', "\0", "é" * 70_000]
    df = create_df(
        spark, "text string, position int", zip(texts, range(99), strict=False)
    )
    delimited.write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(
        delimited.read_csv(spark, str(tmp_path / "out"), df.schema), to_sorted_rows(df)
    )


@pytest.mark.parametrize("unit", ['"say ""MICU"""', '"two\nlines"'])
def test_large_csv_is_read_in_parallel_without_losing_records(spark, tmp_path, unit):
    header = "icustay_id,subject_id,hadm_id,first_careunit,intime,outtime,remark\n"
    lines = (f"{n},1,1,{unit},2024-03-08,,{'x' * 900}\n" for n in range(10_000))
    (tmp_path / "icustays.csv").write_text(header + "".join(lines))
    stays = RawTables(spark, str(tmp_path))["icustays"]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        num_partitions = stays.select(spark_partition_id()).distinct().count()
    assert (
        stays.inputFiles()[0].endswith(".parquet")
        if "\n" in unit
        else num_partitions > 8
    )
    expected_unit = unit[1:-1].replace('""', '"')
    assert_rows_equal(
        stays.groupBy("first_careunit", "intime").count(),
        [(expected_unit, at(0), 10_000)],
    )


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(JOB_FAILURE):
        delimited.read_csv(spark, str(tmp_path)).collect()


def test_write_csv_adds_header_per_file_and_encodes_nested_values_as_json(
    spark, tmp_path
):
    df = spark.range(0, 2, numPartitions=2).selectExpr(
        "id", "array('a', NULL) AS codes"
    )
    delimited.write_csv(df, str(tmp_path / "out"))
    contents = sorted(
        file.read_text().splitlines() for file in (tmp_path / "out").glob("*.csv")
    )
    assert contents == [["id,codes", f'{row_id},"[""a"",null]"'] for row_id in (0, 1)]


@pytest.mark.parametrize("write", [save_table, delimited.write_csv])
def test_write_rejects_existing_directory(spark, tmp_path, write):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write(spark.range(3), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["keep.txt"]


def test_failed_write_leaves_no_partial_table(spark, tmp_path):
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(JOB_FAILURE):
        save_table(failing_df, str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()
    assert save_table(spark.range(8), str(tmp_path / "table")).count() == 8


def test_materialize_writes_to_shared_directory(spark):
    df = workspace.materialize(spark.range(5))
    shared_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(shared_dir)
        for file in df.inputFiles()
    )
    assert df.count() == 5


def test_scratch_context_removes_only_its_own_temporary_files(spark):
    existing_df = workspace.materialize(spark.range(1))
    with workspace.scratch():
        temp_df, retained_df = (
            workspace.materialize(spark.range(1), keep) for keep in (False, True)
        )
        files = [
            df.inputFiles()[0].removeprefix("file:")
            for df in (existing_df, temp_df, retained_df)
        ]
    assert [Path(file).exists() for file in files] == [True, False, True]


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temp_views_are_dropped_after_query_and_never_replace_existing_views(spark):
    tables = {"few": spark.range(3), "many": spark.range(9)}
    result = views.sql_over_views(
        spark, tables, "SELECT count(*) FROM few JOIN many USING (id)"
    )
    assert not spark.catalog.tableExists("few")
    assert to_sorted_rows(result) == [(3,)]

    spark.range(1).createTempView("many")
    with pytest.raises(AnalysisException):
        views.sql_over_views(spark, tables, "SELECT 1")
    assert spark.table("many").count() == 1
    assert spark.catalog.dropTempView("many") and not spark.catalog.tableExists("few")
