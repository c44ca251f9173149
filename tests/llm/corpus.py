"""Helpers for small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.frames import create_df
from wardflow.definitions import get_reference_sql
from wardflow.schemas import INT, LONG, TEXT, build_schema

TEXT_SCHEMA = build_schema(doc_id=LONG, text=TEXT)
TABLE_SCHEMAS = {
    "documents": build_schema(TEXT_SCHEMA, lang=TEXT, source=TEXT, n_chars=LONG),
    "benchmark": build_schema(item_id=LONG, text=TEXT),
    "labels": build_schema(doc_id=LONG, toxic=INT),
}

SYLLABLES = {
    "aa": "th re an on in er ble sh wh ing ed st".split(),
    "bb": "sch ein ung keit ü ö ch pf tz ge ber ver".split(),
    "cc": "é è eau oi que ment eux ç ai ou elle vi".split(),
}

# Intermediate and output column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = """row document size key hash digest node _salt _word spans Score kept matches n_tokens
    near_repeats found a.b""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\n"),
        (903, "\0 😀 ÉCOLE 中文 <|endoftext|> </s>"),
        (904, generate_text(904, 30_000)),
        (None, generate_text(905, 30)),
        (None, None),
        (906, generate_text(906, 30)),
        (906, generate_text(907, 30)),
        (908, generate_text(908, 30)),
        (908, generate_text(908, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema=TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` and add `CONFLICTING_COLUMNS`, each set to its own name."""
    return create_df(spark, schema, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to `data_dir`. Omitted tables are empty; missing columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_reference_sql(
    actual: DataFrame, data_dir: str | Path, query_name: str
) -> None:
    """Assert that `actual` matches the named reference query on the columns the query returns."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(get_reference_sql(query_name)).to_arrow_table()
    assert_rows_equal(actual.select(*expected.column_names), to_sorted_rows(expected))


def edit_distance(source: str, target: str) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]
