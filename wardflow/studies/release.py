"""Pseudonymize IDs and shift dates while preserving relationships and time intervals.

Pseudonyms and date offsets are derived from HMAC-SHA256 (RFC 2104) of the original IDs, so they
are stable across releases that share a secret and cannot be computed without it.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    lit,
    sha2,
    struct,
    timestamp_micros,
    unhex,
    unix_micros,
)

from wardflow.functions.times import DAY, HOUR, to_micros, micros_between
from wardflow.preparation.stays import attach_stays
from wardflow.schemas import STAY_KEYS, TIME

MAX_SHIFT_DAYS = 3650
_HMAC_BLOCK_BYTES = 64
# The inner and outer padding bytes of HMAC.
_HMAC_PADS = {"inner": 0x36, "outer": 0x5C}


def build_link_table(cohort: DataFrame, secret: str) -> DataFrame:
    """Map each stay's original IDs to its `stay_code`, `subject_code` and `shift_days`."""
    if not secret:
        raise ValueError("a release needs a secret")
    key = secret.encode()
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    padded_keys = {
        name: [bytes(byte ^ pad for byte in key)] for name, pad in _HMAC_PADS.items()
    }
    # Pass the key as a scalar subquery, not a literal, to keep it out of query plans and logs.
    hmac_keys = (
        cohort.sparkSession.createDataFrame(pa.table(padded_keys))
        .select(struct("*"))
        .scalar()
    )

    def compute_hmac(purpose: str, id_column: str) -> Column:
        message = concat(lit(f"{purpose}:"), col(id_column).cast("string")).cast(
            "binary"
        )
        inner_hash = unhex(sha2(concat(hmac_keys["inner"], message), 256))
        return sha2(concat(hmac_keys["outer"], inner_hash), 256)

    shift_hash = conv(compute_hmac("shift", "subject_id").substr(1, 15), 16, 10).cast(
        "long"
    )
    return cohort.select(
        "icustay_id",
        "subject_id",
        compute_hmac("stay", "icustay_id").substr(1, 32).alias("stay_code"),
        compute_hmac("subject", "subject_id").substr(1, 32).alias("subject_code"),
        (shift_hash % MAX_SHIFT_DAYS + 1).cast("int").alias("shift_days"),
    )


def pseudonymize(df: DataFrame, links: DataFrame, *code_columns: str) -> DataFrame:
    """Replace the original IDs with `code_columns` and shift every timestamp column."""
    offset_micros = col("shift_days").cast("long") * to_micros(DAY)
    time_columns = [field.name for field in df.schema if field.dataType == TIME]
    shifted = {
        name: timestamp_micros(unix_micros(name) + offset_micros)
        for name in time_columns
    }
    non_id_columns = (name for name in df.columns if name not in STAY_KEYS)
    return (
        attach_stays(df, links)
        .withColumns(shifted)
        .select(*code_columns, *non_id_columns)
    )


def build_release_report(
    links: DataFrame, stays: DataFrame, readings: DataFrame, courses: DataFrame
) -> DataFrame:
    """Summarize the released data for each stay, alongside its original IDs."""
    report = links.join(
        stays.select("stay_code", "age_adjusted", "intime"), "stay_code"
    )
    for name, df, time_column in (
        ("reading", readings, "charttime"),
        ("course", courses, "endtime"),
    ):
        stats = df.groupBy("stay_code").agg(
            expr("count(*) AS n"), F.max(time_column).alias("last")
        )
        metrics = {
            f"{name}_count": coalesce("n", lit(0)),
            f"last_{name}_hours": micros_between("intime", "last") / to_micros(HOUR),
        }
        report = (
            report.join(stats, "stay_code", "left")
            .withColumns(metrics)
            .drop("n", "last")
        )
    metrics = (
        "reading_count",
        "course_count",
        "last_reading_hours",
        "last_course_hours",
    )
    return report.select(*links.columns, "age_adjusted", "intime", *metrics)
