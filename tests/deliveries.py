"""Build raw test tables from Python rows. All patients, readings and notes are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardflow.schemas import RAW_TABLES
from wardflow.vocabulary import DRUG_LISTS

Rows = list[dict]

# Two days before DST starts in the test session's time zone.
START = datetime(2024, 3, 8)
TICK = timedelta(microseconds=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def at(hours: float) -> datetime:
    """Return the naive datetime that is `hours` after `START`."""
    return START + timedelta(hours=hours)


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of one raw table to a Parquet file; missing columns are null."""
    schema = pa.schema(
        (f.name, _ARROW_TYPES[f.dataType.simpleString()])
        for f in RAW_TABLES[table_name]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_delivery(data_dir: Path, **tables: Rows) -> str:
    """Write all twelve raw tables; omitted tables are written empty."""
    for name in RAW_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def to_row_dicts(table_name: str, *rows: tuple) -> Rows:
    """Convert tuples in a raw table's column order to dicts; trailing columns may be omitted."""
    return [dict(zip(RAW_TABLES[table_name].names, row, strict=False)) for row in rows]


ITEMS = to_row_dicts(
    "d_items",
    (1, "Pulse rate"),
    (2, "Pulse rate"),
    (3, "Pulse Rate"),
    (4, "Mean arterial pressure"),
    (5, "Mean arterial pressure"),
    (6, "Serum creatinine"),
    (7, "Body temperature"),
    (8, None),
    (9, " Pulse  rate"),
    (10, "Säure"),
    (11, "Never measured"),
    (12, "Breathing rate"),
    (226707, "Body length"),
    (227429, "Cardiac marker T"),
)

RANGES = to_row_dicts(
    "variable_ranges",
    ("Pulse rate", 4, 18, 84, 245, 310),
    ("Pulse rate", 4, 18, 84, 245, 310),
    ("Mean arterial pressure", 8, 21, 79, 215, 280),
    ("Mean arterial pressure", 0, 21, 70, 250, 700),
    ("Serum creatinine", 0.05, 0.2, 1.1, 24, 35),
    ("Body temperature", 19.3, 27.2, 36.9, 43.9, 46.2),
    ("Breathing rate", 1, 3, 18, 78, 120),
    ("Body length", 15, 28, 168, 228, 262),
    ("Cardiac marker T", 0, 0.02, 0.3, 70, 90),
    ("Säure", 0, 80, 1, 60, 100),
    ("SÄURE", 0, 1, 2, 3, 4),
    ("Never measured", 0, 1, 2, 3, 4),
)

_EDGE_CASE_VALUES = (
    *(
        None,
        "",
        " 72 ",
        "7.2e+01",
        "+.5",
        "64.",
        "0",
        "-0",
        "-5",
        "18",
        "245",
        "300",
        "9999",
    ),
    *(
        "NaN",
        "-nan",
        "Inf",
        "-INFINITY",
        "1e999",
        "98.6F",
        "3d",
        "0x1p3",
        "1_0",
        "72\n",
        "85,0",
    ),
    *(">94", 'says "fine",\r\nback\\slash', "20.85", "1e12", "0.000000005"),
)
_EDGE_CASE_UNITS = (
    *(
        None,
        None,
        "",
        "BPM",
        "oz",
        "fl OZ",
        "lbs/oz",
        "LBS",
        "lb",
        "Deg. F",
        "?F",
        "°F",
    ),
    *("f deg", "in", "in ", "Inches", "min"),
)


class EdgeCaseDelivery:
    """A small random delivery with nulls, duplicates, ties and values on or near boundaries.

    The data is skewed: one subject, one admission and one stay each account for many of the rows.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.admissions = [self._admission(hadm_id) for hadm_id in range(100, 130)]
        self.stays = [self._stay(icustay_id) for icustay_id in range(1001, 1040)]
        self.stays.insert(
            0, *to_row_dicts("icustays", (1000, 1, 100, "MICU", at(-10.5), at(90)))
        )

    def tables(self) -> dict[str, Rows]:
        """Generate the rows of all twelve raw tables, keyed by table name."""
        birth_dates = [
            date(1950, 3, 9),
            date(1980, 2, 29),
            date(1724, 1, 1),
            date(2009, 3, 10),
            None,
        ]
        patients = [
            (n, self._one("F", "M", None), birth_dates[(n - 1) % 5])
            for n in range(1, 20)
        ]
        ccs_mappings = [
            (self._one(None, *range(1, 16)), self._code()) for _ in range(30)
        ]
        return {
            "patients": to_row_dicts("patients", *patients),
            "admissions": self.admissions[:-1],
            "icustays": self.stays,
            "chartevents": self._repeating(map(self._reading, range(2500))),
            "labevents": self._repeating(map(self._result, range(700))),
            "noteevents": [self._note(row_id) for row_id in range(80)],
            "diagnoses_icd": self._repeating(self._diagnosis() for _ in range(170)),
            "drug_durations": self._repeating(self._episode() for _ in range(260)),
            "ventilation_durations": self._repeating(
                self._episode() for _ in range(50)
            ),
            "d_items": ITEMS,
            "variable_ranges": RANGES,
            "ccs_dx": self._repeating(to_row_dicts("ccs_dx", *ccs_mappings)),
        }

    def _one(self, *choices):
        return self.random.choice(choices)

    def _mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.88 else self._one(*edge_cases)

    def _repeating(self, rows: Iterable[dict]) -> Rows:
        base_rows = list(rows)
        return base_rows + self.random.choices(base_rows, k=len(base_rows) // 8)

    def _half_hours(self, min_steps: int, max_steps: int) -> timedelta:
        offset = timedelta(minutes=30 * self.random.randint(min_steps, max_steps))
        return offset + self._mostly(0, -1, 1) * TICK

    def _some_stay_and_time(self, lead: int = 1) -> tuple[dict, datetime]:
        stay = self._one(self.stays[0], self._one(*self.stays), self._one(*self.stays))
        duration = (stay["outtime"] or stay["intime"]) - stay["intime"]
        num_steps = abs(duration) // timedelta(minutes=30)
        return stay, stay["intime"] + self._half_hours(-lead, num_steps + 1)

    def _admission(self, hadm_id: int) -> dict:
        admittime = START + self._half_hours(0, 6) * 20
        return {
            "hadm_id": hadm_id,
            "row_id": hadm_id,
            "subject_id": 1 if hadm_id < 108 else self.random.randint(2, 20),
            "admittime": admittime,
            "dischtime": self._mostly(admittime + self._half_hours(-3, 90), None),
            "admission_type": self._one("EMERGENCY", "emergency ", None),
            "insurance": self._one("Private", "(missing)", None),
            "ethnicity": self._one("A", "B", ""),
            "hospital_expire_flag": self._one(0, 0, 1, None),
        }

    def _stay(self, icustay_id: int) -> dict:
        admission = self._one(*self.admissions)
        intime = START + self._half_hours(0, 12) * 13
        hours = self._one(-2, 0, 0.5, 11.5, 12, 24, 30, 30, 50, 73, 240, 241)
        return {
            "icustay_id": icustay_id,
            "subject_id": self._mostly(admission["subject_id"], 1, 2),
            "hadm_id": admission["hadm_id"],
            "first_careunit": self._one("MICU", "SICU", None),
            "intime": intime,
            "outtime": self._mostly(
                intime + timedelta(hours=hours) + self._half_hours(0, 0), None
            ),
        }

    def _reading(self, row_id: int) -> dict:
        stay, time = self._some_stay_and_time()
        return {
            "row_id": row_id,
            "subject_id": self._mostly(stay["subject_id"], stay["subject_id"], 99),
            "icustay_id": self._mostly(stay["icustay_id"], 1000, None, 9999),
            "charttime": self._mostly(time, time + timedelta(minutes=7), None),
            "storetime": self._mostly(
                time + timedelta(hours=self._one(-1, 0, 2, 3, 24, 99)), None
            ),
            "itemid": self._one(
                1, 1, 2, 3, 4, 4, 4, 4, 5, 5, 7, 8, 10, 12, 404, 226707, 227429
            ),
            "value": self._mostly(
                str(self._one(50, 60, 61.5, 64, 64, 65, 98.6)), *_EDGE_CASE_VALUES
            ),
            "valuenum": self._mostly(1.0, None, float("nan"), -1.0),
            "valueuom": self._mostly(
                self._mostly("bpm", *_EDGE_CASE_UNITS), *_EDGE_CASE_UNITS
            ),
            "error": self._mostly(0, None, 1, 2),
        }

    def _result(self, row_id: int) -> dict:
        stay, time = self._some_stay_and_time(lead=13)
        return {
            "row_id": row_id,
            "hadm_id": self._mostly(stay["hadm_id"], None, 9999),
            "charttime": self._mostly(time, stay["intime"], None),
            "itemid": self._one(6, 6, 6, 4, 8),
            "value": self._mostly(
                self._one("1.0", "1.00", "1.1", "1.2", "1.3", "1.4"), *_EDGE_CASE_VALUES
            ),
            "valuenum": self._mostly(1.0, None, float("nan"), 0.0, -1.0),
            "valueuom": self._mostly("mg/dL", *_EDGE_CASE_UNITS),
        }

    def _note(self, row_id: int) -> dict:
        stay, time = self._some_stay_and_time(lead=60)
        return {
            "row_id": row_id,
            "subject_id": self._mostly(stay["subject_id"], 99),
            "hadm_id": self._mostly(stay["hadm_id"], None),
            "chartdate": self._mostly(time.date(), None),
            "charttime": self._one(time, time, None),
            "category": self._one("Nursing", "nursing ", None),
            "iserror": self._mostly(None, 0, 1),
            "text": self._one(None, "", "Zäh\tand\n\\quiet", "é", "made up " * 9000),
        }

    def _code(self) -> str | None:
        return self._mostly(
            f"{int(self.random.expovariate(0.12)):03d}", None, "1", "v10", "V10 "
        )

    def _diagnosis(self) -> dict:
        admission = self._mostly(self._one(*self.admissions), self.admissions[0])
        return {
            "subject_id": self._mostly(admission["subject_id"], 1),
            "hadm_id": admission["hadm_id"],
            "seq_num": self._mostly(self.random.randint(1, 4), None),
            "icd9_code": self._code(),
        }

    def _episode(self) -> dict:
        stay, time = self._some_stay_and_time()
        episode_num = self._mostly(self.random.randint(1, 3), None)
        return {
            "icustay_id": self._mostly(stay["icustay_id"], 1000, None, 9999),
            "drug": self._mostly(
                self._one("dopamine", "vasopressor", *DRUG_LISTS[5:]), "", "Dopa/é"
            ),
            "vasonum": episode_num,
            "ventnum": episode_num,
            "starttime": self._mostly(time, time, None),
            "endtime": self._mostly(time + self._half_hours(-1, 12), time, None),
        }
