"""Schemas of the raw tables and of the stored tables that are read back as typed records."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
FLAG = BooleanType()

# Key hierarchy: subject -> hospital admission -> ICU stay.
STAY_KEYS = ("subject_id", "hadm_id", "icustay_id")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + new_fields
    )


PATIENTS = build_schema(subject_id=LONG, gender=TEXT, dob=DATE)

ADMISSIONS = build_schema(
    hadm_id=LONG,
    row_id=LONG,
    subject_id=LONG,
    admittime=TIME,
    dischtime=TIME,
    admission_type=TEXT,
    insurance=TEXT,
    ethnicity=TEXT,
    diagnosis=TEXT,
    hospital_expire_flag=INT,
)

STAYS = build_schema(
    icustay_id=LONG,
    subject_id=LONG,
    hadm_id=LONG,
    first_careunit=TEXT,
    intime=TIME,
    outtime=TIME,
)

CHART_ROWS = build_schema(
    row_id=LONG,
    subject_id=LONG,
    icustay_id=LONG,
    charttime=TIME,
    storetime=TIME,
    itemid=LONG,
    value=TEXT,
    valuenum=DOUBLE,
    valueuom=TEXT,
    error=INT,
)

LAB_ROWS = build_schema(
    row_id=LONG,
    hadm_id=LONG,
    charttime=TIME,
    itemid=LONG,
    value=TEXT,
    valuenum=DOUBLE,
    valueuom=TEXT,
)

NOTES = build_schema(
    row_id=LONG,
    subject_id=LONG,
    hadm_id=LONG,
    chartdate=DATE,
    charttime=TIME,
    category=TEXT,
    description=TEXT,
    iserror=INT,
    text=TEXT,
)

DIAGNOSES = build_schema(subject_id=LONG, hadm_id=LONG, seq_num=LONG, icd9_code=TEXT)

DRUG_DURATIONS = build_schema(
    icustay_id=LONG, drug=TEXT, vasonum=LONG, starttime=TIME, endtime=TIME
)

VENTILATION_DURATIONS = build_schema(
    icustay_id=LONG, ventnum=LONG, starttime=TIME, endtime=TIME
)

ITEMS = build_schema(
    itemid=LONG, label=TEXT, dbsource=TEXT, linksto=TEXT, category=TEXT, unitname=TEXT
)

RANGES = build_schema(
    level2=TEXT,
    outlier_low=DOUBLE,
    valid_low=DOUBLE,
    impute=DOUBLE,
    valid_high=DOUBLE,
    outlier_high=DOUBLE,
)

CODE_GROUPS = build_schema(ccs_matched_id=LONG, icd9_code=TEXT)

RAW_TABLES = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": STAYS,
    "chartevents": CHART_ROWS,
    "labevents": LAB_ROWS,
    "noteevents": NOTES,
    "diagnoses_icd": DIAGNOSES,
    "drug_durations": DRUG_DURATIONS,
    "ventilation_durations": VENTILATION_DURATIONS,
    "d_items": ITEMS,
    "variable_ranges": RANGES,
    "ccs_dx": CODE_GROUPS,
}

STATIC_VARIABLES = build_schema(
    subject_id=LONG,
    hadm_id=LONG,
    icustay_id=LONG,
    dob=DATE,
    gender=TEXT,
    admittime=TIME,
    dischtime=TIME,
    intime=TIME,
    outtime=TIME,
    admission_type=TEXT,
    insurance=TEXT,
    first_careunit=TEXT,
    ethnicity=TEXT,
    age=DOUBLE,
    age_adjusted=DOUBLE,
    icudur=LONG,
    visit=LONG,
)

TEXT_EVENTS = build_schema(
    row_id=LONG,
    subject_id=LONG,
    icustay_id=LONG,
    charttime=TIME,
    itemid=LONG,
    value=DOUBLE,
    valueuom=TEXT,
)

EVENTS = build_schema(
    subject_id=LONG,
    hadm_id=LONG,
    icustay_id=LONG,
    charttime=TIME,
    itemid=LONG,
    value=DOUBLE,
    valueuom=TEXT,
)

HOURLY_VALUES = build_schema(
    subject_id=LONG,
    hadm_id=LONG,
    icustay_id=LONG,
    itemid=LONG,
    valueuom=TEXT,
    charttime_start=TIME,
    charttime_end=TIME,
    value_sum=DOUBLE,
    value_avg=DOUBLE,
    value_count=LONG,
)

DRUG_EPISODES = build_schema(
    drug=TEXT,
    subject_id=LONG,
    hadm_id=LONG,
    icustay_id=LONG,
    vasonum=LONG,
    starttime=TIME,
    endtime=TIME,
)

VENTILATION_EPISODES = build_schema(
    subject_id=LONG,
    hadm_id=LONG,
    icustay_id=LONG,
    ventnum=LONG,
    starttime=TIME,
    endtime=TIME,
)

STAY_NOTES = build_schema(
    subject_id=LONG,
    hadm_id=LONG,
    icustay_id=LONG,
    chartdate=DATE,
    charttime=TIME,
    category=TEXT,
    description=TEXT,
    text=TEXT,
)

HOURLY_STARTS = build_schema(
    subject_id=LONG,
    hadm_id=LONG,
    icustay_id=LONG,
    windowstart=TIME,
    windowend=TIME,
    intervention_count=LONG,
)

DIAGNOSIS_LISTS = build_schema(
    subject_id=LONG, hadm_id=LONG, icustay_id=LONG, icd9_codes=ArrayType(TEXT)
)
