"""Treatment and variable names used by jobs, as they appear in the source tables."""

# "vasopressor" is a separately maintained list covering any vasopressor. It is not derived from
# the other drug lists.
ANY_VASOPRESSOR = "vasopressor"

# The nine lists of drug infusions.
DRUG_LISTS = (
    "adenosine",
    "dobutamine",
    "dopamine",
    "epinephrine",
    "milrinone",
    "norepinephrine",
    "phenylephrine",
    "vasopressin",
    ANY_VASOPRESSOR,
)

VENTILATION = "ventilation"

# Variable names as they appear in the item dictionary and the valid ranges table.
PULSE = "Pulse rate"
MEAN_PRESSURE = "Mean arterial pressure"
SYSTOLIC_PRESSURE = "Systolic pressure"
DIASTOLIC_PRESSURE = "Diastolic pressure"
RESPIRATORY_RATE = "Breathing rate"
OXIMETRY = "Pulse oximetry"
TEMPERATURE = "Body temperature"
LACTATE = "Serum lactate"
CREATININE = "Serum creatinine"
PLATELETS = "Thrombocyte count"
BILIRUBIN = "Bile pigment"
GCS_SCORE = "Alertness score"
PAO2 = "Arterial O₂ tension"
FIO2 = "Oxygen share"

# Mean arterial pressure, in mmHg, below which a reading is considered hypotensive.
HYPOTENSION_THRESHOLD = 65.0

# Routine post-cleaning audit: the item ID of a cardiac marker and its reporting threshold.
AUDIT_ITEM_ID = 227429
AUDIT_THRESHOLD = 20.85

# Item ID for height, charted in inches.
HEIGHT_ITEM_ID = 226707
