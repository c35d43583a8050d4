"""Column presets for the school-results panel.

Operators take column names as arguments; these constants are the defaults the
school, directory and crime jobs use.
"""

# Crime measures correlated against education outcomes, in report order.
CRIME = ("violent_crime_total", "larceny_theft", "motor_vehicle_theft")

# Education outcomes (and the pupil/teacher ratio), in report order.
EDU = ("pct_ccr", "pct_l3", "pct_l4", "pct_l5", "ratio")

# The eight measures of every correlation matrix: crime first, then education.
MEASURES = CRIME + EDU

# Headline pairs of the yearly reports, as (x, y).
KEY_PAIRS = (
    ("ratio", "pct_ccr"),
    ("ratio", "pct_l3"),
    ("ratio", "motor_vehicle_theft"),
    ("pct_l3", "larceny_theft"),
    ("pct_l3", "violent_crime_total"),
)

# Model inputs: eight numerics first, then five categoricals (feature positions 0-12).
NUMERIC_INPUTS = (
    "year",
    "ratio",
    "violent_crime_total",
    "property_crime_total",
    "burglary",
    "larceny_theft",
    "pct_notprof",
    "motor_vehicle_theft",
)
CATEGORICAL_INPUTS = ("grade", "subgroup", "county", "city", "subject")
FEATURE_NAMES = NUMERIC_INPUTS + CATEGORICAL_INPUTS
TARGET = "pct_ccr"

# Panel columns converted to double by the plain number rule when the panel is typed.
TYPED_NUMERIC = (
    "ratio",
    "violent_crime_total",
    "property_crime_total",
    "burglary",
    "larceny_theft",
    "pct_notprof",
    "motor_vehicle_theft",
)

TRAIN_YEARS = (2021, 2022, 2023)
SCORE_YEAR = 2024

# Raw result measure columns, all delivered as text.
RESULT_MEASURES = (
    "num_tested",
    "pct_notprof",
    "pct_l1",
    "pct_l2",
    "pct_l3",
    "pct_l4",
    "pct_l5",
    "pct_ccr",
    "pct_glp",
    "avg_score",
)

# Result columns in delivered order; both file layouts together.
RESULT_COLUMNS = (
    "school_code",
    "name",
    "grade_span",
    "subject",
    "grade",
    "type",
    "subgroup",
) + RESULT_MEASURES

ASSESSMENT_COLUMNS = ("source_file", "line_no", "received_at") + RESULT_COLUMNS

# Ten crime counts of a reporting area, in delivered order.
CRIME_COUNTS = (
    "violent_crime_total",
    "murder_nonnegligent_manslaughter",
    "rape",
    "robbery",
    "aggravated_assault",
    "property_crime_total",
    "burglary",
    "larceny_theft",
    "motor_vehicle_theft",
    "arson",
)

# Columns a yearly result file must carry for the analyses to use it.
REQUIRED_RESULT_COLUMNS = (
    "name",
    "grade_span",
    "subject",
    "grade",
    "type",
    "subgroup",
    "pct_ccr",
    "pct_l3",
    "pct_l4",
    "pct_l5",
)

# The linked panel, in output order.
PANEL_COLUMNS = (
    ("year",)
    + ASSESSMENT_COLUMNS
    + ("county", "ratio", "city", "city_merge_key", "area_name", "area_type")
    + CRIME_COUNTS
)

# The panel built from raw result files, in output order.
RAW_PANEL_COLUMNS = ("file_name", "line_no") + tuple(c for c in PANEL_COLUMNS if c not in ("source_file", "line_no", "received_at"))

# Types of the panel columns that are not text.
PANEL_TYPES = {"year": "int", "line_no": "bigint", "received_at": "timestamp"}


def panel_schema(columns=PANEL_COLUMNS) -> str:
    """Schema of panel columns, for reading a stored panel that may have no rows."""
    return ", ".join(f"{c} {PANEL_TYPES.get(c, 'string')}" for c in columns)


NOT_FOUND_COUNTY = "Not Found"
NOT_FOUND_CITY = "not found"
