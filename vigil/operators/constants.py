"""Clinical defaults: parameter names, range rules and model settings."""

# Static descriptors recorded once per stay (and possibly corrected later).
STATIC_PARAMETERS = ("Age", "Gender", "Height", "ICUType", "Weight")

# Line that only repeats the record id inside a record file.
RECORD_ID_PARAMETER = "RecordID"

# Signals modelled jointly by the per-record multi-task Gaussian process, in task order.
DEFAULT_TASKS = ("HR", "RespRate", "Temp", "NIMAP", "Urine", "GCS")

# Signals summarised by SAX, in the order of the radar chart's axes.
SAX_PARAMETERS = ("HR", "RespRate", "Temp", "NIMAP", "Urine")
SAX_SEGMENTS = 6
SAX_ALPHABET = 5

# Valid ranges of dynamic signals, both bounds valid; values outside become missing.
# Temp is checked after Fahrenheit readings (80 to 120) are converted to Celsius.
RANGE_RULES = (
    (("HR",), 20.0, 300.0),
    (("RespRate",), 2.0, 80.0),
    (("Temp",), 25.0, 45.0),
    (("NISysABP", "SysABP"), 50.0, 300.0),
    (("NIDiasABP", "DiasABP"), 20.0, 200.0),
    (("NIMAP", "MAP"), 30.0, 250.0),
    (("Glucose",), 1.0, 100.0),
    (("GCS",), 3.0, 15.0),
)
FAHRENHEIT_PARAMETER = "Temp"
FAHRENHEIT_RANGE = (80.0, 120.0)
FLOOR_AT_ZERO_PARAMETER = "Urine"

# Static repairs: implausible ages, millimetre heights and weights in pounds.
AGE_LIMIT, AGE_REPLACEMENT = 130.0, 91.4
HEIGHT_LIMIT, HEIGHT_DIVISOR = 250.0, 10.0
WEIGHT_LIMIT, POUNDS_PER_KG = 300.0, 2.20462
GENDER_CODES = (0.0, 1.0)
ICU_TYPE_CODES = (1.0, 2.0, 3.0, 4.0)

# Model settings: the library defaults and the published run.
MIN_POINTS = 10
TIME_SCALE_MINUTES = 60.0
GP_NOISE = 1e-3
GP_RESTARTS = 3
DEFAULT_THRESHOLD = 0.3
DEFAULT_SEED = 42
DEFAULT_TREES, DEFAULT_LEARNING_RATE, DEFAULT_LEAVES = 500, 0.05, 31
PUBLISHED_TREES, PUBLISHED_LEARNING_RATE, PUBLISHED_LEAVES = 600, 0.03, 64
