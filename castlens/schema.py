"""Schema and column presets for die-casting shot tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 columns of a shot export, in the plant's export order.
SHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("line", T.StringType()),
    ("name", T.StringType()),
    ("mold_name", T.StringType()),
    ("time", T.StringType()),
    ("date", T.StringType()),
    ("count", T.IntegerType()),
    ("working", T.StringType()),
    ("emergency_stop", T.StringType()),
    ("molten_temp", T.DoubleType()),
    ("facility_operation_cycleTime", T.DoubleType()),
    ("production_cycletime", T.DoubleType()),
    ("low_section_speed", T.DoubleType()),
    ("high_section_speed", T.DoubleType()),
    ("molten_volume", T.DoubleType()),
    ("cast_pressure", T.DoubleType()),
    ("biscuit_thickness", T.DoubleType()),
    ("upper_mold_temp1", T.DoubleType()),
    ("upper_mold_temp2", T.DoubleType()),
    ("upper_mold_temp3", T.DoubleType()),
    ("lower_mold_temp1", T.DoubleType()),
    ("lower_mold_temp2", T.DoubleType()),
    ("lower_mold_temp3", T.DoubleType()),
    ("sleeve_temperature", T.DoubleType()),
    ("physical_strength", T.DoubleType()),
    ("Coolant_temperature", T.DoubleType()),
    ("EMS_operation_time", T.IntegerType()),
    ("registration_time", T.StringType()),
    ("passorfail", T.DoubleType()),
    ("tryshot_signal", T.StringType()),
    ("mold_code", T.IntegerType()),
    ("heating_furnace", T.StringType()),
]

SHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SHOT_FIELDS])
SHOT_COLUMNS = [n for n, _ in SHOT_FIELDS]
INTEGER_COLUMNS = [n for n, t in SHOT_FIELDS if isinstance(t, (T.IntegerType, T.LongType))]
DOUBLE_COLUMNS = [n for n, t in SHOT_FIELDS if isinstance(t, T.DoubleType)]

KEY = "id"
MOLD = "mold_code"
LABEL = "passorfail"
STATE = "working"
TRIAL = "tryshot_signal"
REGISTERED = "registration_time"

# Machine states as the plant writes them: running and stopped.
RUNNING = "가동"
STOPPED = "정지"
# Trial-shot marker; a null signal means a normal shot.
TRIAL_MARK = "D"
# Verdict texts: defective for class 1, good otherwise.
VERDICT_DEFECTIVE = "불량"
VERDICT_GOOD = "양품"

# The ten model inputs, in the scoring form's order.
MODEL_INPUTS = [
    "cast_pressure",
    "count",
    "upper_mold_temp1",
    "low_section_speed",
    "lower_mold_temp2",
    "high_section_speed",
    "upper_mold_temp2",
    "lower_mold_temp1",
    "biscuit_thickness",
    "sleeve_temperature",
]
# Categorical features the training path imputes and encodes.
MODEL_CATEGORICALS = ["working", "EMS_operation_time", "mold_code", "heating_furnace"]

# Sensors compared between good and defective shots.
STUDIED_FEATURES = ["cast_pressure", "biscuit_thickness", "upper_mold_temp1", "upper_mold_temp2"]
# Cycle, speed and volume sensors that get outlier and frequency profiles.
PROFILED_SENSORS = [
    "facility_operation_cycleTime",
    "production_cycletime",
    "low_section_speed",
    "high_section_speed",
    "molten_volume",
]
# Columns whose distinct values are listed.
CATEGORICAL_COLUMNS = [
    "line",
    "name",
    "mold_name",
    "working",
    "emergency_stop",
    "EMS_operation_time",
    "tryshot_signal",
    "mold_code",
    "heating_furnace",
]
# Numeric features related to the label by correlation and mutual information.
ASSOCIATION_NUMERIC = [
    "count",
    "molten_temp",
    "facility_operation_cycleTime",
    "production_cycletime",
    "low_section_speed",
    "high_section_speed",
    "molten_volume",
    "cast_pressure",
    "biscuit_thickness",
    "upper_mold_temp1",
    "upper_mold_temp2",
    "upper_mold_temp3",
    "lower_mold_temp1",
    "lower_mold_temp2",
    "lower_mold_temp3",
    "sleeve_temperature",
    "physical_strength",
    "Coolant_temperature",
    "EMS_operation_time",
]
# Categorical features related to the label by Cramér's V and mutual information.
ASSOCIATION_CATEGORICAL = ["time", "date", "working", "mold_code", "heating_furnace"]

# Columns the training table drops besides the raw melt temperature.
TRAINING_DROPPED = ["line", "name", "mold_name", "emergency_stop", "registration_time", "tryshot_signal"]

# Realistic ranges applied before plotting, all strict: (column, lower, upper).
PLOT_RANGES = [
    ("physical_strength", 600.0, 10000.0),
    ("cast_pressure", 300.0, None),
    ("Coolant_temperature", None, 150.0),
    ("facility_operation_cycleTime", 80.0, 150.0),
    ("high_section_speed", 150.0, None),
    ("molten_volume", None, 2500.0),
]
# Die temperatures above this are sensor faults and are removed before analysis.
IMPOSSIBLE_UPPER_TEMP = 1400.0
