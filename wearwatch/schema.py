"""Column names, table schemas and constants shared by training and serving."""

from collections.abc import Sequence

SENSORS = ("volt", "rotate", "pressure", "vibration")
COMPONENTS = ("comp1", "comp2", "comp3", "comp4")
ERRORS = ("error1", "error2", "error3", "error4")
SERVICES = ("service1", "service2", "service3", "service4")
FAILURES = ("failure1", "failure2", "failure3", "failure4")
FLAGS = ERRORS + SERVICES + FAILURES

# Rolling window sizes and the label horizon, in readings.
WINDOWS = (12, 24, 36)
WARM_UP_ROWS = max(WINDOWS)
LOOKAHEAD = 84

# A probability strictly above this threshold is classified as a failure.
DECISION_THRESHOLD = 0.5


def statistic_names(windows: Sequence[int]) -> tuple[str, ...]:
    return tuple(
        f"{sensor}_{stat}{size}"
        for size in windows
        for stat in ("mean", "std")
        for sensor in SENSORS
    )


STATISTICS = statistic_names(WINDOWS)
COUNTERS = SERVICES + ERRORS
FEATURES = SENSORS + STATISTICS + COUNTERS

READING_COLUMNS = ("datetime", "machineid", *SENSORS)
HISTORY_FILE_COLUMNS = ("time", *SENSORS, *FLAGS)
LOG_FLAGS = (*(flag for pair in zip(FAILURES, SERVICES) for flag in pair), *ERRORS)

# Messages list pressure before rotate, unlike every table and the feature vector.
RECORD_SENSORS = ("volt", "pressure", "rotate", "vibration")
RECORD_FLAGS = ERRORS + SERVICES
RECORD_FIELDS = ("machine", "instant", "tick", *RECORD_SENSORS, *RECORD_FLAGS)

# Machine 412 is called Machine412 in messages, and its model file is Machine412.model.
MACHINE_PREFIX = "Machine"
MACHINE_NAME = f"concat('{MACHINE_PREFIX}', machineid)"
MODEL_SUFFIX = ".model"

NODE_SCHEMA = (
    "struct<tree: int, node: int, feature: string, threshold: float, yes_node: int, no_node: int, "
    "missing_node: int, leaf: double, gain: double, cover: double>"
)
MODEL_SCHEMA = f"machine string, nodes array<{NODE_SCHEMA}>"
MESSAGE_SCHEMA = (
    "msg_offset bigint, received_at timestamp_ntz, msg_key string, msg_value string"
)

RAW_SCHEMAS = {
    "telemetry": (
        "datetime timestamp_ntz, machineid bigint, "
        "volt double, rotate double, pressure double, vibration double"
    ),
    "machines": "machineid bigint, model string, age double",
    "machine_errors": "datetime timestamp_ntz, machineid bigint, errorid string",
    "maint": "datetime timestamp_ntz, machineid bigint, comp string",
    "failures": "datetime timestamp_ntz, machineid bigint, failure string",
}
LOG_SCHEMA = ", ".join(
    [RAW_SCHEMAS["telemetry"], *(f"{flag} int" for flag in LOG_FLAGS)]
)
TABLE_SCHEMAS = {
    **RAW_SCHEMAS,
    "delivery_lines": "file_id bigint, line_no bigint, target_table string, line_text string",
    "history_files": "file_name string, file_text string",
    "sensor_messages": MESSAGE_SCHEMA,
    **dict.fromkeys(
        ("model_files", "retrained_model_files"),
        f"file_name string, nodes array<{NODE_SCHEMA}>",
    ),
}

# For each event table: the event type column, and the flag column that each known event type sets.
KIND_COLUMNS = {"machine_errors": "errorid", "maint": "comp", "failures": "failure"}
KIND_FLAGS = {
    "machine_errors": dict(zip(ERRORS, ERRORS)),
    "maint": dict(zip(COMPONENTS, SERVICES)),
    "failures": dict(zip(COMPONENTS, FAILURES)),
}
