"""Column groups and table schemas. A schema is an ordered mapping of column names to SQL types."""

from collections.abc import Mapping

Schema = Mapping[str, str]

RUN_KEY_COLUMNS = ("trial_id", "run_start")
LINE_KEY_COLUMNS = (*RUN_KEY_COLUMNS, "line_no")
ROD_SENSORS = ("t_1", "t_2", "t_3", "t_4", "t_5")
METAL_SENSORS = ("t_0", *ROD_SENSORS)
WATER_SENSORS = ("t_w1", "t_w2", "t_w3")
BATH_SENSORS = (*WATER_SENSORS, "pressure")
REQUIRED_READINGS = (*METAL_SENSORS, *BATH_SENSORS)
READINGS = ("volts", "amps", *REQUIRED_READINGS)
HARDWARE_COLUMNS = ("surface", "rod", "coupon", "joint")
FIT_ERROR_COLUMNS = ("t_s_err", "q_s_err", "h_a_err")


def double_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )


RUN_KEY_SCHEMA = {"trial_id": "bigint", "run_start": "timestamp_ntz"}

RECORD_SCHEMA = {
    **RUN_KEY_SCHEMA,
    "line_no": "bigint",
    "logged_at": "timestamp_ntz",
    **double_fields(*READINGS),
}

TRIAL_DETAILS_SCHEMA = {
    **string_fields("surface", "rod", "coupon", "specimen", "joint"),
    "good": "boolean",
    "plot": "boolean",
}

RESULT_SCHEMA = {
    **RUN_KEY_SCHEMA,
    **TRIAL_DETAILS_SCHEMA,
    **double_fields(
        *READINGS, *(f"{sensor}_err" for sensor in ROD_SENSORS), "t_w", "t_w_diff"
    ),
    **double_fields("t_s", "t_s_err", "q_s", "q_s_err", "k", "k_err"),
    **double_fields("h_w", "h_w_err", "h_a", "h_a_err", "dt", "dt_err"),
}

# Ordering columns for changes to the same file; the latest change takes precedence.
CHANGE_VERSION_SCHEMA = {"changed_at": "timestamp_ntz", "change_id": "bigint"}
