"""Declared schemas of every table the jobs read or write.

Readers never infer types: each table is read with the schema below, so a
changed file fails loudly instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw CSV readings: every field is text.
TELEMETRY_ROWS = _struct(
    [
        ("source_file", S),
        ("start_time", S),
        ("time", S),
        ("mode", S),
        ("voltage_charger", S),
        ("temperature_battery", S),
        ("voltage_load", S),
        ("current_load", S),
        ("temperature_mosfet", S),
        ("temperature_resistor", S),
        ("mission_type", S),
    ]
)

# The nine numeric raw fields and the sample columns they become.
RAW_NUMBER_FIELDS = [
    ("time", "experiment_time_s"),
    ("mode", "mode_code"),
    ("voltage_charger", "voltage_charger_v"),
    ("temperature_battery", "temperature_c"),
    ("voltage_load", "voltage_load_v"),
    ("current_load", "current_a"),
    ("temperature_mosfet", "temperature_mosfet_c"),
    ("temperature_resistor", "temperature_resistor_c"),
    ("mission_type", "mission_type_code"),
]

STEP_RECORDS = _struct(
    [
        ("source_member", S),
        ("step_index", L),
        ("comment", S),
        ("type", S),
        ("date", S),
        ("relativeTime", T.ArrayType(D, True)),
        ("time", T.ArrayType(D, True)),
        ("voltage", T.ArrayType(D, True)),
        ("current", T.ArrayType(D, True)),
        ("temperature", T.ArrayType(D, True)),
    ]
)

ARCHIVE_MEMBERS = _struct(
    [("archive_path", S), ("member_name", S), ("member_size", L), ("modified_at", TS)]
)

SAMPLES = _struct(
    [
        ("dataset_code", S),
        ("dataset_name", S),
        ("asset_id", S),
        ("asset_group", S),
        ("source_member", S),
        ("cycle_kind", S),
        ("cycle_id", L),
        ("cycle_start_time", TS),
        ("step_id", L),
        ("step_comment", S),
        ("step_type", S),
        ("mode_code", I),
        ("sample_index", L),
        ("sample_time_s", D),
        ("experiment_time_s", D),
        ("sample_timestamp", TS),
        ("voltage_v", D),
        ("current_a", D),
        ("temperature_c", D),
        ("voltage_charger_v", D),
        ("voltage_load_v", D),
        ("temperature_mosfet_c", D),
        ("temperature_resistor_c", D),
        ("mission_type_code", I),
        ("mission_label", S),
    ]
)

CYCLES = _struct(
    [
        ("dataset_code", S),
        ("asset_id", S),
        ("asset_group", S),
        ("cycle_kind", S),
        ("cycle_id", L),
        ("cycle_start_time", TS),
        ("step_comment", S),
        ("sample_count", L),
        ("duration_s", D),
        ("voltage_min_v", D),
        ("voltage_max_v", D),
        ("voltage_mean_v", D),
        ("temperature_max_c", D),
        ("temperature_mean_c", D),
        ("current_abs_max_a", D),
        ("throughput_ah", D),
        ("net_current_ah", D),
        ("discharge_capacity_proxy_ah", D),
        ("charge_sample_count", L),
        ("discharge_sample_count", L),
        ("rest_sample_count", L),
        ("incident_sample_count", L),
        ("is_reference_cycle", B),
    ]
)

# Processed cycles as delivered, with the measured resistance column.
CYCLE_STATS = T.StructType(CYCLES.fields + [T.StructField("internal_resistance_ohm", D, True)])

INCIDENTS = _struct(
    [
        ("dataset_code", S),
        ("asset_id", S),
        ("cycle_id", L),
        ("window_id", S),
        ("cycle_start_time", TS),
        ("window_start_time", TS),
        ("window_end_time", TS),
        ("window_start_sample_s", D),
        ("window_end_sample_s", D),
        ("duration_s", D),
        ("sample_count", L),
        ("incident_types", S),
        ("max_temperature_c", D),
        ("min_voltage_v", D),
        ("max_abs_current_a", D),
        ("severity_score", D),
    ]
)

TIMELINE = _struct(
    [
        ("asset_id", S),
        ("cycle_id", L),
        ("cycle_start_time", TS),
        ("capacity_ah", D),
        ("internal_resistance_ohm", D),
        ("anomaly_score", D),
        ("predicted_alert", B),
        ("status", S),
        ("predicted_rul_cycles", D),
        ("actual_rul_cycles", L),
        ("actual_alert", B),
        ("health_index_pct", D),
    ]
)

REPLAY_CURSORS = _struct([("asset_id", S), ("cursor_cycle", L)])

MAINTENANCE_NOTES = _struct(
    [("note_id", L), ("asset_id", S), ("written_at", TS), ("author_role", S), ("note_text", S)]
)

# The fifteen model features, in model order.
MODEL_FEATURES = [
    "sample_count",
    "duration_s",
    "voltage_min_v",
    "voltage_max_v",
    "voltage_mean_v",
    "temperature_max_c",
    "temperature_mean_c",
    "current_abs_max_a",
    "throughput_ah",
    "net_current_ah",
    "capacity_ah",
    "internal_resistance_ohm",
    "incident_window_count",
    "incident_severity_max",
    "is_reference_cycle",
]

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "telemetry_rows": TELEMETRY_ROWS,
    "step_records": STEP_RECORDS,
    "archive_members": ARCHIVE_MEMBERS,
    "cycle_stats": CYCLE_STATS,
    "incident_log": INCIDENTS,
    "fleet_timeline": TIMELINE,
    "replay_cursors": REPLAY_CURSORS,
    "maintenance_notes": MAINTENANCE_NOTES,
}
