"""Explicit schemas for the input tables. These avoid schema inference, so opening a table reads no data."""

from meterlab.domain import WEATHER_MEASURES

_WEATHER_SCHEMA = "site_id bigint, ts timestamp_ntz, " + ", ".join(
    f"{m} double" for m in WEATHER_MEASURES
)
_CODES_TYPE = "array<struct<label: string, code: double>>"
_FEATURES_TYPE = (
    "array<struct<feature: string, mean: double, std: double, lasso_weight: double>>"
)
_TREES_TYPE = (
    "array<struct<tree: int, node: int, feature: string, threshold: double,"
    " le_node: int, gt_node: int, leaf_value: double>>"
)

INPUT_SCHEMAS = {
    "meter_readings": (
        "row_id bigint, site_id bigint, building_id bigint, meter int, ts timestamp_ntz,"
        " meter_reading double"
    ),
    "weather_history": _WEATHER_SCHEMA,
    "weather_forecast": _WEATHER_SCHEMA,
    "buildings": (
        "building_id bigint, site_id bigint, primary_use string, square_feet int,"
        " year_built double, floor_count double"
    ),
    "sites": (
        "site_id bigint, area_id bigint, country string, utc_offset_hours int,"
        " reports_kbtu boolean, pressure_donor_id bigint"
    ),
    "holiday_calendar": "country string, holiday_date date, holiday_name string",
    "scoring_rows": "row_id bigint, building_id bigint, meter int, ts timestamp_ntz",
    "submission_template": "row_id bigint, meter_reading double",
    "scoring_requests": (
        "request_id bigint, sent_at timestamp_ntz, body string, meter_file string,"
        " weather_file string"
    ),
    "csv_lines": "file_name string, dataset string, line_no bigint, line_text string",
    "model_bundles": (
        f"meter_type string, meter int, model_version string, use_codes {_CODES_TYPE},"
        f" country_codes {_CODES_TYPE}, default_code double, features {_FEATURES_TYPE},"
        f" lasso_intercept double, trees_a {_TREES_TYPE}, trees_b {_TREES_TYPE}"
    ),
}
