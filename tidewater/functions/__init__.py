"""Column-level cleaning and typing helpers (built-in Spark SQL functions only)."""

from tidewater.functions.cleaning import (
    DAY_NAMES,
    MONTH_NAMES,
    date_key,
    decode_cp1252,
    full_name,
    ip_invalid_loose,
    ip_invalid_strict,
    mask_email,
    name_key,
    parse_coordinate,
    parse_decimal,
    parse_flag,
    parse_hour,
    parse_int,
    parse_money,
    parse_rate,
    parse_wallclock,
    trim_spaces,
)

__all__ = [
    "DAY_NAMES",
    "MONTH_NAMES",
    "date_key",
    "decode_cp1252",
    "full_name",
    "ip_invalid_loose",
    "ip_invalid_strict",
    "mask_email",
    "name_key",
    "parse_coordinate",
    "parse_decimal",
    "parse_flag",
    "parse_hour",
    "parse_int",
    "parse_money",
    "parse_rate",
    "parse_wallclock",
    "trim_spaces",
]
