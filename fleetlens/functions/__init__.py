"""Column-level helpers: time arithmetic, text rules, rounding and codes."""

from fleetlens.functions.columns import (
    bool_to_decimal, clean_error_text, epoch_seconds, iso_micros_text,
    map_code_labels, parse_period_seconds, postgres_timestamp_text, round_half_away,
    round_twice_half_away, seconds_between, starts_with_any, utc_hour,
)

__all__ = [
    "bool_to_decimal", "clean_error_text", "epoch_seconds", "iso_micros_text",
    "map_code_labels", "parse_period_seconds", "postgres_timestamp_text",
    "round_half_away", "round_twice_half_away", "seconds_between", "starts_with_any",
    "utc_hour",
]
