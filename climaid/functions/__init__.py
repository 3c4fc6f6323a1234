"""Column expressions shared by the statistics (all JVM-side Spark SQL functions)."""

from climaid.functions.expressions import (
    clamp_negative_to_zero,
    decimal_comma_text,
    safe_ratio,
    round_half_even,
    round_numeric_columns,
    snake_case,
    whole_number_text,
)
from climaid.functions.markers import marker_weight, climate_type

__all__ = [
    "clamp_negative_to_zero",
    "decimal_comma_text",
    "safe_ratio",
    "round_half_even",
    "round_numeric_columns",
    "snake_case",
    "whole_number_text",
    "marker_weight",
    "climate_type",
]
