"""Column expressions used by the cleansing and loading jobs."""

from warestar.functions.text import (
    decimal_comma_number,
    integer_text,
    nullif_empty,
    rule_value,
    short_date,
    trim_chars,
)

__all__ = [
    "decimal_comma_number",
    "integer_text",
    "nullif_empty",
    "rule_value",
    "short_date",
    "trim_chars",
]
