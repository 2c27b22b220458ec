"""Column expressions used across the pipeline; all are built-in Spark functions."""

from farebox.functions.dates import date_key, date_of_key, date_parts, duration_minutes, is_weekend, weekday_name
from farebox.functions.ids import parse_int_id, trim_space
from farebox.functions.labels import code_label, decode_labels
from farebox.functions.money import cents, fixed_point_sum, money_sum

__all__ = [
    "cents",
    "code_label",
    "date_key",
    "date_of_key",
    "date_parts",
    "decode_labels",
    "duration_minutes",
    "fixed_point_sum",
    "is_weekend",
    "money_sum",
    "parse_int_id",
    "trim_space",
    "weekday_name",
]
