"""Column expressions: text cleaning, JSON values, event times and payload fields.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and need no Python worker.
"""

from docpulse.functions.strings import clean_text, strip_space
from docpulse.functions.json_values import (
    parse_json_items,
    variant_field,
    variant_text,
    is_truthy_json,
    is_object,
)
from docpulse.functions.times import parse_event_ts, weekday_name, whole_seconds_between
from docpulse.functions.payload import payload_fields, integer_or_null

__all__ = [
    "clean_text", "strip_space", "parse_json_items", "variant_field", "variant_text",
    "is_truthy_json", "is_object", "parse_event_ts", "weekday_name",
    "whole_seconds_between", "payload_fields", "integer_or_null",
]
