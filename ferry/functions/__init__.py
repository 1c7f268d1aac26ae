"""Column expressions: literal splitting and strict text-to-type parsing."""

from ferry.functions.fields import (
    digits_to_int,
    epoch_text_to_timestamp,
    field_count,
    literal_pattern,
    null_marker,
    repair_utf8,
    split_literal,
    strict_date,
    strict_timestamp_ntz,
)

__all__ = [
    "digits_to_int",
    "epoch_text_to_timestamp",
    "field_count",
    "literal_pattern",
    "null_marker",
    "repair_utf8",
    "split_literal",
    "strict_date",
    "strict_timestamp_ntz",
]
