"""Column-level functions shared by the operators: JSON framing and codecs, text rules."""

from callstream.functions.json import (
    decode_json,
    double_text,
    encode_json,
    encode_json_strings,
    is_integer,
    normalize_json,
    one_json_value,
    schema_from_sample,
    strict_long,
)
from callstream.functions.text import clean_phones, decimal_number, format_epoch_ms, parse_time_text

__all__ = [
    "clean_phones",
    "decimal_number",
    "decode_json",
    "double_text",
    "encode_json",
    "encode_json_strings",
    "format_epoch_ms",
    "is_integer",
    "normalize_json",
    "one_json_value",
    "parse_time_text",
    "schema_from_sample",
    "strict_long",
]
