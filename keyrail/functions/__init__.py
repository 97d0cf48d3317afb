"""Column expressions shared by the operators (all JVM-side unless noted)."""

from keyrail.functions.binary import (
    decode_int32_be,
    decode_int64_be,
    decode_windowed_key,
    encode_int32_be,
    encode_int64_be,
    encode_windowed_key,
    int32_or_fail,
)
from keyrail.functions.text import (
    describe_record,
    null_text,
    starts_with,
    to_lower,
    to_upper,
    utf16_length,
)
from keyrail.functions.time import epoch_micros, window_start_micros

__all__ = [
    "decode_int32_be",
    "decode_int64_be",
    "decode_windowed_key",
    "encode_int32_be",
    "encode_int64_be",
    "encode_windowed_key",
    "int32_or_fail",
    "describe_record",
    "null_text",
    "starts_with",
    "to_lower",
    "to_upper",
    "utf16_length",
    "epoch_micros",
    "window_start_micros",
]
