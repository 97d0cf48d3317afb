"""Fixed-width big-endian integer and windowed-key codecs as column expressions.

Downstream consumers of exported tables read 4-byte (int) and 8-byte (long)
big-endian two's-complement values, and windowed keys made of the key's UTF-8
bytes followed by the window start in epoch milliseconds as 8 bytes.  Spark
has no int-to-bytes cast under ANSI mode, so the bytes are built from
zero-padded hexadecimal text with ``hex``/``unhex`` and read back with
``conv`` plus sign extension.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_or_fail(c, what: str = "value") -> Column:
    """The value as INT, failing the job instead of truncating when it does not fit."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(None).cast("int")).when(
        v.between(INT32_MIN, INT32_MAX), v.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} does not fit 32 bits: "), v.cast("string"))).cast("int"))


def encode_int32_be(c) -> Column:
    """4-byte big-endian two's complement of an INT (14 -> 0000000E, -2 -> FFFFFFFE)."""
    v = _col(c).cast("bigint")
    return F.unhex(F.lpad(F.hex(v.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def encode_int64_be(c) -> Column:
    """8-byte big-endian two's complement of a BIGINT."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("bigint")), 16, "0"))


def _unsigned(b: Column) -> Column:
    return F.conv(F.hex(b), 16, 10).cast("decimal(20,0)")


def decode_int32_be(c) -> Column:
    """Read 4 big-endian bytes back as a signed INT."""
    u = _unsigned(_col(c))
    return F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u).cast("int")


def decode_int64_be(c) -> Column:
    """Read 8 big-endian bytes back as a signed BIGINT."""
    u = _unsigned(_col(c))
    return F.when(u >= F.lit(Decimal(2**63)), u - F.lit(Decimal(2**64))).otherwise(u).cast("bigint")


def encode_windowed_key(key, window_start) -> Column:
    """Key bytes (UTF-8) followed by the window start in epoch ms as 8 bytes."""
    return F.concat(F.encode(_col(key), "UTF-8"), encode_int64_be(F.unix_millis(_col(window_start))))


def decode_windowed_key(c, window_size_ms: int) -> tuple[Column, Column, Column]:
    """(key, window_start, window_end) read back from a windowed key, given the size."""
    b = _col(c)
    n = F.octet_length(b)
    key = F.decode(F.substring(b, F.lit(1), n - 8), "UTF-8")
    start_ms = decode_int64_be(F.substring(b, n - 7, F.lit(8)))
    return key, F.timestamp_millis(start_ms), F.timestamp_millis(start_ms + F.lit(window_size_ms))
