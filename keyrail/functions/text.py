"""String expressions with the semantics of JVM strings.

Record values are compared and measured the way a JVM client sees them:
lengths in UTF-16 code units, exact (binary) prefix tests, locale-free full
Unicode case mapping, and ``null`` printed as the text ``null`` when values
are concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2.

    Spark's ``length`` counts code points; the UTF-16BE encoding has exactly
    two bytes per code unit, so its byte length halved is the JVM length.
    """
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16BE")), 1).cast("bigint")


def starts_with(c, prefix: str) -> Column:
    """Case-sensitive prefix test on exact characters (no normalization)."""
    return _col(c).startswith(F.lit(prefix))


def to_upper(c) -> Column:
    """Locale-independent full upper-case mapping ("ß" -> "SS", "ﬁ" -> "FI")."""
    return F.upper(_col(c))


def to_lower(c) -> Column:
    """Locale-independent full lower-case mapping ("İ" -> "i" + combining dot)."""
    return F.lower(_col(c))


def null_text(c) -> Column:
    """The value as text, with a SQL null printed as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def describe_record(key="key", value="value", topic="topic", partition="partition", offset="offset") -> Column:
    """``key=<k>, value=<v>, topic=<t>, partition=<p>, offset=<o>`` for one record."""
    return F.format_string(
        "key=%s, value=%s, topic=%s, partition=%s, offset=%s",
        null_text(key),
        null_text(value),
        null_text(topic),
        null_text(partition),
        null_text(offset),
    )
