"""Bulk ingest of console text: ``key<sep>value`` lines to keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyrail.sources.topics import read_table

# DuckDB SQL stating the line split (separator ':').
INGEST_CONSOLE_TEXT_SQL = """
SELECT file, line_no, strpos(line, ':') > 0 AS accepted,
  CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS key,
  CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) END AS value
FROM console_lines
"""


def split_lines(lines: DataFrame, sep: str = ":", line_col: str = "line") -> DataFrame:
    """Split each line at the first separator into key and value, kept exactly.

    Lines without the separator (including empty lines) are rejected:
    ``accepted`` false, key and value null.
    """
    if not sep:
        raise ValueError("separator must not be empty")
    pos = F.locate(sep, F.col(line_col))
    ok = pos > 0
    return lines.withColumns(
        {
            "accepted": ok,
            "key": F.when(ok, F.substring(F.col(line_col), F.lit(1), pos - 1)),
            "value": F.when(ok, F.substr(F.col(line_col), pos + F.lit(len(sep)))),
        }
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Captured text files as ``file, line_no, line`` rows.

    Large files are read in several splits. A line's number is its place in its
    split plus the lines of the file's earlier splits. Only line feeds end a
    line; carriage returns stay in it.
    """
    split = ["file", "start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    splits = splits.select(*split, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(splits, split).select("file", (F.col("id") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def ingest_console_text(spark: SparkSession, tables_dir: str, sep: str = ":") -> DataFrame:
    """One row per captured console line: accepted key and value, or a rejected line."""
    lines = read_table(spark, tables_dir, "console_lines")
    return split_lines(lines, sep).select("file", "line_no", "accepted", "key", "value")
