"""Reading the stored tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.session import run_dir

#: Characters that separate words, as a regular expression class.
BLANKS = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def identified_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as the empty one."""
    return docs.select(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    The written files survive the loss of executors and cut the lineage, so
    whatever is computed from them sees the same rows however often it runs.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the column's text modulo ``divisor``; a null counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


#: Rows with one key are looked up by so many tasks.
SHARES = 16


def shared_join(rows: DataFrame, table: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """Inner join of ``rows`` with the smaller ``table`` that cuts hot keys into shares.

    ``table`` is repeated for each share, and a row's share comes from the hash
    of its column ``spread``. So a key that holds a third of all rows still goes
    to many tasks.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(spread), F.lit(SHARES)).cast("int"))
    shares = table.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return dealt.join(shares, [*keys, "_share"]).drop("_share")
