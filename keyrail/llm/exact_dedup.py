"""Exact duplicates by an extendible-hash index kept on shared files.

A text's key is a 64-bit hash. The directory of the index maps the first bits
of a key to a bucket. It starts with one bucket and doubles until none holds
more than ``capacity`` keys, so a crowded range of keys gets longer prefixes.
Every text goes to the owner of its bucket and key range. The owner chains the
texts that share a key and tells them apart by their bytes. Splitting a bucket
can't part the copies of one text, so a bucket with many copies gets pages, each
with an owner of its own, whose chains are joined afterwards. The index file
holds one entry per distinct text, ordered by bucket and key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrail.llm.tables import BLANKS, keep


#: A leaf gets a further page for so many rows that repeat a key.
PAGE_COPIES = 250
#: A leaf's keys are dealt to owners in 2**RANGE_BITS ranges.
RANGE_BITS = 8


def normalised(text: Column) -> Column:
    """Each run of blanks as one space; a null text is the empty one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{BLANKS}+", " ")


def key_prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def directory(keys: DataFrame, capacity: int) -> DataFrame:
    """The index directory: ``leaf`` (the longest prefix in use), its ``bucket``, named depth:prefix, and its ``pages``.

    ``keys`` has one row per text with its ``key``. The directory has at most
    8 leaves for each ``capacity`` rows, and 4 at least.
    """
    bits = (keys.count() // max(1, capacity)).bit_length() + 2
    leaves = keys.groupBy(key_prefix(F.col("key"), bits).alias("leaf")).agg(F.approx_count_distinct("key").alias("keys"), F.count("*").alias("rows"))
    pages = F.greatest(F.lit(1), F.ceil((F.col("rows") - F.col("keys")) / PAGE_COPIES)).alias("pages")
    depths = leaves.select("leaf", "keys", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    prefix = F.expr(f"shiftrightunsigned(leaf, {bits} - depth)").alias("prefix")
    sizes = depths.groupBy("depth", prefix).agg(F.sum("keys").alias("keys"))
    # A prefix is split while it is overfull; a leaf's bucket is the shortest prefix that is not.
    fitting = sizes.filter((F.col("keys") <= capacity) | (F.col("depth") == bits)).select("depth", "prefix")
    bucket = F.min(F.struct("depth", "prefix")).alias("bucket")
    found = depths.select("leaf", "depth", prefix).join(fitting, ["depth", "prefix"]).groupBy("leaf").agg(bucket)
    named = found.select("leaf", F.concat_ws(":", "bucket.depth", "bucket.prefix").alias("bucket"), F.lit(bits).alias("bits"))
    return named.join(leaves.select("leaf", pages), "leaf")


def exact_groups(docs: DataFrame, capacity: int = 50_000, hashed: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """For each row the group of rows with the same text.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).
    Texts are equal when their bytes are after ``normalised``. Null and empty
    texts are one group. A null ``doc_id`` stands after all others. Where rows
    repeat a ``doc_id`` with the same text, all of them are kept or none;
    ``keep_first`` leaves one. An empty table gives an empty result. ``hashed``
    makes a text's key, a long; texts that share one cost time but are never mixed up.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("key", hashed("text").cast("long"))
    rows = keep(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-keys")
    leaves = keep(directory(rows, capacity), "directory")
    first = leaves.select("bits").first()
    bits = first["bits"] if first else 0
    placed = texts.withColumn("leaf", key_prefix(F.col("key"), bits)).join(leaves, "leaf")
    owner = {"range": key_prefix(F.col("key"), min(64, bits + RANGE_BITS)), "page": F.pmod(F.xxhash64("doc_id"), "pages")}
    owned = placed.withColumns(owner).select("bucket", "range", "page", "key", "text", "doc_id").repartition("bucket", "range", "page")
    # The texts lie with their owners by now, so this grouping moves none of them.
    chains = owned.groupBy("bucket", "range", "page", "key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = chains.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    joined = entries.groupBy("bucket", "key", "text_sha256").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    index = keep(joined.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "text-index")
    # Both sides come from a scan, so Spark can split a text with many copies.
    found = rows.join(index.drop("bucket"), ["key", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_first(docs: DataFrame) -> DataFrame:
    """The input rows without repeated texts: of equal texts the row with the smallest ``doc_id`` stays, once."""
    kept = exact_groups(docs).filter("kept").select("doc_id", "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    same = (rows["doc_id"].eqNullSafe(kept["doc_id"])) & (rows["text_sha256"] == kept["text_sha256"])
    found = rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_sha256"])
    return found.select("row.*")
