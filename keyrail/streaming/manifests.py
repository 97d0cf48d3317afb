"""Small files that say which of a job's written folders count.

A batch writes its data into folders with new names first, and then one
manifest that names them. A batch that was cut off before its manifest leaves
data that nobody reads, and its replay starts afresh.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def publish(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file that appears whole or not at all."""
    fs, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    if not fs.rename(draft, _fs(spark, path)[1]):
        raise OSError(f"could not publish {path}")


def published(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """The values of the column that a written table below ``folder`` is partitioned by."""
    fs, p = _fs(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(p)]
    return sorted(n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}="))


def batches(spark: SparkSession, folder: str) -> list[int]:
    """The batches that have a manifest, in order."""
    fs, p = _fs(spark, f"{folder}/manifests")
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n[:-5]) for n in names if re.fullmatch(r"[0-9]+\.json", n))


def newest(spark: SparkSession, folder: str, before: int | None = None) -> dict | None:
    """The newest manifest, or the newest of the batches before ``before``."""
    found = [b for b in batches(spark, folder) if before is None or b < before]
    return published(spark, f"{folder}/manifests/{found[-1]}.json") if found else None
