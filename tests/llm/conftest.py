"""Small documents made up for these tests, with nulls, repeats and clashing columns."""

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        # Named like columns that operators make themselves.
        T.StructField("key", T.StringType()),
        T.StructField("spans", T.StringType()),
    ]
)
LONG = " ".join(f"word{i % 97}x{i % 89}" for i in range(6000))
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (2, "The  quick brown\tfox jumps over the lazy dog near the old river bank today"),
    (2, "The  quick brown\tfox jumps over the lazy dog near the old river bank today"),
    (3, ""),
    (4, None),
    (None, "no id here"),
    (5, LONG),
    (6, LONG + " end"),
    (7, " \n\t "),
    (8, "Été à Zürich: 東京 \U0001f600 naïve coöperation\n\nline two, line three."),
    (9, "x"),
]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "k", "s") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
