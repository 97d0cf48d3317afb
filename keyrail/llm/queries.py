"""The operators applied to the stored tables, each with its production parameters.

Each function takes a session and the folder with the tables, covers the whole
documents table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.llm import best_fit, byte_bpe, exact_dedup, line_dedup, ngram_model, personal_data, ranked_search, secret_scan, simhash, toxicity, two_fit
from keyrail.llm.spans import listed
from keyrail.llm.tables import crc_remainder, documents, identified_text


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all texts by a model of nine tenths of them; ``held_out`` marks the rest."""
    held_out = crc_remainder("doc_id", 10) == 0
    scored = ngram_model.language_scores(documents(spark, tables_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stands for its text, and the number of copies."""
    return exact_dedup.exact_groups(documents(spark, tables_dir))


def two_fit_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    placed = two_fit.pack_two_fit(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both."""
    model = byte_bpe.serialise_model(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)))
    ids = identified_text(documents(spark, tables_dir)).select("doc_id", byte_bpe.encoder(model)("text").alias("ids"))
    decoded = ids.select("doc_id", "ids", byte_bpe.decoder(model)("ids").alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the component of near duplicates it belongs to."""
    found = simhash.near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_id_rows(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as training rows of 2048 token ids."""
    return best_fit.packed_rows(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def fuzzy_line_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document, its kind and whether it is the one kept of that kind."""
    return line_dedup.fuzzy_lines(documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.find_secrets(documents(spark, tables_dir)).select("row.doc_id", "spans")
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).alias(kind) for kind in secret_scan.KINDS[:3]]
    known = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id",
        *((F.size("spans") - count).cast("long").alias(f"n_{kind}") for count, kind in zip(counts, secret_scan.KINDS)),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; learned from four fifths of the labels, ``held_out`` marks the rest."""
    docs, held_out = documents(spark, tables_dir), crc_remainder("doc_id", 5) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    score = toxicity.toxicity_score(toxicity.learn_stems(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return ranked_search.search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, tables_dir)).select("row.doc_id", "spans")
    known = F.filter("spans", lambda x: x["kind"].isin(*personal_data.CERTAIN))
    return found.select(
        "doc_id",
        *((F.size("spans") - F.size(F.array_remove(F.transform("spans", lambda x: x["kind"]), kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.CERTAIN),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
