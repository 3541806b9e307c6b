"""The corpus operators applied to the stored tables, with their production settings.

Each function takes ``(spark, tables)``, where ``tables`` is the folder of
``<table>.parquet``, and returns the operator's whole result.  Vocabulary files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontamination,
    embedding_dedup,
    hard_negatives,
    line_dedup,
    near_dup,
    packing,
    page_text,
    periodic_runs,
    pseudonyms,
    quality,
    repeated_strings,
    token_counts,
    token_files,
)
from tessera.workspace import new_run_dir, table_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(_table(spark, tables, "documents"), _vocabulary(), limit=512)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces placed in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables, "documents"), _vocabulary(), capacity=2048)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dup.near_duplicates(_table(spark, tables, "documents"), words=4, percent=80)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items and how much of them is covered."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def documents_without_repeated_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one already has."""
    cut = line_dedup.without_repeated_runs(_table(spark, tables, "documents"))
    return cut.select("doc_id", "text", "n_lines_removed")


def pseudonymous_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with personal data replaced, under the key in ``spark.tessera.pseudonym.key``.

    Without that setting the key is a random one that is never stored: nobody can undo the
    result, and its pseudonyms are linked with each other but not with those of another run.
    """
    key = spark.conf.get("spark.tessera.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymised(_table(spark, tables, "documents"), key).select("doc_id", "text", "n_replaced")


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(_table(spark, tables, "embeddings"), least=0.9)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.main_text(_table(spark, tables, "pages"))


def unrepeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    return repeated_strings.without_repeated_strings(_table(spark, tables, "documents"), size=200)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to files, and list what the files hold of each."""
    folder = new_run_dir(spark, "token_files")
    token_files.write(_table(spark, tables, "documents"), _vocabulary(), folder, end_id=2)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_files.read(spark, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of ``docs`` in short: how many, the longest, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs, times=4, words=6)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def anchor_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth of the ``vectors``."""
    return hard_negatives.hard_negatives(vectors, lambda vec_id: vec_id % 50 == 0, positives=5, negatives=3, between=(50, 95))
