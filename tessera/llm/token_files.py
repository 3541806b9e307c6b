"""Writing the token ids of a corpus to compact files, and reading documents back.

The ids of all documents follow each other in ascending order of ``doc_id``, each
document closed by an end id.  A chunk holds whole documents.  Its ids are cut into blocks
of fixed size, and each block is stored as four planes: the lowest bytes of all its ids,
then the next ones, and so on, each compressed by itself.  High bytes of token ids vary
little, so most of their planes vanish.

A folder holds two Parquet tables, which Spark commits and any Parquet reader opens:
``chunks`` with the planes and documents of each chunk, and ``index`` with the place of
each chunk in the whole.  A trainer finds an id's chunk in the index and reads no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packing import token_ids
from tessera.session import ship_package

#: Ids in a block, and ids from which on a chunk is full.
BLOCK = 1 << 16
CHUNK = 1 << 19
_CHUNKS = "part int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<array<binary>>"


def to_planes(ids: bytes) -> list[list[bytes]]:
    """Little-endian 32-bit ids as blocks of four compressed byte planes."""
    compress = zstandard.ZstdCompressor().compress
    places = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [[compress(plane.tobytes()) for plane in places[k : k + BLOCK].T] for k in range(0, len(places), BLOCK)]


def from_planes(blocks: list[list[bytes]]) -> bytes:
    """The ids that ``to_planes`` stored."""
    decompress = zstandard.ZstdDecompressor().decompress
    return b"".join(np.stack([np.frombuffer(decompress(plane), np.uint8) for plane in block], axis=1).tobytes() for block in blocks)


def write(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Write the ids of every row of ``docs`` (``doc_id``, ``text``) to a new ``folder``.

    A null text counts as empty and has the end id alone.  Rows without an id come first,
    and rows that repeat one follow each other.  Special strings inside a text are single
    tokens.  Other columns are not read.  An empty table makes a folder without chunks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = token_ids(vocabulary.value)
        part = TaskContext.get().partitionId()
        chunk = start = held = 0
        doc_ids: list[object] = []
        waiting: list[bytes] = []

        def full() -> pd.DataFrame:
            lengths = [len(ids) // 4 for ids in waiting]
            row = (part, chunk, start, held, doc_ids, lengths, to_planes(b"".join(waiting)))
            return pd.DataFrame([row], columns=["part", "chunk", "start", "n_ids", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"].fillna(""), strict=True):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                waiting.append(ids_of(text) + end)
                held += len(waiting[-1]) // 4
                if held >= CHUNK:
                    yield full()
                    chunk, start, held, doc_ids, waiting = chunk + 1, start + held, 0, [], []
        if waiting:
            yield full()

    rows = docs.select(docs["doc_id"].cast("long"), "text", F.xxhash64("text").alias("sign"))
    ordered = rows.repartitionByRange("doc_id", "sign").sortWithinPartitions("doc_id", "sign").drop("sign")
    ordered.mapInPandas(encode, _CHUNKS).write.option("compression", "none").parquet(f"{folder}/chunks")

    chunks = spark.read.schema(_CHUNKS).parquet(f"{folder}/chunks").select("part", "chunk", "start", "n_ids")
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    index = chunks.join(parts, "part").select("part", "chunk", (F.col("before") + F.col("start")).alias("start"), "n_ids")
    index.write.parquet(f"{folder}/index")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in a folder that ``write`` made.

    Gives ``doc_id``, ``start`` (the ids of all documents before it) and ``ids``, its ids
    with the end id as little-endian 32-bit numbers.
    """
    ship_package(spark)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_ids, lengths, blocks, start in zip(*(batch[c] for c in ("doc_ids", "lengths", "blocks", "start")), strict=True):
                ids = from_planes(blocks)
                ends = np.cumsum(lengths)
                begins = ends - lengths
                own = [ids[4 * a : 4 * b] for a, b in zip(begins, ends, strict=True)]
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "start": begins + start, "ids": own})

    chunks = spark.read.schema(_CHUNKS).parquet(f"{folder}/chunks")
    first = spark.read.schema("part int, chunk int, start long, n_ids long").parquet(f"{folder}/index").where("chunk = 0")
    # One row for each task that wrote: no more than the shuffle had partitions.
    offsets = F.broadcast(first.select("part", F.col("start").alias("before")))
    placed = chunks.join(offsets, "part").select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "blocks")
    return placed.mapInPandas(decode, "doc_id long, start long, ids binary")
