"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

Each distinct shingle set is hashed once: 128 bins keep their least hash, and an empty
bin borrows from a filled one picked by a fixed random sequence (optimal
densification).  Bands of bins name buckets.  A bucket's candidates form a star: every
member is compared with one centre, the member with the largest share of shingles that
other texts also have.  Two star rounds join nearly everything.  Texts that still share a
bucket with another star are then compared block by block within tasks, so that no
link is lost and only links leave a task, however large the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected
from tessera.llm.storage import Steps
from tessera.llm.touched import split_touched
from tessera.session import ship_package

BINS = 128
BAND = 4
#: Texts on either side of a comparison of blocks.
BLOCK = 400
#: Rounds in which a bucket's members are compared with one centre.
STARS = 2
_BORROW = np.random.default_rng(20).integers(0, BINS, (BINS, 4 * BINS))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = "doc_id long, sign long, n_shingles long, content binary, bands array<long>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words as sorted 64-bit hashes.

    Words are what lies between ASCII white space, with A-Z in lower case.  A shorter
    text is one shingle; a text without words has none.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(ids))
    runs = np.full(len(ids) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _ODD + ids[k : len(ids) - size + 1 + k]
    runs = np.sort(mixed(runs))
    return runs[np.r_[True, runs[1:] != runs[:-1]]]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The buckets of a sorted, non-empty shingle set."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    least = np.zeros(BINS, np.uint64)
    least[bins[first]] = shingles[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        tries = filled[_BORROW[empty]]
        source = _BORROW[empty, tries.argmax(axis=1)]
        least[empty] = least[np.where(tries.any(axis=1), source, bins[first[0]])]
    keys = np.arange(BINS // BAND, dtype=np.uint64)
    for column in least.reshape(-1, BAND).T:
        keys = mixed(keys * _ODD + column)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].fillna(""):
                s = shingle_set(text, words)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(s)) if len(s) else (0, None, None))
            sketches = pd.DataFrame(rows, columns=["n_shingles", "content", "bands"])
            yield pd.concat([batch[["doc_id", "sign"]], sketches], axis=1)

    return docs.select(docs["doc_id"].cast("long"), F.xxhash64("text").alias("sign"), "text").mapInPandas(sketch, _SKETCH)


def _full_sets(steps: Steps, docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``(id, n, shingles)`` of the distinct texts in ``wanted`` (``content``, ``id``, ``some_doc``)."""

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"].fillna("")]
            yield pd.DataFrame(
                {"content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "shingles": [s.view(np.int64) for s in sets]}
            )

    rows = docs.select(docs["doc_id"].cast("long").alias("some_doc"), "text").withColumn("mark", F.xxhash64("some_doc"))
    rows, _ = split_touched(steps, rows, wanted.select(F.xxhash64("some_doc").alias("mark")))
    sets = rows.select("text").mapInPandas(full, "content binary, shingles array<long>").dropDuplicates(["content"])
    return sets.join(wanted.select("content", "id"), "content").select("id", F.size("shingles").alias("n"), "shingles")


def _reachable(percent: int, common: Column, n_a: Column, n_b: Column) -> Column:
    """Whether sets of these sizes are similar enough if they have ``common`` shingles in common."""
    return 100 * common >= percent * (n_a + n_b - common)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(a, "a").join(b, "b").where(_reachable(percent, common, F.col("n_a"), F.col("n_b"))).select("a", "b")


def _between_blocks(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that connect the stars of two blocks, or of one, as far as all links do."""
        rows = rows.sort_values("block", kind="stable")
        size = rows["shingles"].map(len).to_numpy()
        code = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)[1]
        start = np.cumsum(size) - size
        block, ids = (rows[c].to_numpy() for c in ("block", "id"))
        star = np.unique(rows["label"], return_inverse=True)[1]
        found = []
        for k in np.flatnonzero(block == block[0]):
            after = k + 1 if block[-1] == block[0] else int(np.searchsorted(block, block[-1]))
            if after == len(rows):
                continue
            own = np.zeros(code.max() + 1, np.int64)
            own[code[start[k] : start[k] + size[k]]] = 1
            common = np.add.reduceat(own[code[start[after] :]], start[after:] - start[after])
            near = (100 * common >= percent * (size[k] + size[after:] - common)) & (star[after:] != star[k])
            joined, first = np.unique(star[after:][near], return_index=True)
            found += [(ids[k], other) for other in ids[after:][near][first]]
            star[np.isin(star, joined)] = star[k]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _remaining(steps: Steps, left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between texts of different stars that buckets still connect."""
    hubs = steps.keep(left.groupBy("bucket").agg(F.min("id").alias("b")))
    family = steps.keep(connected(steps, left.join(hubs, "bucket").select(F.col("id").alias("a"), "b")).withColumnRenamed("label", "family"))
    sizes = steps.keep(family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    members = family.join(sizes, "family").join(left.select("id", "label").distinct(), "id")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = members.select("family", "id", "label", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return met.join(sets.select("id", "shingles"), "id").groupBy("family", "i", "j").applyInPandas(_between_blocks(percent), "a long, b long")


def _groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with a hash of each row's text, ``sign``."""
    spark = docs.sparkSession
    ship_package(spark)
    steps = Steps(spark, "near_duplicates")
    sketches = steps.keep(_sketches(docs, words))
    texts = steps.keep(
        sketches.where("content is not null")
        .groupBy("content")
        .agg(F.min("doc_id").alias("some_doc"), F.any_value("bands").alias("bands"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    members = texts.select("id", F.explode("bands").alias("bucket"))
    shared = steps.keep(members.groupBy("bucket").count().where("count > 1").select("bucket"))
    members = steps.keep(members.join(shared, "bucket"))
    wanted = texts.join(members.select("id").distinct(), "id").select("content", "id", "some_doc")
    sets = steps.keep(_full_sets(steps, docs, steps.keep(wanted), words))

    holders = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    alone = holders.where("id = last").groupBy("id").agg(F.count("*").alias("alone"))
    sizes = sets.select("id", "n").join(alone, "id", "left").select("id", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common"))
    sizes = sizes.where(_reachable(percent, F.col("common"), F.col("n"), F.col("common")))
    left = steps.keep(members.join(sizes, "id").withColumn("label", F.col("id")))

    links = None
    for _ in range(STARS):
        a = left.select("bucket", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "common", "label")])
        b = left.select("bucket", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "common", "label")])
        rank = F.struct(F.col("common_b") / F.col("n_b"), -F.col("id_b"))
        b = steps.keep(b.groupBy("bucket").agg(F.max_by(F.struct(*b.columns[1:]), rank).alias("b")).select("bucket", "b.*"))
        common = F.least("common_a", "common_b")
        apart = F.col("label_a") != F.col("label_b")
        pairs = a.join(b, "bucket").where(apart & _reachable(percent, common, F.col("n_a"), F.col("n_b")))
        found = steps.keep(_linked(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), sets, percent))
        links = found if links is None else links.unionByName(found)
        centre = steps.keep(found.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("centre")))
        joined = F.when(F.col("label") == F.col("id"), F.coalesce("centre", "id")).otherwise(F.col("label"))
        left = left.join(centre, "id", "left").withColumn("label", joined).drop("centre")
        open_buckets = left.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select("bucket")
        left = steps.keep(left.join(steps.keep(open_buckets), "bucket"))
    labels = steps.keep(connected(steps, links.unionByName(steps.keep(_remaining(steps, left, sets, percent)))))

    joined = texts.select("content", "id", "some_doc").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    joined = steps.keep(joined.select("content", "some_doc", "label"))
    least = steps.keep(joined.groupBy("label").agg(F.min("some_doc").alias("component_id")))
    of_content = steps.keep(joined.join(least, "label").select("content", "component_id"))
    own = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.drop("bands").join(of_content, "content", "left").select(
        "doc_id", "sign", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of near copies.

    Texts are linked when their sets of ``words``-word shingles overlap by at least
    ``percent`` of their union.  ``n_shingles`` is the size of a row's set,
    ``component_id`` the smallest ``doc_id`` that links reach from it, and ``kept``
    whether that is its own.

    A text without words, or null, is linked with nothing.  Rows with equal sets are
    linked.  Rows that repeat a ``doc_id`` each go by their own text.  A row without an
    id takes part, and its ``kept`` is true only when no row of its group has an id.
    Other columns are not read.  An empty table gives no rows.
    """
    return _groups(docs, words, percent).drop("sign")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, without near copies of a row that stays.

    Of each group the document with the smallest ``doc_id`` stays, and of rows that
    repeat both id and text, one.  See ``near_duplicates``.
    """
    steps = Steps(docs.sparkSession, "near_copies_left_out")
    groups = _groups(docs, words, percent).groupBy(F.col("doc_id").alias("found_id"), F.col("sign").alias("found_sign"))
    found = groups.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("copies")).where("not kept or copies > 1")
    found = steps.keep(found.withColumn("mark", F.xxhash64("found_id", "found_sign")))
    row_id = docs["doc_id"].cast("long").alias("row_id")
    rows = docs.select(row_id, F.xxhash64("text").alias("row_sign"), F.struct("*").alias("row"))
    touched, others = split_touched(steps, rows.withColumn("mark", F.xxhash64("row_id", "row_sign")), found)
    same = F.col("row_id").eqNullSafe(F.col("found_id")) & (F.col("row_sign") == F.col("found_sign"))
    touched = touched.join(found.drop("mark"), same, "left").where("kept is null or kept").dropDuplicates(["row_id", "row_sign"])
    return touched.select("row.*").unionByName(others.select("row.*"))
