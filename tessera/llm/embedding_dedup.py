"""Near-duplicate vectors by a forest of random-projection trees.

Equal vectors are taken once.  Every tree splits its nodes by random directions, and
vectors close to a split go to both sides, so that neighbours are rarely parted by all
trees.  A node that is too large to compare in one task is split again, up to 256 ways a
round, at medians of a sample of it, and pairs within a leaf are compared exactly.  Vectors
travel in packs, one for each node that a batch of them reaches, and not row by row.

Splits that run through a dense group part many of its pairs, but hardly a member from all
others.  So the leaves only say which vectors belong together, and the links of a group are
then counted over all its pairs, block by block across tasks: only counts leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected
from tessera.llm.storage import Steps
from tessera.session import ship_package

#: Vectors that a leaf holds at most.
LEAF = 8000
#: Share of a node's vectors that go to both sides of a split.
SPILL = 0.1
#: Levels that one round adds at most, and sampled vectors that place each of its last splits.
LEVELS = 8
SAMPLE = 128
#: Trees whose leaves are held on disk at a time, and more as long as these hold fewer than ``COPIES`` vectors.
GROVE = 4
COPIES = 500_000
#: Blocks that a group is cut into: one per ``SMALL`` members, up to ``SPREAD``, and more only to hold none above ``BLOCK``.
SMALL = 250
SPREAD = 8
BLOCK = 5000
#: Cosines that a task holds at a time, and rows of a leaf that are looked through at a time.
CELLS = 4_000_000
ROWS = 256
#: How often a split keeps a pair at the threshold together, and the share of such pairs to miss at most.
TOGETHER = 0.9
MISS = 0.005

_PACKS = "tree int, node long, n int, ids binary, vectors binary"


def trees_for(n: int) -> int:
    """Trees that a table of ``n`` different vectors needs: deeper trees part more pairs."""
    depth = max(0, math.ceil(math.log2(max(1, n) / LEAF)))
    return 1 if depth == 0 else math.ceil(math.log(MISS) / math.log(1 - TOGETHER**depth))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _direction(tree: int, node: int, size: int) -> np.ndarray:
    return np.random.default_rng([tree, node]).standard_normal(size)


def _pack(tree: int, node: int, ids: np.ndarray, vectors: np.ndarray) -> tuple:
    return tree, node, len(ids), ids.tobytes(), vectors.tobytes()


def _unpacked(packs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of packs whose vectors have one length."""
    ids = np.frombuffer(b"".join(packs["ids"]), np.int64)
    return ids, np.frombuffer(b"".join(packs["vectors"]), np.float64).reshape(len(ids), -1)


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of ``id`` and ``vector`` as packs at the root; the length of its vectors stands for the tree."""
    for batch in batches:
        found = [_pack(size, 1, rows["id"].to_numpy(), _matrix(rows["vector"])) for size, rows in batch.groupby(batch["vector"].map(len))]
        yield pd.DataFrame(found, columns=["tree", "node", "n", "ids", "vectors"])


def _drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A random ``share`` of the vectors of each pack."""
    for batch in batches:
        found = []
        for pack in batch.itertuples():
            ids, vectors = _unpacked(batch.loc[[pack.Index]])
            chosen = np.random.default_rng([pack.tree, pack.node, ids[0]]).random(len(ids)) < pack.share
            if chosen.any():
                found.append((*_pack(pack.tree, pack.node, ids[chosen], vectors[chosen]), pack.levels))
        yield pd.DataFrame(found, columns=["tree", "node", "n", "ids", "vectors", "levels"])


def _splits(key: tuple[int, int, int], sample: pd.DataFrame) -> pd.DataFrame:
    """Where a node's subtree splits: the band around the median of each inner node."""
    tree, root, levels = map(int, key)
    inside = {root: _unpacked(sample)[1]}
    low, high = [], []
    for _ in range(levels):
        below = {}
        for node, vectors in inside.items():
            reach = vectors @ _direction(tree, node, vectors.shape[1]) if len(vectors) else np.zeros(1)
            lo, middle, hi = np.quantile(reach, [0.5 - SPILL / 2, 0.5, 0.5 + SPILL / 2])
            low.append(lo)
            high.append(hi)
            if len(vectors):
                below[2 * node], below[2 * node + 1] = vectors[reach <= middle], vectors[reach > middle]
            else:
                below[2 * node] = below[2 * node + 1] = vectors
        inside = below
    return pd.DataFrame({"tree": [tree], "node": [root], "low": [low], "high": [high]})


def _route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Send the vectors of each pack down its node's subtree, to both sides within a band."""
    for batch in batches:
        for pack in batch.itertuples():
            ids, vectors = _unpacked(batch.loc[[pack.Index]])
            inside = {pack.node: np.arange(len(ids))}
            k = 0
            while k < len(pack.low):
                below = {}
                for node, members in inside.items():
                    reach = vectors[members] @ _direction(pack.tree, node, vectors.shape[1])
                    below[2 * node], below[2 * node + 1] = members[reach <= pack.high[k]], members[reach >= pack.low[k]]
                    k += 1
                inside = below
            found = [_pack(pack.tree, node, ids[members], vectors[members]) for node, members in inside.items() if len(members)]
            yield pd.DataFrame(found, columns=["tree", "node", "n", "ids", "vectors"])


def _accompanied(vectors: np.ndarray, least: float) -> np.ndarray:
    """Which vectors may have another one near them, as far as single precision tells."""
    short = vectors.astype(np.float32)
    # More than rounding can take from a cosine.
    least -= 2 * (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
    found = np.zeros(len(vectors), bool)
    for k in range(0, len(vectors), ROWS):
        cosines = short[k : k + ROWS] @ short[k:].T
        np.fill_diagonal(cosines, -2)
        if cosines.max() >= least:
            near = cosines >= least
            found[k : k + ROWS] |= near.any(axis=1)
            found[k:] |= near.any(axis=0)
    return found


def _spanning(near: np.ndarray) -> np.ndarray:
    """Links that connect all that ``near``, a symmetric matrix, connects: one fewer than each group has members."""
    found = [np.empty((0, 2), np.int64)]
    unseen = near.any(axis=1)
    for start in range(len(near)):
        waiting = [start] if unseen[start] else []
        unseen[start] = False
        while waiting:
            k = waiting.pop()
            new = np.flatnonzero(near[k] & unseen)
            unseen[new] = False
            found.append(np.column_stack([np.full(len(new), k), new]))
            waiting += new.tolist()
    return np.concatenate(found)


def _connecting(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def connect(packs: pd.DataFrame) -> pd.DataFrame:
        """Links that suffice to connect the groups within a leaf."""
        ids, vectors = _unpacked(packs)
        some = _accompanied(vectors, least)
        ids, vectors = ids[some], vectors[some]
        near = np.zeros((len(ids), len(ids)), bool)
        for k in range(0, len(ids), ROWS):
            near[k : k + ROWS] = vectors[k : k + ROWS] @ vectors.T >= least
        return pd.DataFrame(ids[_spanning(near)], columns=["a", "b"])

    return connect


def _between_blocks(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """For the members of two blocks, or of one, the rows near them on the other side."""
        first = rows["block"] == rows["block"].min()
        a, b = rows[first], rows[~first]
        within = b.empty
        b = a if within else b
        left, right = _matrix(a["vector"]), _matrix(b["vector"])
        label_a, label_b = a["label"].to_numpy(), b["label"].to_numpy()
        copies_a, copies_b = a["copies"].to_numpy(np.float64), b["copies"].to_numpy(np.float64)
        near_a, near_b = np.zeros(len(a)), np.zeros(len(b))
        step = max(1, CELLS // len(b))
        for k in range(0, len(a), step):
            own = slice(k, k + step)
            near = ((left[own] @ right.T >= least) & (label_a[own, None] == label_b)).astype(np.float64)
            near_a[own] = near @ copies_b
            near_b += copies_a[own] @ near
        found = pd.DataFrame({"id": a["id"], "near": near_a.astype(np.int64)})
        return found if within else pd.concat([found, pd.DataFrame({"id": b["id"], "near": near_b.astype(np.int64)})])

    return count


def _near_rows(steps: Steps, vectors: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """``(id, near)``: how many rows each labelled vector is near to within its group, its own among them."""
    sizes = steps.keep(labels.groupBy("label").agg(F.count("*").alias("size")))
    bins = labels.count() // SMALL + 1
    blocks = F.greatest(F.least(F.ceil(F.col("size") / SMALL), F.lit(SPREAD)), F.ceil(F.col("size") / BLOCK))
    sizes = sizes.select("label", blocks.alias("blocks"))
    # Groups of one block share a task with others; the rest have negative numbers of their own.
    home = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("label"), F.lit(bins))).otherwise(-1 - F.col("label"))
    members = labels.join(sizes, "label").withColumn("home", home).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = members.select("home", "label", "id", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    met = met.join(vectors.select("id", "copies", "vector"), "id")
    # Groups that share a task may differ in the length of their vectors.
    counts = met.groupBy("home", "i", "j", F.length("vector").alias("bytes")).applyInPandas(_between_blocks(least), "id long, near long")
    return counts.groupBy("id").agg(F.sum("near").alias("near"))


def _units(vectors: DataFrame) -> DataFrame:
    """Each row's id and unit vector, null where no cosine is defined."""

    def unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["embedding"]
            found = np.full(len(batch), None, object)
            sizes = np.array([0 if v is None else len(v) for v in values])
            for size in np.unique(sizes[sizes > 0]):
                own = np.flatnonzero(sizes == size)
                x = np.stack(values.iloc[own].to_list()).astype(np.float64, copy=False)
                most = np.abs(x).max(axis=1)
                usable = np.isfinite(most) & (most > 0)
                own, x, most = own[usable], x[usable], most[usable, None]
                # Scaled first, as squares of very large or small values are not finite or vanish.
                x = x / (np.sqrt(np.square(x / most).sum(axis=1, keepdims=True)) * most)
                found[own] = [v.tobytes() for v in x]
            content = [None if v is None else xxhash.xxh3_128_digest(v) for v in found]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "content": content, "vector": found})

    rows = vectors.select(vectors["vec_id"].cast("long"), vectors["embedding"].cast("array<double>"))
    return rows.mapInPandas(unit, "vec_id long, content binary, vector binary")


def _leaf_links(steps: Steps, vectors: DataFrame, grove: range, trees: int, least: float) -> list[DataFrame]:
    """Links that connect the groups within the leaves of some of the ``trees``.

    Every vector is in at least one leaf of each tree, and no leaf is above ``LEAF``.  Vectors of
    each length have trees of their own.
    """
    packs = vectors.withColumn("tree", F.explode(F.array(*[F.lit(k) + trees * F.col("tree") for k in grove])))
    links, written = [], []
    while True:
        counts = steps.keep(packs.groupBy("tree", "node").agg(F.sum("n").alias("count")))
        small, large = counts.where(F.col("count") <= LEAF), counts.where(F.col("count") > LEAF)
        if not small.isEmpty():
            leaves = packs.join(small.drop("count"), ["tree", "node"]).groupBy("tree", "node")
            links.append(steps.keep(leaves.applyInPandas(_connecting(least), "a long, b long")))
        if large.isEmpty():
            break
        # Each level leaves (1 + SPILL) / 2 of a node on either side, and sampled medians are a little off.
        needed = F.log2(1.15 * F.col("count") / LEAF) / math.log2(2 / (1 + SPILL))
        levels = F.least(F.lit(LEVELS), F.ceil(needed).cast("int"))
        share = SAMPLE * F.pow(F.lit(2.0), F.col("levels") - 1) / F.col("count")
        large = packs.join(large.withColumn("levels", levels).withColumn("share", share).drop("count"), ["tree", "node"])
        drawn = large.mapInPandas(_drawn, f"{_PACKS}, levels int")
        splits = steps.keep(drawn.groupBy("tree", "node", "levels").applyInPandas(_splits, "tree int, node long, low array<double>, high array<double>"))
        packs = steps.keep(packs.join(splits, ["tree", "node"]).mapInPandas(_route, _PACKS))
        written.append(packs)
    for packs in written:
        steps.drop(packs)
    return links


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``) with its group of near copies.

    Vectors whose cosine is at least ``least`` are linked; every link reported is exact,
    and a pair is missed only when all trees part it and no other links connect it.  The
    time for a group grows with the square of its distinct vectors.  ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest ``vec_id`` that links reach, and
    ``kept`` says whether that is the row's own.

    Vectors that are null, empty, zero, or hold nulls or non-finite values link with
    nothing.  Vectors of different lengths never link.  Repeated rows are linked with each other.
    Other columns are not read.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    steps = Steps(spark, "near_vectors")
    rows = steps.keep(_units(vectors))
    distinct = steps.keep(
        rows.where("content is not null")
        .groupBy("content")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    packs = steps.keep(distinct.select("id", "vector").mapInPandas(_packed, _PACKS))
    n = distinct.count()
    trees = trees_for(n)
    together = max(GROVE, COPIES // max(1, n))
    groves = [range(k, min(k + together, trees)) for k in range(0, trees, together)]
    found = [links for grove in groves for links in _leaf_links(steps, packs, grove, trees, least)]
    found.append(spark.createDataFrame([], "a long, b long"))
    labels = steps.keep(connected(steps, reduce(DataFrame.unionByName, found)))
    near = steps.keep(_near_rows(steps, distinct, labels, least))
    known = distinct.select("content", "id", "least_id", "copies").join(near, "id", "left").join(labels, "id", "left")
    known = steps.keep(known.withColumn("label", F.coalesce("label", "id")))
    least_ids = steps.keep(known.groupBy("label").agg(F.min("least_id").alias("component_id")))
    known = steps.keep(
        known.join(least_ids, "label").select("content", "component_id", (F.coalesce("near", "copies") - 1).alias("n_links"))
    )
    own = F.when(F.col("content").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.drop("vector").join(known, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept")
    )
