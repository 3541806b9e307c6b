"""Online k-means jobs over the archive and the stored cluster models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import vectorized as vec
from tessera.functions.images import euclidean_distance, valid_label
from tessera.operators import kmeans
from tessera.operators.kmeans_settings import KMeansSetting, train
from tessera.plans.rows import images, in_split, one_per_id, usable
from tessera.sources.model_store import ModelStore
from tessera.sources.sinks import read_assignments, write_assignments
from tessera.workspace import new_run_dir

#: Stored versions whose centroids are sent to all tasks at once: some 25 MB at ten clusters each.
VERSIONS_AT_ONCE = 100
#: Cluster counts and update rates that are compared.
TUNED_K, TUNED_ALPHA = (5, 10, 20, 40), (0.01, 0.1, 0.5)


def train_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable training images; labels ignored, flat images included."""
    return in_split(usable(images(spark, tables_dir)), "train")


def seed_rows(rows: DataFrame, k: int = kmeans.K) -> DataFrame:
    """The k smallest distinct image_ids become clusters 0..k-1, with their pixels.

    The top-k runs on the id column alone; only those k ids select wide rows.
    """
    first = rows.select("image_id").distinct().orderBy("image_id").limit(k)
    picked = one_per_id(rows.join(F.broadcast(first), "image_id", "left_semi"))
    return kmeans.seed(picked.select("image_id", "pixels"), k)


def kmeans_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids 0-9 from the first ten training images in image_id order."""
    seeds = seed_rows(train_images(spark, tables_dir))
    return seeds.select("cluster", "image_id", F.col("pixels").alias("centroid"))


def stored_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelStore(spark, tables_dir).kmeans_model()


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest stored centroid for every usable image, any split."""
    rows = usable(images(spark, tables_dir)).select("image_id", "label", "pixels")
    out = kmeans.assign(rows, stored_kmeans(spark, tables_dir)).select("image_id", "label", "cluster")
    return one_per_id(out)


def centroid_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every usable image to every stored centroid."""
    rows = usable(images(spark, tables_dir)).select("image_id", "pixels")
    per_image = kmeans.distances(rows, stored_kmeans(spark, tables_dir)).select("image_id", "distances")
    return one_per_id(per_image).select(
        "image_id", F.posexplode("distances").alias("cluster", "distance")
    ).select("image_id", F.col("cluster").cast("int"), "distance")


def cluster_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How true labels spread over ten clusters seeded from the first training images."""
    all_rows = usable(images(spark, tables_dir))
    model = kmeans.centroid_model(seed_rows(in_split(all_rows, "train")))
    rows = all_rows.filter(valid_label("label")).select("image_id", "label", "pixels")
    assigned = one_per_id(kmeans.assign(rows, model).select("image_id", "label", "cluster"))
    return assigned.groupBy("cluster", "label").agg(F.count("*").alias("n"))


def _start(spark: SparkSession, tables_dir: str):
    store = ModelStore(spark, tables_dir)
    model = store.kmeans_model()
    start = store.chosen_centroid_rows().select("cluster", "centroid")
    alpha = model.select("alpha").first()
    return model, start, (alpha[0] if alpha else kmeans.ALPHA)


def kmeans_update(spark: SparkSession, tables_dir: str, negligible: float = kmeans.NOTHING) -> DataFrame:
    """Stored centroids moved by one batch of training images (closed form)."""
    model, start, alpha = _start(spark, tables_dir)
    rows = train_images(spark, tables_dir).select("image_id", "pixels")
    return kmeans.batch_update(kmeans.assign(rows, model), start, alpha, negligible=negligible)


def kmeans_update_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As kmeans_update, adding only each cluster's latest rows that matter at the stored rate."""
    return kmeans_update(spark, tables_dir, kmeans.FORGOTTEN)


def kmeans_update_vs_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the batch update strays from the exact recurrence when both learn from the same images.

    One row per cluster: the distance between its two centroids, the images that either
    model and both put there, and the share of all images that both put in the same cluster.
    """
    rows = train_images(spark, tables_dir).select("image_id", "pixels")
    work = new_run_dir(spark, "kmeans_compared")
    models = {}
    for name, fitted in (("exact", kmeans_fit(spark, tables_dir)), ("batch", kmeans.batch_fit(rows))):
        fitted.select("cluster", "centroid").write.parquet(f"{work}/{name}")
        models[name] = spark.read.parquet(f"{work}/{name}")
    to_exact, to_batch = (kmeans.assigner(kmeans.centroid_model(m, "centroid")) for m in models.values())
    both = to_batch(to_exact(rows).withColumnRenamed("cluster", "exact")).withColumnRenamed("cluster", "batch")
    cells = one_per_id(both.select("image_id", "exact", "batch")).groupBy("exact", "batch").agg(F.count("*").alias("n"))
    zero = F.lit(0).cast("long")
    in_both = F.when(F.col("exact") == F.col("batch"), F.col("n")).otherwise(zero)
    sides = F.array(
        F.struct(F.col("exact").alias("cluster"), F.col("n").alias("n_exact"), zero.alias("n_batch"), in_both.alias("n_both")),
        F.struct(F.col("batch").alias("cluster"), zero.alias("n_exact"), F.col("n").alias("n_batch"), zero.alias("n_both")),
    )
    counts = ["n_exact", "n_batch", "n_both"]
    sizes = cells.select(F.inline(sides)).groupBy("cluster").agg(*[F.sum(c).alias(c) for c in counts])
    apart = euclidean_distance("x.centroid", "y.centroid")
    pairs = models["exact"].alias("x").join(models["batch"].alias("y"), "cluster")
    pairs = pairs.select("cluster", F.when(apart < 1e-6, 0.0).otherwise(apart).alias("centroid_distance"))
    rows = pairs.join(sizes, "cluster", "left").select("cluster", "centroid_distance", *[F.coalesce(c, zero).alias(c) for c in counts])
    # One row per cluster, so that a single task holds them all.
    whole = Window.partitionBy(F.lit(0))
    return rows.withColumn("agreement", F.sum("n_both").over(whole) / F.sum("n_exact").over(whole))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model over all training images with the exact per-row recurrence; saved."""
    work = new_run_dir(spark, "kmeans_fit")
    rows = train_images(spark, tables_dir).select("image_id", "pixels")
    state = kmeans.recurrence(spark, rows, f"{work}/recurrence")
    store = ModelStore(spark, tables_dir, root=f"{work}/models")
    store.write_kmeans(state.select("cluster", "centroid"), kmeans.K, kmeans.ALPHA)
    return state.select("cluster", "centroid", "n_updates")


def kmeans_update_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate exact online k-means per feeder source, in parallel."""
    work = new_run_dir(spark, "kmeans_keyed")
    rows = train_images(spark, tables_dir).filter(F.col("source").isNotNull())
    state = kmeans.recurrence(
        spark, rows.select("source", "image_id", "pixels"), work, key_cols=["source"]
    )
    return state.select("source", "cluster", "centroid", "n_updates")


def assignments_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headerless cluster,label lines for the test images, written and read back."""
    rows = in_split(usable(images(spark, tables_dir)), "test").filter(valid_label("label"))
    assigned = one_per_id(
        kmeans.assign(rows.select("image_id", "label", "pixels"), stored_kmeans(spark, tables_dir)).select(
            "image_id", "cluster", "label"
        )
    )
    out = new_run_dir(spark, "assignments")
    write_assignments(assigned, out)
    return read_assignments(spark, out)


def match_with_labels(assigned: DataFrame) -> DataFrame:
    """How well clusters match labels, per version, from rows of version, cluster, distance and label.

    ``purity`` is the share of rows with their cluster's most frequent label, and
    ``adjusted_rand`` the agreement over pairs of rows beyond chance, null where chance
    leaves nothing to agree on.  Both ignore how clusters are numbered.
    """
    def pairs(n: str) -> Column:
        return F.sum(F.col(n).cast("double") * (F.col(n) - 1) / 2)

    cells = assigned.groupBy("version", "cluster", "label").agg(F.count("*").alias("n"), F.sum("distance").alias("distance"))
    clusters = cells.groupBy("version", "cluster").agg(
        F.sum("n").alias("size"), F.max("n").alias("most"), F.sum("distance").alias("distance"), pairs("n").alias("both")
    )
    clusters = clusters.groupBy("version").agg(
        F.sum("size").alias("n_rows"), F.sum("most").alias("most"), F.sum("distance").alias("distance"),
        F.sum("both").alias("both"), pairs("size").alias("in_cluster"),
    )
    labels = cells.groupBy("version", "label").agg(F.sum("n").alias("size")).groupBy("version").agg(pairs("size").alias("in_label"))
    all_pairs = F.col("n_rows").cast("double") * (F.col("n_rows") - 1) / 2
    chance = F.try_divide(F.col("in_cluster") * F.col("in_label"), all_pairs)
    return clusters.join(labels, "version").select(
        "version",
        "n_rows",
        (F.col("distance") / F.col("n_rows")).alias("mean_distance"),
        (F.col("most") / F.col("n_rows")).alias("purity"),
        F.try_divide(F.col("both") - chance, (F.col("in_cluster") + F.col("in_label")) / 2 - chance).alias("adjusted_rand"),
    )


def quality_of(spark: SparkSession, tables_dir: str, stored: DataFrame) -> DataFrame:
    """``match_with_labels`` for the test images and centroids given as version, cluster, centroid."""
    rows = in_split(usable(images(spark, tables_dir)), "test").filter(valid_label("label"))
    assigned = None
    sizes = stored.groupBy("version").agg(F.count("*").alias("k")).orderBy("version").collect()
    for first in range(0, len(sizes), VERSIONS_AT_ONCE):
        block = sizes[first : first + VERSIONS_AT_ONCE]
        own = stored.where(F.col("version").isin([r["version"] for r in block])).orderBy("version", "cluster")
        distances = vec.centroid_distances(spark, np.array([r["centroid"] for r in own.select("centroid").collect()]))
        measured = one_per_id(rows.select("image_id", "label", distances(F.col("pixels")).alias("distances")))
        begins = np.cumsum([0, *(r["k"] for r in block)]).tolist()
        slices = [
            F.struct(F.lit(r["version"]).alias("version"), F.slice("distances", begin + 1, r["k"]).alias("distances"))
            for r, begin in zip(block, begins, strict=False)
        ]
        part = measured.select("label", F.explode(F.array(*slices)).alias("s")).select("label", "s.*")
        nearest = F.array_min("distances")
        part = part.select("version", (F.array_position("distances", nearest) - 1).alias("cluster"), nearest.alias("distance"), "label")
        assigned = part if assigned is None else assigned.unionByName(part)
    if assigned is None:
        assigned = spark.createDataFrame([], "version int, cluster long, distance double, label int")
    return match_with_labels(assigned)


def cluster_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the clusters of every usable stored k-means version match the labels of the test images."""
    store = ModelStore(spark, tables_dir)
    stored = store.centroids().join(F.broadcast(store.usable_kmeans_versions()), ["model", "version"], "left_semi")
    return quality_of(spark, tables_dir, stored)


def kmeans_tune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster counts and update rates compared by how well the clusters match the labels of the test images.

    Every setting learns from the training images in daily batches (UTC), and its final
    centroids are written to a table of k, alpha, cluster and centroid.
    """
    work = new_run_dir(spark, "kmeans_tune")
    rows = train_images(spark, tables_dir).withColumn("day", F.floor(F.unix_seconds("captured_at") / 86400))
    settings = [KMeansSetting(k, alpha) for k in TUNED_K for alpha in TUNED_ALPHA]
    trained = train(rows, settings, f"{work}/days", "day")
    centroids = [
        (version, s.k, s.alpha, cluster, centroid.tolist())
        for version, (s, own) in enumerate(zip(settings, trained, strict=True))
        for cluster, centroid in enumerate(own)
    ]
    schema = "version int, k int, alpha double, cluster int, centroid array<double>"
    spark.createDataFrame(centroids, schema).write.parquet(f"{work}/centroids")
    stored = spark.read.schema(schema).parquet(f"{work}/centroids")
    tried = spark.createDataFrame([(v, s.k, s.alpha) for v, s in enumerate(settings)], "version int, k int, alpha double")
    return quality_of(spark, tables_dir, stored).join(F.broadcast(tried), "version").select(
        "k", "alpha", "n_rows", "mean_distance", "purity", "adjusted_rand"
    )
