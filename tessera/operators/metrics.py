"""Classification metrics from (label, prediction) rows, per group.

Everything derives from one aggregation: the count of rows per group, label and
prediction.  That table has at most groups x classes^2 rows, so the dense
matrices and per-class arrays are built from it with higher-order functions.
The class axis of a group is the sorted union of the labels and predictions that
occur in it; a zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_counts(preds: DataFrame, group: list[str]) -> DataFrame:
    """(group..., label, prediction, n) for the pairs that occur."""
    return preds.groupBy(*group, "label", "prediction").agg(F.count("*").alias("n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def bundle(preds: DataFrame, group: list[str]) -> DataFrame:
    """One row per group: n_rows, classes, confusion, accuracy, precision, recall, f1."""
    cells = cell_counts(preds, group)
    per_group = cells.groupBy(*group).agg(
        F.collect_list(F.struct("label", "prediction", "n")).alias("cells"),
        F.sum("n").alias("n_rows"),
        F.array_sort(
            F.array_distinct(F.flatten(F.collect_list(F.array("label", "prediction"))))
        ).alias("classes"),
    )

    def count_of(cells: Column, i: Column, j: Column) -> Column:
        return F.aggregate(
            F.filter(cells, lambda c: (c["label"] == i) & (c["prediction"] == j)),
            F.lit(0).cast("long"),
            lambda s, c: s + c["n"],
        )

    confusion = F.transform(
        "classes", lambda i: F.transform("classes", lambda j: count_of(F.col("cells"), i, j))
    )
    with_matrix = per_group.withColumn("confusion", confusion)
    m = F.col("confusion")
    idx = F.sequence(F.lit(0), F.size("classes") - 1)
    tp = F.transform(idx, lambda i: F.element_at(F.element_at(m, i + 1), i + 1))
    support = F.transform(m, lambda row: F.aggregate(row, F.lit(0).cast("long"), lambda s, v: s + v))
    predicted = F.transform(
        idx,
        lambda j: F.aggregate(m, F.lit(0).cast("long"), lambda s, row: s + F.element_at(row, j + 1)),
    )
    out = with_matrix.select(
        *group,
        "n_rows",
        F.col("classes").cast("array<int>").alias("classes"),
        "confusion",
        tp.alias("_tp"),
        support.alias("_support"),
        predicted.alias("_pred"),
    )
    correct = F.aggregate("_tp", F.lit(0).cast("long"), lambda s, v: s + v)
    return out.select(
        *group,
        "n_rows",
        "classes",
        "confusion",
        (correct / F.col("n_rows")).alias("accuracy"),
        F.zip_with("_tp", "_pred", lambda a, b: _ratio(a, b)).alias("precision"),
        F.zip_with("_tp", "_support", lambda a, b: _ratio(a, b)).alias("recall"),
        F.transform(
            F.sequence(F.lit(1), F.size("classes")),
            lambda i: _ratio(
                2 * F.element_at("_tp", i), F.element_at("_pred", i) + F.element_at("_support", i)
            ),
        ).alias("f1"),
    )


def dense_cells(preds: DataFrame, group: list[str]) -> DataFrame:
    """(group..., label, prediction, n) over the group's class axis, zeros included."""
    b = bundle(preds, group)
    return b.select(
        *group,
        F.posexplode("classes").alias("_i", "label"),
        "classes",
        "confusion",
    ).select(
        *group,
        "label",
        F.posexplode("classes").alias("_j", "prediction"),
        F.element_at("confusion", F.col("_i") + 1).alias("_row"),
    ).select(
        *group, "label", "prediction", F.element_at("_row", F.col("_j") + 1).alias("n")
    )


def per_class(preds: DataFrame, group: list[str]) -> DataFrame:
    """(group..., class, tp, n_predicted, n_true, precision, recall, f1) per axis class."""
    b = bundle(preds, group)
    arrays = b.select(
        *group,
        F.arrays_zip(
            F.col("classes").alias("class"),
            F.transform(
                F.sequence(F.lit(1), F.size("classes")),
                lambda i: F.element_at(F.element_at("confusion", i), i),
            ).alias("tp"),
            F.transform(
                F.sequence(F.lit(1), F.size("classes")),
                lambda j: F.aggregate("confusion", F.lit(0).cast("long"), lambda s, r: s + F.element_at(r, j)),
            ).alias("n_predicted"),
            F.transform("confusion", lambda r: F.aggregate(r, F.lit(0).cast("long"), lambda s, v: s + v)).alias(
                "n_true"
            ),
            F.col("precision").alias("precision"),
            F.col("recall").alias("recall"),
            F.col("f1").alias("f1"),
        ).alias("z"),
    )
    return arrays.select(*group, F.explode("z").alias("z")).select(*group, "z.*")


def accuracy(preds: DataFrame, group: list[str]) -> DataFrame:
    """(group..., n_rows, n_correct, accuracy)."""
    return preds.groupBy(*group).agg(
        F.count("*").alias("n_rows"),
        F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
