"""Reference SQL (DuckDB) that states what some queries return.

Each statement reads views named after the tables (``labelled_images``,
``image_messages``, ...) and returns the same columns as the query of the same
name.  They are plain, unscalable formulations — cross joins, per-row
subqueries — meant only to check the Spark jobs on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _over_margins(select: str) -> str:
    return f"select {select} from (\n{sql_text('class_margins')}\n) m"


def precision_sql() -> str:
    return _over_margins(
        "model, class, tp, n_predicted, case when n_predicted > 0 then tp / n_predicted else 0 end as precision"
    )


def recall_sql() -> str:
    return _over_margins("model, class, tp, n_true, case when n_true > 0 then tp / n_true else 0 end as recall")


def f1_sql() -> str:
    return _over_margins(
        "model, class, case when n_predicted + n_true > 0 then 2 * tp / (n_predicted + n_true) else 0 end as f1"
    )


def oracle_queries() -> dict[str, str]:
    return {
        "validate_images": sql_text("validate_images"),
        "greyscale": sql_text("greyscale_images"),
        "normalize": sql_text("normalize_images"),
        "center": sql_text("center_images"),
        "standardize": sql_text("standardize_images"),
        "preprocess": sql_text("preprocess_images"),
        "kmeans_seed": sql_text("kmeans_seed"),
        "load_models": sql_text("load_models"),
        "kmeans_assign": sql_text("kmeans_assign"),
        "centroid_distances": sql_text("centroid_distances"),
        "cluster_label_counts": sql_text("cluster_label_counts"),
        "linear_predict": sql_text("linear_predict"),
        "accuracy": sql_text("accuracy"),
        "accuracy_by_version": sql_text("accuracy_by_version"),
        "confusion_matrix": sql_text("confusion_matrix"),
        "precision_by_class": precision_sql(),
        "recall_by_class": recall_sql(),
        "f1_by_class": f1_sql(),
        "first_message_per_window": sql_text("first_message_per_window"),
    }
