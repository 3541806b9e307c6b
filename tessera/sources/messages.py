"""Decode the wire format: one JSON object of records per message line.

A message looks like ``{"0": {"px0": 164, ..., "px3071": 90, "label": 6}, "1": {...}}``.
Key names carry no meaning and do not sort into pixel order, so records and
values are taken in document order.  ``from_json`` into a map keeps that order
and keeps repeated keys, which is what lets us detect them.

Each message is parsed once.  Its records become an array of
``struct(pos, values, reason)`` items; ``reason`` is null for a valid record.
A message that is not an object of objects of numbers (or nulls) yields a single
item with a null position and reason ``bad_json``; an empty object yields none.
Valid rows and rejects are two filters over the same exploded items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.images import IMAGE_WIDTH, NUM_CLASSES, bind

RECORD_WIDTH = IMAGE_WIDTH + 1
MESSAGE_TYPE = "map<string,map<string,double>>"
# Reject NaN and Infinity tokens and quoted numbers: they are not JSON numbers.
_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

REASONS = ("bad_json", "null_value", "duplicate_key", "bad_width", "bad_label")


def _record_reason(rec: Column, width: int, num_classes: int) -> Column:
    values = F.map_values(rec)
    keys = F.map_keys(rec)
    last = F.element_at(values, -1)
    whole_label = (last == F.floor(last)) & last.between(0, num_classes - 1)
    return (
        F.when(F.exists(values, lambda v: v.isNull()), F.lit("null_value"))
        .when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit("duplicate_key"))
        .when(F.size(values) != width, F.lit("bad_width"))
        .when(~F.coalesce(whole_label, F.lit(False)), F.lit("bad_label"))
    )


def message_items(
    value: Column | str = "value",
    width: int = RECORD_WIDTH,
    num_classes: int = NUM_CLASSES,
) -> Column:
    """Array of ``struct(pos, values, reason)`` for one message line."""
    value = F.col(value) if isinstance(value, str) else value
    # Read as the one element of an array: from_json alone ignores text after a value.
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{MESSAGE_TYPE}>", _JSON_OPTIONS)

    def per_message(m: Column) -> Column:
        ok = (
            m.isNotNull()
            & F.forall(F.map_values(m), lambda r: r.isNotNull())
        )
        records = F.transform(
            F.map_values(m),
            lambda r, i: F.struct(
                i.cast("int").alias("pos"),
                F.map_values(r).alias("values"),
                _record_reason(r, width, num_classes).alias("reason"),
            ),
        )
        bad = F.array(
            F.struct(
                F.lit(None).cast("int").alias("pos"),
                F.lit(None).cast("array<double>").alias("values"),
                F.lit("bad_json").alias("reason"),
            )
        )
        return F.when(ok, records).otherwise(bad)

    return bind(parsed, lambda found: per_message(F.when(F.size(found) == 1, F.get(found, F.lit(0)))))


def decode_items(messages: DataFrame, keep: tuple[str, ...] = ("msg_id", "channel")) -> DataFrame:
    """One row per record or rejected message: ``keep`` + pos, values, reason."""
    return messages.select(*keep, F.explode(message_items("value")).alias("it")).select(
        *keep, "it.pos", "it.values", "it.reason"
    )


def valid_records(items: DataFrame) -> DataFrame:
    return items.filter(F.col("reason").isNull()).drop("reason")


def rejected(items: DataFrame) -> DataFrame:
    return items.filter(F.col("reason").isNotNull()).drop("values")


def split_label(records: DataFrame) -> DataFrame:
    """Replace ``values`` with the pixels (all but the last) and the integer label."""
    v = F.col("values")
    return records.withColumn("pixels", F.slice(v, 1, F.size(v) - 1)).withColumn(
        "label", F.element_at(v, -1).cast("int")
    ).drop("values")


def message_counts(messages: DataFrame, width: int = RECORD_WIDTH) -> DataFrame:
    """Per message: valid and rejected record counts and whether it was rejected whole.

    Counted inside the message row with higher-order functions, so no explode.
    """
    def count(items: Column) -> Column:
        return F.struct(
            F.size(F.filter(items, lambda it: it["reason"].isNull())).alias("n_valid_records"),
            F.size(
                F.filter(items, lambda it: it["reason"].isNotNull() & it["pos"].isNotNull())
            ).alias("n_rejected_records"),
            F.exists(items, lambda it: F.coalesce(it["reason"] == F.lit("bad_json"), F.lit(False))).alias(
                "rejected_whole"
            ),
        )

    return messages.select("*", bind(message_items("value", width=width), count).alias("c")).select(
        *messages.columns, "c.*"
    )
