"""Golden cases for decoding and per-image features, on rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import images as fx
from tessera.sources import messages as wire


def _decode(spark, values, width=4):
    rows = [(i, "train", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_id long, channel string, value string")
    items = df.select("msg_id", "channel", F.explode(wire.message_items("value", width=width)).alias("it"))
    return sorted(
        (r["msg_id"], r["it"]["pos"], r["it"]["values"], r["it"]["reason"]) for r in items.collect()
    )


def test_records_keep_document_order_and_ignore_keys(spark):
    # Key names chosen so that any sorting of keys would scramble the values.
    msg = '{"7":{"z":1,"f10":2,"f2":3,"label":9},"3":{"z":4,"f10":5,"f2":6,"label":0}}'
    out = _decode(spark, [msg])
    assert out == [(0, 0, [1.0, 2.0, 3.0, 9.0], None), (0, 1, [4.0, 5.0, 6.0, 0.0], None)]


@pytest.mark.parametrize(
    "value",
    [
        "",
        '{"0":{"a":1,"b":2,"c":3,"label":1}',  # truncated
        "[1, 2, 3]",
        "not json at all",
        '{"0":{"a":"x","b":2,"c":3,"label":1}}',
        '{"0":null}',
        '{"0":{"a":NaN,"b":2,"c":3,"label":1}}',
        '{"0":{"a":1,"b":2,"c":3,"label":1}} trailing',
    ],
)
def test_malformed_messages_are_rejected_whole(spark, value):
    assert _decode(spark, [value]) == [(0, None, None, "bad_json")]


def test_empty_object_gives_nothing(spark):
    assert _decode(spark, ["{}"]) == []


def test_record_reasons_in_order_of_precedence(spark):
    msg = (
        '{"a":{"p":1,"q":null,"r":3,"label":1},'
        '"b":{"p":1,"p":2,"r":3,"label":1},'
        '"c":{"p":1,"q":2,"label":1},'
        '"d":{"p":1,"q":2,"r":3,"label":3.5},'
        '"e":{"p":1,"q":2,"r":3,"label":10},'
        '"f":{"p": 12.0 , "q":2,"r":3,"label":2}}'
    )
    out = _decode(spark, [msg])
    assert [(pos, reason) for _, pos, _, reason in out] == [
        (0, "null_value"),
        (1, "duplicate_key"),
        (2, "bad_width"),
        (3, "bad_label"),
        (4, "bad_label"),
        (5, None),
    ]
    assert out[5][2] == [12.0, 2.0, 3.0, 2.0]


def test_message_counts(spark):
    msgs = ['{"a":{"p":1,"q":2,"r":3,"label":1},"b":{"p":1,"label":1}}', "oops", "{}"]
    df = spark.createDataFrame([(i, "x", m) for i, m in enumerate(msgs)], "msg_id long, channel string, value string")
    c = {r["msg_id"]: r for r in wire.message_counts(df, width=4).collect()}
    assert (c[0]["n_valid_records"], c[0]["n_rejected_records"], c[0]["rejected_whole"]) == (1, 1, False)
    assert (c[1]["n_valid_records"], c[1]["n_rejected_records"], c[1]["rejected_whole"]) == (0, 0, True)
    assert (c[2]["n_valid_records"], c[2]["n_rejected_records"], c[2]["rejected_whole"]) == (0, 0, False)


def _one(spark, expr, values):
    df = spark.createDataFrame([(values,)], "px array<double>")
    return df.select(expr.alias("out")).first()["out"]


def test_two_by_two_image_through_each_step(spark):
    img = [0, 30, 60, 90, 30, 60, 90, 120, 60, 90, 120, 150]
    grey = _one(spark, fx.greyscale("px", plane=4), [float(v) for v in img])
    assert grey == pytest.approx([30, 60, 90, 120])
    norm = _one(spark, fx.normalize(F.array(*[F.lit(v) for v in grey])), [0.0])
    assert norm == pytest.approx([0.117647, 0.235294, 0.352941, 0.470588], abs=1e-6)
    centered = _one(spark, fx.center(F.array(*[F.lit(v) for v in norm])), [0.0])
    assert centered == pytest.approx([-0.176471, -0.058824, 0.058824, 0.176471], abs=1e-6)
    z = _one(spark, fx.preprocess("px", plane=4), [float(v) for v in img])
    assert z == pytest.approx([-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)


def test_channel_planar_layout(spark):
    assert _one(spark, fx.greyscale("px", plane=2), [0.0, 30.0, 60.0, 90.0, 120.0, 150.0]) == [60.0, 90.0]


def test_flat_image_has_no_z_score(spark):
    assert _one(spark, fx.standardize("px"), [7 / 255] * 1024) is None


def test_z_score_has_mean_zero_and_unit_population_variance(spark):
    vals = [float((i * 37) % 251) for i in range(3072)]
    z = _one(spark, fx.standardize("px"), vals)
    mean = sum(z) / len(z)
    var = sum((v - mean) ** 2 for v in z) / len(z)
    assert abs(mean) < 1e-12 and abs(var - 1) < 1e-12


def test_distance_and_nearest(spark):
    assert _one(spark, fx.euclidean_distance("px", F.array(F.lit(3.0), F.lit(4.0))), [0.0, 0.0]) == 5.0
    cents = F.array(F.array(F.lit(0.0), F.lit(0.0)), F.array(F.lit(10.0), F.lit(0.0)))
    assert _one(spark, fx.nearest("px", cents), [5.0, 0.0]) == 0  # a tie goes to the lower index
    assert _one(spark, fx.nearest("px", cents), [5.2, 0.0]) == 1


def test_image_status_order(spark):
    df = spark.createDataFrame(
        [
            (None, 1, "train"),
            ([1.0, 2.0], 1, "train"),
            ([1.0] * 3071 + [None], 1, "train"),
            ([1.0] * 3071 + [math.nan], 1, "train"),
            ([1.0] * 3071 + [2.0], 11, "train"),
            ([1.0] * 3071 + [2.0], 1, " TeSt "),
            ([1.0] * 3071 + [2.0], 1, "other"),
            ([5.0] * 3072, 1, "train"),
            ([1.0] * 3071 + [300.5], 1, "train "),
        ],
        "px array<double>, label int, split string",
    )
    got = [r[0] for r in df.select(fx.image_status("px", "label", "split")).collect()]
    assert got == [
        "missing_pixels", "bad_width", "null_pixel", "non_finite", "bad_label", "ok", "bad_split", "flat", "ok"
    ]
