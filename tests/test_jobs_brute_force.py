"""Whole jobs on the test tables against plain Python versions of their rules."""

from __future__ import annotations

import json

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from tessera.plans import clustering, messages

TABLE_SETS = ["sf0.01", "odd", "sf0.1"]


def _messages(folder):
    return duckdb.connect().execute(
        f"select msg_id, channel, value from read_parquet('{folder}/image_messages.parquet')"
    ).fetchall()


class _Obj(list):
    """A JSON object as its (key, value) pairs, in order, repeats included."""


def _no_constants(name):
    raise ValueError(name)


def _decode_one(value: str):
    """(records, rejected whole): records are (values, reason) in document order."""
    try:
        doc = json.loads(value, object_pairs_hook=_Obj, parse_constant=_no_constants)
    except (ValueError, TypeError):
        return None, True
    if not isinstance(doc, _Obj):
        return None, True
    records = []
    for _, rec in doc:
        if not isinstance(rec, _Obj):
            return None, True
        vals = [v for _, v in rec]
        if any(not (v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))) for v in vals):
            return None, True
        keys = [k for k, _ in rec]
        if any(v is None for v in vals):
            reason = "null_value"
        elif len(set(keys)) != len(keys):
            reason = "duplicate_key"
        elif len(vals) != 3073:
            reason = "bad_width"
        elif not (float(vals[-1]).is_integer() and 0 <= vals[-1] <= 9):
            reason = "bad_label"
        else:
            reason = None
        records.append(([float(v) if v is not None else None for v in vals], reason))
    return records, False


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_decode_and_rejects_match_plain_json(spark, tables):
    folder = data_dir(tables)
    want_valid, want_rejects = {}, set()
    for msg_id, channel, value in _messages(folder):
        records, whole = _decode_one(value or "")
        if whole:
            want_rejects.add((msg_id, channel, None, "bad_json"))
            continue
        for pos, (vals, reason) in enumerate(records):
            if reason is None:
                want_valid[(msg_id, pos)] = (channel, vals)
            else:
                want_rejects.add((msg_id, channel, pos, reason))
    got_valid = {
        (r["msg_id"], r["pos"]): (r["channel"], r["values"]) for r in messages.decode_messages(spark, folder).collect()
    }
    got_rejects = {tuple(r) for r in messages.decode_rejects(spark, folder).collect()}
    assert got_rejects == want_rejects
    assert got_valid.keys() == want_valid.keys()
    for k, (ch, vals) in want_valid.items():
        assert got_valid[k][0] == ch and got_valid[k][1] == vals


def _train_images(folder):
    rows = duckdb.connect().execute(
        f"""select distinct on (image_id) image_id, source, pixels from read_parquet('{folder}/labelled_images.parquet')
            where len(pixels) = 3072 and list_bool_and([p is not null and isfinite(p) for p in pixels])
              and lower(trim(split)) = 'train'
            order by image_id"""
    ).fetchall()
    return [(r[0], r[1], np.asarray(r[2], dtype=float)) for r in rows]


def _exact(xs, k=10, alpha=0.1):
    cents, counts = [], []
    for x in xs:
        if len(cents) < k:
            cents.append(x.copy())
            counts.append(0)
            continue
        j = int(np.argmin([np.sqrt(((c - x) ** 2).sum()) for c in cents]))
        cents[j] = cents[j] + alpha * (x - cents[j])
        counts[j] += 1
    return cents, counts


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_kmeans_fit_matches_plain_recurrence(spark, tables):
    folder = data_dir(tables)
    cents, counts = _exact([x for _, _, x in _train_images(folder)])
    got = {r["cluster"]: r for r in clustering.kmeans_fit(spark, folder).collect()}
    assert sorted(got) == list(range(len(cents)))
    for j in range(len(cents)):
        assert np.allclose(got[j]["centroid"], cents[j], rtol=1e-9, atol=1e-9)
        assert got[j]["n_updates"] == counts[j]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_keyed_kmeans_matches_plain_recurrence_per_source(spark, tables):
    folder = data_dir(tables)
    by_source: dict[str, list] = {}
    for _, src, x in _train_images(folder):
        if src is not None:
            by_source.setdefault(src, []).append(x)
    got = {(r["source"], r["cluster"]): r for r in clustering.kmeans_update_keyed(spark, folder).collect()}
    n = 0
    for src, xs in by_source.items():
        cents, counts = _exact(xs)
        for j, c in enumerate(cents):
            assert np.allclose(got[(src, j)]["centroid"], c, rtol=1e-9, atol=1e-9)
            assert got[(src, j)]["n_updates"] == counts[j]
            n += 1
    assert len(got) == n


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_batch_and_exact_clusters_compared(spark, tables):
    folder = data_dir(tables)
    x = np.asarray([v for _, _, v in _train_images(folder)])
    near = lambda rows, centres: np.asarray([np.sqrt(((centres - r) ** 2).sum(axis=1)).argmin() for r in rows])
    exact, batch = x[:10].copy(), x[:10].copy()
    for row in x[10:]:
        j = near([row], exact)[0]
        exact[j] += 0.1 * (row - exact[j])
    for row, j in zip(x[10:], near(x[10:], x[:10]), strict=True):
        batch[j] += 0.1 * (row - batch[j])
    a, b = near(x, exact), near(x, batch)
    got = clustering.kmeans_update_vs_fit(spark, folder).orderBy("cluster").collect()
    assert [r["n_exact"] for r in got] == [int((a == j).sum()) for j in range(10)]
    assert [r["n_batch"] for r in got] == [int((b == j).sum()) for j in range(10)]
    assert [r["n_both"] for r in got] == [int(((a == j) & (b == j)).sum()) for j in range(10)]
    assert np.allclose([r["centroid_distance"] for r in got], np.linalg.norm(exact - batch, axis=1), atol=1e-6)
    assert {round(r["agreement"], 12) for r in got} == {round(float((a == b).mean()), 12)}


def _features(x):
    g = (x[:1024] + x[1024:2048] + x[2048:]) / 3
    return (g - g.mean()) / g.std()


def _learning_rows(folder, split):
    rows = duckdb.connect().execute(
        f"""select distinct on (image_id) image_id, label, pixels from read_parquet('{folder}/labelled_images.parquet')
            where len(pixels) = 3072 and list_bool_and([p is not null and isfinite(p) for p in pixels])
              and list_min(pixels) < list_max(pixels) and label between 0 and 9
              and lower(trim(split)) = '{split}'
            order by image_id"""
    ).fetchall()
    x = np.asarray([_features(np.asarray(r[2], dtype=float)) for r in rows])
    return x, np.asarray([r[1] for r in rows])


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_window_counts_and_reject_counts(spark, tables):
    import datetime as dt

    folder = data_dir(tables)
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    msgs = con.execute(
        f"select msg_id, channel, epoch_us(received_at), value from read_parquet('{folder}/image_messages.parquet')"
    ).fetchall()
    windows: dict = {}
    rejects: dict = {}
    for msg_id, channel, us, value in msgs:
        start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=(us // 5_000_000) * 5_000_000)
        w = windows.setdefault((channel, start), [0, 0, 0, 0])
        w[0] += 1
        records, whole = _decode_one(value or "")
        if whole:
            w[2] += 1
            rejects.setdefault((channel, "bad_json"), [set(), 0])
            rejects[(channel, "bad_json")][0].add(msg_id)
            rejects[(channel, "bad_json")][1] += 1
            continue
        for _, reason in records:
            if reason is None:
                w[1] += 1
            else:
                w[3] += 1
                r = rejects.setdefault((channel, reason), [set(), 0])
                r[0].add(msg_id)
                r[1] += 1
    got = {
        (r["channel"], r["window_start"]): [r["n_messages"], r["n_valid_records"], r["n_rejected_messages"], r["n_rejected_records"]]
        for r in messages.microbatch_windows(spark, folder).collect()
    }
    assert got == windows
    got_r = {(r["channel"], r["reason"]): (r["n_messages"], r["n_rows"]) for r in messages.reject_counts(spark, folder).collect()}
    assert got_r == {k: (len(v[0]), v[1]) for k, v in rejects.items()}


def test_save_models_round_trip_and_rerun(spark, sf001):
    import tempfile

    from tessera.plans import evaluation
    from tessera.sources.model_store import ModelStore

    out = tempfile.mkdtemp(prefix="exports-")
    first = {r["file_name"]: r for r in evaluation.save_models(spark, sf001, out).collect()}
    again = {r["file_name"]: r for r in evaluation.save_models(spark, sf001, out).collect()}
    assert first == again
    assert set(first) == {"ml_model1", "ml_model2", "ml_model3", "cl_model1"}
    store = ModelStore(spark, sf001)
    for name, r in first.items():
        src = store.centroids() if r["model"] == "kmeans" else store.weights()
        stored = src.filter((src.model == r["model"]) & (src.version == r["version"]))
        back = spark.read.parquet(f"{out}/{name}")
        assert back.count() == r["n_rows"] == stored.count()
        assert back.select(*stored.columns).exceptAll(stored).count() == 0


def test_metrics_by_source_adds_up(spark, sf001):
    from tessera.plans import evaluation

    acc = {r["model"]: r for r in evaluation.accuracy(spark, sf001).collect()}
    by_source = evaluation.metrics_by_source(spark, sf001).collect()
    for model, r in acc.items():
        parts = [s for s in by_source if s["model"] == model]
        assert sum(s["n_rows"] for s in parts) == r["n_rows"]
        assert sum(round(s["accuracy"] * s["n_rows"]) for s in parts) == r["n_correct"]
        for s in parts:
            assert sum(map(sum, s["confusion"])) == s["n_rows"]
