import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from appmotif.plans import embed


def _points(spark, X, ids=None):
    ids = ids or [f"p{i:04d}" for i in range(len(X))]
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in zip(ids, X)],
                                 "OriginalID string, v array<double>")


def _brute(X, ids, k, metric):
    out = {}
    for a in range(len(X)):
        cand = []
        for b in range(len(X)):
            if a == b:
                continue
            if metric == "cosine":
                s = float(X[a] @ X[b] / np.linalg.norm(X[a]) / np.linalg.norm(X[b]))
                cand.append((-s, ids[b]))
            else:
                cand.append((float(np.sqrt(((X[a] - X[b]) ** 2).sum())), ids[b]))
        cand.sort()
        out[ids[a]] = [c[1] for c in cand[:k]]
    return out


def _nearest(points, i, k):
    d = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
    d[i] = np.inf
    return set(np.argsort(d, kind="stable")[:k])


def _exact_divergence(rows, edges):
    at = {r["OriginalID"]: np.array([r["embedding_x"], r["embedding_y"]]) for r in rows}
    Y = np.array(list(at.values()))
    total = (1 / (1 + ((Y[:, None] - Y[None]) ** 2).sum(axis=2))).sum() - len(Y)
    kl = dict.fromkeys(at, 0.0)
    for i, j, p in edges:
        kl[i] += p * np.log(p * total * (1 + ((at[i] - at[j]) ** 2).sum()))
    return kl


def test_layout_runs_are_kept(spark, small_dir):
    before = embed.tsne_quality(spark, small_dir, max_iter=5)
    total = before.agg(F.sum("kl")).first()[0]
    history = embed.tsne_history(spark, small_dir).collect()
    assert len(history) == 1 and abs(history[0]["kl"] - total) < 1e-9 and history[0]["n_apps"] == before.count() and total >= 0
