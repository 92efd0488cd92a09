"""Embedding links against all pairs in double precision; recall of the search graph."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.test_ngram_join import smallest_reachable
from warehouse_kit.llm import vector_dedup
from warehouse_kit.llm.hnsw import SmallWorld


def clustered(rng, groups, size, dims=24, spread=0.12):
    centres = rng.normal(size=(groups, dims))
    return (centres[:, None] + spread * rng.normal(size=(groups, size, dims))).reshape(-1, dims)


def test_graph_finds_almost_all_neighbours():
    rng = np.random.default_rng(1)
    x = np.vstack([clustered(rng, 40, 25), rng.normal(size=(1000, 24))])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links, recall = vector_dedup.search_shard(SmallWorld(x), x, x)
    truth = x @ x.T >= vector_dedup.MIN_COSINE
    found = sum(truth[i, near].sum() for i, near in enumerate(links))
    assert sum(map(len, links)) == found >= 0.99 * truth.sum() and recall >= 0.99


class LosesSmallGroups:
    """Stands for a graph that finds the links of large groups only, however wide the beam."""

    def __init__(self, vectors):
        self.vectors = vectors

    def within(self, query, least, beam):
        near = np.flatnonzero(self.vectors @ query >= least)
        return near if len(near) > 10 else near[:0]


def test_all_links_are_found_where_the_graph_fails():
    rng = np.random.default_rng(3)
    x = np.vstack([clustered(rng, 1, 400, spread=0.05), clustered(rng, 30, 2, spread=0.05)])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links, recall = vector_dedup.search_shard(LosesSmallGroups(x), x, x, np.arange(len(x)))
    truth = x @ x.T >= vector_dedup.MIN_COSINE
    assert recall == 1 and all(np.array_equal(near, np.flatnonzero(t)) for near, t in zip(links, truth))


@pytest.mark.parametrize("shard, batch", [(10_000, 2_000), (90, 50)])
def test_links_equal_all_pairs(spark, monkeypatch, shard, batch):
    monkeypatch.setattr(vector_dedup, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_dedup, "BATCH_QUERIES", batch)
    rng = np.random.default_rng(2)
    x = np.vstack([clustered(rng, 12, 9), rng.normal(size=(150, 24))]).astype(np.float32).tolist()
    x += [x[0]] * 40 + [[2 * v for v in x[1]]]
    rows = [(i, v, i % 2 if i < 250 else 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [1.0, 0.0], [2.0, 0.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, x[0], None), (2001, x[0], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.link_vectors(df).collect()}
    usable = {i: np.array(v, dtype=np.float64) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: c for i, _, c in rows}
    links = [
        (a, b) for a in usable for b in usable
        if a < b and label[a] == label[b] is not None and len(usable[a]) == len(usable[b])
        and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.93
    ]
    component = smallest_reachable(label, links)
    count = {i: sum(i in link for link in links) for i in label}
    assert got == {i: (count[i], component[i], component[i] == i) for i in label}


def test_very_large_and_very_small_vectors(spark):
    rows = [(0, [1e200, 0.0], 1), (1, [3e200, 1e199], 1), (2, [1e-200, 0.0], 1), (3, [0.0, 1e-200], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.link_vectors(df).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3)}


def test_empty_table(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
