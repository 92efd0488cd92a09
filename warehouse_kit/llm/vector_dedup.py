"""Near-duplicate embeddings: a small-world graph per shard, queried by every vector of its label.

Equal vectors take part once.  The others of a label are dealt into shards of bounded size.  Each shard
is indexed in one task and searched in many, a bounded batch of queries each.  A batch compares some
of its answers with all vectors of the shard and searches again with wider beams until enough were
found; where that fails, it compares all.  Every link is verified in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.llm.components import connected_components
from warehouse_kit.llm.hnsw import SmallWorld
from warehouse_kit.llm.storage import stored
from warehouse_kit.session import ship_package
from warehouse_kit.tables import read_table

#: Least cosine of linked vectors.
MIN_COSINE = 0.93
#: Vectors of one index, and queries of one search task.
SHARD_VECTORS = 10_000
BATCH_QUERIES = 2_000
#: Queries of each batch that are compared with a full search, and the share of its links that one must find on average.
AUDITED = 40
MIN_RECALL = 0.99

_BEAM = 24
_ROUNDING = 1e-5  # single-precision searches look this much further than the double-precision check


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled by their largest number first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1)[:, None]
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_shard(
    graph: SmallWorld, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray | None = None
) -> tuple[list[np.ndarray], float]:
    """Vectors of a shard linked to each query, and the recall that the last audit measured.

    ``own`` is the place of each query in the shard, -1 if it is not there; a query's own vector does not count
    as found.  Every audited query weighs the same, so large groups cannot hide what small ones lose.
    If even a beam as wide as the shard misses links, every query is compared with all its vectors.
    """
    single = queries.astype(np.float32)
    own = np.full(len(queries), -1) if own is None else own
    audited = {}
    for k in range(0, len(queries), max(1, len(queries) // AUDITED)):
        linked = set(np.flatnonzero(vectors @ queries[k] >= MIN_COSINE).tolist()) - {int(own[k])}
        if linked:
            audited[k] = linked
    beam = _BEAM
    while True:
        found = {k: graph.within(single[k], MIN_COSINE - _ROUNDING, beam).tolist() for k in audited}
        recall = float(np.mean([len(t.intersection(found[k])) / len(t) for k, t in audited.items()])) if audited else 1.0
        if recall >= MIN_RECALL:
            near = (graph.within(q, MIN_COSINE - _ROUNDING, beam) for q in single)
            return [n[vectors[n] @ q >= MIN_COSINE] for n, q in zip(near, queries)], recall
        if beam > len(vectors):
            return [np.flatnonzero(vectors @ q >= MIN_COSINE) for q in queries], 1.0
        beam *= 2


def _spanning(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pairs that keep everything connected that ``pairs`` connect, at most one for each member."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b in pairs:
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("rep", ignore_index=True)
    vectors = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
    index = pickle.dumps((rows["rep"].to_numpy(), rows["copies"].to_numpy(), vectors, SmallWorld(vectors)))
    return pd.DataFrame({"part": [key[0]], "shard": [key[1]], "index": [index]})


def _search(queries: pd.DataFrame, indexes: pd.DataFrame) -> pd.DataFrame:
    """Rows ``rep, links, other, recall``: links per query, and the edges that connect them (``links`` 0)."""
    out = []
    if len(queries):
        asked = _unit(np.stack(queries["vector"].to_numpy()).astype(np.float64))
        for blob in indexes["index"]:
            reps, copies, vectors, graph = pickle.loads(blob)
            place = {rep: k for k, rep in enumerate(reps.tolist())}
            own = np.array([place.get(rep, -1) for rep in queries["rep"].tolist()])
            links, recall = search_shard(graph, vectors, asked, own)
            pairs = []
            for rep, own, near in zip(queries["rep"].tolist(), queries["copies"].tolist(), links):
                others = near[reps[near] != rep]
                # Copies of the query itself are counted once, in the shard that holds it.
                same = own - 1 if len(others) < len(near) else 0
                out.append((rep, int(copies[others].sum()) + same, None, recall))
                pairs += [(rep, other) for other in reps[others].tolist()]
            out += [(a, 0, b, recall) for a, b in _spanning(pairs)]
    return pd.DataFrame(out, columns=["rep", "links", "other", "recall"]).astype({"rep": "int64", "links": "int64", "other": "Int64"})


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``embeddings`` (``vec_id, embedding, label``).

    Only vectors with the same label (not null) and length are compared.  Vectors that are null, zero or
    hold null or non-finite numbers have no links.  Equal vectors are always linked.
    """
    ship_package(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"), "label")
    sound = F.col("label").isNotNull() & _usable(F.col("vector"))
    # One row for each different vector; `part` holds those that can be compared.
    once = stored(
        rows.where(sound).groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
        .withColumn("part", F.concat_ws(":", F.col("label").cast("string"), F.size("vector"))), "vectors",
    )
    sizes = stored(once.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("shards"), F.ceil(F.count(F.lit(1)) / BATCH_QUERIES).cast("int").alias("batches")), "vector-parts")
    dealt = once.join(sizes, "part").withColumn("shard", F.pmod(F.xxhash64("rep"), F.col("shards")).cast("int"))
    indexes = stored(
        dealt.select("part", "shard", "rep", "copies", "vector").groupBy("part", "shard")
        .applyInPandas(_build, "part string, shard int, index binary"), "vector-indexes",
    )
    every_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    batch = F.pmod(F.xxhash64("rep", F.lit("batch")), F.col("batches")).cast("int").alias("batch")
    queries = dealt.drop("shard").select("part", "rep", "copies", "vector", batch, every_shard)
    searched = indexes.join(sizes, "part").select("part", "shard", "index", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)).alias("batch"))
    keys = ["part", "shard", "batch"]
    found = stored(
        queries.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(_search, "rep long, links long, other long, recall double"),
        "vector-links",
    )
    components = connected_components(found.where("other is not null").select("rep", "other"))
    totals = found.groupBy("rep").agg(F.sum("links").alias("links"))
    labelled = totals.join(components, totals["rep"] == components["node"], "left").select(
        "rep", "links", F.coalesce("component", "rep").alias("component")
    )
    same = (rows["label"] == once["label"]) & (rows["vector"] == once["vector"])
    named = rows.join(once.select("label", "vector", "rep"), same, "left").select("vec_id", "rep")
    out = named.join(labelled, "rep", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components over the whole ``embeddings`` table."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
