"""Exact similarity join of documents on their sets of five-word shingles.

All shingles stand in one global order, rare ones first.  Two sets that are similar enough share a
shingle in their first fifth, so only documents that meet there are compared.  Of these, pairs that
have too little in common in their first fifths are dropped before whole sets are compared.

Equal sets are joined by their signature and take part once.  Groups of near copies would meet in all
pairs, so each shingle first compares its documents with one of them only.  What that links is one
component, and the exact pass that follows compares just those documents of a shingle that still
lie in different components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warehouse_kit.llm.components import connected_components
from warehouse_kit.llm.shingles import shingle_hashes
from warehouse_kit.llm.storage import small_side, stored, without
from warehouse_kit.session import ship_package
from warehouse_kit.tables import read_table

#: Least similarity of linked documents, in hundredths of their union.
MIN_PERCENT = 80
#: Shingles of so many documents of one task get a place further back in the global order ...
FREQUENT_IN_TASK = 4
#: ... unless there are more of them than this.  The order only decides the speed, never the result.
MAX_FREQUENT = 2_000_000

_HASH_BITS = 58  # a shingle's place in the order: its frequency class, then its hash
_FRAGMENT_BITS = 56


def _signature(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def _shingle_sets(documents: DataFrame) -> DataFrame:
    """Row per document (``doc_id, n, signature``), and per task one with its frequent shingles."""

    def scan(batches):
        frequent: list[np.ndarray] = []
        held, size = [], 0

        def count():
            if held:
                tokens, counts = np.unique(np.concatenate(held), return_counts=True)
                keep = counts >= FREQUENT_IN_TASK
                frequent.append(np.stack([tokens[keep] >> np.uint64(64 - _HASH_BITS), counts[keep].astype(np.uint64)]))
                held.clear()

        for batch in batches:
            sizes, signatures = [], []
            for text in batch.column(1):
                tokens = shingle_hashes(text.as_py())
                sizes.append(len(tokens))
                signatures.append(_signature(tokens))
                held.append(tokens)
                size += len(tokens)
                if size > 4_000_000:
                    count()
                    size = 0
            none = pa.nulls(len(sizes), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), none, none], names
            )
        count()
        for tokens, counts in frequent:
            lists = [pa.array([x.astype(np.int64)], pa.list_(pa.int64())) for x in (tokens, counts)]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(3)), *lists], names)

    names = ["doc_id", "n", "signature", "tokens", "counts"]
    return documents.mapInArrow(
        scan, "doc_id long, n long, signature long, tokens array<long>, counts array<long>"
    )


def _frequency_classes(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles in the order of their hash, and the binary logarithm of their counts."""
    pairs = sets.where("tokens is not null").select(F.explode(F.arrays_zip("tokens", "counts")).alias("x"))
    counts = pairs.groupBy("x.tokens").agg(F.sum("x.counts").alias("n")).orderBy(F.desc("n"), "tokens")
    rows = counts.select("tokens", F.floor(F.log2("n")).cast("int").alias("class")).limit(MAX_FREQUENT).toArrow()
    tokens, classes = (rows.column(k).to_numpy() for k in range(2))
    order = np.argsort(tokens)
    return tokens[order].astype(np.uint64), np.minimum(classes[order], 31).astype(np.uint64)


def _ordered(tokens: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Places of shingles in the global order, ascending."""
    tokens = tokens >> np.uint64(64 - _HASH_BITS)
    known, classes = frequent
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        tokens = tokens | (np.where(known[at] == tokens, classes[at], np.uint64(0)) << np.uint64(_HASH_BITS))
    return np.sort(tokens).astype(np.int64)


def _token_lists(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray], prefix: bool) -> DataFrame:
    """``doc_id, n, tokens`` per document with shingles: all in order, or those of which a similar set must share one."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def scan(batches):
        for batch in batches:
            rows, lists, sizes = [], [], []
            for row, text in enumerate(batch.column("text")):
                tokens = shingle_hashes(text.as_py())
                if len(tokens):
                    rows.append(row)
                    sizes.append(len(tokens))
                    ordered = _ordered(tokens, shared.value)
                    needed = -(-MIN_PERCENT * len(tokens) // 100)
                    lists.append(ordered[:len(tokens) - needed + 1] if prefix else ordered)
            offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            flat = np.concatenate(lists) if lists else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(offsets, flat)],
                ["doc_id", "n", "tokens"],
            )

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, n int, tokens array<long>")


def _enough(overlap: Column, both: Column) -> Column:
    """Whether an overlap makes sets similar that have ``both`` members together."""
    return overlap * (100 + MIN_PERCENT) >= both * MIN_PERCENT


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of documents with ``n_a, tokens_a, n_b, tokens_b``."""
    sides = [sets.toDF(k, f"n_{k}", f"tokens_{k}") for k in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b")


def _possible(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pairs whose overlap in the first fragment of the order leaves room for a large enough one in all."""
    last = F.least(F.element_at("tokens_a", -1), F.element_at("tokens_b", -1))
    beyond = lambda k: F.col(f"n_{k}") - F.size(F.filter(f"tokens_{k}", lambda t: t <= last))
    most = F.size(F.array_intersect("tokens_a", "tokens_b")) + F.least(beyond("a"), beyond("b"))
    return _with_sets(pairs, prefixes).where(_enough(most, F.col("n_a") + F.col("n_b"))).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose sets are similar: overlaps are counted per fragment and summed."""
    fragment = lambda tokens, f: F.filter(tokens, lambda t: F.least(F.shiftright(t, _FRAGMENT_BITS), F.lit(4)) == f)
    overlap = F.aggregate(
        F.transform(F.sequence(F.lit(0), F.lit(4)), lambda f: F.size(F.array_intersect(fragment("tokens_a", f), fragment("tokens_b", f)))),
        F.lit(0), lambda total, n: total + n,
    )
    return _with_sets(pairs, sets).where(_enough(overlap, F.col("n_a") + F.col("n_b"))).select("a", "b")


def _can_match(a: str, b: str) -> Column:
    """Whether two sets may be similar by their sizes and by how many of their shingles others have.

    The set whose prefix ends first counts: the other's prefix would hold whatever they share up to there.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    sizes = (n_a * 100 >= n_b * MIN_PERCENT) & (n_b * 100 >= n_a * MIN_PERCENT)
    first = F.when(F.col(f"{a}.last") <= F.col(f"{b}.last"), F.col(f"{a}.shareable")).otherwise(F.col(f"{b}.shareable"))
    return sizes & _enough(first, n_a + n_b)


def _can_start(a: str, b: str) -> Column:
    """Whether two sets may be similar if this shingle is the first that they share.

    Similar sets pass at the first one, so it is enough to pair them where this holds.
    """
    a_first = F.col(f"{a}.last") <= F.col(f"{b}.last")
    most_a = F.when(a_first, F.col(f"{a}.ahead")).otherwise(F.col(f"{a}.rest"))
    most_b = F.when(a_first, F.col(f"{b}.rest")).otherwise(F.col(f"{b}.ahead"))
    return _enough(F.least(most_a, most_b), F.col(f"{a}.n") + F.col(f"{b}.n"))


def _meetings(postings: DataFrame) -> DataFrame:
    """``token, doc``: documents at each shingle of their prefix that several have.

    ``doc`` has ``doc_id``, size ``n``, ``component`` (itself at first), ``last`` shingle of the prefix, and ``shareable``, the
    number of its shingles without those of the prefix that no other prefix has.  Of these, ``ahead`` counts the ones from
    this shingle on; ``rest`` counts all its shingles from this one on.
    """
    shared = postings.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("token")
    met = stored(postings.join(shared, "token"), "join-met")
    own = Window.partitionBy("doc_id")
    beyond = F.col("n") - F.col("prefix")
    doc = F.struct(
        "doc_id", "n", "last",
        (beyond + F.count(F.lit(1)).over(own)).cast("int").alias("shareable"),
        (beyond + F.row_number().over(own.orderBy(F.desc("place")))).alias("ahead"),
        (F.col("n") - F.col("place")).alias("rest"),
        F.col("doc_id").alias("component"),
    ).alias("doc")
    return stored(met.select("token", doc), "join-meetings")


def _pairs_with_hubs(meetings: DataFrame, rank: list[Column]) -> DataFrame:
    """Each document with the highest-ranking one that it meets at a shingle, unless both are in one component."""
    hubs = meetings.groupBy("token").agg(
        F.max_by("doc", F.struct(*rank)).alias("hub"),
        F.min("doc.component").alias("low"), F.max("doc.component").alias("high"),
    ).where("low <> high")
    met = meetings.join(hubs, "token").where((F.col("doc.component") != F.col("hub.component")) & _can_match("doc", "hub"))
    return met.select(F.col("doc.doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct()


def _remaining_pairs(meetings: DataFrame) -> DataFrame:
    """All pairs that meet at a shingle and lie in different components.

    At each shingle the documents outside its largest component are paired with all others, so
    members of one large component never meet each other.
    """
    parts = meetings.groupBy("token", "doc.component").agg(F.count(F.lit(1)).alias("members"))
    largest = parts.groupBy("token").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1")
    minor = meetings.join(largest, "token").where("doc.component <> largest").withColumnRenamed("doc", "other")
    met = minor.join(meetings, "token").where(
        (F.col("doc.component") != F.col("other.component"))
        & ((F.col("doc.component") == F.col("largest")) | (F.col("other.doc_id") < F.col("doc.doc_id")))
        & _can_match("other", "doc") & _can_start("other", "doc")
    )
    return met.select(F.col("other.doc_id").alias("a"), F.col("doc.doc_id").alias("b")).distinct()


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest id reachable over links.  Null and wordless texts have no
    shingles and stay alone; texts under five words are one shingle; equal texts are always linked.
    Rows that repeat an id count as one document, linked by any of its texts; rows without an id stay alone.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = stored(_shingle_sets(documents), "join-sets")
    frequent = _frequency_classes(scanned)
    own = scanned.where("tokens is null").select("doc_id", "n", "signature")
    firsts = own.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("first"))
    copies = stored(own.where("n > 0").join(firsts, "signature").where("doc_id <> first").select("doc_id", "first"), "join-copies")

    documents = documents.where("doc_id is not null")
    prefixes = stored(_token_lists(documents, frequent, prefix=True), "join-prefixes")
    different = prefixes.join(small_side(copies.select("doc_id")), "doc_id", "left_anti")
    ends = (F.size("tokens").alias("prefix"), F.element_at("tokens", -1).alias("last"))
    postings = different.select("doc_id", "n", *ends, F.posexplode("tokens").alias("place", "token"))
    meetings = _meetings(postings)

    links = copies.toDF("a", "b")
    # The original of a group of copies has the fewest shingles of its own; then the largest text is tried.
    central = [F.col("doc.shareable") / F.col("doc.n"), F.col("doc.n"), F.col("doc.doc_id")]
    for find in (partial(_pairs_with_hubs, rank=central), partial(_pairs_with_hubs, rank=central[1:]), _remaining_pairs):
        pairs = stored(_possible(find(meetings), prefixes), "join-pairs")
        needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "join-needed")
        texts = documents.join(small_side(needed), "doc_id", "left_semi")
        sets = stored(_token_lists(texts, frequent, prefix=False), "join-tokens")
        links = stored(links.union(_similar(pairs, sets)), "join-links")
        components = stored(connected_components(links).withColumnRenamed("node", "doc_id"), "join-components")
        known = meetings.join(small_side(components), F.col("doc.doc_id") == components["doc_id"], "left")
        component = F.coalesce(components["component"], "doc.component")
        meetings = known.select("token", F.col("doc").withField("component", component).alias("doc"))
    labelled = own.withColumnRenamed("n", "n_shingles").join(components, "doc_id", "left")
    return labelled.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components over the whole ``documents`` table."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every component (the smallest id), with all columns.

    Rows that share an id, or have none, are documents of their own here: one of several equal rows
    stays, and a text is not lost because another one with its id is a copy.
    """
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    shared = stored(shared.select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("is_shared")), "join-shared-ids")
    if shared.isEmpty():
        return without(docs, similar_documents(docs).where("doc_id <> component_id"))
    highest = F.lit(docs.agg(F.max("doc_id")).first()[0] or 0)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.join(small_side(shared), F.col("row.doc_id").eqNullSafe(F.col("shared_id")), "left")
    own_id = F.when(F.col("is_shared"), highest + 1 + F.monotonically_increasing_id()).otherwise(F.col("row.doc_id"))
    rows = stored(rows.select(own_id.cast("long").alias("doc_id"), F.col("row.text").alias("text"), "row"), "join-rows")
    return without(rows, similar_documents(rows).where("doc_id <> component_id")).select("row.*")
