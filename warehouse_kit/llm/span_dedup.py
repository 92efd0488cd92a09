"""Removing passages that repeat across a corpus, by runs of consecutive sentences.

From every sentence on, and back from every sentence, consecutive sentences are put together until
they have enough words, and the run is hashed.  So each sentence of a repeated passage lies in a run
inside the passage, whatever surrounds it.  Runs with the same hash meet over the whole corpus;
the first one stays, and sentences that any other one covers are removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warehouse_kit.session import ship_package
from warehouse_kit.tables import read_table

#: Words a run of sentences has at least.  A single sentence of that length is a run as well.
RUN_WORDS = 20

_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|\Z)|[.!?]+|\n|\Z)\s*")


def sentences(text: str | None) -> list[str]:
    """The text cut after sentence ends and line breaks; joined again, the pieces are the text."""
    return [m[0] for m in _SENTENCE.finditer(text or "") if m[0]]


def sentence_runs(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, end, hash)`` of the shortest runs with enough words that start or end with each sentence.

    Ends are exclusive, and a run found from both sides is listed once.
    """
    words = [piece.lower().split() for piece in sentences(text)]
    hashes = [xxhash.xxh3_64_intdigest(" ".join(w)) for w in words]
    before = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    ends = np.searchsorted(before, before[:-1] + RUN_WORDS).tolist()
    starts = (np.searchsorted(before, before[1:] - RUN_WORDS, side="right") - 1).tolist()
    runs = {(start, end) for start, end in enumerate(ends) if end < len(before)}
    runs.update((start, end) for end, start in enumerate(starts, 1) if start >= 0)
    out = []
    for start, end in sorted(runs):
        run = [h for w, h in zip(words[start:end], hashes[start:end]) if w]
        out.append((start, end, xxhash.xxh3_64_intdigest(np.array(run, dtype=np.uint64).tobytes()) - (1 << 63)))
    return out


def _first_of_batch(doc: np.ndarray, version: np.ndarray, start: np.ndarray, end: np.ndarray, run: np.ndarray):
    """Order of runs, the start of what each covers if the batch's first of its kind stays, and which ones are that first."""
    order = np.lexsort((start, version, doc, run))
    doc, version, start, end, run = (x[order] for x in (doc, version, start, end, run))
    is_first = np.ones(len(run), dtype=bool)
    is_first[1:] = run[1:] != run[:-1]
    first = np.flatnonzero(is_first)[np.cumsum(is_first) - 1] if len(run) else order
    own = (doc == doc[first]) & (version == version[first]) & ~is_first
    return order, np.where(own, np.maximum(start, end[first]), start), is_first


def repeated_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, version, start, end``: sentences that a run covers which is not the first of its kind.

    The first run is the one with the smallest id and position.  ``version`` is a hash of the text, for
    ids that have several.  A run that overlaps the first one in its own text covers only what follows it.

    Runs that a task meets several times are settled there: only the first of them goes on to be compared with
    other tasks' runs, so a very common one does not gather in one place.
    """
    ship_package(documents.sparkSession)

    def scan(batches):
        for batch in batches:
            found = [sentence_runs(text.as_py()) for text in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(runs) for runs in found])
            flat = np.array([run for runs in found for run in runs], dtype=np.int64).reshape(-1, 3)
            doc = batch.column("doc_id").fill_null(-(1 << 63)).to_numpy()[rows]
            version = batch.column("version").to_numpy()[rows]
            order, start, is_first = _first_of_batch(doc, version, *flat.T)
            rows, end, run = rows[order], flat[order, 1], flat[order, 2]
            # Settled runs keep no key of their own; theirs only spreads them.
            run = np.where(is_first, run, run + (version[order] ^ (start << 20)))
            some = np.flatnonzero(start < end)
            taken = pa.array(rows[some])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(taken), batch.column("version").take(taken),
                    pa.array(start[some].astype(np.int32)), pa.array(end[some].astype(np.int32)),
                    pa.array(run[some]), pa.array(~is_first[some]),
                ],
                ["doc_id", "version", "start", "end", "run", "settled"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("string"))
    runs = texts.mapInArrow(scan, "doc_id long, version long, start int, end int, run long, settled boolean")
    place = F.struct("doc_id", "version", "start", "end")
    first = F.min(F.when(~F.col("settled"), place)).over(Window.partitionBy("run"))
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    start = F.when(own & ~F.col("settled"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    return runs.withColumn("first", first).where(F.col("settled") | (place != F.col("first"))).select(
        "doc_id", "version", start.alias("start"), "end"
    ).where("start < end")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``text`` without repeated passages, ``n_sentences`` and ``removed`` sentence numbers.

    Null texts stay null and empty ones empty.  Exact copies of a document that has
    enough words lose all text; rows that repeat an id with the same text count as one document.
    """
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1))))
    cuts = repeated_runs(documents).groupBy("doc_id", "version").agg(covered.alias("covered"))

    def cut(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, covered in zip(batch.column("text"), batch.column("covered")):
                text, gone = text.as_py(), sorted(covered.as_py() or [])
                pieces, drop = sentences(text), set(gone)
                texts.append("".join(p for k, p in enumerate(pieces) if k not in drop) if drop else text)
                counts.append(len(pieces))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int32()), pa.array(removed, pa.list_(pa.int32()))],
                ["doc_id", "text", "n_sentences", "removed"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("string"))
    same = texts["doc_id"].eqNullSafe(cuts["doc_id"]) & (texts["version"] == cuts["version"])
    joined = texts.join(cuts, same, "left").select(texts["doc_id"], "text", "covered")
    return joined.mapInArrow(cut, "doc_id long, text string, n_sentences int, removed array<int>")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without passages that an earlier document has."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).withColumn("n_removed", F.size("removed"))
