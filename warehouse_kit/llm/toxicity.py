"""Toxicity scores from a support vector machine over a gap-tolerant string kernel.

The machine learns from labelled documents which words insult.  Words of a bounded sample are the
training strings; the most telling ones and some harmless ones are the Nyström landmarks of the
kernel space (see :mod:`warehouse_kit.llm.string_kernel`).  A document's score follows from its two
most toxic words, wherever in the text they stand, so long documents are not diluted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.llm import string_kernel
from warehouse_kit.llm.storage import without
from warehouse_kit.session import ship_package
from warehouse_kit.tables import read_table

#: Bounds of the training sample: documents of each class, and the length up to which they are taken.
SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARS = 8000
#: Score from which a document counts as toxic.
THRESHOLD = 0.7

#: Log-likelihood ratio from which a word counts as typical of toxic texts (about one in 10,000 by chance).
SIGNIFICANT = 15.0

_EDGES = re.compile(r"^\W+|\W+$")


@dataclass
class ToxicityModel:
    """Weights of the kernel's subsequences, and of a document's two highest word scores (constant last)."""

    subsequences: np.ndarray
    document: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability (0 to 1) that ``text`` is toxic; a null text scores like an empty one."""
        z = float(_top_scores(self.subsequences, text) @ self.document[:-1] + self.document[-1])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _top_scores(weights: np.ndarray, text: str | None) -> np.ndarray:
    scores = string_kernel.word_scores(weights, string_kernel.normalized(text or ""))
    return np.sort(np.partition(np.append(scores, [-1.0, -1.0]), -2)[-2:])


def _contexts(texts: list[str]) -> dict[str, set[str]]:
    """Words before each word.  Their number counts a word's independent uses: copies add none."""
    found: dict[str, set[str]] = defaultdict(set)
    for text in texts:
        words = string_kernel.normalized(text).split()
        for before, word in zip(["", *words], words):
            found[_EDGES.sub("", word)].add(before)
    found.pop("", None)
    return found


def _surprise(toxic: int, clean: int, share: float) -> float:
    """Log-likelihood ratio of a word's uses in toxic texts, which hold ``share`` of the sample.

    0 unless the word is used at least twice as often as texts in general are toxic and mostly in toxic texts.
    """
    total = toxic + clean
    if toxic <= max(2 * share, 0.5) * total:
        return 0.0
    rest = clean * np.log(clean / (total * (1 - share))) if clean else 0.0
    return float(2 * (toxic * np.log(toxic / (total * share)) + rest))


def _fit_words(toxic: list[str], clean: list[str], rounds: int = 4) -> np.ndarray:
    """Kernel machine that tells words typical of toxic texts from all others."""
    in_toxic, in_clean = _contexts(toxic), _contexts(clean)
    share = sum(map(len, toxic)) / max(sum(map(len, toxic + clean)), 1)
    odds = {w: _surprise(len(c), len(in_clean.get(w, ())), share) for w, c in in_toxic.items()}
    telling = [w for w in sorted(odds, key=lambda w: (-odds[w], w))[:400] if odds[w] >= SIGNIFICANT]
    usual = sorted(in_clean, key=lambda w: (-len(in_clean[w]), w))
    harmless = usual[:300] + usual[300::max(1, len(usual) // 4000)]
    if not telling or not harmless:
        return np.zeros(string_kernel.FEATURES, dtype=np.float32)
    words, landmarks = telling + harmless, telling[:160] + harmless[:50] + harmless[-50:]
    weigh = [odds[w] for w in telling] + [1.0] * len(harmless)
    known = set(words)
    for _ in range(rounds):
        labels = np.where(np.arange(len(words)) < len(telling), 1.0, -1.0)
        weights = string_kernel.fit_kernel_machine(landmarks, words, labels, np.array(weigh))
        # The harmless words that look most toxic now take part in the next round.
        candidates = [w for w in usual if w not in known]
        scores = string_kernel.word_scores(weights, " ".join(candidates)) if candidates else np.zeros(0)
        hard = [candidates[i] for i in np.argsort(-scores[:len(candidates)], kind="stable")[:500]]
        known.update(hard)
        words, weigh, landmarks = words + hard, weigh + [1.0] * len(hard), landmarks + hard[:30]
    return weights


def _fit_document(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, constant last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([1e-1] * (len(w) - 1) + [1e-6])
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def fit_toxicity(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Train on labelled texts; one third of them fits how word scores become a document's score.

    Without texts of both classes every document scores 0.
    """
    if not toxic or not clean:
        return ToxicityModel(np.zeros(string_kernel.FEATURES, dtype=np.float32), np.array([0.0, 0.0, -30.0]))
    fits = lambda texts: [t for i, t in enumerate(texts) if i % 3 or len(texts) < 3]
    held = lambda texts: texts[::3]
    weights = _fit_words(fits(toxic), fits(clean))
    x = np.array([_top_scores(weights, t) for t in held(toxic) + held(clean)])
    y = np.array([1.0] * len(held(toxic)) + [0.0] * len(held(clean)))
    return ToxicityModel(weights, _fit_document(x, y))


def training_sample(documents: DataFrame, labels: DataFrame, usable: Column) -> tuple[list[str], list[str]]:
    """Toxic and clean texts of at most ``SAMPLE_DOCUMENTS`` labelled documents each.

    Takes labelled rows where ``usable`` holds, each text once and in the order of its hash, with
    texts of up to ``SAMPLE_CHARS`` characters.
    """
    marked = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS))
    hashed = texts.select("doc_id", F.xxhash64("text").alias("hash")).join(marked, "doc_id")
    once = hashed.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    picked = [
        once.where(kind).orderBy("hash").limit(SAMPLE_DOCUMENTS)
        for kind in (F.col("toxic") == 1, F.col("toxic") != 1)
    ]
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("hash", "text", "toxic")
    rows = sorted({(r.hash, r.text, r.toxic) for r in sample.collect()})
    return [t for _, t, x in rows if x == 1], [t for _, t, x in rows if x != 1]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (double, 0 to 1) of every document, from its whole text.

    Repeated rows are each scored; null and empty texts get the lowest evidence there is.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double"
    )


def held_out() -> Column:
    """Whether a document is never trained on: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_tables(spark: SparkSession, tables_dir: str, documents: DataFrame) -> ToxicityModel:
    """Model from the ``labels`` table and the texts of ``documents``, held-out documents aside."""
    return fit_toxicity(*training_sample(documents, read_table(spark, tables_dir, "labels"), ~held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.7)."""
    documents = read_table(spark, tables_dir, "documents")
    scores = score_toxicity(documents, train_on_tables(spark, tables_dir, documents))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not count as toxic, with all their columns."""
    model = train_on_tables(spark, tables_dir, docs)
    return without(docs, score_toxicity(docs, model).where(F.col("score") >= THRESHOLD))
