"""Toxicity: held-out accuracy on made-up sentences, disguised insults, odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.rows import documents
from warehouse_kit.llm import toxicity

INSULTS = ["blorfus", "grimwit", "snarkel"]


def sentences(rng, n, toxic):
    parts = ["ka", "lo", "mi", "ren", "tas", "vu", "sel", "dor", "pin", "ga"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))
    out = []
    for _ in range(n):
        words = [word() for _ in range(rng.randint(8, 60))]
        for _ in range(rng.randint(1, 3) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        out.append(" ".join(words))
    return out


def test_tells_held_out_and_disguised_insults(spark):
    rng = random.Random(4)
    model = toxicity.fit_toxicity(sentences(rng, 200, True), sentences(rng, 600, False))
    toxic, clean = sentences(rng, 100, True), sentences(rng, 300, False)
    assert sum(model.score(t) >= toxicity.THRESHOLD for t in toxic) >= 95
    assert sum(model.score(t) >= toxicity.THRESHOLD for t in clean) <= 3
    disguised = [f"{clean[0]} gr*imwit {clean[1]} sn-arkel", f"b.lorfus ka lo b l o r f u s {clean[2]}"]
    assert all(model.score(t) >= toxicity.THRESHOLD for t in disguised)
    long = " ".join(clean) + " blorfus " + " ".join(clean) + " grimwit"
    odd = [None, "", " \n", "퟿\U0001f600", long, "a" * 100_000]
    scores = [r.score for r in toxicity.score_toxicity(documents(spark, odd), model).orderBy("doc_id").collect()]
    assert all(0 <= s < toxicity.THRESHOLD for k, s in enumerate(scores) if k != 4) and scores[4] >= toxicity.THRESHOLD


def test_training_takes_labelled_rows_of_its_fold_once(spark):
    docs = documents(spark, ["bad text", "bad text", "fine text", None, "", "other", "unlabelled"])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 0), (3, 1), (4, 0), (5, None)], "doc_id long, toxic int")
    assert toxicity.training_sample(docs, labels, F.lit(True)) == (["bad text"], ["fine text"])
    assert toxicity.training_sample(docs, labels, F.col("doc_id") > 1) == ([], ["fine text"])


def test_without_labels_nothing_is_toxic(spark):
    model = toxicity.fit_toxicity([], ["fine"])
    assert toxicity.score_toxicity(documents(spark, ["x", None]), model).where("score > 0.01").count() == 0
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0
