"""Mixing sources: word counts, targets and what the mix takes, against plain Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, words
from warehouse_kit.llm import mixing


def expected_targets(sizes: dict) -> dict:
    """Share by weight; hand on what exceeds three times a source until none does."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s])
    names += [None] if None in sizes else []
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_word_count_splits_on_ascii_white_space_only(spark):
    texts = [None, "", " \t\n", "a", " a b  c\x0bd\x1ce ", "é　ü x", "x" * 100_000 + " y"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text")))
    assert [r[0] for r in df.collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_mix_meets_targets_and_repeats_itself(spark):
    sources = ["b", "a", "z", None, "b", "", "\U0001f600", "b", "b"]
    df = documents(spark, [words(i, 5 + i % 7) for i in range(900)] + [None, "", "lone"], sources)
    rows = mixing.mix_sources(df).collect()
    assert len(rows) == 903
    names = {r.doc_id: r.source for r in df.collect()}
    sizes: dict = {}
    for r in rows:
        sizes[names[r.doc_id]] = sizes.get(names[r.doc_id], 0) + r.size
    targets = expected_targets(sizes)
    for source, target in targets.items():
        own = [r for r in rows if names[r.doc_id] == source]
        assert own[0].target == pytest.approx(target)
        assert {r.source_size for r in own} == {sizes[source]}
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own) / 2 + 1e-6
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(df.repartition(7)).collect())


def test_small_sources_stop_at_three_epochs(spark):
    df = documents(spark, [words(0, 1000), "one two"], ["big", "small"])
    taken = {r.doc_id: (r.taken, r.target) for r in mixing.mix_sources(df).collect()}
    assert taken[1] == (6, 6.0)
    assert taken[0][1] == pytest.approx(996.0)


def test_empty_and_wordless_tables(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    assert [r.taken for r in mixing.mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]


def test_mixed_documents_keep_their_columns(spark):
    df = documents(spark, ["a b c", "d e f"] * 40, ["p", "q"]).withColumn("copies", F.lit("own"))
    out = mixing.mixed_documents(spark, df, "")
    assert out.columns == df.columns
    taken = {r.doc_id: r.copies for r in mixing.mix_sources(df).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == taken
