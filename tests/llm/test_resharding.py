"""Resharding: least bytes moved, near equal shards, gapless slots."""

from __future__ import annotations

import itertools
import zlib

from pyspark.sql import functions as F

from tests.llm.rows import documents, words
from warehouse_kit.llm import resharding


def test_flow_moves_the_fewest_bytes():
    for sizes, capacities in [([9, 1, 2], [4, 4, 4]), ([5, 5], [2, 3, 5]), ([3, 0, 9, 4], [8, 8]), ([7], [7]), ([0], [0])]:
        flow = resharding.minimum_cost_flow(sizes, capacities)
        assert [sum(f for (i, _), f in flow.items() if i == k) for k in range(len(sizes))] == sizes
        assert all(sum(f for (_, j), f in flow.items() if j == k) <= c for k, c in enumerate(capacities))
        stay = sum(min(a, b) for a, b in itertools.zip_longest(sizes, capacities, fillvalue=0))
        assert sum(f for (i, j), f in flow.items() if i != j) == sum(sizes) - stay


def test_shards_are_even_and_slots_gapless(spark):
    texts = [words(i, 1 + i * 7 % 60) for i in range(3000)] + ["ü" * 500, None, "", "same", "same"]
    df = documents(spark, texts).withColumn("shard", F.lit("own"))
    rows = resharding.reshard(df).collect()
    assert len(rows) == len(texts)
    by = {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        by.setdefault(r.shard, []).append(r)
    assert sorted(by) == list(range(24))
    assert all(sorted(r.slot for r in held) == list(range(len(held))) for held in by.values())
    sizes = [sum(r.size for r in held) for held in by.values()]
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 24
    assert sorted(rows) == sorted(resharding.reshard(df.repartition(5)).collect())


def test_rows_stay_where_the_shards_fit_already(spark):
    df = documents(spark, [f"text {i:04}" for i in range(240)]).withColumn("old_shard", F.col("doc_id") % 24)
    assert resharding.reshard(df).where("old_shard <> shard").count() == 0


def test_rewrites_only_affected_shards(spark, tmp_path):
    df = documents(spark, [f"text {i:04}" for i in range(60)]).withColumn(
        "old_shard", F.when(F.col("doc_id") < 20, 0).when(F.col("doc_id") < 50, 1).otherwise(2)
    )
    places = resharding.reshard(df, shards=3)
    path = str(tmp_path / "shards")
    assert resharding.rewrite_affected(places, path) == [1, 2]
    written = spark.read.parquet(path)
    assert {r.shard for r in written.select("shard").distinct().collect()} == {1, 2}
    assert written.count() == 40 and written.select("doc_id").distinct().count() == 40


def test_documents_move_with_their_texts(spark):
    texts = [words(i, 1 + i % 9) for i in range(300)] + [None, ""]
    df = documents(spark, texts)
    df = df.unionByName(df.where("doc_id % 3 = 0")).unionByName(df.where("doc_id % 3 = 0"))
    out = resharding.place_documents(spark, df, "")
    assert sorted(map(str, out.select(df.columns).collect())) == sorted(map(str, df.collect()))
    assert out.select("shard", "slot").distinct().count() == df.count()
    assert all("/shards-" in path for path in out.inputFiles())
    stay = df.withColumn("old_shard", F.when(F.col("doc_id") < 150, 0).otherwise(1))
    assert sorted(map(str, resharding.resharded(stay, 3).select(df.columns).collect())) == sorted(map(str, df.collect()))


def test_empty_table_and_repeated_rows(spark):
    assert resharding.reshard(documents(spark, [])).count() == 0
    twice = documents(spark, ["a b"] * 3).unionByName(documents(spark, ["a b"] * 3))
    assert resharding.reshard(twice).count() == 6
