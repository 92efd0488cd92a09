"""Corpus preparation end to end: each stage works on the documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_kit.llm import decontamination, mixing, ngram_join, resharding, toxicity
from warehouse_kit.session import run_dir
from warehouse_kit.tables import read_table

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near duplicates", ngram_join.keep_one_of_each),
    ("benchmark decontamination", decontamination.drop_contaminated),
    ("mixing", mixing.mixed_documents),
    ("sharding", resharding.place_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
