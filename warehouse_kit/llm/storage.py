"""Intermediate tables in the shared folder, and joins with sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_kit.session import run_dir

#: Rows up to which a side of a join is sent to every executor.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read again.

    Later steps then start from files that outlive the executors instead of computing ``df`` anew.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """``documents`` whose ``doc_id`` is not in ``rejected``, with all their columns.

    The rejected ids are stored first, so texts are only shuffled if there are very many of them.
    """
    ids = stored(rejected.select("doc_id").where("doc_id is not null").distinct(), "rejected")
    return documents.join(small_side(ids), "doc_id", "left_anti").select(documents.columns)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of few narrow rows, marked for broadcast only if it has at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df
