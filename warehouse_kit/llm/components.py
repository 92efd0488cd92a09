"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges`` (two ``long`` columns); a component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then itself and its smaller neighbours.  Edges never multiply, and a node with
    very many neighbours only takes part in a minimum and a join.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    now, seen = stored(now, "components"), None
    while True:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        # A node without a smaller neighbour is the least itself and keeps its links.
        large = stored(large.where("u <> v").distinct(), "components")
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u")
        now = stored(
            small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(least.select("u", "least")).where("u <> v").distinct(),
            "components",
        )
        state = now.select(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct()
    )
