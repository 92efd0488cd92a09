"""Type inference over text values, in one distributed aggregation.

Each value is tested against the candidate types with ``try_cast``; a column's
type is the narrowest candidate every non-null value fits, and the common type
of several sources is the widest of theirs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate types from narrowest to widest; "string" always fits.
CANDIDATES = ["int", "bigint", "double", "boolean", "date", "timestamp", "string"]
_NUMERIC = ["int", "bigint", "double"]


# Cheap shape tests run before casts: a failed integer or number parse is costly.
_INTEGER_SHAPE = r"^\s*[+-]?\d+\s*$"
_NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?\s*$|^\s*[+-]?(NaN|Infinity|Inf)\s*$"


def _fits(value: Column, kind: str) -> Column:
    if kind in ("int", "bigint"):
        return value.rlike(_INTEGER_SHAPE) & value.try_cast(kind).isNotNull()
    if kind == "double":
        return value.rlike(_NUMBER_SHAPE) & value.try_cast(kind).isNotNull()
    if kind == "boolean":
        return F.lower(value).isin("true", "false")
    if kind == "date":
        return value.rlike(r"^\d{4}-\d{2}-\d{2}$") & value.try_cast("date").isNotNull()
    if kind == "timestamp":
        return value.try_cast("timestamp").isNotNull()
    return value.try_cast(kind).isNotNull()


def infer_types(values: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Per group of ``keys``: ``data_type``, the narrowest type all non-null values fit."""
    v = F.col(value_col)
    aggs = [F.bool_and(F.when(v.isNotNull(), _fits(v, k))).alias(f"_{k}") for k in CANDIDATES[:-1]]
    grouped = values.groupBy(*keys).agg(F.count(v).alias("_n"), *aggs)
    choice = F.when(F.col("_n") == 0, F.lit("string"))
    for k in CANDIDATES[:-1]:
        choice = choice.when(F.col(f"_{k}"), F.lit(k))
    return grouped.select(*keys, choice.otherwise(F.lit("string")).alias("data_type"))


def widest_type(types: Column) -> Column:
    """Common type of an array of inferred types: numeric types widen, other mixes become string."""
    distinct = F.array_distinct(types)
    all_numeric = F.forall(distinct, lambda t: t.isin(*_NUMERIC))
    widest_numeric = (
        F.when(F.array_contains(distinct, "double"), "double")
        .when(F.array_contains(distinct, "bigint"), "bigint")
        .otherwise("int")
    )
    return (
        F.when(F.size(distinct) == 1, F.get(distinct, 0))
        .when(all_numeric, widest_numeric)
        .otherwise("string")
    )
