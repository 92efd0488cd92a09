"""Finding the parts in which two versions of a dataset differ, before any row is aligned.

Rows are dealt to slices by their key.  Each side is reduced to one checksum per slice, which does not
depend on the order of rows.  Only rows of slices whose checksums differ need to be shuffled and compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warehouse_kit.session import stored_once

#: Rows of a slice on average.
SLICE_ROWS = 64
#: Differing slices up to which their rows are picked out.  Beyond it there is little left to save.
MAX_SLICES = 1_000_000


@dataclass
class Differences:
    """Rows of both sides that may differ, and what is known of all others: they have an equal partner."""

    left: DataFrame
    right: DataFrame
    n_equal: int = 0
    numbers: frozenset[str] = frozenset()  # numeric columns with a value in some equal row


def _common_type(df: DataFrame, left: T.DataType, right: T.DataType) -> T.DataType | None:
    """Type in which values of both types are compared; None if it is not plainly the same value in both."""
    if left == right:
        return left
    if isinstance(left, T.NumericType) and isinstance(right, T.NumericType):
        return df.sparkSession.range(0).select(F.coalesce(F.lit(None).cast(left), F.lit(None).cast(right)).alias("c")).schema["c"].dataType
    return None


def _value(name: str, source: T.DataType, common: T.DataType) -> Column:
    """The column as it is compared: NaN counts as NULL."""
    column = F.col(f"`{name}`")
    return (F.when(~F.isnan(column), column) if isinstance(source, (T.DoubleType, T.FloatType)) else column).cast(common)


def differing_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int = SLICE_ROWS) -> Differences:
    """Rows of both sides without the slices of ``keys`` that are equal in all shared columns."""
    everything = Differences(left, right)
    shared = [c for c in left.columns if c in set(right.columns)]
    common = {c: _common_type(left, left.schema[c].dataType, right.schema[c].dataType) for c in shared}
    if None in common.values():
        return everything
    n_slices = max(left.count(), right.count()) // slice_rows + 1
    numeric = [c for c in shared if isinstance(common[c], T.NumericType)]

    def part(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*[_value(k, df.schema[k].dataType, common[k]) for k in keys]), F.lit(n_slices))

    def checksums(df: DataFrame) -> DataFrame:
        values = {c: _value(c, df.schema[c].dataType, common[c]) for c in shared}
        # A hash skips nulls, so each value is told apart from a missing one.
        row = F.xxhash64(*[x for value in values.values() for x in (value.isNull(), value)])
        return df.groupBy(part(df).alias("slice")).agg(F.struct(
            F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(38,0)")).alias("sum"),
            F.array(*[F.max(values[c].isNotNull()) for c in numeric]).alias("numbers"),
        ).alias("of"))

    sides = checksums(left).join(checksums(right).withColumnRenamed("of", "other"), "slice", "full_outer")
    slices = stored_once(sides.select("slice", F.col("of").eqNullSafe(F.col("other")).alias("equal"), "of"), "slice-checksums")
    equal = F.col("equal")
    known = slices.agg(
        F.count_if(~equal).alias("differing"), F.coalesce(F.sum(F.when(equal, F.col("of.n"))), F.lit(0)).alias("n"),
        *[F.max(F.when(equal, F.get("of.numbers", F.lit(k)))).alias(f"has_{k}") for k in range(len(numeric))],
    ).first()
    if known["differing"] > MAX_SLICES:
        return everything
    differing = F.broadcast(slices.where(~equal).select("slice"))
    rows = [df.withColumn("slice", part(df)).join(differing, "slice", "left_semi").select(*[F.col(f"`{c}`") for c in df.columns]) for df in (left, right)]
    return Differences(*rows, known["n"], frozenset(c for k, c in enumerate(numeric) if known[f"has_{k}"]))
