"""Numbering rows without a single-partition window: dense keys and numbers within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.session import shared_dir, stored_once

#: Rows of a group that one task numbers at most.
LARGE_GROUP = 100_000
#: Different hashes of groups, by which rows are counted to find large groups.
HASHES = 100_000


def assign_dense_keys(
    values: DataFrame,
    order_col: str,
    key_col: str,
    base: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``values`` ``base + 1, base + 2, ...`` in ascending ``order_col``.

    ``values`` must hold each ``order_col`` value once.  The rows are
    range-partitioned on ``order_col`` and checkpointed, so the sampled range
    boundaries cannot move on a recomputation; each partition is numbered on its
    own and shifted by the row count of the partitions before it.  Only the
    per-partition counts (one row per partition) are combined globally, so the
    result is the same whatever the partitioning, and no task holds all rows.
    """
    spark = values.sparkSession
    shared_dir(spark)
    # Without a given count adaptive execution sizes the range partitions; it
    # only merges neighbouring ranges, so partition order stays value order.
    by_range = F.col(order_col)
    ranged = values.repartitionByRange(num_partitions, by_range) if num_partitions else values.repartitionByRange(by_range)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy(F.col(order_col))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(
            key_col,
            (F.lit(base) + F.col("_offset") + F.row_number().over(within)).cast("bigint"),
        )
        .drop("_part", "_offset")
    )


def number_within_groups(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    out_col: str,
    base: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """``row_number`` within ``groups`` in ``order``, starting at ``base``, with no large group held by one task.

    Rows are first counted by a hash of their group, which takes little memory however many groups there are.
    Where a hash has up to :data:`LARGE_GROUP` rows, they are shuffled once, by group; only the others can be
    of a large group and are spread over tasks (``num_partitions``, if given).
    """
    shared_dir(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*groups), F.lit(HASHES))
    counted = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    large = stored_once(counted.where(F.col("_n") > LARGE_GROUP).select("_bucket"), "large-groups")
    number = (F.row_number().over(Window.partitionBy(*groups).orderBy(*order)) + (base - 1)).cast("int").alias(out_col)
    if large.isEmpty():
        return df.select("*", number)
    same = bucket == F.col("_bucket")
    spread = _number_across_tasks(df.join(large, same, "left_semi"), groups, order, out_col, base, num_partitions)
    return df.join(large, same, "left_anti").select("*", number).union(spread)


def _number_across_tasks(
    df: DataFrame, groups: list[str], order: list[Column], out_col: str, base: int, num_partitions: int | None
) -> DataFrame:
    """Numbers as in :func:`number_within_groups`, for groups that are too large for one task.

    Rows are range-partitioned on group and order, so a large group spans several partitions.
    They are numbered within group and partition, and groups that span partitions add the rows
    they have in earlier ones.
    """
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(num_partitions, *sort_cols) if num_partitions else df.repartitionByRange(*sort_cols)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    spanning = counts.groupBy(*groups).agg(F.collect_list(F.struct("_part", "_n")).alias("_parts")).where(F.size("_parts") > 1)
    earlier = F.expr("aggregate(filter(_parts, p -> p._part < _at._part), 0L, (n, p) -> n + p._n)")
    offsets = spanning.select(*groups, "_parts", F.explode("_parts").alias("_at")).select(
        *(F.col(g).alias(f"_group_{k}") for k, g in enumerate(groups)), F.col("_at._part").alias("_in"), earlier.alias("_before")
    )
    same = F.col("_part") == F.col("_in")
    for k, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{k}"))
    within = Window.partitionBy("_part", *groups).orderBy(*order)
    numbered = ranged.withColumn("_number", F.row_number().over(within) + (base - 1))
    number = (F.col("_number") + F.coalesce("_before", F.lit(0))).cast("int").alias(out_col)
    return numbered.join(offsets, same, "left").select(*df.columns, number)
