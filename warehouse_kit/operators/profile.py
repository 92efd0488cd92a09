"""Profiling and statistics of staged tables, each in one scan with map-side aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warehouse_kit.functions.text import is_blank


def drop_landed_twice(fact: DataFrame, keys=("src_file", "line_no"), copies_identical: bool = True) -> DataFrame:
    """Fact rows with lines of files landed twice counted once.

    Rows with the same file and line are whole copies, so a hash ``distinct``
    over the projected columns removes them (combined map-side before the
    shuffle); with ``copies_identical=False`` one row per key is kept instead.
    """
    return fact.distinct() if copies_identical else fact.dropDuplicates(list(keys))


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def quality_profile(df: DataFrame) -> DataFrame:
    """Per column: ordinal, name, rows, NULLs, blank strings and NaN values.

    All counts come from one global aggregation (partial per task, one row
    merged at the end); the single result row is then turned into one row per
    column with ``inline``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null_{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"_blank_{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_blank_{i}"))
        if _is_float(field.dataType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_nan_{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_nan_{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("ordinal"),
                F.lit(field.name).alias("column_name"),
                F.col("_rows").cast("bigint").alias("n_rows"),
                F.col(f"_null_{i}").cast("bigint").alias("n_null"),
                F.col(f"_blank_{i}").cast("bigint").alias("n_blank"),
                F.col(f"_nan_{i}").cast("bigint").alias("n_nan"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return one.select(F.inline(rows))


def column_stats(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: simple type name, exact rows and NULLs, approximate distinct count, longest string.

    Every value becomes ``(column ordinal, 64-bit hash of the value, length)``
    and one grouped aggregation keeps a HyperLogLog++ sketch (relative standard
    deviation ``rsd``) per column and task, so only one small sketch per column
    and task is shuffled.  Hashing avoids formatting values as text; NaN counts
    as one value and -0.0 as 0.0.
    """
    fields = df.schema.fields

    def entry(i: int, f: T.StructField) -> F.Column:
        c = F.col(f"`{f.name}`")
        if _is_float(f.dataType):
            c = F.when(c == 0.0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        length = F.char_length(c) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")
        return F.struct(
            F.lit(i).alias("i"),
            F.col(f"`{f.name}`").isNull().alias("is_null"),
            F.when(c.isNotNull(), F.xxhash64(c)).alias("h"),
            length.alias("len"),
        )

    long = df.select(F.explode(F.array(*[entry(i, f) for i, f in enumerate(fields)])).alias("_p")).select("_p.*")
    per_col = long.groupBy("i").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_null").alias("n_null"),
        F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_distinct"),
        F.max("len").cast("int").alias("max_length"),
    )
    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "i int, column_name string, data_type string",
    )
    zero = F.lit(0).cast("bigint")
    return meta.join(per_col, "i", "left").orderBy("i").select(
        "column_name",
        "data_type",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_null", zero).alias("n_null"),
        F.coalesce("approx_distinct", zero).alias("approx_distinct"),
        "max_length",
    )


def exact_money(c) -> F.Column:
    """Amount as an exact decimal(28,2); NULL for NULL and NaN (summed to decimal(38,2))."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull() & ~F.isnan(c), c.cast("decimal(28,2)"))
