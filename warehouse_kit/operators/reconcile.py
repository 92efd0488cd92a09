"""Comparing two datasets: schemas by name or field, and values row by row.

Rows pair by key (each side's repeats of a key numbered in value order, so
repeats pair by occurrence) or by stored row position.  The aligned table has,
per shared column, both values and an equality flag; the reports (summary,
per-column counts, samples, changed keys) are single aggregations over it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warehouse_kit.operators.keys import number_within_groups
from warehouse_kit.session import file_path

BOTH, LEFT_ONLY, RIGHT_ONLY = "both", "left_only", "right_only"


# ---------------------------------------------------------------- schemas


def diff_columns(left_schema: DataFrame, right_schema: DataFrame, by: str = "fields") -> DataFrame:
    """Columns on one side only: ``(side, ordinal, name[, type])``.

    ``left_schema`` and ``right_schema`` are rows of ``(ordinal, name, type)``.
    With ``by="fields"`` a column is its name plus full type (a retyped column
    shows on both sides); with ``by="names"`` only names count.  Names compare
    case-sensitively; order, nullability and metadata are ignored.
    """
    keys = ["name", "type"] if by == "fields" else ["name"]
    cols = ["ordinal", "name", "type"] if by == "fields" else ["ordinal", "name"]
    left = left_schema.select(*cols).distinct()
    right = right_schema.select(*cols).distinct()
    lo = left.join(right.select(*keys), on=keys, how="left_anti").select(F.lit(LEFT_ONLY).alias("side"), *cols)
    ro = right.join(left.select(*keys), on=keys, how="left_anti").select(F.lit(RIGHT_ONLY).alias("side"), *cols)
    return lo.unionByName(ro)


# ---------------------------------------------------------------- alignment


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _nan_to_null(c: str, dt: T.DataType) -> Column:
    col = F.col(f"`{c}`")
    return (F.when(~F.isnan(col), col) if _is_float(dt) else col).alias(c)


def values_equal(left: Column, right: Column, numeric: bool, abs_tol: float, rel_tol: float) -> Column:
    """Both NULL, or equal; numbers within ``abs_tol + rel_tol * |right|`` when a tolerance is set."""
    if numeric and (abs_tol or rel_tol):
        close = F.abs(left - right) <= F.lit(abs_tol) + F.lit(rel_tol) * F.abs(right)
        return F.when(left.isNull() & right.isNull(), True).when(left.isNull() | right.isNull(), False).otherwise(close)
    return left.eqNullSafe(right)


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Columns present on both sides, in left order."""
    right_names = set(right.columns)
    return [c for c in left.columns if c in right_names]


def align_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | None = None,
    abs_tol: float = 0.0,
    rel_tol: float = 0.0,
    position_col: str = "position",
) -> DataFrame:
    """Pair rows and flag, per shared column, whether the paired values are equal.

    With ``keys``, rows pair on the keys plus ``occurrence``: each side's rows
    of one key numbered 1, 2, ... in ascending order of the shared non-key
    columns (NULL first).  Without keys both inputs must carry ``position_col``
    (see :func:`with_row_position`) and rows pair on it.  NaN counts as NULL.

    Output: the pairing columns, ``status`` (both, left_only, right_only), and
    for every shared column ``<c>_left``, ``<c>_right`` and ``<c>_eq`` (NULL
    for unpaired rows).
    """
    shared = shared_columns(left, right)
    if keys:
        pair_on = list(keys) + ["occurrence"]
        compared = [c for c in shared if c not in keys]
    else:
        pair_on = [position_col]
        compared = [c for c in shared if c != position_col]
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}

    def prepare(df: DataFrame, types, side: str) -> DataFrame:
        base = df.select(*[F.col(f"`{k}`") for k in (keys or [position_col])], *[_nan_to_null(c, types[c]) for c in compared])
        if keys:
            order = [F.col(f"`{c}`").asc_nulls_first() for c in compared]
            base = number_within_groups(base, list(keys), order, "occurrence", base=1)
        renamed = [F.col(f"`{c}`").alias(f"{c}_{side}") for c in compared]
        return base.select(*pair_on, *renamed, F.lit(True).alias(f"_{side}"))

    lside = prepare(left, ltypes, "left")
    rside = prepare(right, rtypes, "right")
    joined = lside.join(rside, on=pair_on, how="full_outer")
    both = F.col("_left").isNotNull() & F.col("_right").isNotNull()
    status = F.when(both, BOTH).when(F.col("_left").isNotNull(), LEFT_ONLY).otherwise(RIGHT_ONLY)
    eq_cols = []
    for c in compared:
        numeric = _is_numeric(ltypes[c]) and _is_numeric(rtypes[c])
        eq = values_equal(F.col(f"`{c}_left`"), F.col(f"`{c}_right`"), numeric, abs_tol, rel_tol)
        eq_cols.append(F.when(both, eq).alias(f"{c}_eq"))
    key_eq = []
    if keys:
        for k in keys:
            key_eq += [F.col(f"`{k}`").alias(f"{k}_left"), F.col(f"`{k}`").alias(f"{k}_right"), F.when(both, F.lit(True)).alias(f"{k}_eq")]
    value_cols = [F.col(f"`{c}_{s}`") for c in compared for s in ("left", "right")]
    return joined.select(*pair_on, status.alias("status"), *key_eq, *value_cols, *eq_cols)


def with_row_position(spark: SparkSession, path: str, position_col: str = "position") -> DataFrame:
    """Rows of a Parquet dataset with their 0-based position in stored order.

    Files are taken in path order and rows in file order (``_metadata.row_index``);
    a file's offset is the row count of the files before it, read from the
    file footers (no data scan).  Only that small per-file table is combined
    globally.
    """
    from warehouse_kit.sources.parquet_meta import footers

    df = spark.read.parquet(path)
    data_cols = [F.col(f"`{c}`") for c in df.columns]
    located = df.select(*data_cols, file_path().alias("_file"), F.col("_metadata.row_index").alias("_ri"))
    counts = footers(spark, {"data": path}).select(F.col("file").alias("_file"), F.col("n_rows").alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return located.join(offsets, "_file").select(
        *data_cols, (F.col("_offset") + F.col("_ri")).cast("bigint").alias(position_col)
    )


def compared_columns(aligned: DataFrame) -> list[str]:
    return [c[: -len("_eq")] for c in aligned.columns if c.endswith("_eq")]


def summary(aligned: DataFrame, columns_equal: bool, n_equal: int = 0) -> DataFrame:
    """Counts of paired and unpaired rows and unequal pairs, with a match verdict.

    ``n_equal`` pairs of equal rows that were left out of ``aligned`` are added.
    """
    cols = compared_columns(aligned)
    all_equal = F.lit(True)
    for c in cols:
        all_equal = all_equal & F.col(f"`{c}_eq`")
    status = F.col("status")
    agg = aligned.agg(
        (F.count_if(status != RIGHT_ONLY) + n_equal).alias("n_left"),
        (F.count_if(status != LEFT_ONLY) + n_equal).alias("n_right"),
        (F.count_if(status == BOTH) + n_equal).alias("n_both"),
        F.count_if(status == LEFT_ONLY).alias("n_left_only"),
        F.count_if(status == RIGHT_ONLY).alias("n_right_only"),
        F.count_if((status == BOTH) & ~all_equal).alias("n_unequal"),
    )
    return agg.withColumns(
        {
            "columns_equal": F.lit(columns_equal),
            "matches": F.lit(columns_equal)
            & (F.col("n_left_only") == 0)
            & (F.col("n_right_only") == 0)
            & (F.col("n_unequal") == 0),
        }
    )


def column_report(aligned: DataFrame, left: DataFrame, right: DataFrame, numbers: Collection[str] = ()) -> DataFrame:
    """Per shared column: both types, unequal pairs, largest numeric difference, one-sided NULLs.

    ``numbers`` are numeric columns with a value in equal pairs that were left out of ``aligned``.
    """
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    both = F.col("status") == BOTH
    cols = compared_columns(aligned)
    aggs = []
    for i, c in enumerate(cols):
        lv, rv, eq = F.col(f"`{c}_left`"), F.col(f"`{c}_right`"), F.col(f"`{c}_eq`")
        aggs.append(F.count_if(both & ~eq).alias(f"_u{i}"))
        if _is_numeric(ltypes[c]) and _is_numeric(rtypes[c]):
            diff = F.when(both & lv.isNotNull() & rv.isNotNull(), F.abs(lv.cast("double") - rv.cast("double")))
            least = F.lit(0.0 if c in numbers else None).cast("double")
            aggs.append(F.greatest(F.max(diff), least).alias(f"_d{i}"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"_d{i}"))
        aggs.append(F.count_if(both & (lv.isNull() != rv.isNull())).alias(f"_n{i}"))
    one = aligned.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(ltypes[c].simpleString()).alias("left_type"),
                F.lit(rtypes[c].simpleString()).alias("right_type"),
                F.col(f"_u{i}").cast("bigint").alias("n_unequal"),
                F.col(f"_d{i}").cast("double").alias("max_abs_diff"),
                F.col(f"_n{i}").cast("bigint").alias("n_null_diff"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.inline(rows))


def samples(aligned: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """Up to ``n`` unequal pairs per column and ``n`` rows per one-sided kind, smallest keys first.

    Values are shown as text.  The per-kind limit is applied before the
    shuffle, so each task sends at most ``n`` rows per kind.
    """
    cols = compared_columns(aligned)
    both = F.col("status") == BOTH
    kinds = [
        F.when(both & ~F.col(f"`{c}_eq`"), F.struct(
            F.lit(c).alias("kind"),
            F.col(f"`{c}_left`").cast("string").alias("left_value"),
            F.col(f"`{c}_right`").cast("string").alias("right_value"),
        ))
        for c in cols
    ]
    one_sided = F.when(~both, F.struct(
        F.col("status").alias("kind"), F.lit(None).cast("string").alias("left_value"), F.lit(None).cast("string").alias("right_value")
    ))
    pair_cols = list(keys) + ["occurrence"]
    exploded = aligned.select(*pair_cols, F.explode(F.filter(F.array(*kinds, one_sided), lambda x: x.isNotNull())).alias("_k"))
    order = Window.partitionBy("_k.kind").orderBy(*[F.col(c) for c in pair_cols])
    return (
        exploded.withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") <= n)
        .select(F.col("_k.kind").alias("kind"), *pair_cols, "_k.left_value", "_k.right_value")
    )


def changed_keys(
    left: DataFrame, right: DataFrame, key: str, value_col: str, abs_tol: float = 0.0, rel_tol: float = 0.0
) -> DataFrame:
    """Keys added, removed, changed (one row each side, some shared column unequal) or ambiguous.

    Each side is first reduced to one row per key, so the join never multiplies rows.
    """
    shared = [c for c in shared_columns(left, right) if c != key]
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}

    def per_key(df: DataFrame, types, side: str) -> DataFrame:
        vals = F.struct(*[_nan_to_null(c, types[c]) for c in shared])
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(f"_n_{side}"), F.any_value(vals).alias(f"_v_{side}"))

    joined = per_key(left, ltypes, "l").join(per_key(right, rtypes, "r"), on=key, how="full_outer")
    unequal = F.lit(False)
    for c in shared:
        numeric = _is_numeric(ltypes[c]) and _is_numeric(rtypes[c])
        unequal = unequal | ~values_equal(F.col(f"_v_l.`{c}`"), F.col(f"_v_r.`{c}`"), numeric, abs_tol, rel_tol)
    nl, nr = F.col("_n_l"), F.col("_n_r")
    change = (
        F.when(nl.isNull(), "added")
        .when(nr.isNull(), "removed")
        .when((nl > 1) | (nr > 1), "ambiguous")
        .when(unequal, "changed")
    )
    return joined.select(
        key,
        change.alias("change_type"),
        F.when(nl == 1, F.col(f"_v_l.`{value_col}`")).cast("double").alias(f"old_{value_col}"),
        F.when(nr == 1, F.col(f"_v_r.`{value_col}`")).cast("double").alias(f"new_{value_col}"),
    ).where(F.col("change_type").isNotNull())
