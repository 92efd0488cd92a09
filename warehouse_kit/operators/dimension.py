"""Extending a line-of-business style dimension with keyed placeholder members.

A new fact code that the previous dimension version does not know gets the next
surrogate key and placeholder attributes ``Unmapped-<key>`` until someone maps
it.  Old members keep their keys; keys freed by removed members are never reused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_kit.functions.text import usable_code
from warehouse_kit.operators.keys import assign_dense_keys

# Output columns of the dimension, in table order.
DIMENSION_COLUMNS = [
    "l1_current_lob",
    "l2_current_lob",
    "l3_current_lob",
    "current_lob_cd_leaflabel",
    "lob_cd",
    "dim_pas_lob_leaflkp",
    "current_status_cd",
    "current_status_description",
    "begindt",
    "enddt",
    "iscurrent",
    "leaflkp",
]

# Descriptive attributes that a placeholder member fills with "Unmapped-<key>".
PLACEHOLDER_ATTRIBUTES = [
    "l1_current_lob",
    "l2_current_lob",
    "l3_current_lob",
    "current_lob_cd_leaflabel",
    "current_status_cd",
    "current_status_description",
]

# Codes whose new members get fixed attributes instead of placeholders.
DEFAULT_OVERRIDES = {
    "HOS": {
        "l1_current_lob": "Hospitality Access",
        "l2_current_lob": "Hospitality Access",
        "l3_current_lob": "Hospitality Access",
        "current_lob_cd_leaflabel": "Hospitality Access",
        "current_status_cd": "A",
        "current_status_description": "Active",
    }
}

# Validity of every member: the dimension is versioned as whole snapshots.
VALID_FROM = "1900-01-01"
VALID_TO = "2078-12-31"


def usable_fact_codes(fact: DataFrame, code: str = "lob_cd") -> DataFrame:
    """Distinct codes that are neither NULL nor blank after trimming spaces."""
    return fact.select(code).where(usable_code(F.col(code))).distinct()


def code_counts(
    fact: DataFrame,
    code: str = "lob_cd",
    file_col: str = "src_file",
    usable_only: bool = True,
) -> DataFrame:
    """Per code: fact rows (repeats included) and distinct files holding it.

    Aggregates ``(code, file)`` first, so a hot code is combined map-side and the
    second aggregation only sees one row per code and file.
    """
    rows = fact.select(code, file_col)
    if usable_only:
        rows = rows.where(usable_code(F.col(code)))
    per_file = rows.groupBy(code, file_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy(code).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.col(file_col)).cast("bigint").alias("n_files"),
    )


def unmapped_codes(codes: DataFrame, dim: DataFrame, code: str = "lob_cd") -> DataFrame:
    """Rows of ``codes`` whose code equals no dimension code exactly (anti join)."""
    return codes.join(dim.select(code).distinct(), on=code, how="left_anti")


def max_key(dim: DataFrame | None, key: str = "leaflkp") -> int:
    """Highest surrogate key of the dimension, 0 when it is empty or missing."""
    if dim is None:
        return 0
    value = dim.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def placeholder_members(
    keyed: DataFrame,
    code: str = "lob_cd",
    key: str = "leaflkp",
    overrides: Mapping[str, Mapping[str, str]] | None = None,
    attributes: Sequence[str] = PLACEHOLDER_ATTRIBUTES,
) -> DataFrame:
    """Attributes of new members: ``Unmapped-<key>`` unless the code has overrides."""
    overrides = DEFAULT_OVERRIDES if overrides is None else overrides
    placeholder = F.concat(F.lit("Unmapped-"), F.col(key).cast("string"))
    cols = {}
    for attr in attributes:
        expr = None
        for ov_code, values in overrides.items():
            if attr in values:
                cond = F.col(code) == F.lit(ov_code)
                expr = F.when(cond, F.lit(values[attr])) if expr is None else expr.when(cond, F.lit(values[attr]))
        cols[attr] = placeholder if expr is None else expr.otherwise(placeholder)
    cols["iscurrent"] = F.lit(1)
    return keyed.withColumns(cols)


def stamp_validity(df: DataFrame, key: str = "leaflkp", key_alias: str = "dim_pas_lob_leaflkp") -> DataFrame:
    """Copy the key to its alias and set validity from 1900-01-01 to 2078-12-31."""
    return df.withColumns(
        {
            key_alias: F.col(key).cast("bigint"),
            "begindt": F.lit(VALID_FROM).cast("date"),
            "enddt": F.lit(VALID_TO).cast("date"),
        }
    )


def extend_dimension(
    prev: DataFrame | None,
    fact: DataFrame,
    code: str = "lob_cd",
    key: str = "leaflkp",
    overrides: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Next dimension version: distinct previous members plus one keyed member per new code.

    New codes are usable fact codes equal to no previous code (case, spaces and
    Unicode form count).  With ``m`` the previous highest key (0 for a first
    load), they take ``m + 1, m + 2, ...`` in ascending code-point order.
    Rerunning on the output adds no member and changes no key.
    """
    codes = usable_fact_codes(fact, code)
    if prev is not None:
        codes = unmapped_codes(codes, prev, code)
    base = max_key(prev, key)
    keyed = assign_dense_keys(codes, code, key, base=base)
    new_rows = stamp_validity(placeholder_members(keyed, code, key, overrides), key).select(*DIMENSION_COLUMNS)
    if prev is None:
        return new_rows
    old_rows = (
        stamp_validity(prev.withColumns({key: F.col(key).cast("bigint"), "iscurrent": F.col("iscurrent").cast("int")}), key)
        .select(*DIMENSION_COLUMNS)
        .distinct()
    )
    return old_rows.unionByName(new_rows)


def attach_keys(fact: DataFrame, dim: DataFrame, code: str = "lob_cd", key: str = "leaflkp") -> DataFrame:
    """Every fact row with the key of the member whose code equals its code exactly.

    NULL and blank codes get a NULL key.  The dimension side is reduced to one
    key per code, so fact rows are never multiplied.
    """
    members = dim.where(usable_code(F.col(code))).groupBy(code).agg(F.min(key).alias(key))
    return fact.join(members, on=code, how="left").withColumn(
        key, F.when(usable_code(F.col(code)), F.col(key))
    )
