"""Loose matching of dirty codes against dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_kit.functions.text import code_normal_form


def dirty_code_variants(
    fact: DataFrame, dim: DataFrame, code: str = "lob_cd", key: str = "leaflkp"
) -> DataFrame:
    """Fact codes that miss the dimension only through case, edge white space or Unicode form.

    The normal form (NFC, trimmed of space, tab, CR and LF, lower case) is
    computed on distinct codes only, after the fact has been aggregated per code.
    When several members share a normal form the current one wins, then the
    smallest key.
    """
    counts = (
        fact.where(F.col(code).isNotNull())
        .groupBy(code)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    misses = counts.join(dim.select(code).distinct(), on=code, how="left_anti")
    misses = misses.withColumn("_norm", code_normal_form(F.col(code))).where(F.col("_norm") != "")
    members = (
        dim.select(F.col(code).alias("matched_lob_cd"), F.col(key).cast("bigint").alias(key), "iscurrent")
        .distinct()
        .withColumn("_norm", code_normal_form(F.col("matched_lob_cd")))
        .where(F.col("_norm") != "")
    )
    preference = F.struct(F.when(F.col("iscurrent") == 1, 0).otherwise(1), F.col(key), F.col("matched_lob_cd"))
    best = members.groupBy("_norm").agg(
        F.min_by(F.struct("matched_lob_cd", key), preference).alias("_m")
    )
    return misses.join(best, on="_norm").select(
        F.col(code),
        F.col("_m.matched_lob_cd").alias("matched_lob_cd"),
        F.col(f"_m.{key}").alias(key),
        F.col("n_rows").cast("bigint"),
    )
