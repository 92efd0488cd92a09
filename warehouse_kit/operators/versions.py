"""Published versions of a dimension: what changed between two of them, and the dated history of all.

A table of versions holds every version as a whole snapshot; ``leaflkp`` identifies a member across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABELS = ["l1_label", "l2_label", "l3_label", "leaf_label"]
FIRST_DAY, LAST_DAY = "1900-01-01", "2078-12-31"


def version_diff(versions: DataFrame, earlier: str, later: str) -> DataFrame:
    """Members added, retired or relabelled from version ``earlier`` to ``later``, one row each.

    Both snapshots of a member meet in one aggregation, so repeated rows count once and nothing is joined.
    """
    member = F.struct("prod_cd", *LABELS, "iscurrent")
    sides = versions.where(F.col("version").isin(earlier, later)).groupBy("leaflkp").agg(
        F.max(F.when(F.col("version") == earlier, member)).alias("old"),
        F.max(F.when(F.col("version") == later, member)).alias("new"),
    )
    was, now = (F.coalesce(F.col(f"{side}.iscurrent") == 1, F.lit(False)) for side in ("old", "new"))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in LABELS])
    )
    change = (
        F.when(now & ~was, "added").when(was & ~now, "retired").when(was & now & (F.size(differing) > 0), "relabelled")
    )
    return sides.withColumn("change", change).where("change is not null").select(
        "leaflkp",
        F.when(F.col("new").isNotNull(), F.col("new.prod_cd")).otherwise(F.col("old.prod_cd")).alias("prod_cd"),
        "change",
        F.when(F.col("change") == "relabelled", F.array_join(differing, ",")).alias("changed_labels"),
        F.col("old.leaf_label").alias("old_label"),
        F.col("new.leaf_label").alias("new_label"),
    )


def _month_start(version: Column) -> Column:
    """First day of the month that a version ``vyyyyMM`` stands for."""
    return F.to_date(F.substring(version, 2, 6), "yyyyMM")


def publications(versions: DataFrame) -> DataFrame:
    """``version, next_version, begindt, enddt`` of every published version: the days on which it counts.

    The first one counts from 1900-01-01, the last one until 2078-12-31.
    """
    # One row per publication, so this window stays small however many members there are.
    in_order = Window.orderBy("version")
    return versions.select("version").distinct().select(
        "version",
        F.lead("version").over(in_order).alias("next_version"),
        F.when(F.lag("version").over(in_order).isNull(), F.lit(FIRST_DAY).cast("date"))
        .otherwise(_month_start(F.col("version"))).alias("begindt"),
    ).withColumn(
        "enddt", F.coalesce(F.date_sub(_month_start(F.col("next_version")), 1), F.lit(LAST_DAY).cast("date"))
    )


def members_by_code(versions: DataFrame) -> DataFrame:
    """The member that a code stands for in each version: ``prod_cd, begindt, enddt, leaflkp, l1_label, leaf_label``.

    Of several members with one code a current one counts first, then the one with the largest ``leaflkp``.
    The periods of a code never overlap, so a date meets at most one of them.
    """
    member = F.struct((F.col("iscurrent") == 1).alias("current"), "leaflkp", "l1_label", "leaf_label")
    held = versions.groupBy("version", "prod_cd").agg(F.max(member).alias("member"))
    return held.join(publications(versions), "version").select(
        "prod_cd", "begindt", "enddt", "member.leaflkp", "member.l1_label", "member.leaf_label"
    )


def version_history(versions: DataFrame) -> DataFrame:
    """One row per longest run of adjacent versions that hold a member unchanged, with its first and last day."""
    member = Window.partitionBy("leaflkp").orderBy("version")
    state = F.struct("prod_cd", *LABELS, "iscurrent")
    continues = (F.lag("next_version").over(member) == F.col("version")) & F.lag(state).over(member).eqNullSafe(state)
    spans = (
        versions.select("version", "leaflkp", "prod_cd", *LABELS, "iscurrent").distinct()
        .join(publications(versions), "version")
        .withColumn("starts", F.when(continues, 0).otherwise(1))
        .withColumn("span", F.sum("starts").over(member))
    )
    columns = ["leaflkp", "prod_cd", *LABELS, "iscurrent"]
    return spans.groupBy("span", *columns).agg(
        F.min("begindt").alias("begindt"), F.max("enddt").alias("enddt")
    ).select(*columns, "begindt", "enddt")
