"""Premium earned over the months that each policy covers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.sources.catalog import publish_table

DATABASE = "warehouse"
TABLE = "earned_premium"
AMOUNTS = ["written", "no_term", "earned", "unearned"]


def add_up_alike(premiums: DataFrame) -> DataFrame:
    """Premiums in cents, added up by ``agent_code, start, term, rest``: sums ``premium`` and ``whole``, and count ``n``.

    A premium over ``term`` months is ``whole * term + rest`` cents; ``term`` and these are NULL for one that has none.
    """
    cents = (F.col("premium____") * 100).cast("long").alias("cents")
    term = F.when(F.col("term__months_") >= 1, F.col("term__months_").cast("long")).alias("term")
    rows = premiums.select("agent_code", F.trunc("eff_date", "month").alias("start"), term, cents)
    total = lambda amount: F.sum(amount.cast("decimal(12,0)"))
    return rows.groupBy("agent_code", "start", "term", (F.col("cents") % F.col("term")).alias("rest")).agg(
        total(F.col("cents")).alias("premium"),
        total(F.expr("cents div term")).alias("whole"),
        F.count(F.lit(1)).cast("decimal(12,0)").alias("n"),
    )


def earned_by_month(premiums: DataFrame) -> DataFrame:
    """Premium written, earned and still unearned per ``month`` (``yyyyMM``) and ``agent_code``.

    ``premiums`` has ``premium____``, ``eff_date``, ``term__months_`` and ``agent_code``; amount and date are not
    NULL.  After k of its n months, k/n of a premium is earned, rounded to cents.  Premiums without a term
    are never earned and count as ``no_term``.  Months end with the latest start.

    A premium of ``whole * n + rest`` cents has earned ``whole * k`` cents and the rounded share of ``rest`` after
    k months.  So premiums that start together and leave the same rest are added up before they are spread over
    their months, whatever their amounts.
    """
    last = premiums.agg(F.max(F.trunc("eff_date", "month"))).first()[0]
    has_term = F.col("term").isNotNull()
    months = F.months_between(F.lit(last).cast("date"), "start").cast("int") + 1
    spread = add_up_alike(premiums).withColumn("k", F.explode(F.sequence(F.lit(1), F.when(has_term, F.least("term", months)).otherwise(1).cast("int"))))
    spread = spread.withColumns({
        f"rest_{name}": F.expr(f"cast(sign(rest) as int) * ((2 * abs(rest) * ({k}) + term) div (2 * term))").cast("decimal(10,0)")
        for name, k in {"before": "k - 1", "after": "k"}.items()
    })
    first = F.col("k") == 1
    amounts = {
        "written": F.when(first, F.col("premium")),
        "no_term": F.when(~has_term, F.col("premium")),
        "earned": F.col("whole") + F.col("n") * (F.col("rest_after") - F.col("rest_before")),
        "unearned": F.col("premium") - F.col("whole") * F.col("k") - F.col("n") * F.col("rest_after"),
    }
    month = F.date_format(F.add_months("start", F.col("k") - 1), "yyyyMM").alias("month")
    in_cents = lambda amount: F.sum(F.coalesce(amount.cast("decimal(28,0)"), F.lit(0).cast("decimal(28,0)")))
    return spread.groupBy(month, "agent_code").agg(
        *[(in_cents(a) * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias(c) for c, a in amounts.items()]
    )


def build_earned_premium(spark: SparkSession, premiums: DataFrame) -> DataFrame:
    """Earned premium of a landed premium feed, published as ``earned_premium`` by month.

    Rows without an amount or a start date are published as ``earned_premium_quarantine``.
    """
    usable = F.col("premium____").isNotNull() & F.col("eff_date").isNotNull()
    publish_table(spark, premiums.where(~usable), DATABASE, f"{TABLE}_quarantine")
    return publish_table(spark, earned_by_month(premiums.where(usable)), DATABASE, TABLE, partition_col="month")
