"""Product dimension jobs over its published versions: changes, dated history, and the sales fact keyed by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.operators.versions import members_by_code, version_diff, version_history
from warehouse_kit.sources.catalog import publish_table
from warehouse_kit.tables import read_table

DATABASE = "warehouse"


def dimension_version_diff(
    spark: SparkSession, tables_dir: str, earlier: str = "v201811", later: str = "v201812"
) -> DataFrame:
    """Members of the product dimension added, retired or relabelled between two versions."""
    return version_diff(read_table(spark, tables_dir, "product_dim_versions"), earlier, later)


DIMENSION_VERSION_DIFF_SQL = """
WITH o AS (SELECT DISTINCT * FROM product_dim_versions WHERE version = 'v201811'),
n AS (SELECT DISTINCT * FROM product_dim_versions WHERE version = 'v201812'),
b AS (
  SELECT coalesce(n.leaflkp, o.leaflkp) AS leaflkp, coalesce(n.prod_cd, o.prod_cd) AS prod_cd,
         coalesce(o.iscurrent = 1, false) AS was, coalesce(n.iscurrent = 1, false) AS now,
         concat_ws(',', CASE WHEN o.l1_label IS DISTINCT FROM n.l1_label THEN 'l1_label' END,
                        CASE WHEN o.l2_label IS DISTINCT FROM n.l2_label THEN 'l2_label' END,
                        CASE WHEN o.l3_label IS DISTINCT FROM n.l3_label THEN 'l3_label' END,
                        CASE WHEN o.leaf_label IS DISTINCT FROM n.leaf_label THEN 'leaf_label' END) AS labels,
         o.leaf_label AS old_label, n.leaf_label AS new_label
  FROM o FULL JOIN n ON o.leaflkp = n.leaflkp)
SELECT leaflkp, prod_cd, CASE WHEN NOT was THEN 'added' WHEN NOT now THEN 'retired' ELSE 'relabelled' END AS change,
       CASE WHEN was AND now THEN labels END AS changed_labels, old_label, new_label
FROM b WHERE was <> now OR (was AND now AND labels <> '')
"""


def build_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated history of every product member, published as ``product_dim_history``.

    A fact joins it by member and by a date between ``begindt`` and ``enddt``.
    """
    history = version_history(read_table(spark, tables_dir, "product_dim_versions"))
    return publish_table(spark, history, DATABASE, "product_dim_history")


BUILD_DIMENSION_HISTORY_SQL = """
WITH v AS (SELECT version, row_number() OVER (ORDER BY version) AS n,
                  CAST(strptime(substr(version, 2) || '01', '%Y%m%d') AS DATE) AS first_day
           FROM (SELECT DISTINCT version FROM product_dim_versions)),
r AS (SELECT DISTINCT p.* EXCLUDE (version), v.n FROM product_dim_versions p JOIN v USING (version)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY leaflkp, prod_cd, l1_label, l2_label, l3_label, leaf_label, iscurrent
                                       ORDER BY n) AS run FROM r),
s AS (SELECT leaflkp, prod_cd, l1_label, l2_label, l3_label, leaf_label, iscurrent, min(n) AS a, max(n) AS b
      FROM g GROUP BY leaflkp, prod_cd, l1_label, l2_label, l3_label, leaf_label, iscurrent, run)
SELECT s.leaflkp, s.prod_cd, s.l1_label, s.l2_label, s.l3_label, s.leaf_label, s.iscurrent,
       CASE WHEN a = 1 THEN DATE '1900-01-01' ELSE f.first_day END AS begindt,
       coalesce(CAST(t.first_day - INTERVAL 1 DAY AS DATE), DATE '2078-12-31') AS enddt
FROM s JOIN v f ON f.n = s.a LEFT JOIN v t ON t.n = s.b + 1
"""


def load_sales_fact(spark: SparkSession, sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Every sale with the product member and labels that were valid on its date, published as ``sales_fact``.

    ``sales`` has ``prod_cd`` and ``sale_date``; its other columns are kept.  Sales without a known code or a
    date stay, with a NULL member.  No sale is repeated, as a code stands for one member at a time.
    The table is partitioned by ``date_pull``, the sale's month.
    """
    members = members_by_code(versions).withColumnRenamed("prod_cd", "_code")
    valid = (F.col("prod_cd") == F.col("_code")) & F.col("sale_date").between(F.col("begindt"), F.col("enddt"))
    fact = sales.join(members, valid, "left").select(
        *[sales[c] for c in sales.columns], "leaflkp", "l1_label", "leaf_label",
        F.date_format("sale_date", "yyyyMM").alias("date_pull"),
    )
    return publish_table(spark, fact, DATABASE, "sales_fact", partition_col="date_pull")
