"""Dimension jobs: distinct and unmapped fact codes, the next and the first dimension version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_kit.operators import codes as code_ops
from warehouse_kit.operators import dimension as dim_ops
from warehouse_kit.session import ship_package
from warehouse_kit.sources.catalog import publish_version
from warehouse_kit.tables import read_table

DEFAULT_DATABASE = "warehouse"
DIMENSION_NAME = "dim_pas_lob"


def distinct_fact_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable line-of-business codes of the staged fact with row and file counts."""
    fact = read_table(spark, tables_dir, "pas_fact")
    return dim_ops.code_counts(fact, "lob_cd", "src_file", usable_only=True)


DISTINCT_FACT_CODES_SQL = """
SELECT lob_cd, count(*) AS n_rows, count(DISTINCT src_file) AS n_files
FROM pas_fact
WHERE lob_cd IS NOT NULL AND trim(lob_cd, ' ') <> ''
GROUP BY lob_cd
"""


def unmapped_fact_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable fact codes that the previous dimension version does not contain."""
    fact = read_table(spark, tables_dir, "pas_fact")
    dim = read_table(spark, tables_dir, "lob_dim")
    counts = dim_ops.code_counts(fact, "lob_cd", "src_file", usable_only=True)
    return dim_ops.unmapped_codes(counts, dim, "lob_cd")


UNMAPPED_FACT_CODES_SQL = """
SELECT lob_cd, count(*) AS n_rows, count(DISTINCT src_file) AS n_files
FROM pas_fact
WHERE lob_cd IS NOT NULL AND trim(lob_cd, ' ') <> ''
  AND lob_cd NOT IN (SELECT lob_cd FROM lob_dim WHERE lob_cd IS NOT NULL)
GROUP BY lob_cd
"""


def dirty_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact codes that miss the dimension only by case, edge white space or Unicode form."""
    ship_package(spark)
    fact = read_table(spark, tables_dir, "pas_fact")
    dim = read_table(spark, tables_dir, "lob_dim")
    return code_ops.dirty_code_variants(fact, dim, "lob_cd", "leaflkp")


DIRTY_CODE_VARIANTS_SQL = """
WITH misses AS (
  SELECT lob_cd, count(*) AS n_rows,
         lower(trim(nfc_normalize(lob_cd), ' ' || chr(9) || chr(13) || chr(10))) AS norm
  FROM pas_fact
  WHERE lob_cd IS NOT NULL AND lob_cd NOT IN (SELECT lob_cd FROM lob_dim)
  GROUP BY lob_cd
), members AS (
  SELECT DISTINCT lob_cd AS matched_lob_cd, leaflkp, iscurrent,
         lower(trim(nfc_normalize(lob_cd), ' ' || chr(9) || chr(13) || chr(10))) AS norm
  FROM lob_dim
), best AS (
  SELECT norm, matched_lob_cd, leaflkp FROM (
    SELECT *, row_number() OVER (PARTITION BY norm
      ORDER BY CASE WHEN iscurrent = 1 THEN 0 ELSE 1 END, leaflkp, matched_lob_cd) AS rn
    FROM members WHERE norm <> '') WHERE rn = 1
)
SELECT m.lob_cd, b.matched_lob_cd, b.leaflkp, m.n_rows
FROM misses m JOIN best b ON m.norm = b.norm
WHERE m.norm <> ''
"""


def extend_lob_dimension(
    spark: SparkSession,
    tables_dir: str,
    database: str = DEFAULT_DATABASE,
    version: str = "v201812",
) -> DataFrame:
    """Next line-of-business dimension version, published as ``<version>_dim_pas_lob``.

    Reads the previous version (``lob_dim``) and the staged fact, adds a keyed
    placeholder member per unseen code, replaces the version table, gathers its
    statistics and returns the table as published.
    """
    prev = read_table(spark, tables_dir, "lob_dim")
    fact = read_table(spark, tables_dir, "pas_fact")
    nxt = dim_ops.extend_dimension(prev, fact, "lob_cd", "leaflkp")
    return publish_version(spark, nxt, database, version, DIMENSION_NAME, analyze=True)


_PLACEHOLDER_SELECT = """
  CASE WHEN lob_cd = 'HOS' THEN 'Hospitality Access' ELSE 'Unmapped-' || leaflkp END AS l1_current_lob,
  CASE WHEN lob_cd = 'HOS' THEN 'Hospitality Access' ELSE 'Unmapped-' || leaflkp END AS l2_current_lob,
  CASE WHEN lob_cd = 'HOS' THEN 'Hospitality Access' ELSE 'Unmapped-' || leaflkp END AS l3_current_lob,
  CASE WHEN lob_cd = 'HOS' THEN 'Hospitality Access' ELSE 'Unmapped-' || leaflkp END AS current_lob_cd_leaflabel,
  lob_cd,
  leaflkp AS dim_pas_lob_leaflkp,
  CASE WHEN lob_cd = 'HOS' THEN 'A' ELSE 'Unmapped-' || leaflkp END AS current_status_cd,
  CASE WHEN lob_cd = 'HOS' THEN 'Active' ELSE 'Unmapped-' || leaflkp END AS current_status_description,
  DATE '1900-01-01' AS begindt, DATE '2078-12-31' AS enddt, 1 AS iscurrent, leaflkp
"""

EXTEND_LOB_DIMENSION_SQL = f"""
WITH new_codes AS (
  SELECT DISTINCT lob_cd FROM pas_fact
  WHERE lob_cd IS NOT NULL AND trim(lob_cd, ' ') <> ''
    AND lob_cd NOT IN (SELECT lob_cd FROM lob_dim)
), keyed AS (
  SELECT lob_cd,
         CAST((SELECT coalesce(max(leaflkp), 0) FROM lob_dim) + row_number() OVER (ORDER BY lob_cd) AS BIGINT) AS leaflkp
  FROM new_codes
)
SELECT DISTINCT l1_current_lob, l2_current_lob, l3_current_lob, current_lob_cd_leaflabel, lob_cd,
  CAST(leaflkp AS BIGINT) AS dim_pas_lob_leaflkp, current_status_cd, current_status_description,
  DATE '1900-01-01' AS begindt, DATE '2078-12-31' AS enddt, CAST(iscurrent AS INTEGER) AS iscurrent,
  CAST(leaflkp AS BIGINT) AS leaflkp
FROM lob_dim
UNION ALL
SELECT {_PLACEHOLDER_SELECT} FROM keyed
"""


def first_load_lob_dimension(
    spark: SparkSession,
    tables_dir: str,
    database: str = DEFAULT_DATABASE,
    version: str = "v201701",
) -> DataFrame:
    """First dimension version from the whole staged fact, keys 1, 2, ... without gaps."""
    fact = read_table(spark, tables_dir, "pas_fact")
    first = dim_ops.extend_dimension(None, fact, "lob_cd", "leaflkp")
    return publish_version(spark, first, database, version, DIMENSION_NAME, analyze=True)


FIRST_LOAD_LOB_DIMENSION_SQL = f"""
WITH keyed AS (
  SELECT lob_cd, CAST(row_number() OVER (ORDER BY lob_cd) AS BIGINT) AS leaflkp
  FROM (SELECT DISTINCT lob_cd FROM pas_fact WHERE lob_cd IS NOT NULL AND trim(lob_cd, ' ') <> '')
)
SELECT {_PLACEHOLDER_SELECT} FROM keyed
"""


def key_fact_rows(
    spark: SparkSession,
    tables_dir: str,
    database: str = DEFAULT_DATABASE,
    version: str = "v201812",
) -> DataFrame:
    """Every staged fact row with the surrogate key of its member in the extended dimension."""
    dim = extend_lob_dimension(spark, tables_dir, database, version)
    fact = read_table(spark, tables_dir, "pas_fact").select("src_file", "line_no", "lob_cd")
    return dim_ops.attach_keys(fact, dim, "lob_cd", "leaflkp").select(
        "src_file", "line_no", "lob_cd", "leaflkp"
    )


KEY_FACT_ROWS_SQL = f"""
WITH dim AS ({EXTEND_LOB_DIMENSION_SQL}),
members AS (SELECT lob_cd, min(leaflkp) AS leaflkp FROM dim GROUP BY lob_cd)
SELECT f.src_file, f.line_no, f.lob_cd,
       CASE WHEN f.lob_cd IS NOT NULL AND trim(f.lob_cd, ' ') <> '' THEN m.leaflkp END AS leaflkp
FROM pas_fact f LEFT JOIN members m ON f.lob_cd = m.lob_cd
"""


def dimension_member_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the staged fact each dimension member carries: rows and files, zero when unused.

    The fact is reduced to counts per code and file before it meets the
    dimension, so a hot code never travels as rows.
    """
    from pyspark.sql import functions as F

    fact = read_table(spark, tables_dir, "pas_fact")
    dim = read_table(spark, tables_dir, "lob_dim")
    counts = dim_ops.code_counts(fact, "lob_cd", "src_file", usable_only=False)
    members = dim.select(F.col("leaflkp").cast("bigint"), "lob_cd", F.col("iscurrent").cast("int")).distinct()
    zero = F.lit(0).cast("bigint")
    return members.join(counts, "lob_cd", "left").select(
        "leaflkp", "lob_cd", "iscurrent",
        F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_files", zero).alias("n_files"),
    )


DIMENSION_MEMBER_USAGE_SQL = """
WITH members AS (SELECT DISTINCT leaflkp, lob_cd, iscurrent FROM lob_dim),
counts AS (SELECT lob_cd, count(*) AS n_rows, count(DISTINCT src_file) AS n_files FROM pas_fact GROUP BY lob_cd)
SELECT m.leaflkp, m.lob_cd, m.iscurrent, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_files, 0) AS n_files
FROM members m LEFT JOIN counts c ON c.lob_cd = m.lob_cd
"""
