"""Monthly accounts of the staged fact, and how balances moved between months and lines of business."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.functions.text import row_month
from warehouse_kit.sources.catalog import publish_table
from warehouse_kit.tables import read_table

DATABASE = "warehouse"
TABLE = "monthly_accounts"

FLOWS = ["opening", "joined", "moved_in", "moved_out", "departed", "changed", "closing"]
_STATE = "struct<lob_cd: string, balance: decimal(28,2)>"


def latest_records(rows: DataFrame) -> DataFrame:
    """Per ``month`` and ``account`` its last loaded record and the number of distinct landed lines.

    Lines are combined before they are shuffled, so an account with very many of them is no burden.
    """
    last = F.max(F.struct("loaded_at", "src_file", "line_no", "lob_cd", "status_cd", "balance")).alias("last")
    lines = F.count_distinct(F.struct("src_file", "line_no")).alias("n_records")
    return rows.groupBy("month", "account").agg(last, lines).select(
        "month", "account",
        *[f"last.{c}" for c in ("lob_cd", "status_cd", "balance", "src_file", "line_no", "loaded_at")],
        "n_records",
    )


def _dated_accounts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows with ``account`` and ``month``, and those that lack one of them."""
    rows = read_table(spark, tables_dir, "pas_fact").withColumns({
        "account": F.regexp_replace(F.trim("acct_id"), "^0+", ""),
        "month": row_month(F.col("as_of_date")),
    })
    usable = F.coalesce((F.col("account") != "") & F.col("month").isNotNull(), F.lit(False))
    return rows.where(usable), rows.where(~usable).drop("account", "month")


def build_monthly_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly accounts, published as a table partitioned by month.

    Account numbers are compared without surrounding spaces and leading zeros.  Rows without an
    account or an as-of month are published as ``monthly_accounts_quarantine``.
    """
    rows, unusable = _dated_accounts(spark, tables_dir)
    publish_table(spark, unusable, DATABASE, f"{TABLE}_quarantine")
    return publish_table(spark, latest_records(rows), DATABASE, TABLE, partition_col="month")


BUILD_MONTHLY_ACCOUNTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (src_file, line_no) *, ltrim(trim(acct_id, ' '), '0') AS account,
         CASE WHEN regexp_matches(as_of_date, '^\d{4}-\d{2}-\d{2}([ T].*)?$')
                THEN substr(as_of_date, 1, 4) || substr(as_of_date, 6, 2)
              WHEN regexp_matches(as_of_date, '^\d{8}$') THEN substr(as_of_date, 1, 6) END AS month
  FROM pas_fact ORDER BY loaded_at DESC),
n AS (SELECT *, count(*) OVER (PARTITION BY month, account) AS n_records,
             row_number() OVER (PARTITION BY month, account ORDER BY loaded_at DESC, src_file DESC, line_no DESC) AS k
      FROM r WHERE account <> '' AND month IS NOT NULL)
SELECT month, account, lob_cd, status_cd, balance, src_file, line_no, loaded_at, n_records FROM n WHERE k = 1
"""


def balance_flow(accounts: DataFrame, last_month: str | None) -> DataFrame:
    """Why each code's balance changed from one calendar month to the next, up to ``last_month``.

    ``accounts`` has one row per ``month`` (``yyyyMM``) and ``account`` with its ``lob_cd`` and ``balance``.
    Every row counts twice: in its own month and as the state before the next one.  Both states of an
    account meet in one aggregation.  ``opening + joined + moved_in + changed - moved_out - departed = closing``.
    """
    balance = F.when(~F.isnan("balance"), F.col("balance")).try_cast("decimal(28,2)")
    state = F.struct("lob_cd", F.coalesce(balance, F.lit(0).cast("decimal(28,2)")).alias("balance"))
    following = F.date_format(F.add_months(F.try_to_date("month", "yyyyMM"), 1), "yyyyMM")
    rows = accounts.select("month", "account", state.alias("now"), F.lit(None).cast(_STATE).alias("old"))
    before = accounts.select(following.alias("month"), "account", F.lit(None).cast(_STATE).alias("now"), state.alias("old"))
    both = rows.union(before.where(F.col("month") <= F.lit(last_month))).groupBy("month", "account").agg(
        F.max("now").alias("now"), F.max("old").alias("old")
    )
    here, there = F.col("now").isNotNull(), F.col("old").isNotNull()
    stayed = here & there & F.col("now.lob_cd").eqNullSafe(F.col("old.lob_cd"))
    new, old = F.col("now.balance"), F.col("old.balance")

    def part(code: str, **amounts: Column) -> Column:
        named = [F.coalesce(amounts.get(c, F.lit(None)), F.lit(0)).cast("decimal(28,2)").alias(c) for c in FLOWS]
        return F.struct(F.col(f"{code}.lob_cd").alias("lob_cd"), *named, F.lit(int(code == "now")).alias("present"))

    parts = F.when(stayed, F.array(part("now", opening=old, changed=new - old, closing=new))).otherwise(F.array_compact(F.array(
        F.when(here, part("now", joined=F.when(~there, new), moved_in=F.when(there, new), closing=new)),
        F.when(there, part("old", opening=old, moved_out=F.when(here, old), departed=F.when(~here, old))),
    )))
    return both.select("month", F.explode(parts).alias("part")).groupBy("month", "part.lob_cd").agg(
        *[F.sum(f"part.{c}").cast("decimal(38,2)").alias(c) for c in FLOWS], F.sum("part.present").alias("n_accounts")
    )


def build_balance_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance flow of the monthly accounts per line of business, published as ``balance_flow`` by month."""
    rows, _ = _dated_accounts(spark, tables_dir)
    last_month = rows.agg(F.max("month")).first()[0]
    return publish_table(spark, balance_flow(latest_records(rows), last_month), DATABASE, "balance_flow", partition_col="month")


BUILD_BALANCE_FLOW_SQL = f"""
WITH m AS (SELECT month, account, lob_cd,
                  CAST(CASE WHEN balance IS NULL OR isnan(balance) THEN 0 ELSE balance END AS DECIMAL(38,2)) AS balance
           FROM ({BUILD_MONTHLY_ACCOUNTS_SQL})),
p AS (SELECT strftime(strptime(month || '01', '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m') AS month, account, lob_cd, balance
      FROM m),
now AS (SELECT m.*, p.account IS NOT NULL AS known, p.lob_cd IS NOT DISTINCT FROM m.lob_cd AS same, p.balance AS old
        FROM m LEFT JOIN p USING (month, account)),
old AS (SELECT p.*, m.account IS NOT NULL AS kept, p.lob_cd IS NOT DISTINCT FROM m.lob_cd AS same
        FROM p LEFT JOIN m USING (month, account) WHERE p.month <= (SELECT max(month) FROM m)),
parts AS (
  SELECT month, lob_cd, 0 AS opening, CASE WHEN NOT known THEN balance ELSE 0 END AS joined,
         CASE WHEN known AND NOT same THEN balance ELSE 0 END AS moved_in, 0 AS moved_out, 0 AS departed,
         CASE WHEN known AND same THEN balance - old ELSE 0 END AS changed, balance AS closing, 1 AS n FROM now
  UNION ALL
  SELECT month, lob_cd, balance, 0, 0, CASE WHEN kept AND NOT same THEN balance ELSE 0 END,
         CASE WHEN NOT kept THEN balance ELSE 0 END, 0, 0, 0 FROM old)
SELECT month, lob_cd, {", ".join(f"CAST(sum({c}) AS DECIMAL(38,2)) AS {c}" for c in FLOWS)}, CAST(sum(n) AS BIGINT) AS n_accounts
FROM parts GROUP BY month, lob_cd
"""
