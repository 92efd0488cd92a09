"""Jobs: each reads its input tables from a folder and returns the result DataFrame.

- ``dimension``: distinct, unmapped and dirty codes; next and first dimension versions; keyed fact rows.
- ``fact``: balances by month and code, repeated loads, late rows, profiles, estimates.
- ``audit``: gap audits published as versioned tables, preview, workbook export, SQL audits.
- ``ingest``: landing folder to month-partitioned Parquet, and checks of the raw feed lines.
- ``rates``: rate workbooks to long tables and monthly figures.
- ``reconcile``: schema and value comparison of two datasets.
- ``geocode``: request forms, signed URLs, lookups, enriched addresses.
- ``usage``: notebook kernels and servers across hosts, memory rankings.
- ``refresh``: one monthly version end to end.
"""
