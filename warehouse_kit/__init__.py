"""warehouse_kit: batch warehouse jobs on Apache Spark.

Ingest delimited feeds, extend versioned dimensions with stable surrogate keys,
publish audits to tables and workbooks, reconcile datasets, geocode addresses
through a rate-limited service and report notebook-kernel memory use.  Every job
is a composition of DataFrame operations; Python runs inside tasks only where
Spark has no built-in expression.
"""

__version__ = "0.1.0"
