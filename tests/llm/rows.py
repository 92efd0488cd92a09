"""Small tables for the corpus operators' tests.  All texts are made up."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, first_id=0):
    """A documents table with ids from ``first_id``; ``sources`` repeat."""
    sources = sources or ["web"]
    rows = [
        (first_id + i, t, None, sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(start, n, stem="w"):
    """``n`` different words, numbered from ``start``."""
    return " ".join(f"{stem}{i}" for i in range(start, start + n))
