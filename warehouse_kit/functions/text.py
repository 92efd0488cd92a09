"""String, code and date expressions shared by the ingest, dimension and fact jobs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Characters that column-name normalization turns into "_" (each one, runs kept).
NAME_SPECIAL_CHARS = "$~ ,;{}()=-"

# White space removed at both ends when codes are compared loosely.
CODE_WHITESPACE = " \t\r\n"


def normalize_name(name: str) -> str:
    """Column name as stored: spaces trimmed, lower case, special characters to ``_``."""
    out = name.strip(" ").lower()
    for ch in NAME_SPECIAL_CHARS:
        out = out.replace(ch, "_")
    return out


def normalize_name_col(c: Column) -> Column:
    """:func:`normalize_name` as a column expression (Spark's ``trim`` removes spaces only)."""
    return F.translate(F.lower(F.trim(c)), NAME_SPECIAL_CHARS, "_" * len(NAME_SPECIAL_CHARS))


def usable_code(c: Column) -> Column:
    """True for codes that are neither NULL nor empty after trimming spaces (tabs stay)."""
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def is_blank(c: Column) -> Column:
    """True for non-null strings made only of spaces, tabs, carriage returns or line feeds."""
    return c.isNotNull() & c.rlike("^[ \t\r\n]*$")


def month_key(c: Column) -> Column:
    """``yyyyMM`` key sliced from a date-like text: characters 1-4 then 6-7; NULL stays NULL.

    The slice is positional, so the text must be ISO-like: ``20180304`` gives ``201830``.
    """
    return F.concat(F.substring(c, 1, 4), F.substring(c, 6, 2))


def row_month(c: Column) -> Column:
    """``yyyyMM`` of a date written ``yyyy-MM-dd`` (optionally with a time after a space or ``T``) or ``yyyyMMdd``.

    Other texts give NULL.
    """
    iso = c.rlike(r"^\d{4}-\d{2}-\d{2}([ T].*)?$")
    compact = c.rlike(r"^\d{8}$")
    return (
        F.when(iso, F.concat(F.substring(c, 1, 4), F.substring(c, 6, 2)))
        .when(compact, F.substring(c, 1, 6))
    )


def serial_to_date(serial: Column, date1904: Column | bool = False) -> Column:
    """Spreadsheet serial number to a date; the fraction (time of day) is dropped.

    The 1900 system counts from 1899-12-30 (valid from serial 61 on), the 1904
    system from 1904-01-01.
    """
    flag = F.lit(date1904) if isinstance(date1904, bool) else date1904
    base = F.when(flag, F.lit("1904-01-01").cast("date")).otherwise(F.lit("1899-12-30").cast("date"))
    return F.date_add(base, F.floor(serial).cast("int"))


def _nfc_fold(values: pd.Series) -> pd.Series:
    def fold(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v).strip(CODE_WHITESPACE).lower()

    return values.map(fold)


@pandas_udf(T.StringType())
def _code_normal_form(values: pd.Series) -> pd.Series:
    return _nfc_fold(values)


# Marked nondeterministic only so the optimizer keeps it where it is written:
# otherwise a filter on its result is pushed below an aggregation and the
# Python function runs on every input row instead of once per distinct code.
code_normal_form = _code_normal_form.asNondeterministic()
code_normal_form.__doc__ = """Unicode NFC, white space trimmed at both ends, lower case.

Spark has no Unicode normalization function, so this is a vectorized Python
helper; callers apply it to distinct codes, never to every fact row.
"""
