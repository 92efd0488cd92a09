"""Expressions over process command lines of notebook hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kernel id: the group of the first match in the command line (both repetitions greedy).
KERNEL_FILE_PATTERN = r".+kernel-(.+)\.json"
# Port given on a notebook server's command line.
PORT_PATTERN = r"port=(\d+)"
# Characters kept in a kernel id: printable ASCII plus tab, LF, CR, VT and FF.
NON_PRINTABLE = r"[^\x20-\x7E\t\n\r\x0B\x0C]"


def is_server(cmdline: Column) -> Column:
    """A notebook server runs ``jupyter-notebook`` or ``ipython notebook`` (one space)."""
    return cmdline.contains("jupyter-notebook") | cmdline.contains("ipython notebook")


def is_kernel(cmdline: Column) -> Column:
    """A notebook kernel mentions ``kernel`` and ``jupyter`` or ``ipython``."""
    return cmdline.contains("kernel") & (cmdline.contains("jupyter") | cmdline.contains("ipython"))


def kernel_id(cmdline: Column) -> Column:
    """Kernel id from ``kernel-<id>.json`` without non-printable characters; NULL without a match."""
    raw = F.regexp_extract(cmdline, KERNEL_FILE_PATTERN, 1)
    return F.when(cmdline.rlike(KERNEL_FILE_PATTERN), F.regexp_replace(raw, NON_PRINTABLE, ""))


def memory_gb(rss_bytes: Column) -> Column:
    """Resident memory in gigabytes (10^9 bytes)."""
    return rss_bytes / F.lit(1e9)


def given_port(cmdline: Column) -> Column:
    """Port digits of the first ``port=`` on the command line; NULL when absent."""
    return F.nullif(F.regexp_extract(cmdline, PORT_PATTERN, 1), F.lit("")).try_cast("int")
