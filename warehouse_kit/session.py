"""Session helpers: shared work folders and shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ship_lock = threading.Lock()
_shipped: set[int] = set()


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage.  When it is unset (a local
    session, as in tests) a fresh temporary folder is made and set as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="warehouse-kit-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back, for results with several uses."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_path() -> Column:
    """Path of the file that a row was read from, written as in a listing of files.

    Spark escapes characters such as spaces in ``_metadata.file_path`` but not in listings.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def local_path(path: str) -> str:
    """Plain file-system path of a ``file:`` URI; other paths are returned as given."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``warehouse_kit`` importable in Python workers (once per context)."""
    sc = spark.sparkContext
    key = id(sc)
    with _ship_lock:
        if key in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg_dir)
        fd, zip_path = tempfile.mkstemp(prefix="warehouse_kit-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
            for dirpath, dirnames, filenames in os.walk(pkg_dir):
                dirnames[:] = [d for d in dirnames if d != "__pycache__"]
                for fn in filenames:
                    if fn.endswith((".py", ".sql")):
                        full = os.path.join(dirpath, fn)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(zip_path)
        _shipped.add(key)


def new_id() -> str:
    return uuid.uuid4().hex[:12]
