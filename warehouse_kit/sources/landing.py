"""Landing folders as tables of their files and lines, hidden and empty files included.

Spark's own file readers leave out files whose names start with ``_`` or ``.``.  Here the tasks
list folders and read files through the file system; a large file is read in parts by several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.session import local_path, ship_package

#: Bytes of a file that one task reads at a time.
PART_BYTES = 32 << 20

#: What opening a file costs, as bytes that could be read in that time.
OPEN_BYTES = 64 << 10

_MORE = 1 << 16  # read at once to find the end of a part's last line
_BATCH_LINES = 100_000


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system of a URI and the path in it."""
    return (fs.LocalFileSystem(), local_path(uri)) if uri.startswith(("file:", "/")) else fs.FileSystem.from_uri(uri)


def deal_names(names: DataFrame) -> DataFrame:
    """Rows that name files or folders, dealt by ``path`` to several tasks a core.

    Names are short whatever lies behind them, so a shuffle sized by its bytes would give them all to one task.
    """
    return names.repartition(4 * names.sparkSession.sparkContext.defaultParallelism, "path")


def list_files(spark: SparkSession, folder: str, folders: bool = False) -> DataFrame:
    """``path, n_bytes`` of every file in ``folder`` and below it; with ``folders`` also of these, without a size.

    One task lists the folder itself; the folders in it are dealt to several tasks.
    """
    ship_package(spark)
    root = f"file:{local_path(folder)}" if folder.startswith(("file:", "/")) else folder

    def listing(recursive: bool):
        def scan(batches):
            for batch in batches:
                for uri in batch.column(0).to_pylist():
                    system, base = file_system(uri)
                    found = system.get_file_info(fs.FileSelector(base, recursive=recursive))
                    yield pa.RecordBatch.from_pydict({
                        "path": pa.array([uri.rstrip("/") + info.path[len(base.rstrip("/")):] for info in found], pa.string()),
                        "n_bytes": pa.array([info.size if info.is_file else None for info in found], pa.int64()),
                    })
        return scan

    top = spark.createDataFrame([(root.rstrip("/"),)], "path string").mapInArrow(listing(False), "path string, n_bytes long")
    below = deal_names(top.where("n_bytes is null").select("path"))
    found = top.union(below.mapInArrow(listing(True), "path string, n_bytes long"))
    return found if folders else found.where("n_bytes is not null")


def lines_of_part(file: pa.NativeFile, start: int, end: int, size: int) -> tuple[int, list[bytes]]:
    """The lines that begin in ``start`` to ``end`` (exclusive), and where the first one does.

    Lines end with a newline; what follows the last newline of a file is a line too, even if empty.
    """
    begin = max(start - 1, 0)
    file.seek(begin)
    data = file.read(end - begin)
    if start:
        # The line before belongs to the part in which it begins.
        cut = data.find(b"\n") + 1
        if not cut:
            return start, []
        begin, data = begin + cut, data[cut:]
    if end < size:
        if not data or data.endswith(b"\n"):
            return begin, data.split(b"\n")[:-1]
        pieces = [data]
        while more := file.read(_MORE):
            head, newline, _ = more.partition(b"\n")
            pieces.append(head)
            if newline:
                break
        data = b"".join(pieces)
    return begin, data.split(b"\n")


def read_lines(files: DataFrame) -> DataFrame:
    """``path, layout, at, line`` of all lines of ``files`` (``path, n_bytes, layout``), without their newlines.

    ``at`` is the byte at which a line begins, so 0 marks a file's first line.  ``layout`` is passed on.
    """
    ship_package(files.sparkSession)

    def scan(batches):
        # Lines of many small files share a batch.
        paths, layouts, begins, lines = [], [], [], []

        def taken():
            batch = pa.RecordBatch.from_pydict({
                "path": pa.array(paths, pa.string()), "layout": pa.array(layouts, pa.int32()),
                "at": pa.array(np.concatenate(begins)), "line": pa.array(lines, pa.binary()),
            })
            for column in (paths, layouts, begins, lines):
                column.clear()
            return batch

        for batch in batches:
            for path, size, layout, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    at, found = lines_of_part(file, start, min(start + PART_BYTES, size), size)
                places = at + np.concatenate([[0], np.cumsum([len(line) + 1 for line in found], dtype=np.int64)])[:-1]
                for k in range(0, len(found), _BATCH_LINES):
                    some = found[k:k + _BATCH_LINES]
                    paths += [path] * len(some)
                    layouts += [layout] * len(some)
                    begins.append(places[k:k + _BATCH_LINES])
                    lines += some
                    if len(lines) >= _BATCH_LINES:
                        yield taken()
        if lines:
            yield taken()

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(PART_BYTES).cast("long"))
    parts = files.select("path", "n_bytes", F.col("layout").cast("int"), F.explode(starts).alias("start"))
    # Parts are dealt by the bytes that they stand for; their own rows are too small to size a shuffle by.
    n_parts, cost = parts.agg(
        F.count(F.lit(1)), F.sum(F.least(F.col("n_bytes") - F.col("start"), F.lit(PART_BYTES)) + OPEN_BYTES)
    ).first()
    tasks = min(n_parts, max(files.sparkSession.sparkContext.defaultParallelism, (cost or 0) // PART_BYTES))
    lines = parts.repartition(max(tasks, 1), "path", "start").mapInArrow(scan, "path string, layout int, at long, line binary")
    return lines.withColumn("line", F.col("line").cast("string"))
