"""Spreadsheet workbooks (``.xlsx``) as cell tables, decoded and encoded on executors.

A cell table has one row per present cell: ``book, sheet_idx, sheet, row_idx,
col_idx`` (0-based), ``num`` for numeric cells, ``text`` for text cells and the
workbook's ``date1904`` flag.  An ``.xlsx`` file is a zip of XML parts, so the
standard library reads and writes the values (no formulas or styles).  A file
cannot be split when it is read, so parallelism is across files there (Spark's
``binaryFile`` source).  Writing compresses each sheet in its own task and then
joins the compressed sheets of a workbook.
"""

from __future__ import annotations

import io
import itertools
import os
import re
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.session import local_path, ship_package
from warehouse_kit.sources.landing import file_system

CELL_SCHEMA = (
    "book string, sheet_idx int, sheet string, row_idx int, col_idx int, "
    "num double, text string, date1904 boolean"
)
WRITTEN_SCHEMA = "book string, path string, n_sheets int, n_cells bigint"

# Format limits of a worksheet.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
MAX_SHEET_NAME = 31

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0B-\x1F\uFFFE\uFFFF]|_x[0-9A-Fa-f]{4}_")


# ---------------------------------------------------------------- cell references


def column_letters(col_idx: int) -> str:
    """0-based column index to letters: 0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    n = col_idx + 1
    while n:
        n, rem = divmod(n - 1, 26)
        out = chr(65 + rem) + out
    return out


def parse_ref(ref: str) -> tuple[int, int]:
    """``B3`` -> (row 2, column 1), both 0-based."""
    i = 0
    while i < len(ref) and ref[i].isalpha():
        i += 1
    col = 0
    for ch in ref[:i].upper():
        col = col * 26 + (ord(ch) - 64)
    return int(ref[i:]) - 1, col - 1


def _encode_text(s: str) -> str:
    """Text as an XML string value, with characters XML cannot carry written as ``_xHHHH_``."""
    s = _NEEDS_ESCAPE.sub(lambda m: "_x005F" + m.group(0) if m.group(0).startswith("_x") else f"_x{ord(m.group(0)):04X}_", s)
    return escape(s)


def _decode_text(s: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), s)


# ---------------------------------------------------------------- reading


def _texts(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS}}}t"))


_CELL_COLUMNS = ["book", "sheet_idx", "sheet", "row_idx", "col_idx", "num", "text", "date1904"]


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t", "n")
    v = cell.find(f"{{{_NS}}}v")
    if kind == "s" and v is not None:
        return None, shared[int(v.text)]
    if kind == "inlineStr":
        is_el = cell.find(f"{{{_NS}}}is")
        return None, _decode_text(_texts(is_el)) if is_el is not None else ""
    if kind in ("str", "e") and v is not None:
        return None, _decode_text(v.text or "")
    if v is not None and v.text not in (None, ""):
        return float(v.text), None
    return None, None


def iter_workbook_cells(book: str, content: bytes, chunk_rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Every present cell of every sheet of one ``.xlsx`` file, in chunks of at most ``chunk_rows``.

    Sheets are parsed as a stream of XML events and finished rows are dropped,
    so memory holds the file bytes, the shared strings and one chunk of cells.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        pr = wb.find(f"{{{_NS}}}workbookPr")
        date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{_PKG_REL_NS}}}Relationship")}
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as fh:
                for _, el in ET.iterparse(fh, events=("end",)):
                    if el.tag == f"{{{_NS}}}si":
                        shared.append(_decode_text(_texts(el)))
                        el.clear()
        sheets = wb.find(f"{{{_NS}}}sheets")
        rows: list[tuple] = []
        row_tag, cell_tag = f"{{{_NS}}}row", f"{{{_NS}}}c"
        for sheet_idx, sh in enumerate(sheets.iter(f"{{{_NS}}}sheet") if sheets is not None else []):
            target = targets[sh.get(f"{{{_REL_NS}}}id")]
            part = target.lstrip("/") if target.startswith("/") else "xl/" + target
            name = sh.get("name")
            row_no, col_no = -1, -1
            with zf.open(part) as fh:
                for event, el in ET.iterparse(fh, events=("start", "end")):
                    if event == "start":
                        if el.tag == row_tag:
                            row_no = int(el.get("r")) - 1 if el.get("r") else row_no + 1
                            col_no = -1
                        continue
                    if el.tag == cell_tag:
                        ref = el.get("r")
                        r, c = parse_ref(ref) if ref else (row_no, col_no + 1)
                        col_no = c
                        num, text = _cell_value(el, shared)
                        rows.append((book, sheet_idx, name, r, c, num, text, date1904))
                        if len(rows) >= chunk_rows:
                            yield pd.DataFrame(rows, columns=_CELL_COLUMNS)
                            rows = []
                    elif el.tag == row_tag:
                        el.clear()
        if rows:
            yield pd.DataFrame(rows, columns=_CELL_COLUMNS)


def decode_workbook(book: str, content: bytes) -> pd.DataFrame:
    """Every present cell of every sheet of one ``.xlsx`` file, as one pandas frame."""
    parts = list(iter_workbook_cells(book, content, chunk_rows=1 << 62))
    return parts[0] if parts else pd.DataFrame(columns=_CELL_COLUMNS)


def read_workbook_cells(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of every workbook under ``path``; ``book`` is the file path relative to ``path``."""
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(path)
    )
    root = path.rstrip("/")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, content in zip(batch["path"], batch["content"]):
                full = local_path(uri)
                base = local_path(root)
                book = full[len(base) + 1:] if full.startswith(base + "/") else os.path.basename(full)
                yield from iter_workbook_cells(book, bytes(content))

    return files.select("path", "content").mapInPandas(decode, CELL_SCHEMA)


# ---------------------------------------------------------------- writing


def _sheet_xml(cells: pd.DataFrame) -> str:
    parts = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{_NS}"><sheetData>']
    for row_idx, row in cells.groupby("row_idx", sort=True):
        parts.append(f'<row r="{row_idx + 1}">')
        for col_idx, num, text in zip(row["col_idx"], row["num"], row["text"]):
            ref = f"{column_letters(int(col_idx))}{row_idx + 1}"
            if num is not None and not pd.isna(num):
                parts.append(f'<c r="{ref}"><v>{repr(float(num))}</v></c>')
            elif text is not None and not (isinstance(text, float) and pd.isna(text)):
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_encode_text(str(text))}</t></is></c>')
            else:
                parts.append(f'<c r="{ref}"/>')
        parts.append("</row>")
    parts.append("</sheetData></worksheet>")
    return "".join(parts)


def _package_parts(sheets: list[tuple[int, str]], date1904: bool) -> dict[str, str]:
    """The parts of a workbook beside its sheets, which are given as number and name."""
    head = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    overrides = "".join(
        f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
        for i, _ in sheets
    )
    tags = "".join(f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>' for i, n in sheets)
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{_REL_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i, _ in sheets
    )
    flag = ' date1904="1"' if date1904 else ""
    return {
        "[Content_Types].xml": (
            f'{head}<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f"{overrides}</Types>"
        ),
        "_rels/.rels": (
            f'{head}<Relationships xmlns="{_PKG_REL_NS}">'
            f'<Relationship Id="rId1" Type="{_REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
        ),
        "xl/workbook.xml": (
            f'{head}<workbook xmlns="{_NS}" xmlns:r="{_REL_NS}"><workbookPr{flag}/><sheets>{tags}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": f'{head}<Relationships xmlns="{_PKG_REL_NS}">{rels}</Relationships>',
    }


def encode_sheet(number: int, cells: pd.DataFrame) -> bytes:
    """A zip archive with one worksheet (``row_idx, col_idx, num, text``) as its only entry."""
    if cells["row_idx"].max() >= MAX_ROWS or cells["col_idx"].max() >= MAX_COLUMNS:
        raise ValueError("a sheet exceeds the worksheet size limits")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(f"xl/worksheets/sheet{number}.xml", _sheet_xml(cells.sort_values(["row_idx", "col_idx"])))
    return buf.getvalue()


class _Stream:
    """An output file that only grows; ``zipfile`` then never goes back in it."""

    def __init__(self, out):
        self.write, self.flush = out.write, lambda: None


def _append_entry(archive: zipfile.ZipFile, single: bytes) -> None:
    """Copy the entry of a one-entry archive as it is, without unpacking it."""
    with zipfile.ZipFile(io.BytesIO(single)) as source:
        entry, end = source.infolist()[0], source.start_dir
    packed = single[entry.header_offset:end]
    entry.header_offset = archive.fp.tell()
    archive.fp.write(packed)
    archive.filelist.append(entry)
    archive.NameToInfo[entry.filename] = entry


@contextmanager
def _new_file(path: str) -> Iterator[_Stream]:
    """Output that appears at ``path`` when it is whole (temporary name, then rename), so task retries are safe."""
    system, name = file_system(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    unfinished = f"{name}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(unfinished) as out:
        yield _Stream(out)
    system.move(unfinished, name)


def write_workbooks(cells: DataFrame, out_dir: str) -> DataFrame:
    """Write each ``book`` of a cell table as ``<out_dir>/<book>``, replacing an older file.

    Each sheet is built and compressed in its own task.  One task for each workbook then joins the
    compressed sheets, one after the other; the returned table lists what was written.  Sheet names over
    31 characters are rejected before any file is written.
    """
    ship_package(cells.sparkSession)
    long_names = cells.select("sheet").distinct().where(F.char_length("sheet") > MAX_SHEET_NAME).limit(1).collect()
    if long_names:
        raise ValueError(f"sheet name longer than {MAX_SHEET_NAME} characters: {long_names[0]['sheet']!r}")
    root = out_dir.rstrip("/")
    if "date1904" not in cells.columns:
        cells = cells.withColumn("date1904", F.lit(False))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        part = encode_sheet(int(first["sheet_idx"]) + 1, group)
        return pd.DataFrame({
            "book": [first["book"]], "sheet_idx": [first["sheet_idx"]], "sheet": [first["sheet"]],
            "date1904": [bool(group["date1904"].any())], "n_cells": [len(group)], "part": [part],
        })

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        for book, parts in itertools.groupby(rows, key=lambda row: row[0]):
            path, sheets, date1904, n_cells = f"{root}/{book}", [], False, 0
            with _new_file(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
                for _, sheet_idx, sheet, old_dates, n, part in parts:
                    _append_entry(archive, part)
                    sheets.append((sheet_idx + 1, sheet))
                    date1904, n_cells = date1904 or old_dates, n_cells + n
                for name, xml in _package_parts(sheets, date1904).items():
                    archive.writestr(name, xml)
            yield pa.RecordBatch.from_pydict({
                "book": [book], "path": [path], "n_sheets": pa.array([len(sheets)], pa.int32()), "n_cells": [n_cells]
            })

    cols = cells.select("book", "sheet_idx", "sheet", "row_idx", "col_idx", "num", "text", "date1904")
    parts = cols.groupBy("book", "sheet_idx").applyInPandas(
        build, "book string, sheet_idx int, sheet string, date1904 boolean, n_cells long, part binary"
    )
    return parts.repartition("book").sortWithinPartitions("book", "sheet_idx").mapInArrow(join, WRITTEN_SCHEMA)
