"""Readers for landed files: delimited text, RRF, ZIP archives, XLSX workbooks, and the
landing manifest (size, SHA-256, which file of a folder is the data file).

Delimited and RRF files use Spark's CSV source (splittable, parallel per block). ZIP
and XLSX files are not splittable, so their *paths* are distributed and each task opens
one archive and streams its members, yielding Arrow batches; no file is ever loaded on
the driver, and the work spreads over as many tasks as there are files.
"""

from __future__ import annotations

import csv
import hashlib
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.session import ensure_importable

# Text that the loaders read as missing (pandas' default missing-value tokens).
DEFAULT_NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                     "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

BATCH_ROWS = 50_000


def _plain(path: str) -> str:
    """A local path without its scheme; other addresses stay as they are."""
    return re.sub(r"^file:/+", "/", path)


def storage_of(path: str) -> tuple[fs.FileSystem, str]:
    """The storage that holds ``path`` and the path's name there.

    Tasks open files through it, so archives and workbooks may lie on object or cluster storage.
    """
    path = _plain(path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    root, rest = re.match(r"(\w+://[^/]*)(.*)", re.sub("^s3[an]:", "s3:", path)).groups()
    storage, base = fs.FileSystem.from_uri(root)
    return storage, base.rstrip("/") + rest


def open_file(path: str):
    """A readable stream with random access to a file on any storage."""
    storage, name = storage_of(path)
    return storage.open_input_file(name)


def _nullify(df: DataFrame, tokens) -> DataFrame:
    if not tokens:
        return df
    return df.select(*[F.when(~F.col(c).isin(list(tokens)), F.col(c)).alias(c) for c in df.columns])


def read_delimited(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                   header: bool = True, names: list[str] | None = None, columns: list[str] | None = None,
                   na_tokens=DEFAULT_NA_TOKENS, line_breaks: bool = False) -> DataFrame:
    """CSV, TSV or pipe-delimited text as all-string columns (no type inference).

    ``names`` gives the column names of a headerless file; ``columns`` keeps only the
    wanted columns that exist; ``na_tokens`` become NULL. Set ``line_breaks`` for files whose
    quoted fields hold line breaks; each such file is read by one task.
    """
    reader = spark.read.option("sep", sep).option("encoding", encoding).option("escape", '"')
    reader = reader.option("multiLine", str(line_breaks).lower()).option("mode", "PERMISSIVE")
    if names:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = reader.schema(schema).option("header", str(header).lower()).csv(path)
    else:
        df = reader.option("header", str(header).lower()).option("inferSchema", "false").csv(path)
    if columns:
        df = df.select(*[c for c in columns if c in df.columns])
    return _nullify(df, na_tokens)


def read_rrf(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headerless pipe-delimited file whose lines end with a pipe (the empty last field is dropped)."""
    names = list(columns) + ["_trailing"]
    return read_delimited(spark, path, sep="|", header=False, names=names, na_tokens=("",)).drop("_trailing")


# ------------------------------------------------------------------- ZIP archives
def _tasks_for(spark: SparkSession, files: int) -> int:
    """One task per file while files are few; at most four tasks per core when many."""
    return max(1, min(files, 4 * spark.sparkContext.defaultParallelism))


def _file_paths(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Paths and sizes of matching files under ``root`` (contents are not read)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(root).select("path", "length", "modificationTime"))


def read_zipped(spark: SparkSession, root: str, columns: list[str], member_glob: str = "*.csv",
                sep: str = ",", encoding: str = "utf-8") -> DataFrame:
    """Rows of the delimited members of every ZIP archive under ``root``.

    Directory entries are skipped; each member's header maps its fields to ``columns``
    (absent columns are NULL). Output: archive, member, row_number and the columns.
    """
    ensure_importable(spark)
    paths = _file_paths(spark, root, "*.zip")
    n = _tasks_for(spark, paths.count())
    schema = T.StructType([T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
                           T.StructField("row_number", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    pattern = re.compile(_glob_to_regex(member_glob))
    wanted = list(columns)

    def members(batches):
        for pdf in batches:
            for path in pdf["path"]:
                with open_file(path) as archive, zipfile.ZipFile(archive) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or not pattern.match(posixpath.basename(info.filename)):
                            continue
                        with zf.open(info) as raw:
                            text = io.TextIOWrapper(raw, encoding=encoding, newline="")
                            yield from _csv_batches(text, sep, wanted, path, info.filename)

    return paths.select("path").repartition(n).mapInPandas(members, schema)


def _csv_batches(text, sep, wanted, archive, member):
    reader = csv.reader(text, delimiter=sep)
    header = next(reader, None)
    if header is None:
        return
    index = {name.strip(): i for i, name in enumerate(header)}
    picks = [index.get(c) for c in wanted]
    rows, number = [], 0
    for rec in reader:
        number += 1
        rows.append([archive, member, number] +
                    [rec[i] if i is not None and i < len(rec) else None for i in picks])
        if len(rows) >= BATCH_ROWS:
            yield pd.DataFrame(rows, columns=["archive", "member", "row_number", *wanted])
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["archive", "member", "row_number", *wanted])


def _glob_to_regex(glob: str) -> str:
    import fnmatch
    return fnmatch.translate(glob)


# ---------------------------------------------------------------- XLSX workbooks
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(zf: zipfile.ZipFile, sheet) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    chosen = None
    if isinstance(sheet, int):
        chosen = sheets[sheet] if 0 <= sheet < len(sheets) else None
    else:
        chosen = next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        return None
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def workbook_rows(path: str, sheet=0):
    """Rows of one worksheet as lists of text (``None`` for empty cells)."""
    with open_file(path) as workbook, zipfile.ZipFile(workbook) as zf:
        path = _sheet_path(zf, sheet)
        if path is None:
            return
        strings = _shared_strings(zf)
        with zf.open(path) as fh:
            for _, elem in ET.iterparse(fh):
                if elem.tag != f"{{{_NS['m']}}}row":
                    continue
                values: dict[int, str] = {}
                for c in elem.findall("m:c", _NS):
                    kind, ref = c.get("t"), c.get("r", "")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    else:
                        v = c.find("m:v", _NS)
                        text = None if v is None else v.text
                        if kind == "s" and text is not None:
                            text = strings[int(text)]
                    values[_column_index(ref) if ref else len(values)] = text
                number = int(elem.get("r", "0"))
                elem.clear()
                width = max(values) + 1 if values else 0
                yield number, [values.get(i) for i in range(width)]


def read_workbooks(spark: SparkSession, root: str, columns: list[str], sheet=0, header_row: int = 1,
                   glob: str = "*.xlsx") -> DataFrame:
    """All-text rows of one sheet (by name or 0-based index) of every workbook under ``root``.

    Row ``header_row`` (1-based) holds the column names; later rows are data. Output:
    workbook, row_number and the requested columns (NULL when absent).
    """
    ensure_importable(spark)
    paths = _file_paths(spark, root, glob)
    n = _tasks_for(spark, paths.count())
    wanted = list(columns)
    schema = T.StructType([T.StructField("workbook", T.StringType()), T.StructField("row_number", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in wanted])

    def parse(batches):
        for pdf in batches:
            for path in pdf["path"]:
                picks, out = None, []
                for number, values in workbook_rows(path, sheet):
                    if number < header_row:
                        continue
                    if number == header_row:
                        index = {(v or "").strip(): i for i, v in enumerate(values)}
                        picks = [index.get(c) for c in wanted]
                        continue
                    if picks is None:
                        continue
                    out.append([path, number] + [values[i] if i is not None and i < len(values) else None
                                                 for i in picks])
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=["workbook", "row_number", *wanted])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["workbook", "row_number", *wanted])

    return paths.select("path").repartition(n).mapInPandas(parse, schema)


# --------------------------------------------------------------- landing manifest
def _sha256_files(batches):
    for pdf in batches:
        digests = []
        for path in pdf["path"]:
            h = hashlib.sha256()
            with open_file(path) as fh:
                for chunk in iter(lambda: fh.read(1 << 20), b""):
                    h.update(chunk)
            digests.append(h.hexdigest())
        yield pdf.assign(sha256=digests)


def landing_manifest(spark: SparkSession, root: str, glob: str = "*", size_bounds: dict | None = None) -> DataFrame:
    """Landed files under ``root`` laid out as ``root/<source>/[<period>/]<file>``.

    Per file: source, period (NULL for files directly in the source folder), path, size,
    modification time, SHA-256 (streamed in 1 MiB chunks, any size), whether the size is
    within the source's inclusive bounds (``size_bounds``: source -> (min, max) bytes),
    and ``is_data_file``: the largest match of its source and period, preferring files at
    the top level of the period folder over files in sub-folders.
    """
    ensure_importable(spark)
    files = _file_paths(spark, root, glob)
    n = _tasks_for(spark, files.count())
    base = root.rstrip("/")
    rel = F.regexp_replace(F.regexp_replace(F.col("path"), r"^file:/+", "/"), "^" + re.escape(_plain(base)) + "/?", "")
    parts = F.split(rel, "/")
    depth = F.size(parts)
    source = F.when(depth >= 2, parts.getItem(0))
    period = F.when(depth >= 3, parts.getItem(1))
    hashed = files.repartition(n).mapInPandas(
        _sha256_files, "path string, length bigint, modificationTime timestamp, sha256 string")
    out = hashed.select(source.alias("source"), period.alias("period"), "path",
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
                        "sha256", (depth - F.when(depth >= 3, 2).otherwise(1)).alias("_level"))
    bounds = size_bounds or {}
    if bounds:
        lo = F.create_map(*[x for k, (a, _) in bounds.items() for x in (F.lit(k), F.lit(a))])
        hi = F.create_map(*[x for k, (_, b) in bounds.items() for x in (F.lit(k), F.lit(b))])
        ok = F.col("size_bytes").between(F.try_element_at(lo, F.col("source")),
                                         F.try_element_at(hi, F.col("source")))
        out = out.withColumn("size_ok", F.coalesce(ok, F.lit(True)))
    else:
        out = out.withColumn("size_ok", F.lit(True))
    w = Window.partitionBy("source", "period").orderBy(
        (F.col("_level") > 1).cast("int"), F.col("size_bytes").desc(), F.col("path"))
    return out.withColumn("is_data_file", F.row_number().over(w) == 1).drop("_level")
