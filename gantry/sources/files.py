"""Reading files as lines.

Two shapes of input are supported:

* a *files table* with one row per file (``path`` and ``body``), the shape
  ``spark.read.text(path, wholetext=True)`` or a landing-zone catalog returns;
* real folders, read with Spark's text reader.

Lines end at LF, CR LF or a lone CR; a final terminator does not start another
line.  Files whose name starts with ``_`` or ``.`` are hidden.
"""

from __future__ import annotations

import logging
import warnings
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gantry.functions.text import is_hidden_file, line_terminators, split_lines, strip_controls
from gantry.sinks.quarantine import divide

log = logging.getLogger(__name__)


def visible_files(files: DataFrame, prefix: str | None = None, path_col: str = "path") -> DataFrame:
    """Files under ``prefix`` (a path prefix) that are not hidden."""
    cond = ~is_hidden_file(path_col)
    if prefix:
        cond = cond & F.col(path_col).startswith(prefix)
    return files.where(cond)


def file_lines(files: DataFrame, prefix: str | None = None, path_col: str = "path",
               body_col: str = "body", keep_hidden: bool = False) -> DataFrame:
    """One row per line of each file: ``path``, ``line_no`` (0-based) and ``line``."""
    src = files if keep_hidden else visible_files(files, prefix, path_col)
    if keep_hidden and prefix:
        src = src.where(F.col(path_col).startswith(prefix))
    return src.select(
        F.col(path_col).alias("path"),
        F.posexplode(split_lines(body_col)).alias("line_no", "line"),
    )


def file_lines_with_offsets(files: DataFrame, prefix: str | None = None,
                            path_col: str = "path", body_col: str = "body") -> DataFrame:
    """Lines with the byte offset (UTF-8) of their first byte in the file.

    Returns ``path, offset, line, shown`` where ``shown`` is ``offset:line``.
    Offsets are the running sum of earlier lines' byte lengths including
    their terminators, computed per file by a window ordered by line number.
    """
    src = visible_files(files, prefix, path_col).select(
        F.col(path_col).alias("path"),
        split_lines(body_col).alias("lines"),
        line_terminators(body_col).alias("terms"),
    )
    exploded = src.select(
        "path",
        "terms",
        F.posexplode("lines").alias("line_no", "line"),
    )
    line_bytes = F.octet_length("line") + F.coalesce(
        F.octet_length(F.get(F.col("terms"), F.col("line_no"))), F.lit(0)
    )
    w = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = exploded.withColumn("offset", F.coalesce(F.sum(line_bytes).over(w), F.lit(0)).cast("long"))
    return with_offsets.select(
        "path",
        "offset",
        "line",
        F.concat(F.col("offset").cast("string"), F.lit(":"), F.col("line")).alias("shown"),
    )


def scan_lines(spark: SparkSession, paths: Iterable[str], recursive: bool = True) -> DataFrame:
    """Read lines from a list of folders, files and globs.

    A path or glob that matches nothing is skipped with a warning instead of
    failing the job.  Hidden files are skipped by Spark's file listing.  A
    file matched by several paths is read once.  Returns ``path, line``.
    Only file names (not contents) pass through the driver.
    """
    found: set[str] = set()
    for p in paths:
        try:
            reader = spark.read.format("text").option("recursiveFileLookup", str(recursive).lower())
            listed = reader.load(p).inputFiles()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            listed = []
        if not listed:
            message = f"input path matches no files, skipped: {p}"
            warnings.warn(message, stacklevel=2)
            log.warning(message)
        found.update(listed)
    if not found:
        return spark.createDataFrame([], "path string, line string")
    df = spark.read.format("text").load(sorted(found))
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


INT_TEXT = r"\A[+-]?[0-9]+\z"


def parse_int_text(value, trim: bool = True):
    """Read text as a signed decimal int; anything else (or out of range) is null."""
    v = strip_controls(value) if trim else value
    return F.when(v.rlike(INT_TEXT), v.try_cast("int"))


def person_lines_typed(lines: DataFrame, line_col: str = "line", store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse ``id,name,age`` lines into ``id int, name string, age int``.

    id and age are trimmed of U+0000 to U+0020 and read as signed decimal ints;
    name is untouched.  Lines with fewer than three fields or a number that
    does not parse are returned separately as rejects; see :func:`divide` for ``store``.
    """
    fields = F.split(F.col(line_col), ",", -1)
    tagged = lines.select(
        "*",
        parse_int_text(F.get(fields, 0)).alias("id"),
        F.get(fields, 1).alias("name"),
        parse_int_text(F.get(fields, 2)).alias("age"),
        (F.size(fields) >= 3).alias("_enough"),
    )
    ok = F.col("_enough") & F.col("id").isNotNull() & F.col("age").isNotNull()
    return divide(tagged, ok, ["id", "name", "age"], lines.columns, store)


def person_lines_strings(lines: DataFrame, field_list: str = "id name age",
                         line_col: str = "line", trimmed: tuple[int, ...] = (0, 2),
                         store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse comma lines into nullable text columns named by a space-separated list.

    Fields at positions ``trimmed`` lose leading and trailing U+0000 to U+0020.
    Lines with fewer fields than names are rejected.
    """
    names = field_list.split()
    fields = F.split(F.col(line_col), ",", -1)
    cols = []
    for i, n in enumerate(names):
        v = F.get(fields, i)
        cols.append((strip_controls(v) if i in trimmed else v).alias(n))
    tagged = lines.select("*", *cols, (F.size(fields) >= len(names)).alias("_enough"))
    return divide(tagged, F.col("_enough"), names, lines.columns, store)
