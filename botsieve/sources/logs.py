"""Collector log files, stored as one row per line.

Two formats share a folder:

* ``.log`` files hold one JSON event per line.  A leading byte-order mark and
  trailing white space (carriage returns included) are ignored; empty, junk
  and truncated lines yield nothing.
* ``.json`` files hold one JSON array: ``[``, the events joined by ``,`` and a
  newline, then ``]``.  Every element is read, the first and last included.

Array files are read line by line, each line holding one element after its
``[``, ``,`` or ``]`` is stripped; this keeps the work spread over all tasks.
A file with a line that is not one whole JSON value (an element spread over
several lines, or several on one) is instead parsed whole, which is exact for
any layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.decode import event_fields, object_line_fields, with_json, with_parsed_object, yielded_events

_BOM = "\ufeff"  # byte-order mark
# Characters removed from the end of a line: space, tab, line feed, vertical
# tab, form feed and carriage return.
_TRAILING_SPACE = " \t\n\x0b\x0c\r"


def clean_line(line: str = "line"):
    """Line text without a leading byte-order mark and trailing white space."""
    no_bom = F.regexp_replace(F.col(line), f"^{_BOM}", "")
    return F.rtrim(no_bom, F.lit(_TRAILING_SPACE))


def read_log_lines(lines: DataFrame) -> DataFrame:
    """Wire events of line-per-event files: ``file_name, line_no`` and the four fields."""
    logs = with_parsed_object(lines.where(F.col("file_name").endswith(".log")), clean_line())
    return yielded_events(logs, object_line_fields(), keep=("file_name", "line_no"))


def _array_elements_by_line(files: DataFrame) -> DataFrame:
    text = clean_line()
    text = F.when(F.col("line_no") == F.col("_first_line"), F.regexp_replace(text, r"^\s*\[", "")).otherwise(text)
    text = F.rtrim(F.regexp_replace(text, r"[,\]]$", ""), F.lit(_TRAILING_SPACE))
    text = F.ltrim(text, F.lit(_TRAILING_SPACE))
    return files.withColumn("element", text)


def read_log_array(lines: DataFrame) -> DataFrame:
    """Wire events of JSON-array files: ``file_name, position`` and the four fields."""
    arrays = lines.where(F.col("file_name").endswith(".json"))
    first = arrays.groupBy("file_name").agg(F.min("line_no").alias("_first_line"))
    elems = _array_elements_by_line(arrays.join(first, "file_name")).where(F.col("element") != "")
    elems = with_json(elems, "_parsed", F.col("element")).withColumn("_ok", F.col("_parsed").isNotNull()).drop("_parsed")
    bad_files = elems.where(~F.col("_ok")).select("file_name").distinct()

    by_line = elems.join(bad_files, "file_name", "left_anti")
    by_line = by_line.withColumn(
        "position", F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")).cast("long"))
    by_line = yielded_events(with_parsed_object(by_line, F.col("element")), object_line_fields(),
                             keep=("file_name", "position"))

    whole = arrays.join(bad_files, "file_name", "left_semi").groupBy("file_name").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
                     "\n").alias("text"))
    return by_line.unionByName(_array_events(whole, "position"))


def log_events(lines: DataFrame) -> DataFrame:
    """Wire events of both file formats in one frame."""
    a = read_log_lines(lines).select("unix_time", "category_id", "ip", "type")
    b = read_log_array(lines).select("unix_time", "category_id", "ip", "type")
    return a.unionByName(b)


def relative_path(path: Column, folder: str) -> Column:
    """The part of a file's URI below ``folder``, with its escapes undone."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, r"^.*?" + _literal(folder.rstrip("/").split("://")[-1].lstrip("/")) + "/", "")


def file_lines(text: Column) -> Column:
    """The lines of a whole file as an array; a final newline ends the last line and does not start another one."""
    return F.split(F.regexp_replace(text, r"\n\z", ""), "\n")


def read_log_folder(spark, folder: str) -> DataFrame:
    """Log lines of the collector files in a folder, in the ``file_name, line_no, line`` layout.

    Each file is read whole in one task (``wholetext``), so line numbers are
    exact; a collector file is a bounded unit (a few thousand lines), and the
    files are spread over all tasks.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    lines = files.select(relative_path(F.col("_metadata.file_path"), folder).alias("file_name"),
                         F.posexplode(file_lines(F.col("value"))).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def log_file_stream(spark, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole collector files as they arrive in a folder or below it: ``file_name`` and ``text``."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    files = spark.readStream.options(**options).text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(relative_path(F.col("_metadata.file_path"), folder).alias("file_name"), F.col("value").alias("text"))


def file_events(files: DataFrame) -> DataFrame:
    """Wire events of whole files, ``file_name, record_no`` and the four fields.

    ``record_no`` is the line in a ``.log`` file and the element's place in the
    array of a ``.json`` file, from 1.  Whatever is no event is skipped.
    """
    lines = files.where(F.col("file_name").endswith(".log")).select("file_name", F.posexplode(file_lines(F.col("text"))).alias("pos", "line"))
    lines = lines.withColumn("record_no", (F.col("pos") + 1).cast("long"))
    by_line = yielded_events(with_parsed_object(lines, clean_line()), object_line_fields(), keep=("file_name", "record_no"))
    return by_line.unionByName(_array_events(files.where(F.col("file_name").endswith(".json")), "record_no"))


def _array_events(files: DataFrame, position: str) -> DataFrame:
    """Wire events of files that hold one JSON array each, with their place in it."""
    elements = F.try_variant_get("parsed", "$", "array<variant>")
    parsed = with_json(files, "parsed", F.ltrim("text", F.lit(_BOM))).select("file_name", F.posexplode(elements).alias("pos", "element"))
    parsed = parsed.withColumn(position, (F.col("pos") + 1).cast("long"))
    is_object = F.schema_of_variant("element").startswith("OBJECT")
    return yielded_events(parsed, event_fields(F.col("element"), is_object), keep=("file_name", position))


def _literal(text: str) -> str:
    """A regular expression matching ``text`` literally."""
    import re

    return re.escape(text)
