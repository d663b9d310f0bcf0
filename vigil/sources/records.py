"""Record-file deliveries: lines of per-stay files ``<recordid>.txt`` as a reader delivers them.

A delivery is one ``(folder, file_name, file_mtime)``. Files may be delivered again later
with corrections; the newest delivery of a file is authoritative. Rows equal in folder,
file name, modification time and line number are copies of one line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.constants import RECORD_ID_PARAMETER, STATIC_PARAMETERS

RECORD_FILE_PATTERN = r"^[0-9]+\.txt\z"
DELIVERY_KEYS = ["folder", "file_name", "file_mtime"]
FILE_KEYS = ["folder", "file_name"]


def record_file_lines(raw: DataFrame) -> DataFrame:
    """Keep lines of integer-named ``.txt`` files and attach the stem as ``recordid``.

    Stray files (notes, partial uploads, backups, CSV exports) are skipped.
    """
    name = F.col("file_name")
    return (raw.filter(name.endswith(".txt") & name.rlike(RECORD_FILE_PATTERN))
               .withColumn("recordid", F.expr("substring(file_name, 1, length(file_name) - 4)").try_cast("bigint"))
               .filter(F.col("recordid").isNotNull()))


def superseded_deliveries(lines: DataFrame) -> DataFrame:
    """The deliveries of files that were delivered again later."""
    return _other_deliveries(lines, F.max)


def later_deliveries(lines: DataFrame) -> DataFrame:
    """The deliveries of files that were delivered before."""
    return _other_deliveries(lines, F.min)


def _other_deliveries(lines: DataFrame, chosen: Callable[[str], Column]) -> DataFrame:
    # Each task reduces its lines to one row per delivery first, so a very large file costs nothing extra.
    return (lines.select(*DELIVERY_KEYS).distinct()
            .withColumn("_chosen", chosen("file_mtime").over(Window.partitionBy(*FILE_KEYS)))
            .filter(F.col("file_mtime") != F.col("_chosen")).drop("_chosen"))


def without_deliveries(lines: DataFrame, dropped: DataFrame) -> DataFrame:
    """Lines of all deliveries but the ``dropped`` ones; copies of a line are still there.

    Few files are delivered more than once. If ``dropped`` is a stored table, Spark knows how small it is
    and sends it to the lines. Else all lines are shuffled to find theirs.
    """
    return lines.dropna(subset=DELIVERY_KEYS).join(dropped, DELIVERY_KEYS, "left_anti")


def newest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's newest delivery, with copies of a line collapsed to one.

    The join is planned by Spark: broadcast when the superseded deliveries are measured
    small, otherwise a shuffle join whose hot partition adaptive execution splits.
    """
    return without_copies(without_deliveries(lines, superseded_deliveries(lines)))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's oldest delivery, each line once."""
    return without_copies(without_deliveries(lines, later_deliveries(lines)))


def without_copies(lines: DataFrame) -> DataFrame:
    """Each line once.

    Copies are equal in every column and rare, so the lines are shuffled once on the line key (which
    spreads even a very large file evenly) and the copies are removed after that shuffle. Rows equal in
    the delivery keys and line number are copies, so only those four columns are hashed, not the long texts.
    """
    return (lines.select(*DELIVERY_KEYS, "recordid", "line_no", "time_text", "parameter", "value_text")
            .repartition("folder", "file_name", "line_no")
            .dropDuplicates([*DELIVERY_KEYS, "line_no"]))


def record_file_index(raw: DataFrame) -> DataFrame:
    """Catalogue of record files: deliveries, first and newest time, newest delivery's lines.

    ``lines`` counts distinct line numbers of the newest delivery (copies count once);
    ``static_lines`` counts its lines that carry a static descriptor or the record id at
    ``00:00``. Two partial aggregations, first per delivery, then per file.
    """
    lines = record_file_lines(raw)
    static_names = [RECORD_ID_PARAMETER, *STATIC_PARAMETERS]
    is_static = (F.col("parameter").isin(static_names) & (F.col("time_text") == "00:00"))
    per_delivery = (lines.groupBy(*DELIVERY_KEYS, "recordid")
                    .agg(F.count_distinct("line_no").alias("lines"),
                         F.count_distinct(F.when(is_static, F.col("line_no"))).alias("static_lines")))
    return (per_delivery.groupBy(*FILE_KEYS, "recordid")
            .agg(F.count("*").alias("deliveries"),
                 F.min("file_mtime").alias("first_mtime"),
                 F.max("file_mtime").alias("newest_mtime"),
                 F.max_by("lines", "file_mtime").alias("lines"),
                 F.max_by("static_lines", "file_mtime").alias("static_lines"))
            .select(*FILE_KEYS, "recordid", "deliveries", "first_mtime", "newest_mtime",
                    "lines", "static_lines"))


def file_redelivery_changes(raw: DataFrame) -> DataFrame:
    """Lines that a file's newest delivery changed against the delivery before it.

    Only files with two or more deliveries take part. Both deliveries' lines are tagged
    and reduced in one aggregation keyed by line number, so copies collapse and a line
    present in one delivery only shows up with NULL texts on the other side.
    """
    lines = record_file_lines(raw)
    deliveries = lines.select(*DELIVERY_KEYS).distinct()
    latest_two = (deliveries.groupBy(*FILE_KEYS)
                  .agg(F.count("*").alias("_deliveries"),
                       F.max("file_mtime").alias("new_mtime"))
                  .filter(F.col("_deliveries") >= 2)
                  .drop("_deliveries"))
    previous = (deliveries.join(latest_two, FILE_KEYS)
                .filter(F.col("file_mtime") < F.col("new_mtime"))
                .groupBy(*FILE_KEYS, "new_mtime")
                .agg(F.max("file_mtime").alias("prev_mtime")))
    tagged = (lines.join(previous, FILE_KEYS)
              .filter((F.col("file_mtime") == F.col("new_mtime"))
                      | (F.col("file_mtime") == F.col("prev_mtime")))
              .withColumn("_is_new", F.col("file_mtime") == F.col("new_mtime")))
    texts = F.struct("time_text", "parameter", "value_text")
    per_line = (tagged.groupBy(*FILE_KEYS, "line_no", "prev_mtime", "new_mtime")
                .agg(F.max(F.when(~F.col("_is_new"), texts)).alias("_prev"),
                     F.max(F.when(F.col("_is_new"), texts)).alias("_new")))
    changed = (per_line.filter(~F.col("_prev").eqNullSafe(F.col("_new")))
               .select(*FILE_KEYS, "line_no", "prev_mtime", "new_mtime",
                       F.col("_prev.parameter").alias("prev_parameter"),
                       F.col("_new.parameter").alias("new_parameter"),
                       F.col("_prev.value_text").alias("prev_value_text"),
                       F.col("_new.value_text").alias("new_value_text")))
    return changed


# Reference SQL over ``vitals_raw``: the record-file catalogue and redelivery changes.
RECORD_FILES_SQL = r"""
SELECT *, CAST(regexp_extract(file_name, '^([0-9]+)\.txt$', 1) AS BIGINT) AS recordid
FROM vitals_raw WHERE regexp_matches(file_name, '^[0-9]+\.txt$')
"""

RECORD_FILE_CATALOGUE_SQL = f"""
WITH f AS ({RECORD_FILES_SQL}),
d AS (
  SELECT folder, file_name, file_mtime, recordid, count(DISTINCT line_no) AS lines,
         count(DISTINCT line_no) FILTER (WHERE parameter IN
           ('RecordID', 'Age', 'Gender', 'Height', 'ICUType', 'Weight') AND time_text = '00:00') AS static_lines
  FROM f GROUP BY ALL
)
SELECT folder, file_name, recordid, count(*) AS deliveries, min(file_mtime) AS first_mtime,
       max(file_mtime) AS newest_mtime, arg_max(lines, file_mtime) AS lines,
       arg_max(static_lines, file_mtime) AS static_lines
FROM d GROUP BY folder, file_name, recordid
"""

REDELIVERY_CHANGED_LINES_SQL = f"""
WITH f AS ({RECORD_FILES_SQL}),
d AS (SELECT DISTINCT folder, file_name, file_mtime FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY file_mtime DESC) AS k FROM d),
p AS (
  SELECT a.folder, a.file_name, a.file_mtime AS new_mtime, b.file_mtime AS prev_mtime
  FROM r a JOIN r b ON a.folder = b.folder AND a.file_name = b.file_name AND a.k = 1 AND b.k = 2
),
nl AS (SELECT DISTINCT f.folder, f.file_name, line_no, time_text, parameter, value_text
       FROM f JOIN p ON f.folder = p.folder AND f.file_name = p.file_name AND f.file_mtime = p.new_mtime),
pl AS (SELECT DISTINCT f.folder, f.file_name, line_no, time_text, parameter, value_text
       FROM f JOIN p ON f.folder = p.folder AND f.file_name = p.file_name AND f.file_mtime = p.prev_mtime)
SELECT p.folder, p.file_name, coalesce(nl.line_no, pl.line_no) AS line_no, p.prev_mtime, p.new_mtime,
       pl.parameter AS prev_parameter, nl.parameter AS new_parameter,
       pl.value_text AS prev_value_text, nl.value_text AS new_value_text
FROM p JOIN (pl FULL OUTER JOIN nl ON pl.folder = nl.folder AND pl.file_name = nl.file_name
                                   AND pl.line_no = nl.line_no)
  ON p.folder = coalesce(nl.folder, pl.folder) AND p.file_name = coalesce(nl.file_name, pl.file_name)
WHERE nl.line_no IS NULL OR pl.line_no IS NULL
   OR nl.time_text IS DISTINCT FROM pl.time_text OR nl.parameter IS DISTINCT FROM pl.parameter
   OR nl.value_text IS DISTINCT FROM pl.value_text
"""
