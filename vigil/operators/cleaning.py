"""Ingest and cleaning of record-file lines into the long table of measurements.

Every line of a newest delivery is annotated once with its parsed time, parsed value,
cleaned value and outcome; the long table, the quarantine of unreadable times and the
per-parameter quality report are projections of that one annotated table, so they
always agree with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import elapsed_minutes, parse_number
from vigil.operators.constants import (
    FAHRENHEIT_PARAMETER,
    FAHRENHEIT_RANGE,
    FLOOR_AT_ZERO_PARAMETER,
    RANGE_RULES,
    RECORD_ID_PARAMETER,
)
from vigil.sources.records import DELIVERY_KEYS, newest_deliveries, record_file_lines

LONG_COLUMNS = ["folder", "recordid", "line_no", "time_min", "parameter", "value"]
QUARANTINE_COLUMNS = ["folder", "file_name", "file_mtime", "line_no", "time_text",
                      "parameter", "value_text", "reason"]
# The order in which lines are stored.
LINE_ORDER = ["recordid", "parameter", "time_min"]
# Stored lines take few bytes, and Spark deals files to tasks by bytes. Short files bound a task's lines.
FILE_LINES = 250_000

Rules = Sequence[tuple[Sequence[str], float, float]]


def fahrenheit_converted(parameter: Column, value: Column) -> Column:
    """Temperatures read in Fahrenheit (80 to 120) converted to Celsius; others unchanged."""
    lo, hi = FAHRENHEIT_RANGE
    return (F.when((parameter == FAHRENHEIT_PARAMETER) & value.between(lo, hi),
                   (value - 32.0) * 5.0 / 9.0)
            .otherwise(value))


def rule_map(rules: Rules = RANGE_RULES) -> Column:
    """Literal map from parameter name to its ``(lo, hi)`` valid range."""
    entries = []
    for names, lo, hi in rules:
        for name in names:
            entries += [F.lit(name), F.struct(F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"))]
    return F.create_map(*entries)


def clean_value(parameter: Column, value: Column, rules: Rules = RANGE_RULES) -> Column:
    """Apply the dynamic rules to a parsed value: unit repair, range check, floor at zero.

    The range of a parameter is looked up in a literal map, so the expression stays the
    same size whatever the number of rules. Parameters without a rule pass unchanged;
    names match exactly.
    """
    converted = fahrenheit_converted(parameter, value)
    rule = F.element_at(rule_map(rules), parameter)
    checked = F.when(rule.isNull(), converted).when(
        converted.between(rule["lo"], rule["hi"]), converted)
    return (F.when((parameter == FLOOR_AT_ZERO_PARAMETER) & (checked < 0), F.lit(0.0))
            .otherwise(checked))


def annotate_lines(raw: DataFrame, rules: Rules = RANGE_RULES) -> DataFrame:
    """Newest-delivery lines of record files, each with its parse and cleaning outcome.

    ``status`` is the first that applies of ``bad_time``, ``unparsed``, ``out_of_range``
    and ``kept``. ``converted`` and ``clamped`` flag kept Fahrenheit and negative-urine
    lines. Lines naming the record id are dropped first.
    """
    return annotate_delivery_lines(newest_deliveries(record_file_lines(raw)), rules)


def annotate_delivery_lines(lines: DataFrame, rules: Rules = RANGE_RULES) -> DataFrame:
    """Annotate lines already reduced to current deliveries (one row per line key).

    The batch and the streaming ingest share this step, so both clean a line the same way.
    """
    return _annotate_timed(_timed(lines), rules)


def _timed(lines: DataFrame) -> DataFrame:
    """The lines with their time in minutes, without those that name the record id."""
    return (lines.filter(~F.col("parameter").eqNullSafe(RECORD_ID_PARAMETER))
            .withColumn("time_min", elapsed_minutes(F.col("time_text"))))


def _annotate_timed(lines: DataFrame, rules: Rules) -> DataFrame:
    # Each step is a projection of its own, so that Spark computes the parse results and the clean value
    # once per line and not again for each of their uses.
    param = F.col("parameter")
    annotated = (lines.withColumn("parsed", parse_number(F.col("value_text")))
                 .withColumn("value", clean_value(param, F.col("parsed"), rules)))
    status = (F.when(F.col("time_min").isNull(), "bad_time")
              .when(F.col("parsed").isNull(), "unparsed")
              .when(F.col("value").isNull(), "out_of_range")
              .otherwise("kept"))
    lo, hi = FAHRENHEIT_RANGE
    kept = F.col("status") == "kept"
    return (annotated
            .withColumn("status", status)
            .withColumn("converted", kept & (param == FAHRENHEIT_PARAMETER)
                        & F.col("parsed").between(lo, hi))
            .withColumn("clamped", kept & (param == FLOOR_AT_ZERO_PARAMETER)
                        & (F.col("parsed") < 0)))


def long_table(annotated: DataFrame) -> DataFrame:
    """The clean long table: one row per kept line."""
    return annotated.filter(F.col("status") == "kept").select(*LONG_COLUMNS)


def quarantine_reason() -> Column:
    return F.when(F.col("time_text").isNull(), "null_time").otherwise("malformed_time")


def quarantine(annotated: DataFrame) -> DataFrame:
    """Lines set aside because their time cannot be read, with the reason."""
    return (annotated.filter(F.col("status") == "bad_time")
            .withColumn("reason", quarantine_reason())
            .select(*QUARANTINE_COLUMNS))


def ingest_record_files(raw: DataFrame, rules: Rules = RANGE_RULES) -> DataFrame:
    """Record-file lines to the clean long table ``(folder, recordid, line_no, time_min, parameter, value)``."""
    return long_table(annotate_lines(raw, rules))


def folder_tables(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean measurements and the quarantine of a record folder's annotated lines."""
    return (annotated.filter("status = 'kept'").select("recordid", "time_min", "parameter", "value"),
            annotated.filter("status = 'bad_time'").select("file", "time_text", "parameter", "value_text",
                                                           quarantine_reason().alias("reason")))


def data_quality_report(annotated: DataFrame) -> DataFrame:
    """Per exact parameter text (NULL its own group): what ingest did to its lines."""
    status = F.col("status")
    return (annotated.groupBy("parameter")
            .agg(F.count("*").alias("lines"),
                 F.count_if(status == "bad_time").alias("bad_time"),
                 F.count_if(status == "unparsed").alias("unparsed"),
                 F.count_if(status == "out_of_range").alias("out_of_range"),
                 F.count_if(status == "kept").alias("kept"),
                 F.count_if(F.col("converted")).alias("converted"),
                 F.count_if(F.col("clamped")).alias("clamped")))


def write_long_table(long: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write lines as Parquet in the order of record, parameter and time.

    The files of a folder, in the order of their names, are sorted as a whole. Ranges are cut by all
    three columns, so a very long stay is written by several tasks. ``folder`` stays an ordinary
    column, with its text as it was; the partitions are named by its copy ``from_folder``.
    """
    ranged = long.repartitionByRange(*LINE_ORDER).withColumn("from_folder", F.col("folder"))
    _write_parts(ranged.sortWithinPartitions("from_folder", *LINE_ORDER), path, ["from_folder"], mode)


def _write_parts(lines: DataFrame, path: str, parts: list[str], mode: str = "overwrite") -> None:
    # Only a whole overwrite leaves the marker that tells a complete table.
    (lines.write.mode(mode).option("partitionOverwriteMode", "static").option("maxRecordsPerFile", FILE_LINES)
     .partitionBy(*parts).parquet(path))


def write_annotated_lines(lines: DataFrame, path: str, rules: Rules = RANGE_RULES) -> None:
    """Annotate the lines of deliveries and write each once with its outcome, in the order of :func:`write_long_table`.

    One pass yields measurements, quarantine and quality report. The raw texts are kept for quarantined
    lines only. Copies of a line agree in record, parameter and time, so they meet in the range that the
    line is written to: the lines move once. They are also sorted once, in the order of the files, which
    puts copies side by side.
    """
    unread = F.col("time_min").isNull()
    placed = _timed(lines).withColumn("time_text", F.when(unread, F.col("time_text"))).repartitionByRange(*LINE_ORDER)
    parts = ["status", "from_folder"]
    copies = Window.partitionBy(*parts, *LINE_ORDER, "file_name", "file_mtime", "line_no").orderBy("line_no")
    once = (_annotate_timed(placed, rules).withColumn("from_folder", F.col("folder"))
            .withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1"))
    raw = [c for c in QUARANTINE_COLUMNS if c not in (*LONG_COLUMNS, "reason")]
    _write_parts(once.select(*LONG_COLUMNS, *[F.when(unread, F.col(c)).alias(c) for c in raw], "converted", "clamped", *parts),
                 path, parts)


# Reference SQL: the clean long table and its side outputs, stated over ``vitals_raw``.
ANNOTATED_LINES_SQL = r"""
WITH files AS (
  SELECT *, CAST(regexp_extract(file_name, '^([0-9]+)\.txt$', 1) AS BIGINT) AS recordid
  FROM vitals_raw WHERE regexp_matches(file_name, '^[0-9]+\.txt$')
), newest AS (
  SELECT folder, file_name, max(file_mtime) AS file_mtime FROM files GROUP BY folder, file_name
), cur AS (
  SELECT DISTINCT ON (f.folder, f.file_name, f.line_no) f.*
  FROM files f JOIN newest n USING (folder, file_name, file_mtime)
), parsed AS (
  SELECT *,
    TRY_CAST(regexp_extract(time_text, '^\s*(\d+):(\d+)\s*$', 1) AS BIGINT) * 60
      + TRY_CAST(regexp_extract(time_text, '^\s*(\d+):(\d+)\s*$', 2) AS BIGINT) AS time_min,
    TRY_CAST(nullif(regexp_extract(value_text,
      '(?i)^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?|nan))\s*$', 1), '') AS DOUBLE) AS p0
  FROM cur WHERE parameter IS DISTINCT FROM 'RecordID'
), conv AS (
  SELECT *, CASE WHEN isnan(p0) THEN NULL ELSE p0 END AS parsed FROM parsed
), conv2 AS (
  SELECT *, CASE WHEN parameter = 'Temp' AND parsed BETWEEN 80 AND 120
                 THEN (parsed - 32) * 5.0 / 9.0 ELSE parsed END AS c FROM conv
), cleaned AS (
  SELECT *, CASE
    WHEN parameter = 'HR' THEN CASE WHEN c BETWEEN 20 AND 300 THEN c END
    WHEN parameter = 'RespRate' THEN CASE WHEN c BETWEEN 2 AND 80 THEN c END
    WHEN parameter = 'Temp' THEN CASE WHEN c BETWEEN 25 AND 45 THEN c END
    WHEN parameter IN ('NISysABP', 'SysABP') THEN CASE WHEN c BETWEEN 50 AND 300 THEN c END
    WHEN parameter IN ('NIDiasABP', 'DiasABP') THEN CASE WHEN c BETWEEN 20 AND 200 THEN c END
    WHEN parameter IN ('NIMAP', 'MAP') THEN CASE WHEN c BETWEEN 30 AND 250 THEN c END
    WHEN parameter = 'Glucose' THEN CASE WHEN c BETWEEN 1 AND 100 THEN c END
    WHEN parameter = 'GCS' THEN CASE WHEN c BETWEEN 3 AND 15 THEN c END
    WHEN parameter = 'Urine' THEN CASE WHEN c < 0 THEN 0.0 ELSE c END
    ELSE c END AS value
  FROM conv2
)
SELECT *, CASE WHEN time_min IS NULL THEN 'bad_time' WHEN parsed IS NULL THEN 'unparsed'
               WHEN value IS NULL THEN 'out_of_range' ELSE 'kept' END AS status
FROM cleaned
"""

CLEAN_LONG_TABLE_SQL = f"""
SELECT folder, recordid, line_no, time_min, parameter, value
FROM ({ANNOTATED_LINES_SQL}) a WHERE status = 'kept'
"""

QUARANTINED_LINES_SQL = f"""
SELECT folder, file_name, file_mtime, line_no, time_text, parameter, value_text,
       CASE WHEN time_text IS NULL THEN 'null_time' ELSE 'malformed_time' END AS reason
FROM ({ANNOTATED_LINES_SQL}) a WHERE status = 'bad_time'
"""

LINE_OUTCOMES_BY_PARAMETER_SQL = f"""
SELECT parameter, count(*) AS lines,
  count(*) FILTER (WHERE status = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE status = 'unparsed') AS unparsed,
  count(*) FILTER (WHERE status = 'out_of_range') AS out_of_range,
  count(*) FILTER (WHERE status = 'kept') AS kept,
  count(*) FILTER (WHERE status = 'kept' AND parameter = 'Temp' AND parsed BETWEEN 80 AND 120) AS converted,
  count(*) FILTER (WHERE status = 'kept' AND parameter = 'Urine' AND parsed < 0) AS clamped
FROM ({ANNOTATED_LINES_SQL}) a GROUP BY parameter
"""
