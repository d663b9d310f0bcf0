"""Jobs over record-file deliveries: each takes a session and the folder of input tables.

The cleaned lines are written once below the checkpoint folder, under a key made of the input files.
The measurements, the quarantine and the quality report of the same deliveries are read from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import cleaning, static
from vigil.session import input_fingerprint, stored_table, work_dir
from vigil.sources import records
from vigil.sources.tables import read_table, table_path


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vitals_raw")


def store(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """The folder of the tables stored for the present content of the named inputs."""
    key = input_fingerprint(spark, [table_path(tables_dir, n) for n in ("vitals_raw", *names)])
    return work_dir(spark, "tables", key)


def annotated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of ``vitals_raw``'s newest deliveries with its outcome, a partition for each outcome."""
    return lines_without(spark, tables_dir, "lines", records.superseded_deliveries)


def lines_without(spark: SparkSession, tables_dir: str, name: str, deliveries: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored table ``name`` of all lines with their outcome, but for those of some ``deliveries``."""
    folder, raw = store(spark, tables_dir), raw_lines(spark, tables_dir)

    def lines() -> DataFrame:
        dropped = stored_table(spark, f"{folder}/{deliveries.__name__}", lambda: deliveries(raw))
        return records.without_deliveries(records.record_file_lines(raw), dropped)
    return stored_table(spark, f"{folder}/{name}", lines, cleaning.write_annotated_lines)


def clean_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean long table of measurements built from ``vitals_raw``."""
    return cleaning.long_table(annotated_lines(spark, tables_dir))


def first_clean_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurements as each file's first delivery gave them, before any correction."""
    return cleaning.long_table(lines_without(spark, tables_dir, "first_lines", records.later_deliveries))


def ingest_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest deliveries of record files, parsed, range-checked: the clean long table.

    The same pass stores the quarantine of lines with unreadable times.
    """
    return clean_long(spark, tables_dir)


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose elapsed time cannot be read, with the reason."""
    return cleaning.quarantine(annotated_lines(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parameter name, how many lines ingest kept, nulled, converted or clamped."""
    return cleaning.data_quality_report(annotated_lines(spark, tables_dir))


def record_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per record file, first and newest times and the newest line count."""
    return records.record_file_index(raw_lines(spark, tables_dir))


def file_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that each file's newest delivery changed against the one before."""
    return records.file_redelivery_changes(raw_lines(spark, tables_dir))


def static_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One repaired row of static descriptors per record."""
    return stored_table(spark, f"{store(spark, tables_dir)}/static",
                        lambda: static.static_table(clean_long(spark, tables_dir)))
