"""Record files and CSV exports read from disk, on small made-up files."""

import math

import pytest
from pyspark.sql import functions as F

from vigil.operators import cleaning
from vigil.session import stored_table


def test_long_table_keeps_folder_names_as_text(spark, tmp_path):
    rows = spark.createDataFrame([(f, 1, i, i, "HR", 80.0) for i, f in enumerate(["007", "", "a b"])],
                                 "folder string, recordid bigint, line_no bigint, time_min bigint, parameter string, value double")
    path = str(tmp_path / "long")
    cleaning.write_long_table(rows, path)
    back = spark.read.parquet(path).select(*cleaning.LONG_COLUMNS)
    assert back.select("folder").orderBy("line_no").collect() == [("007",), ("",), ("a b",)]
    assert (tmp_path / "long" / "_SUCCESS").exists() and back.filter(F.col("folder") == "007").count() == 1


def test_files_of_the_long_table_are_sorted_as_a_whole(spark, tmp_path):
    rows = spark.range(20_000).select(
        F.lit("a").alias("folder"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50).cast("bigint").alias("recordid"),
        F.col("id").alias("line_no"), (F.col("id") * 7919 % 10_007).alias("time_min"), F.lit("HR").alias("parameter"),
        F.lit(80.0).alias("value"))
    path = tmp_path / "long"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cleaning.write_long_table(rows, str(path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    names = sorted(path.glob("from_folder=a/*.parquet"))
    read = [(r.recordid, r.time_min) for name in names for r in spark.read.parquet(str(name)).collect()]
    assert len(names) > 4 and len(read) == 20_000 and read == sorted(read)


def test_sessions_that_build_a_table_at_once_do_not_disturb_each_other(spark, tmp_path):
    path = str(tmp_path / "store" / "table")

    def slow():
        stored_table(spark, path, lambda: spark.range(5))  # another session finishes first
        return spark.range(7)
    assert stored_table(spark, path, slow).count() == 5
    assert [p.name for p in (tmp_path / "store").iterdir()] == ["table"]


def test_failed_build_leaves_no_table(spark, tmp_path):
    path = str(tmp_path / "store" / "table")

    def half(df, to):
        df.write.parquet(to)
        raise OSError("made up for the test")
    with pytest.raises(OSError):
        stored_table(spark, path, lambda: spark.range(5), half)
    assert stored_table(spark, path, lambda: spark.range(3)).count() == 3
