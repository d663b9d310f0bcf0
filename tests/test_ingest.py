"""Ingest of record-file deliveries against the reference SQL, on two table sets."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from vigil.operators import cleaning, mtgp, static
from vigil.plans import ingest_jobs as jobs
from vigil.sources import records


@pytest.mark.parametrize("which", ["small", "odd"])
def test_long_table_matches_sql(spark, which, small_dir, odd_dir, duck_small, duck_odd):
    d, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(jobs.ingest_record_files(spark, d), con, cleaning.CLEAN_LONG_TABLE_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quarantine_and_quality_match_sql(spark, which, small_dir, odd_dir, duck_small, duck_odd):
    d, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(jobs.ingest_quarantine(spark, d), con, cleaning.QUARANTINED_LINES_SQL)
    assert_matches_sql(jobs.data_quality_report(spark, d), con,
                       cleaning.LINE_OUTCOMES_BY_PARAMETER_SQL)


def test_quality_report_laws(spark, odd_dir):
    rep = jobs.data_quality_report(spark, odd_dir).collect()
    kept = 0
    for r in rep:
        assert r.lines == r.bad_time + r.unparsed + r.out_of_range + r.kept
        assert r.converted <= r.kept and r.clamped <= r.kept
        kept += r.kept
    assert kept == jobs.ingest_record_files(spark, odd_dir).count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_file_catalogue_and_redeliveries(spark, which, small_dir, odd_dir, duck_small, duck_odd):
    d, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(jobs.record_file_index(spark, d), con, records.RECORD_FILE_CATALOGUE_SQL)
    assert_matches_sql(jobs.file_redelivery_changes(spark, d), con,
                       records.REDELIVERY_CHANGED_LINES_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_static_table_matches_sql(spark, which, small_dir, odd_dir, duck_small, duck_odd):
    d, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(jobs.static_table(spark, d), con,
                       static.repaired_static_table_sql(cleaning.CLEAN_LONG_TABLE_SQL))


def test_hand_worked_record_file(spark):
    # A made-up record file delivered twice, beside a stray notes file.
    t0, t1 = "2026-01-05 10:00:00", "2026-01-06 10:00:00"
    rows = [("set-a", "1001.txt", t0, 1, "00:00", "RecordID", "1001"),
            ("set-a", "1001.txt", t0, 2, "00:00", "Age", "50"),
            ("set-a", "1001.txt", t1, 1, "00:00", "RecordID", "1001"),
            ("set-a", "1001.txt", t1, 2, "00:00", "Age", "200"),
            ("set-a", "1001.txt", t1, 3, "00:00", "Gender", "-1"),
            ("set-a", "1001.txt", t1, 4, "00:00", "Height", "1800"),
            ("set-a", "1001.txt", t1, 5, "00:00", "ICUType", "3"),
            ("set-a", "1001.txt", t1, 6, "00:00", "Weight", "80"),
            ("set-a", "1001.txt", t1, 7, "00:07", "HR", "73"),
            ("set-a", "1001.txt", t1, 7, "00:07", "HR", "73"),
            ("set-a", "1001.txt", t1, 8, "00:37", "HR", "301"),
            ("set-a", "1001.txt", t1, 9, "01:00", "Temp", "104"),
            ("set-a", "1001.txt", t1, 10, "02:00", "Urine", "-5"),
            ("set-a", "1001.txt", t1, 11, "03:00", "GCS", "abc"),
            ("set-a", "1001.txt", t1, 12, "47:59", "Weight", " 82"),
            ("set-a", "1001.txt", t1, 13, "12.30", "HR", "80"),
            ("set-a", "1001.txt", t1, 14, None, "HR", "80"),
            ("set-a", "1001.txt", t1, 15, "04:00", "HR", "NaN"),
            ("set-a", "1001.txt", t1, 16, "04:00", "HR", "1d"),
            ("set-a", "notes.md", t1, 1, "00:00", "HR", "80")]
    raw = spark.createDataFrame(rows, "folder string, file_name string, file_mtime string, line_no long, "
                                      "time_text string, parameter string, value_text string") \
        .withColumn("file_mtime", __import__("pyspark.sql.functions", fromlist=["col"]).col("file_mtime").cast("timestamp"))
    long = cleaning.ingest_record_files(raw)
    got = sorted((r.parameter, r.time_min, round(r.value, 6)) for r in long.collect())
    assert got == [("Age", 0, 200.0), ("Gender", 0, -1.0), ("HR", 7, 73.0), ("Height", 0, 1800.0),
                   ("ICUType", 0, 3.0), ("Temp", 60, 40.0), ("Urine", 120, 0.0),
                   ("Weight", 0, 80.0), ("Weight", 2879, 82.0)]
    st = static.static_table(long).collect()[0]
    assert (st.Age, st.Gender, st.Height, st.ICUType, st.Weight) == (91.4, None, 180.0, 3.0, 82.0)
    q = {(r.line_no, r.reason) for r in cleaning.quarantine(cleaning.annotate_lines(raw)).collect()}
    assert q == {(13, "malformed_time"), (14, "null_time")}


def test_first_deliveries_are_the_lines_before_any_correction(spark):
    # Made-up deliveries: file 1 comes again with a correction and a line less, file 2 once; one line is repeated.
    rows = [("a", "1.txt", 1, 1, "80"), ("a", "1.txt", 1, 1, "80"), ("a", "1.txt", 1, 2, "81"), ("a", "1.txt", 2, 1, "90"),
            ("b", "1.txt", 2, 1, "70"), ("a", "2.txt", 3, 1, "60"), ("a", "notes.txt", 1, 1, "50")]
    raw = spark.createDataFrame([(f, n, m, k, "00:10", "HR", v) for f, n, m, k, v in rows],
                                "folder string, file_name string, file_mtime int, line_no bigint, time_text string, "
                                "parameter string, value_text string")
    lines = records.record_file_lines(raw)
    first = [(r.folder, r.recordid, r.line_no, r.value_text) for r in records.first_deliveries(lines).collect()]
    assert sorted(first) == [("a", 1, 1, "80"), ("a", 1, 2, "81"), ("a", 2, 1, "60"), ("b", 1, 1, "70")]
    assert sorted(r.value_text for r in records.newest_deliveries(lines).collect()) == ["60", "70", "90"]


def test_lines_are_not_shuffled_to_drop_superseded_deliveries(spark, small_dir, tmp_path):
    lines = records.record_file_lines(jobs.raw_lines(spark, small_dir))
    superseded = str(tmp_path / "superseded")
    records.superseded_deliveries(lines).coalesce(1).write.parquet(superseded)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")  # less than the lines have
    try:
        current = records.without_deliveries(lines, spark.read.parquet(superseded))
        assert "Exchange hashpartitioning" not in current._jdf.queryExecution().executedPlan().toString()
        assert current.dropDuplicates().count() == records.newest_deliveries(lines).count() < lines.dropDuplicates().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("name, recordid", [("7.txt", 7), ("007.txt", 7), (".txt", None), ("7.txt\n", None), ("7a.txt", None),
                                            ("-7.txt", None), ("7.txt.bak", None), ("99999999999999999999.txt", None)])
def test_only_files_named_by_a_number_are_records(spark, name, recordid):
    found = records.record_file_lines(spark.createDataFrame([(name,)], "file_name string")).collect()
    assert [r.recordid for r in found] == ([] if recordid is None else [recordid])


def test_stored_lines_are_sorted_as_a_whole_without_copies(spark, tmp_path):
    # Made-up lines of one long stay and several short ones, each of them delivered twice over.
    line = spark.range(6000).select(
        F.lit("a").alias("folder"), F.concat(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50).cast("string"), F.lit(".txt"))
        .alias("file_name"), F.lit(1).alias("file_mtime"), F.col("id").alias("line_no"),
        F.concat((F.col("id") * 7919 % 97).cast("string"), F.lit(":05")).alias("time_text"), F.lit("HR").alias("parameter"),
        F.when(F.col("id") % 10 == 0, "x").otherwise("80").alias("value_text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cleaning.write_annotated_lines(records.record_file_lines(line.union(line)), str(tmp_path / "lines"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    names = sorted(tmp_path.glob("lines/status=kept/from_folder=a/*.parquet"))
    read = [(r.recordid, r.time_min) for name in names for r in spark.read.parquet(str(name)).collect()]
    assert len(names) > 1 and len(read) == 5400 and read == sorted(read)
    assert spark.read.parquet(str(tmp_path / "lines")).filter("status = 'unparsed'").count() == 600


def test_points_of_a_record_are_gathered_by_spans_of_its_stay(spark):
    rows = [("b", 1, 1, 1500, "HR", 4.0), ("a", 1, 9, 1500, "HR", 3.0), ("a", 1, 2, 10, "HR", 1.0), ("a", 1, 3, 800, "HR", 2.0),
            ("a", 1, 4, 5, "GCS", 5.0), ("a", 1, 5, 5, "Age", 60.0), ("a", 2, 1, 5, "HR", 80.0)]
    long = spark.createDataFrame(rows, "folder string, recordid bigint, line_no bigint, time_min bigint, parameter string, value double")
    data = mtgp.mtgp_dataset(long, min_points=5)
    (record,) = data.collect()
    assert (record.recordid, record.n_points) == (1, 5)
    assert [(p.time_h, p.task, p.y) for p in record.points] == [
        (10 / 60, 0, 1.0), (800 / 60, 0, 2.0), (25.0, 0, 3.0), (25.0, 0, 4.0), (5 / 60, 5, 5.0)]
    # Only sorted spans meet for a record, not its single points with all that orders them.
    grouped = data._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Aggregate [recordid" in line and "span" in line for line in grouped) >= 1


def test_stored_lines_are_cut_into_short_files(spark, tmp_path, monkeypatch):
    # Made-up lines that compress to almost nothing: their number must bound a file, not their bytes.
    monkeypatch.setattr(cleaning, "FILE_LINES", 100)
    long = spark.range(1000).select(F.lit("set-a").alias("folder"), F.lit(1).cast("bigint").alias("recordid"), F.col("id").alias("line_no"),
                                    F.lit(0).cast("bigint").alias("time_min"), F.lit("HR").alias("parameter"), F.lit(80.0).alias("value"))
    cleaning.write_long_table(long, f"{tmp_path}/long")
    counts = [r["count"] for r in spark.read.parquet(f"{tmp_path}/long").groupBy(F.input_file_name()).count().collect()]
    assert sum(counts) == 1000 and max(counts) <= 100
