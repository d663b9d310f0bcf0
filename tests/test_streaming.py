"""Streaming ingest against batch ingest of the same deliveries, through stops and restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from vigil.operators import cleaning
from vigil.sources.schemas import VITALS_RAW
from vigil.sources.tables import read_table
from vigil.streaming import record_stream as rs

LONG = cleaning.LONG_COLUMNS


def day(d, h=0):
    return dt.datetime(2026, 3, d, h)


# Made-up record-file lines for the test: (folder, file, mtime, line_no, time, parameter, value).
FIRST = [
    ("set-a", "1.txt", day(1), 1, "00:00", "RecordID", "1"),
    ("set-a", "1.txt", day(1), 2, "00:00", "Age", "54"),
    ("set-a", "1.txt", day(1), 3, "00:05", "HR", "80"),
    ("set-a", "1.txt", day(1), 4, "00:07", "HR", "999"),
    ("set-a", "1.txt", day(1), 5, "--:--", "HR", "70"),
    ("set-a", "2.txt", day(1, 5), 1, "00:10", "Temp", "99.5"),
    ("set-a", "2.txt", day(1, 5), 2, "00:10", "Temp", "99.5"),
    ("set-a", "notes.md", day(1), 1, "00:00", "HR", "1"),
]
SECOND = [
    # newer delivery of 1.txt: replaces every older line
    ("set-a", "1.txt", day(3), 1, "00:00", "RecordID", "1"),
    ("set-a", "1.txt", day(3), 2, "00:20", "HR", "85"),
    # first half of a delivery of 3.txt, whose second half comes in the next wave
    ("set-b", "3.txt", day(3), 1, "01:00", "Urine", "-5"),
    ("set-b", "3.txt", day(3), 1, "01:00", "Urine", "-5"),
]
THIRD = [
    ("set-b", "3.txt", day(3), 2, "02:00", "Urine", "40"),
    # an older delivery of 1.txt arriving late: changes nothing
    ("set-a", "1.txt", day(2), 1, "00:30", "HR", "60"),
    # a newer delivery of 2.txt whose only line is unreadable: its kept rows are retracted
    ("set-a", "2.txt", day(4), 1, "1:2:3", "Temp", "37"),
]


def land(spark, landing, rows):
    spark.createDataFrame(rows, VITALS_RAW).coalesce(1).write.mode("append").parquet(landing)


def run_waves(spark, waves, files_per_trigger=1):
    run = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    tables = rs.StreamTables(f"{run}/tables", buckets=4)
    for rows in waves:
        land(spark, f"{run}/landing", rows)
        stream = rs.delivery_stream(spark, f"{run}/landing", files_per_trigger)
        rs.start_record_ingest(stream, tables, f"{run}/checkpoint").awaitTermination()
        rs.start_delivery_monitor(rs.delivery_stream(spark, f"{run}/landing", files_per_trigger),
                                  f"{run}/counts", f"{run}/monitor").awaitTermination()
    return run, tables


def test_stream_equals_batch_ingest(spark):
    waves = [FIRST, SECOND, THIRD]
    run, tables = run_waves(spark, waves)
    everything = spark.createDataFrame([r for w in waves for r in w], VITALS_RAW)
    want = rows_of_spark(cleaning.ingest_record_files(everything), LONG)
    got = rows_of_spark(rs.read_long_table(spark, tables), LONG)
    assert_same_rows(got, want)
    assert sorted(r[3] for r in got if r[1] == 1) == [20]
    assert sorted(r[5] for r in got if r[1] == 3) == [0.0, 40.0]
    assert not [r for r in got if r[1] == 2]
    bad = rs.read_quarantine(spark, tables).collect()
    assert [(b.file_name, b.reason) for b in bad] == [("2.txt", "malformed_time")]


def test_replayed_batch_changes_nothing(spark):
    run, tables = run_waves(spark, [FIRST, SECOND])
    before = rows_of_spark(rs.read_long_table(spark, tables), LONG)
    # Replaying the same lines (as after a stop before the checkpoint was written).
    batch = spark.createDataFrame(SECOND, VITALS_RAW)
    rs.merge_batch(batch, tables)
    assert_same_rows(rows_of_spark(rs.read_long_table(spark, tables), LONG), before)


@pytest.mark.parametrize("writes", range(6))
def test_a_stop_between_two_writes_loses_nothing(spark, monkeypatch, writes):
    run, tables = run_waves(spark, [FIRST], None)
    batch = spark.createDataFrame(SECOND + THIRD, VITALS_RAW)
    before = rows_of_spark(rs.read_long_table(spark, tables), LONG)
    write, left = rs._write_buckets, iter(range(writes))

    def stopping(*args):
        if next(left, None) is None:
            raise InterruptedError
        write(*args)

    def stopped(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(rs, "_write_buckets", stopping)
        patch.setattr(rs, "write_manifest", stopped)
        with pytest.raises(InterruptedError):
            rs.merge_batch(batch, tables)
    assert_same_rows(rows_of_spark(rs.read_long_table(spark, tables), LONG), before)
    # A restart may name another number of buckets; the tables keep theirs.
    rs.merge_batch(batch, rs.StreamTables(tables.root, buckets=9))
    everything = spark.createDataFrame(FIRST + SECOND + THIRD, VITALS_RAW)
    assert_same_rows(rows_of_spark(rs.read_long_table(spark, tables), LONG),
                     rows_of_spark(cleaning.ingest_record_files(everything), LONG))


def test_a_batch_writes_only_its_own_lines(spark):
    # Made-up deliveries of two records that share the only bucket.
    tables = rs.StreamTables(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), buckets=1)
    for record in ("7", "8"):
        rows = [("set-a", f"{record}.txt", day(1), n, "00:05", "HR", "80") for n in range(1, 6)]
        rs.merge_batch(spark.createDataFrame(rows, VITALS_RAW), tables)
    assert rs.read_long_table(spark, tables).count() == 10
    assert spark.read.parquet(f"{tables.root}/batches/*/lines").count() == 10


def test_merged_segments_hold_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr(rs, "MERGED_SEGMENTS", 2)
    tables = rs.StreamTables(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), buckets=2)
    waves = [FIRST, SECOND, THIRD, SECOND]
    for wave in waves:
        rs.merge_batch(spark.createDataFrame(wave, VITALS_RAW), tables)
    everything = spark.createDataFrame([r for w in waves for r in w], VITALS_RAW)
    assert len(rs.read_manifest(spark, tables).segments) == 1
    assert_same_rows(rows_of_spark(rs.read_long_table(spark, tables), LONG),
                     rows_of_spark(cleaning.ingest_record_files(everything), LONG))
    assert [b.file_name for b in rs.read_quarantine(spark, tables).collect()] == ["2.txt"]
    latest = {(r.recordid, r.parameter): (r.time_min, r.value, r.rows) for r in rs.read_latest_values(spark, tables).collect()}
    assert latest == {(1, "HR"): (20, 85.0, 1), (3, "Urine"): (120, 40.0, 2)}


def test_latest_values_match_brute_force(spark):
    run, tables = run_waves(spark, [FIRST, SECOND, THIRD])
    long = rs.read_long_table(spark, tables).collect()
    want = {}
    for r in long:
        key = (r.recordid, r.parameter)
        best = want.get(key)
        rank = (r.time_min, r.line_no, r.folder)
        if best is None or rank > best[0]:
            want[key] = (rank, r.value, (best[2] if best else 0) + 1)
        else:
            want[key] = (best[0], best[1], best[2] + 1)
    got = {(r.recordid, r.parameter): (r.time_min, r.value, r.rows)
           for r in rs.read_latest_values(spark, tables).collect()}
    assert got == {k: (v[0][0], v[1], v[2]) for k, v in want.items()}


def test_delivery_volume_counts(spark):
    run, _ = run_waves(spark, [FIRST, SECOND, THIRD])
    got = {r.day: (r.deliveries, r.redeliveries, r.lines)
           for r in rs.delivery_volume_by_day(spark, f"{run}/counts").collect()}
    assert got == {
        dt.date(2026, 3, 1): (2, 0, 7),
        dt.date(2026, 3, 2): (1, 1, 1),
        dt.date(2026, 3, 3): (2, 1, 5),
        dt.date(2026, 3, 4): (1, 1, 1),
    }


@pytest.mark.parametrize("waves", [2, 3])
def test_stream_of_the_given_table(spark, odd_dir, waves):
    raw = read_table(spark, odd_dir, "vitals_raw")
    order = raw.select("file_mtime").distinct().orderBy("file_mtime").collect()
    cuts = [order[len(order) * k // waves].file_mtime for k in range(1, waves)]
    parts = []
    lo = None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("file_mtime") >= lo)
        if hi is not None:
            cond = cond & (F.col("file_mtime") < hi)
        parts.append(raw.filter(cond))
        lo = hi
    run = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    tables = rs.StreamTables(os.path.join(run, "tables"), buckets=8)
    for part in parts:
        part.write.mode("append").parquet(f"{run}/landing")
        stream = rs.delivery_stream(spark, f"{run}/landing", 2)
        rs.start_record_ingest(stream, tables, f"{run}/checkpoint").awaitTermination()
    want = rows_of_spark(cleaning.ingest_record_files(raw), LONG)
    assert_same_rows(rows_of_spark(rs.read_long_table(spark, tables), LONG), want)
