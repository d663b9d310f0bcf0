"""Continuous ingest of record-file deliveries with Structured Streaming.

Deliveries land as files of raw lines (the ``vitals_raw`` layout) in a landing folder.
Each micro-batch is cleaned and becomes a segment, a folder with three Parquet tables:

``files``   the deliveries that the batch brought lines of
``lines``   these lines with their clean values and what cleaning did to them, each line once
``latest``  each delivery's latest clean value of every parameter, with its row count

One small manifest names the segments that count, and so makes a batch visible in all tables at
once. A stop at any moment leaves the last manifest and all that it names untouched, and the
stream sends the batch again.

A batch costs what it brings, however long the history is. A newer delivery of a file replaces the
older one through its row in ``files``: readers leave out the rows of replaced deliveries, and an
older delivery arriving late changes nothing. Lines of one delivery split over several batches, or
sent again after a stop, are joined up. When ``MERGED_SEGMENTS`` segments of one rank have
gathered, they are merged into one of the next rank, without replaced deliveries. So a line is
rewritten a few times at most, and readers open few segments.

Readers keep what they have opened: folders are never changed once they are written. Those that
no manifest names any more can be deleted when nobody reads them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.cleaning import annotate_delivery_lines, long_table, quarantine
from vigil.session import path_exists
from vigil.sources.records import DELIVERY_KEYS, FILE_KEYS, record_file_lines
from vigil.sources.schemas import VITALS_RAW

DEFAULT_BUCKETS = 64
MERGED_SEGMENTS = 8
# Lines of a file that stay together. Longer files are spread over several tasks.
FILE_CHUNK = 10_000

DELIVERY = "folder string, file_name string, file_mtime timestamp, recordid bigint"
SEGMENT_TABLES = {
    "files": DELIVERY,
    "lines": f"{DELIVERY}, line_no bigint, time_min bigint, parameter string, value double, time_text string, "
             "value_text string, status string",
    "latest": f"{DELIVERY}, parameter string, time_min bigint, line_no bigint, value double, rows bigint",
}


@dataclass(frozen=True)
class StreamTables:
    """Location of the merged target tables, and into how many buckets new ones cut a segment's lines."""

    root: str
    buckets: int = DEFAULT_BUCKETS

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])


@dataclass(frozen=True)
class Manifest:
    """The folder and rank of each segment, oldest first. The number of buckets is that of the first batch."""

    number: int
    buckets: int
    segments: list[tuple[str, int]]


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def read_manifest(spark: SparkSession, tables: StreamTables) -> Manifest:
    """The newest manifest; before the first batch, one without segments."""
    fs, folder = _file_system(spark, tables.path("manifests"))
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()]
    if not numbers:
        return Manifest(0, tables.buckets, [])
    text = spark.read.text(tables.path("manifests", f"{max(numbers)}.json"), wholetext=True).first().value
    held = json.loads(text)
    return Manifest(max(numbers), held["buckets"], [(folder, rank) for folder, rank in held["segments"]])


def write_manifest(spark: SparkSession, tables: StreamTables, manifest: Manifest) -> None:
    """Write the manifest beside the others and give it its name in one step."""
    fs, draft = _file_system(spark, tables.path("manifests", f"draft-{uuid.uuid4().hex}"))
    out = fs.create(draft)
    out.write(bytearray(json.dumps({"buckets": manifest.buckets, "segments": manifest.segments}).encode()))
    out.close()
    _, final = _file_system(spark, tables.path("manifests", f"{manifest.number}.json"))
    if not fs.rename(draft, final):
        raise RuntimeError(f"Another stream has written {final}")


def delivery_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw delivery lines arriving as Parquet files in ``landing_dir``, oldest files first."""
    reader = spark.readStream.schema(VITALS_RAW).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _segment_table(spark: SparkSession, tables: StreamTables, segments: list[tuple[str, int]], name: str) -> DataFrame:
    """One table of several segments together."""
    if not segments:
        return spark.createDataFrame([], SEGMENT_TABLES[name])
    return spark.read.schema(SEGMENT_TABLES[name]).parquet(*[tables.path("batches", folder, name) for folder, _ in segments])


def _write_buckets(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def delivery_states(files: DataFrame) -> DataFrame:
    """Per delivery: in how many segments its lines lie, and whether a newer one of its file replaced it."""
    newest = F.max("file_mtime").over(Window.partitionBy(*FILE_KEYS))
    return (files.groupBy(*DELIVERY_KEYS).agg(F.count("*").alias("segments"))
            .withColumn("replaced", F.col("file_mtime") < newest))


def _current_rows(spark: SparkSession, tables: StreamTables, manifest: Manifest, name: str,
                  segments: list[tuple[str, int]] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Rows of ``name`` of the deliveries that lie in one segment, and the lines of those spread over several.

    Both without replaced deliveries. The second is None where no delivery is spread. Replaced and spread
    deliveries are few, so the joins look for these and not for all others.
    """
    segments = manifest.segments if segments is None else segments
    states = delivery_states(_segment_table(spark, tables, manifest.segments, "files"))
    whole = _segment_table(spark, tables, segments, name).join(states.filter("replaced or segments > 1"), DELIVERY_KEYS, "left_anti")
    spread = states.filter("not replaced and segments > 1")
    if spread.isEmpty():
        return whole, None
    lines = _segment_table(spark, tables, segments, "lines").join(spread, DELIVERY_KEYS, "left_semi")
    return whole, lines.dropDuplicates([*DELIVERY_KEYS, "line_no"])


def _current_lines(spark: SparkSession, tables: StreamTables, manifest: Manifest,
                   segments: list[tuple[str, int]] | None = None) -> DataFrame:
    whole, spread = _current_rows(spark, tables, manifest, "lines", segments)
    return whole if spread is None else whole.unionByName(spread)


def delivery_latest(lines: DataFrame) -> DataFrame:
    """Per delivery and exact parameter name: the clean value at the largest time, then line number, and the row count."""
    return (lines.filter("status = 'kept'").groupBy(*DELIVERY_KEYS, "recordid", "parameter")
            .agg(F.max(F.struct("time_min", "line_no", "value")).alias("_l"), F.count("*").alias("rows"))
            .select(*DELIVERY_KEYS, "recordid", "parameter", "_l.*", "rows"))


def latest_values(deliveries: DataFrame) -> DataFrame:
    """Per record and exact parameter name: the value at the largest time, over the record's deliveries.

    Ties go to the larger line number, then the later folder name; ``rows`` counts the pair's rows.
    """
    return (deliveries.groupBy("recordid", "parameter")
            .agg(F.max(F.struct("time_min", "line_no", "folder", "value")).alias("_l"), F.sum("rows").alias("rows"))
            .select("recordid", "parameter", "_l.time_min", "_l.value", "rows"))


def _write_segment(spark: SparkSession, tables: StreamTables, folder: str, files: DataFrame, lines: DataFrame) -> None:
    _write_buckets(files, tables.path("batches", folder, "files"))
    _write_buckets(lines.select(*_segment_table(spark, tables, [], "lines").columns), tables.path("batches", folder, "lines"))
    written = _segment_table(spark, tables, [(folder, 0)], "lines")
    _write_buckets(delivery_latest(written), tables.path("batches", folder, "latest"))


def merge_batch(batch: DataFrame, tables: StreamTables) -> None:
    """Merge one micro-batch of raw delivery lines into the target tables."""
    spark = batch.sparkSession
    manifest = read_manifest(spark, tables)
    lines = record_file_lines(batch)
    if lines.isEmpty():
        return
    # Copies of a line count once. They meet in a bucket, as all lines of a short file do.
    chunk = F.floor(F.col("line_no") / FILE_CHUNK)
    once = (lines.select(*DELIVERY_KEYS, "recordid", "line_no", "time_text", "parameter", "value_text", chunk.alias("_chunk"))
            .repartition(manifest.buckets, *FILE_KEYS, "_chunk").dropDuplicates([*DELIVERY_KEYS, "_chunk", "line_no"]))
    bad_time = F.col("status") == "bad_time"
    # All lines are written with their outcome: a filter by outcome would parse each line several times.
    cleaned = annotate_delivery_lines(once).withColumns({c: F.when(bad_time, F.col(c)) for c in ("time_text", "value_text")})
    folder = f"batch-{manifest.number + 1}-{uuid.uuid4().hex}"
    _write_segment(spark, tables, folder, lines.select(*DELIVERY_KEYS, "recordid").distinct(), cleaned)
    manifest = Manifest(manifest.number + 1, manifest.buckets, [*manifest.segments, (folder, 0)])
    write_manifest(spark, tables, manifest)
    merge_segments(spark, tables, manifest)


def merge_segments(spark: SparkSession, tables: StreamTables, manifest: Manifest) -> None:
    """Merge the newest segments while ``MERGED_SEGMENTS`` of them have the same rank."""
    while True:
        kept, merged = manifest.segments[:-MERGED_SEGMENTS], manifest.segments[-MERGED_SEGMENTS:]
        rank = merged[-1][1]
        if len(merged) < MERGED_SEGMENTS or any(r != rank for _, r in merged):
            return
        files = _segment_table(spark, tables, merged, "files").distinct()
        replaced = delivery_states(_segment_table(spark, tables, manifest.segments, "files")).filter("replaced")
        folder = f"merged-{manifest.number + 1}-{uuid.uuid4().hex}"
        _write_segment(spark, tables, folder, files.join(replaced, DELIVERY_KEYS, "left_anti"),
                       _current_lines(spark, tables, manifest, merged))
        manifest = Manifest(manifest.number + 1, manifest.buckets, [*kept, (folder, rank + 1)])
        write_manifest(spark, tables, manifest)


def start_record_ingest(stream: DataFrame, tables: StreamTables, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start merging a delivery stream into ``tables``; progress is kept in ``checkpoint_dir``.

    ``available_now`` processes what has landed and stops; otherwise the stream runs on a
    processing-time trigger. A restart with the same checkpoint resumes after the last
    completed batch.
    """
    writer = (stream.writeStream
              .foreachBatch(lambda df, _: merge_batch(df, tables))
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_long_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return long_table(_current_lines(spark, tables, read_manifest(spark, tables)))


def read_quarantine(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return quarantine(_current_lines(spark, tables, read_manifest(spark, tables)))


def read_latest_values(spark: SparkSession, tables: StreamTables) -> DataFrame:
    whole, spread = _current_rows(spark, tables, read_manifest(spark, tables), "latest")
    return latest_values(whole if spread is None else whole.unionByName(delivery_latest(spread)))


# Delivery monitoring: per-batch counts of each delivery, totalled per day on read.

def count_batch_deliveries(batch: DataFrame, batch_id: int, target: str) -> None:
    """Lines per delivery in one micro-batch, written as that batch's own partition.

    Overwriting the batch's partition makes a replay after a stop idempotent.
    """
    (record_file_lines(batch)
     .groupBy(*FILE_KEYS, "file_mtime").agg(F.count("*").alias("lines"))
     .write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}"))


def start_delivery_monitor(stream: DataFrame, target: str, checkpoint_dir: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: count_batch_deliveries(df, bid, target))
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def delivery_volume_by_day(spark: SparkSession, target: str) -> DataFrame:
    """Deliveries, redeliveries and lines per UTC day of modification time.

    A delivery's lines may arrive over several batches and late rows of a closed day are
    in the per-batch table too, so each day is totalled from all batches on read. A
    delivery is a redelivery when its file had an earlier delivery.
    """
    empty = "day date, deliveries bigint, redeliveries bigint, lines bigint"
    if not path_exists(spark, target):
        return spark.createDataFrame([], empty)
    per_batch = spark.read.parquet(target)
    deliveries = per_batch.groupBy(*FILE_KEYS, "file_mtime").agg(F.sum("lines").alias("lines"))
    first = deliveries.groupBy(*FILE_KEYS).agg(F.min("file_mtime").alias("_first"))
    tagged = deliveries.join(first, FILE_KEYS)
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("file_mtime")) / 86400).cast("int"))
    return (tagged.groupBy(utc_day.alias("day"))
            .agg(F.count("*").alias("deliveries"),
                 F.count_if(F.col("file_mtime") > F.col("_first")).alias("redeliveries"),
                 F.sum("lines").cast("bigint").alias("lines")))
