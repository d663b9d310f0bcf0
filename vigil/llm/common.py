"""Helpers that the text operators share: words, word hashes, staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.session import work_dir


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word.

    A word is a run of bytes other than the space and the five ASCII controls from tab to
    carriage return. ``bytes.split`` without an argument splits at exactly these.
    """
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(text: Column) -> Column:
    """The words of a text as an array. Splitting at one character avoids regular expressions."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_key(column: str):
    """A 16-byte digest of a text, null for a null text."""
    return F.unhex(F.md5(F.col(column).cast("binary")))


def map_rows(rows: DataFrame, make: Callable[..., Iterator[tuple]], schema: StructType) -> DataFrame:
    """Apply ``make(*row)`` to every row and return the tuples it yields.

    Rows travel as Arrow batches. Values are taken from a batch one at a time, so a task
    holds one batch and one row's working data, whatever the partition's size.
    """
    def run(batches):
        target = pa.schema(arrow_fields(schema))
        for batch in batches:
            out: list[tuple] = []
            for values in zip(*batch.columns, strict=True):
                out.extend(make(*(v.as_py() for v in values)))
                if len(out) >= 20_000:
                    yield to_batch(out, target)
                    out = []
            if out:
                yield to_batch(out, target)
    return rows.mapInArrow(run, schema)


def arrow_fields(schema: StructType) -> list[pa.Field]:
    from pyspark.sql.pandas.types import to_arrow_type
    return [pa.field(f.name, to_arrow_type(f.dataType)) for f in schema.fields]


def to_batch(rows: list[tuple], target: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)


def staged(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows below the session's shared checkpoint folder and read them back.

    Cuts the lineage: when an executor is lost, later stages read the table again instead
    of computing it again.
    """
    path = work_dir(spark, "llm", name, fresh=True)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
