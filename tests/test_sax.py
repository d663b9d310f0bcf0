"""SAX operators against the reference SQL and a hand-worked record."""

import math

import pytest
from pyspark.sql import functions as F
from vigil.functions.parsing import elapsed_minutes
from vigil.operators import cleaning

LONG = cleaning.CLEAN_LONG_TABLE_SQL


def hand_long(spark):
    rows = [("HR", 0, 60.0), ("HR", 10, 70.0), ("HR", 20, 80.0), ("HR", 30, 90.0), ("HR", 60, 100.0),
            ("RespRate", 1, 10.0), ("RespRate", 9, 20.0), ("Temp", 5, 37.0), ("Temp", 55, 37.0),
            ("GCS", 600, 15.0)]
    data = [("set-a", 7, i, t, p, v) for i, (p, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "folder string, recordid long, line_no long, time_min long, "
                                       "parameter string, value double")


def test_time_with_too_many_digits_is_unreadable(spark):
    times = spark.createDataFrame([("999999999999999999:00",), ("9223372036854775807:07",), ("01:30",)], "t string")
    assert [r[0] for r in times.select(elapsed_minutes(F.col("t"))).collect()] == [None, None, 90]
