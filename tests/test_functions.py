"""Column expressions on small rows, including odd text."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pawprint.functions import (
    UNICODE_SPACES,
    band_classify,
    band_ordinal,
    blank_to_null,
    display_label,
    lenient_int,
    numeric_envelope,
    partition_value,
    range_midpoint,
    round_half_away,
    strict_int,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_to_null_trims_unicode_spaces_only(spark):
    nbsp, ideographic = UNICODE_SPACES[1], UNICODE_SPACES[-1]
    got = one_col(spark, [f"{nbsp} a {ideographic}", "   ", "\ta", "", None], blank_to_null)
    assert got == ["a", None, "\ta", None, None]


def test_lenient_int_rounds_half_away_and_refuses_junk(spark):
    got = one_col(spark, ["12", "12.5", "-12.5", "+7", ".5", "7.", "1e3", "12 years", "x", "99999999999", "12\n"], lenient_int)
    assert got == [12, 13, -13, 7, 1, 7, None, None, None, None, None]


def test_strict_int_raises_on_junk(spark):
    assert one_col(spark, [" 42 ", None, " "], lambda c: strict_int(c, "id")) == [42, None, None]
    with pytest.raises(PySparkException):
        one_col(spark, ["n/a"], lambda c: strict_int(c, "id"))


def test_numeric_envelope(spark):
    lo = one_col(spark, ["Male: 55-65; Female: 45-55", "20", "unknown", "-3", "1,200", None], lambda c: numeric_envelope(c)[0])
    hi = one_col(spark, ["Male: 55-65; Female: 45-55", "20", "unknown", "-3", "1,200", None], lambda c: numeric_envelope(c)[1])
    assert lo == [45.0, 20.0, None, 3.0, 1.0, None]
    assert hi == [65.0, 20.0, None, 3.0, 200.0, None]


def test_midpoint_and_rounding(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(range_midpoint("a", "b")).collect()] == [1.5, None]
    df = spark.createDataFrame([(2.675,), (-0.25,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 1)).collect()] == [2.7, -0.3, 0.1]


def test_bands_and_ordinals(spark):
    df = spark.createDataFrame([(4.99,), (5.0,), (10.0,), (25.0,), (45.0,), (None,)], "w double")
    labels = [r[0] for r in df.select(band_classify("w")).collect()]
    assert labels == ["Toy", "Small", "Medium", "Large", "Giant", None]
    assert one_col(spark, ["Toy", "Giant", "giant", None], band_ordinal) == [1, 5, None, None]


def test_display_label_and_partition_value(spark):
    assert one_col(spark, ["good natured", "éveillé", "", None], display_label) == ["Good natured", "Éveillé", "", None]
    paths = ["data/raw/run_date=2026-01-02/shard=0001/breeds.json", "x/breeds.json", "run_date=2026-01-0x/a"]
    assert one_col(spark, paths, partition_value) == ["2026-01-02", "", "2026-01-0"]
