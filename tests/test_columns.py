import datetime as dt

from pyspark.sql import functions as F

from millwright.functions import columns as C


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_number_rejects_tokens_and_never_gives_nan(spark):
    values = ["12.5", " 7 ", "12,5", "NA", "N/A", "nan", "NaN", "inf", "", None, "-3e2", "bad", "null", ".5"]
    got = [r[0] for r in _one_col(spark, values).select(C.parse_number("x")).collect()]
    assert got == [12.5, 7.0, None, None, None, None, None, None, None, None, -300.0, None, None, 0.5]


def test_parse_utc_timestamp_accepts_iso_forms_only(spark):
    values = [
        "2025-10-01T02:11:45+02:00",
        "2025-10-01 02:45:37",
        "2025-10-01T19:34:45.250Z",
        "2025-10-01T00:00:00Z",
        "not-a-time",
        "NaT",
        "",
        None,
        "soon",
        "2025-10-01",
    ]
    got = [r[0] for r in _one_col(spark, values).select(C.parse_utc_timestamp("x")).collect()]
    assert got == [
        dt.datetime(2025, 10, 1, 0, 11, 45),
        dt.datetime(2025, 10, 1, 2, 45, 37),
        dt.datetime(2025, 10, 1, 19, 34, 45, 250000),
        dt.datetime(2025, 10, 1, 0, 0, 0),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_epoch_ms_guards_year_range(spark):
    values = [0, 1759278202951, 99000000000000000, None, -62135596800001]
    got = [r[0] for r in _one_col(spark, values, "long").select(C.epoch_ms_to_timestamp("x")).collect()]
    assert got[0] == dt.datetime(1970, 1, 1)
    assert got[1] == dt.datetime(2025, 10, 1, 0, 23, 22, 951000)
    assert got[2:] == [None, None, None]


def test_round_half_even_and_fahrenheit(spark):
    df = spark.createDataFrame([(2.5, 212.0), (3.5, 32.0), (-2.5, -40.0)], "x double, f double")
    rows = df.select(C.round_half_even("x", 0).alias("r"), C.fahrenheit_to_celsius("f").alias("c")).collect()
    assert [r.r for r in rows] == [2.0, 4.0, -2.0]
    assert [r.c for r in rows] == [100.0, 0.0, -40.0]


def test_confidence_words_lower_cased_not_trimmed(spark):
    values = ["high", "High", "HIGH", " high", "medium", "Low", "unsure", None]
    got = [r[0] for r in _one_col(spark, values).select(C.confidence_word_score("x")).collect()]
    assert got == [100.0, 100.0, 100.0, None, 60.0, 30.0, None, None]


def test_adverse_label_and_window_start(spark):
    df = spark.createDataFrame(
        [("no_issue", 7.0), ("unplanned_downtime", 3.0), (None, None), ("No_Issue", 0.5)], "t string, d double"
    )
    base = F.lit(dt.datetime(2026, 1, 10, 12, 0)).cast("timestamp")
    rows = df.select(C.adverse_label("t").alias("y"), C.minus_days(base, "d").alias("w")).collect()
    assert [r.y for r in rows] == [0, 1, 1, 1]
    assert [r.w for r in rows] == [
        dt.datetime(2026, 1, 3, 12, 0),
        dt.datetime(2026, 1, 7, 12, 0),
        None,
        dt.datetime(2026, 1, 10, 0, 0),
    ]
