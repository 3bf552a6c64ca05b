"""Column expressions shared by all jobs.

Each function takes and returns a ``Column`` built only from Spark's built-in
functions, so it stays inside whole-stage code generation. Bad text never
fails a job: it becomes null, and numbers are never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: T or space, optional seconds and fraction, and an
# optional zone (Z or +hh:mm); text without a zone is read as UTC.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

# A plain decimal number with optional sign, fraction and exponent. Tokens
# such as NA, nan, inf, bad or a decimal comma do not match.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z.
MIN_EPOCH_MS = -62135596800000
END_EPOCH_MS = 253402300800000

MICROS_PER_DAY = 86_400_000_000

# Vendor C's confidence words and their scores.
CONFIDENCE_WORD_SCORES = {"high": 100.0, "medium": 60.0, "low": 30.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number is null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; junk is null and the row stays."""
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp; null outside years 1-9999."""
    ms = _col(c).cast("long")
    return F.when((ms >= F.lit(MIN_EPOCH_MS)) & (ms < F.lit(END_EPOCH_MS)), F.timestamp_millis(ms))


def fahrenheit_to_celsius(c: Column | str) -> Column:
    return (_col(c) - F.lit(32)) * F.lit(5) / F.lit(9)


def confidence_word_score(c: Column | str) -> Column:
    """Lower-cased word to its score; untrimmed, so ' high' is null."""
    word = F.lower(_col(c))
    expr = None
    for key, score in CONFIDENCE_WORD_SCORES.items():
        expr = (F.when(word == key, F.lit(score)) if expr is None else expr.when(word == key, F.lit(score)))
    return expr


def safe_ratio(value: Column | str, limit: Column | str) -> Column:
    """value / limit, null when either is null or the limit is zero."""
    lim = _col(limit)
    return F.when(lim != 0, _col(value) / lim)


def clamp_score(c: Column | str, low: float = 0, high: float = 100) -> Column:
    """Bound to [low, high]; a null stays null."""
    x = _col(c)
    return F.when(x.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), x)))


def row_mean(cols: list[Column | str]) -> Column:
    """Mean of the non-null columns; null when all are null."""
    cs = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    present = sum((F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cs), F.lit(0))
    return F.when(present > 0, total / present)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals, the way NumPy rounds."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def adverse_label(outcome_type: Column | str) -> Column:
    """0 for exactly 'no_issue', 1 for anything else, null included."""
    return F.when(_col(outcome_type).eqNullSafe(F.lit("no_issue")), F.lit(0)).otherwise(F.lit(1))


def minus_days(ts: Column | str, days: Column | str) -> Column:
    """ts minus a (possibly fractional) number of 24-hour days."""
    micros = (_col(days) * F.lit(MICROS_PER_DAY)).cast("long")
    return F.timestamp_micros(F.unix_micros(_col(ts)) - micros)


def plus_seconds(ts: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(seconds * 1_000_000)))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(60_000_000.0)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_DAY))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp (the session zone is UTC)."""
    return F.to_date(_col(ts))


def utc_hour(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def xxhash_bucket(cols: list[str], buckets: int) -> Column:
    """A stable bucket in [0, buckets) from a hash of the given columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))
