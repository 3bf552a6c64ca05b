"""Level history against the definition worked out in exact fractions."""

import datetime as dt
import random
from fractions import Fraction

import pytest

from millwright.operators.levels import level_history
from millwright.plans.sensors import sensor_level_history

BASE = dt.datetime(2025, 10, 1)
SCHEMA = "m string, e string, t timestamp, v double"


def _series(seed=3):
    """Made-up readings: steps between levels, several rows at one instant, missing values, and a series that never moves."""
    rnd = random.Random(seed)
    rows = []
    for machine, means in {"steps": [50, 58, 41, 41, 70], "flat": [20], "drift": list(range(30, 42))}.items():
        for i in range(60 * len(means)):
            t = BASE + dt.timedelta(minutes=20 * (i // 2))
            value = None if rnd.random() < 0.05 else round(rnd.gauss(means[i // 60], 2), 1)
            rows.append((machine, f"e{rnd.random():.9f}", t, value))
    rows += [("equal", f"q{i}", BASE + dt.timedelta(hours=i), 0.1) for i in range(40)]
    rows += [("turns", f"s{i}", BASE + dt.timedelta(hours=i), float(i // 8 % 2)) for i in range(32)]
    rows += [("instant", f"i{i:02d}", BASE, 1.0 if i < 10 else 5.0) for i in range(20)]
    rows += [("single", "x", BASE, 3.0), ("empty", "y", BASE, None), ("untimed", "z", None, 4.0)]
    rnd.shuffle(rows)
    return rows


def _cut(values, threshold=Fraction(136, 100)):
    """Lengths of the levels; squares are compared, so every step is exact."""
    n, mean = len(values), sum(values) / len(values)
    squares = sum((v - mean) ** 2 for v in values)
    sums, total = [], Fraction(0)
    for v in values:
        total += v - mean
        sums.append(abs(total))
    if squares == 0 or max(sums) ** 2 <= threshold**2 * squares:
        return [n]
    at = sums.index(max(sums)) + 1
    return _cut(values[:at]) + _cut(values[at:])


def _expected(rows):
    out = {}
    for machine in {r[0] for r in rows}:
        series = sorted((t, e, v) for m, e, t, v in rows if m == machine and t and v is not None)
        start = 0
        for no, length in enumerate(_cut([Fraction(str(v)) for _, _, v in series]) if series else [], 1):
            level = series[start : start + length]
            out[machine, no] = (level[0][0], level[-1][0], length, pytest.approx(sum(v for *_, v in level) / length))
            start += length
    return out


@pytest.mark.parametrize("task_values", [1_000_000, 100, 1])
def test_levels_follow_the_definition_however_the_work_is_cut(spark, task_values):
    rows = _series()
    levels = level_history(spark.createDataFrame(rows, SCHEMA), ["m"], "t", "e", "v", task_values=task_values)
    got = {(r.m, r.level_no): (r.level_start, r.level_end, r.readings, r.level_mean) for r in levels.collect()}
    expected = _expected(rows)
    assert got == expected
    assert max(no for m, no in expected if m == "steps") >= 4 and ("equal", 2) not in expected


def test_no_rows_no_levels(spark):
    assert level_history(spark.createDataFrame([], SCHEMA), ["m"], "t", "e", "v").collect() == []


def test_each_reading_lies_in_one_level(spark, odd):
    levels = sensor_level_history(spark, odd).collect()
    assert {r.measure for r in levels} == {"temperature", "vibration"}
    by_series = {}
    for r in sorted(levels, key=lambda r: (r.machine_id, r.measure, r.level_no)):
        by_series.setdefault((r.machine_id, r.measure), []).append(r)
    for series in by_series.values():
        assert [r.level_no for r in series] == list(range(1, len(series) + 1))
        assert all(a.level_end <= b.level_start for a, b in zip(series, series[1:]))
