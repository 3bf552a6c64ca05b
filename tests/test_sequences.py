"""Hour-partitioned sequence operators against brute-force Python versions."""

import datetime as dt
import random


from pyspark.sql import functions as F

from millwright.operators import sequences as SQ
from millwright.operators.lookback import windowed_aggregates

BASE = dt.datetime(2025, 10, 1)


def _readings(n=400, seed=7):
    """Made-up readings: two machines over four days with ties at one instant,
    null flags and a run crossing midnight."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        machine = "hot" if rnd.random() < 0.7 else "cold"
        t = BASE + dt.timedelta(minutes=rnd.choice(range(0, 4 * 24 * 60, 17)))
        flag = rnd.choice([True, True, False, None])
        temp = rnd.choice([None, rnd.uniform(50, 90)])
        rows.append((machine, f"e{i:04d}", t, flag, temp))
    # A run of flagged readings across midnight, and whole flagged days.
    for k in range(6):
        rows.append(("night", f"n{k}", BASE + dt.timedelta(hours=22 + k), True, 70.0))
    rows.append(("night", "n9", BASE + dt.timedelta(hours=40), False, 60.0))
    return rows


def _brute_runs(rows):
    out = {}
    by_key = {}
    for m, e, t, f, _ in rows:
        by_key.setdefault(m, []).append((t, e, bool(f)))
    for m, items in by_key.items():
        items.sort()
        i = 0
        while i < len(items):
            if items[i][2]:
                j = i
                while j + 1 < len(items) and items[j + 1][2]:
                    j += 1
                nxt = items[j + 1][0] if j + 1 < len(items) else None
                out[(m, items[i][0], items[i][1])] = (j - i + 1, nxt)
                i = j + 1
            else:
                i += 1
    return out


def test_label_runs_matches_brute_force(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, "m string, e string, t timestamp, f boolean, temp double")
    runs = SQ.label_runs(df, "m", "t", "e", F.col("f"))
    got = runs.where("__f").groupBy("m", "run_start").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("next_ts", F.struct("t", "e")).alias("nxt")
    )
    result = {(r.m, r.run_start.t, r.run_start.e): (r.n, r.nxt) for r in got.collect()}
    assert result == _brute_runs(rows)


def test_gaps_match_brute_force(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, "m string, e string, t timestamp, f boolean, temp double")
    limit = 3 * 3600 * 1_000_000
    got = {(r.m, r.gap_start, r.gap_end) for r in SQ.gaps(df, "m", "t", limit).collect()}
    expected = set()
    for m in {r[0] for r in rows}:
        ts = sorted({r[2] for r in rows if r[0] == m})
        for a, b in zip(ts, ts[1:]):
            if (b - a) > dt.timedelta(hours=3):
                expected.add((m, a, b))
    assert got == expected


def test_trailing_mean_matches_brute_force(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, "m string, e string, t timestamp, f boolean, temp double")
    day = 24 * 3600 * 1_000_000
    got = SQ.trailing_mean(df, "m", "t", "temp", day, "avg", "n").collect()
    for r in got:
        window = [x[4] for x in rows if x[0] == r.m and r.t - dt.timedelta(days=1) < x[2] <= r.t and x[4] is not None]
        assert r.n == len(window)
        if window:
            assert abs(r.avg - sum(window) / len(window)) < 1e-9
        else:
            assert r.avg is None


def test_latest_before_matches_brute_force(spark):
    rows = _readings()
    events = spark.createDataFrame(rows, "m string, e string, t timestamp, f boolean, temp double")
    rnd = random.Random(3)
    anchors_rows = [
        (f"a{i}", rnd.choice(["hot", "cold", "night", "none"]), BASE + dt.timedelta(minutes=rnd.randrange(-60, 5 * 1440)))
        for i in range(80)
    ]
    # An anchor at exactly an event's instant must not see that event.
    anchors_rows.append(("exact", rows[0][0], rows[0][2]))
    anchors = spark.createDataFrame(anchors_rows, "aid string, m string, at timestamp")
    got = {r.aid: (r.last.e if r.last else None) for r in SQ.latest_before(anchors, events, "m", "at", "aid", "t", "e", ["e", "t"]).collect()}
    for aid, m, at in anchors_rows:
        earlier = [(x[2], x[1]) for x in rows if x[0] == m and x[2] < at]
        expected = None
        if earlier:
            best_t = max(t for t, _ in earlier)
            expected = min(e for t, e in earlier if t == best_t)
        assert got.get(aid) == expected, aid


def _brute_window(rows, m, s, en, start_inc=True, end_inc=False):
    out = []
    for x in rows:
        if x[0] != m or x[2] is None:
            continue
        lo_ok = x[2] >= s if start_inc else x[2] > s
        hi_ok = x[2] <= en if end_inc else x[2] < en
        if lo_ok and hi_ok:
            out.append(x)
    return out


def test_windowed_aggregates_match_brute_force(spark):
    rnd = random.Random(21)
    rows = _readings(600, seed=3)
    # Readings at sub-second and exact boundary instants.
    rows += [("hot", f"z{i}", BASE + dt.timedelta(days=1, microseconds=i * 250_000), True, 50.0 + i) for i in range(8)]
    events = spark.createDataFrame(rows, "m string, e string, t timestamp, f boolean, temp double")
    anchors_rows = []
    for i in range(60):
        end = BASE + dt.timedelta(microseconds=rnd.randrange(0, 5 * 86_400_000_000))
        length = dt.timedelta(microseconds=rnd.choice([1, 999_999, 3_600_000_000, 86_400_000_000 * 3, rnd.randrange(1, 4 * 86_400_000_000)]))
        anchors_rows.append((f"a{i}", rnd.choice(["hot", "cold", "night"]), end - length, end))
    anchors_rows.append(("aligned", "hot", BASE, BASE + dt.timedelta(days=2)))
    anchors_rows.append(("edge", "hot", BASE + dt.timedelta(days=1, microseconds=250_000), BASE + dt.timedelta(days=1, microseconds=750_000)))
    anchors_rows.append(("null", "hot", None, BASE))
    anchors = spark.createDataFrame(anchors_rows, "aid string, m string, s timestamp, en timestamp")
    measures = {
        "n": ("count", F.lit(1)),
        "temp_sum": ("sum", F.col("temp")),
        "temp_n": ("count", F.col("temp")),
        "temp_max": ("max", F.col("temp")),
    }
    for start_inc, end_inc in ((True, False), (False, True)):
        got = {
            r.aid: r
            for r in windowed_aggregates(
                anchors, ["aid"], "m", "s", "en", events, "t", measures, start_inc, end_inc
            ).collect()
        }
        for aid, m, s, en in anchors_rows:
            if s is None:
                assert aid not in got
                continue
            hits = _brute_window(rows, m, s, en, start_inc, end_inc)
            if not hits:
                assert aid not in got, aid
                continue
            temps = [x[4] for x in hits if x[4] is not None]
            r = got[aid]
            assert r.n == len(hits), aid
            assert r.temp_n == len(temps)
            assert r.temp_max == (max(temps) if temps else None)
            assert abs((r.temp_sum or 0.0) - sum(temps)) < 1e-6
