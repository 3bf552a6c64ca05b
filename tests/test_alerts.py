"""Alerts against overlapping outcome windows, compared with every pair."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

from millwright.operators.alerts import alert_precision, alert_sequences, failure_sequences

DAY = 86_400_000_000


def test_precision_equals_all_pairs(spark):
    rng = random.Random(8)
    outcomes = []
    for i in range(120):
        starts = rng.randrange(40 * DAY, 60 * DAY) // 60_000_000 * 60_000_000
        outcomes.append((f"o{i}", rng.choice("mmn"), starts - rng.choice([0, 1, DAY // 7, 3 * DAY, 14 * DAY]), starts))
    alerts = [("a", rng.choice(["X", "Y", "x"]), rng.choice("mnk"), rng.randrange(20 * DAY, 62 * DAY)) for _ in range(600)]
    # On the edges of windows, and several at once.
    alerts += [("b", "edge", machine, at) for _, machine, opens, starts in outcomes for at in (opens - 1, opens, starts - 1, starts, starts)]
    figures = defaultdict(lambda: [0, 0, 0.0, set()])
    for vendor, code, machine, at in alerts:
        met = [(starts, outcome) for outcome, own, opens, starts in outcomes if own == machine and opens <= at < starts]
        row = figures[vendor, code]
        row[0] += 1
        if met:
            row[1] += 1
            row[2] += (min(met)[0] - at) / 3.6e9
            row[3] |= {outcome for _, outcome in met}
    found = alert_precision(
        spark.createDataFrame(alerts, "vendor string, code string, machine_id string, at long"),
        spark.createDataFrame(outcomes, "outcome_id string, machine_id string, opens long, starts long"),
    ).collect()
    assert len(found) == len(figures)
    for row in found:
        alerts, followed, lead, warned = figures[row["vendor"], row["code"]]
        assert (row["alerts"], row["followed_alerts"], row["warned_outcomes"]) == (alerts, followed, len(warned))
        assert abs(row["precision"] - followed / alerts) < 1e-12 and abs(row["avg_lead_hours"] - lead / followed) < 1e-9


def shows(events, pattern):
    at = -1
    for code in pattern:
        later = [t for t, c in events if c == code and t > at]
        if not later:
            return False
        at = min(later)
    return True


def test_sequences_equal_all_patterns(spark):
    rng = random.Random(6)
    outcomes = []
    for i in range(60):
        starts = rng.randrange(20, 40) * DAY
        outcomes.append((f"o{i}", rng.choice("mn"), starts - rng.choice([0, DAY, 5 * DAY]), starts, int(i % 3 > 0)))
    alerts = [("a", rng.choice(["X", "Y", "Z > W", "rare"] if rng.random() < 0.1 else "XYV"), rng.choice("mno"), rng.randrange(15 * 12, 40 * 12) * DAY // 12) for _ in range(300)]
    alerts += alerts[:20]
    counts, totals = Counter(), Counter(target for *_, target in outcomes)
    codes = sorted({code for _, code, *_ in alerts})
    for _, machine, opens, starts, target in outcomes:
        events = [(at, code) for _, code, own, at in alerts if own == machine and opens <= at < starts]
        for length in (1, 2, 3):
            for pattern in product(codes, repeat=length):
                counts[" > ".join(pattern), target] += shows(events, pattern)
    wanted = sorted(
        (pattern, n, counts[pattern, 0], n / totals[1], counts[pattern, 0] / totals[0]) for (pattern, target), n in counts.items() if target and n >= 0.1 * totals[1]
    )
    sequences = alert_sequences(
        spark.createDataFrame(alerts, "vendor string, code string, machine_id string, at long"),
        spark.createDataFrame(outcomes, "outcome_id string, machine_id string, opens long, starts long, target int"),
    )
    found = sorted(tuple(row) for row in failure_sequences(sequences, 0.1, 3).select("pattern", "adverse_outcomes", "harmless_outcomes", "adverse_share", "harmless_share").collect())
    assert found == wanted and len(found) > 20


def test_windows_of_a_day_share_their_alerts(spark):
    windows = [(f"o{i}", "m", 20 * DAY + i, 22 * DAY, 1) for i in range(100)]
    alerts = [("a", "X", "m", 21 * DAY + i) for i in range(200)]
    sequences = alert_sequences(
        spark.createDataFrame(alerts, "vendor string, code string, machine_id string, at long"),
        spark.createDataFrame(windows, "outcome_id string, machine_id string, opens long, starts long, target int"),
    )
    assert sum(len(row["moments"]) for row in sequences.collect()) == len(alerts)
