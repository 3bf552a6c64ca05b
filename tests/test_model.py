"""Split, statistics, classifier and metrics against direct computations."""

import numpy as np
import pytest
from millwright.plans import models


def _newton(x, y, w, iters=100):
    """Minimize sum(w * logloss) + 0.5 |b|^2 with an unpenalized intercept."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + reg @ beta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def _brute_auc(y, s):
    pos = [v for t, v in zip(y, s) if t == 1]
    neg = [v for t, v in zip(y, s) if t == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_failure_risk_matches_direct_scoring(spark, sf001):
    import math

    from tests.oracle import duck

    con = duck(sf001)
    events = models._SOURCES_CTE
    latest = con.execute(
        f"WITH {events} SELECT max(t) FROM (SELECT t FROM a UNION ALL SELECT t FROM b UNION ALL SELECT t FROM c UNION ALL SELECT t FROM m)"
    ).fetchone()[0]
    sql = f"""WITH {events},
    o AS (SELECT DISTINCT machine_id, TIMESTAMP '{latest}' + INTERVAL 1 SECOND AS outcome_time,
            TIMESTAMP '{latest}' + INTERVAL 1 SECOND - INTERVAL 7 DAY AS window_start
          FROM asset_register WHERE machine_id IS NOT NULL)
    SELECT o.machine_id, fa.*, fb.*, fc.*, fm.* FROM o
    LEFT JOIN LATERAL (SELECT avg(temp) AS a_avg_temp, max(temp) AS a_max_temp, avg(vib) AS a_avg_vibration,
        max(vib) AS a_max_vibration, avg(conf) AS a_avg_confidence, count(*) AS a_event_count
      FROM a WHERE {models._in_window('a')}) fa ON true
    LEFT JOIN LATERAL (SELECT avg(temp) AS b_avg_temp, max(temp) AS b_max_temp, avg(power) AS b_avg_power,
        avg(conf) AS b_avg_confidence, count(*) AS b_alert_count FROM b WHERE {models._in_window('b')}) fb ON true
    LEFT JOIN LATERAL (SELECT avg(days) AS c_avg_days_since_service, count(*) AS c_record_count
      FROM c WHERE {models._in_window('c')}) fc ON true
    LEFT JOIN LATERAL (SELECT count(*) AS maintenance_count, coalesce(sum(downtime_minutes), 0) AS maintenance_downtime
      FROM m WHERE {models._in_window('m')}) fm ON true"""
    features = con.execute(sql).df().set_index("machine_id")
    model = models.trained_multivendor(spark, sf001)
    stats = model.statistics
    expected = {}
    for machine, row in features.iterrows():
        z = model.intercept
        for f in model.features:
            x = row[f]
            x = stats.median[f] if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)
            z += model.coefficients[f] * (x - stats.mean[f]) / stats.scale(f)
        expected[machine] = 1 / (1 + math.exp(-z))
    got = {r.machine_id: r for r in models.machine_failure_risk(spark, sf001).collect()}
    assert set(got) == set(expected)
    for machine, p in expected.items():
        assert abs(got[machine].risk - p) < 1e-9
        assert got[machine].predicted_adverse == (p > 0.5)
    order = sorted(expected, key=lambda m: (-expected[m], m))
    assert [got[m].risk_rank for m in order] == list(range(1, len(order) + 1))
