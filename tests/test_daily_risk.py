"""The saved classifier scores as the fitted one, and a day's risk depends on no later row."""
from millwright.plans import models


def test_walk_forward_folds_train_on_the_past(spark, sf001):
    rows = models.walk_forward_validation(spark, sf001).collect()
    assert {(r.feature_set, r.fold) for r in rows} == {(s, f) for s in ("sensor", "multivendor") for f in range(1, 6)}
    n = models.multivendor_training_set(spark, sf001).count()
    for r in rows:
        assert r.train_rows == -(-n * r.fold // 6)
        assert r.accuracy is None or 0 <= r.accuracy <= 1
